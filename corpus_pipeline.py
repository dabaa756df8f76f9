"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before kept, written as Parquet and read
again, so a lost executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import jobs
from cinelake.llm.common import read_table
from cinelake.session import job_dir

#: Name and function of each stage. Functions take (session, documents, table folder).
STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near_duplicates", jobs.without_near_duplicates),
    ("personal_data", jobs.without_personal_data),
    ("mixing", jobs.mixed),
    ("packing", jobs.packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns their places in training sequences."""
    docs, folder = read_table(spark, source_dir, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
