"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpoint_dir, job_dir

# Rows of one Arrow batch handed to Python. Texts can be megabytes long, so batches of
# whole texts are kept short; memory follows the longest texts, not the table.
TEXT_BATCH_ROWS = 256


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    Cuts lineage like a reliable checkpoint, and leaves a compressed table whose size
    the optimizer knows, so that it broadcasts the table only when it is small.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_runs(text: str, run_chars: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's words (runs without ASCII white space), ASCII letters in lower case.

    Words come in lists, each from about ``run_chars`` characters, so a very long text
    never has all its words in memory.
    """
    start = 0
    while start < len(text):
        end = start + run_chars
        while end < len(text) and text[end] not in " \t\n\r\x0b\x0c":
            end += 1
        words = text[start:end].encode("utf-8", "replace").lower().split()
        if words:
            yield words
        start = end


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space in ``text``; null counts as 0."""
    runs = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(runs)).cast("long")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each linked node: columns ``node`` and ``component``.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and loops don't
    matter. ``component`` is the smallest node that can be reached. Nodes without an
    edge to another node, and each component's smallest node, are left out.

    Alternates two contractions until only stars remain: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step keeps at most
    as many edges as there were, needs only minima per node (combined before the
    shuffle), and ends in a reliable checkpoint.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                         .alias("e")).select("e.a", "e.b")
                 .where("a <> b").distinct().checkpoint())
