"""Warehouse loads over a database connection (JDBC) and typed table management.

``warehouse_rows`` prepares both silver tables for the warehouse: strings cut to
2000 code points (a character count: 2000 accented letters are 4000 bytes, so size
byte-limited columns accordingly), ``adult`` null for series, and a ``table_name``
column. ``load_table`` writes one table in overwrite mode with declared text widths
and reports the rows loaded through an ``Observation`` on the write itself;
``truncate=True`` keeps an existing table definition instead of recreating it.
Partitions of the write become parallel connections, so ``num_partitions`` and
``batchsize`` bound the load the warehouse sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text_dates import truncate_strings
from cinelake.schemas import MAX_TEXT_CHARS
from cinelake.sources.tables import read_silver

# Declared text widths of the warehouse tables.
WAREHOUSE_COLUMN_TYPES = ("title VARCHAR(2000), original_title VARCHAR(2000), "
                          "original_language VARCHAR(100), content_type VARCHAR(100)")

WAREHOUSE_COLUMNS = ["id", "title", "original_title", "overview", "release_date", "vote_average",
                     "vote_count", "popularity", "adult", "original_language", "content_type",
                     "ingested_at"]


def warehouse_frame(silver: DataFrame, max_chars: int = MAX_TEXT_CHARS) -> DataFrame:
    """One silver table in the warehouse column order, strings cut, ``adult`` boolean."""
    adult = (F.col("adult").cast("boolean") if "adult" in silver.columns
             else F.lit(None).cast("boolean"))
    shaped = silver.select(F.col("id").cast("long").alias("id"), "title", "original_title", "overview",
                           "release_date", "vote_average", "vote_count", "popularity",
                           adult.alias("adult"), "original_language", "content_type", "ingested_at")
    return truncate_strings(shaped, max_chars)


def warehouse_rows(silver_movies: DataFrame, silver_series: DataFrame) -> DataFrame:
    """Both silver tables as the warehouse will hold them, tagged with ``table_name``."""
    return (warehouse_frame(silver_movies).select(F.lit("silver_movies").alias("table_name"), "*")
            .unionByName(warehouse_frame(silver_series)
                         .select(F.lit("silver_series").alias("table_name"), "*")))


def warehouse_load_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows that ``warehouse_load`` writes, without a database."""
    return warehouse_rows(read_silver(spark, source_dir, "movies"), read_silver(spark, source_dir, "series"))


def load_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
               column_types: str = WAREHOUSE_COLUMN_TYPES, truncate: bool = False,
               batchsize: int = 10_000, num_partitions: int | None = None) -> int:
    """Replace ``table`` with ``df`` over JDBC; returns the number of rows written."""
    obs = Observation(f"load_{table}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if num_partitions:
        observed = observed.repartition(num_partitions)
    writer = (observed.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", batchsize)
              .option("truncate", str(truncate).lower()))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(obs.get["rows"])


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def warehouse_load(spark: SparkSession, silver_movies: DataFrame, silver_series: DataFrame,
                   url: str, properties: dict | None = None, namespace: str | None = None) -> DataFrame:
    """Load both silver tables into the warehouse, replacing them, and read them back."""
    out = None
    for name, df in (("silver_movies", silver_movies), ("silver_series", silver_series)):
        table = f"{namespace}.{name}" if namespace else name
        load_table(warehouse_frame(df), url, table, properties)
        back = read_table(spark, url, table, properties).select(
            F.lit(name).alias("table_name"), *WAREHOUSE_COLUMNS)
        out = back if out is None else out.unionByName(back)
    return out
