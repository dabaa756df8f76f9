"""Rebuild the stored silver tables so that their data tests pass."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.quality import SILVER_TABLES, silver_tests
from cinelake.sinks.tables import write_sorted
from cinelake.sources.tables import read_silver

# The latest load wins; ties go to the greater value of the other columns in this order.
PREFERENCE = ["ingested_at", "vote_count", "popularity", "vote_average", "release_date", "title",
              "original_title", "overview", "original_language", "content_type", "adult"]
COLUMNS = ["id", "title", "original_title", "overview", "release_date", "vote_average", "vote_count",
           "popularity", "adult", "original_language", "content_type", "ingested_at"]


class RepairError(RuntimeError):
    """Raised when repaired rows fail a data test; the tables are left as they were."""


def _comparable(silver: DataFrame) -> DataFrame:
    """``id`` and the other columns as one value that orders by ``PREFERENCE``."""
    if "adult" not in silver.columns:
        silver = silver.withColumn("adult", F.lit(None).cast("boolean"))
    return silver.select("id", F.struct(*PREFERENCE).alias("row"))


def repaired(silver: DataFrame) -> DataFrame:
    """One row per id, copied whole: the preferred one among those with an id and a title."""
    kept = (_comparable(silver).where("id IS NOT NULL AND row.title IS NOT NULL")
            .groupBy("id").agg(F.max("row").alias("row")))
    return kept.select("id", "row.*").select(*COLUMNS)


def set_aside(silver: DataFrame) -> DataFrame:
    """The rows that ``repaired`` leaves out, with the ``reason`` and how many rows are equal.

    Equal rows are counted before anything is joined, so an id that was loaded very often
    costs no more than its number of different rows.
    """
    rows = _comparable(silver).groupBy("id", "row").agg(F.count("*").alias("n_rows"))
    best = rows.where("id IS NOT NULL AND row.title IS NOT NULL").groupBy("id").agg(F.max("row").alias("best"))
    reason = (F.when(F.col("id").isNull(), "null_id").when(F.col("row.title").isNull(), "null_title")
              .otherwise("superseded"))
    left = rows.join(best, "id", "left").withColumn("reason", reason)
    left = left.withColumn("n_rows", F.col("n_rows") - F.when(F.col("row") == F.col("best"), 1).otherwise(0))
    return left.where("n_rows > 0").select("id", "row.*", "reason", "n_rows").select(*COLUMNS, "reason", "n_rows")


def repair_silver_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of both stored silver tables after repair."""
    return reduce(DataFrame.unionByName, [
        repaired(read_silver(spark, source_dir, entity)).select(F.lit(name).alias("table_name"), *COLUMNS)
        for name, entity in SILVER_TABLES])


def replace_silver_tables(spark: SparkSession, source_dir: str, location: str, namespace: str = "silver") -> list[str]:
    """Recreate ``<namespace>.silver_movies`` and ``silver_series`` from repaired rows, and
    tables ``<name>_set_aside`` of the rows left out.

    New files are written next to the old ones and tested first; the tables turn to them
    only if all six data tests pass.
    """
    run, names = f"{location.rstrip('/')}/{uuid.uuid4().hex}", []
    for name, entity in SILVER_TABLES:
        silver = read_silver(spark, source_dir, entity)
        write_sorted(repaired(silver).select(*silver.columns), f"{run}/{name}", ["release_date", "vote_average"])
        set_aside(silver).write.parquet(f"{run}/{name}_set_aside")
        names += [name, f"{name}_set_aside"]
    failed = silver_tests({name: spark.read.parquet(f"{run}/{name}") for name, _ in SILVER_TABLES}).where("NOT passed").collect()
    if failed:
        raise RepairError(f"repaired tables fail {[(t.table_name, t.column_name, t.check_name) for t in failed]}")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name in names:
        # Both kinds are external tables, so dropping one leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{run}/{name}").schema)
        spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING parquet LOCATION '{run}/{name}'")
    return [f"{namespace}.{name}" for name in names]


# DuckDB SQL: both silver tables with one row per id, the latest load first.
REPAIR_SILVER_TABLES_SQL = "\nUNION ALL BY NAME\n".join(
    f"""SELECT * FROM (SELECT '{name}' AS table_name, id, title, original_title, overview, release_date, vote_average,
  vote_count, popularity, {'adult' if entity == 'movies' else 'CAST(NULL AS BOOLEAN) AS adult'}, original_language,
  content_type, ingested_at FROM {name} WHERE id IS NOT NULL AND title IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in PREFERENCE)}) = 1"""
    for name, entity in SILVER_TABLES)
