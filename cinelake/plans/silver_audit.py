"""Stored silver rows checked against the raw pages of their load date.

Clean rows are built once per snapshot date by the daily rules; each stored row is compared
with the one of its id and load date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.quality import SILVER_TABLES
from cinelake.plans.silver import (BACKFILL_SILVER_MOVIES_SQL, BACKFILL_SILVER_SERIES_SQL, backfill_entity,
                                   latest_snapshot_date, resolve_date)
from cinelake.session import ensure_checkpoint_dir
from cinelake.sources.tables import read_feed_pages, read_silver

OUT = ["table_name", "id", "ingested_at", "status", "differing_columns"]
KEY = ["id", "ingested_at"]


def audit_table(silver: DataFrame, clean: DataFrame, run_date) -> DataFrame:
    """``status`` of every stored row, repeats kept, and the clean rows of ``run_date`` that no
    stored row of that load date has.

    A row has no_key, no_raw (nothing clean on its load date), unlisted (not its id), or
    differs from its clean row in ``differing_columns``, or is equal. Equal stored rows are
    compared once: an id that was loaded very often is one row in the join.
    """
    columns = [c for c in silver.columns if c in clean.columns and c not in KEY]
    # A 0/1 flag compares with a boolean; everything else as stored.
    clean = clean.select(F.col("id").cast("long").alias("id"), "ingested_at",
                         F.struct(*[F.col(c).cast(silver.schema[c].dataType).alias(c) for c in columns]).alias("clean"))
    ensure_checkpoint_dir(clean.sparkSession)
    clean = clean.checkpoint()
    stored = silver.groupBy(F.col("id").cast("long").alias("id"), "ingested_at", F.struct(*columns).alias("row")).agg(F.count("*").alias("rows"))
    loaded = clean.select("ingested_at").distinct().withColumn("has_raw", F.lit(True))
    differing = F.filter(F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"clean.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    status = (F.when(F.col("id").isNull() | F.col("ingested_at").isNull(), "no_key").when(F.col("has_raw").isNull(), "no_raw")
              .when(F.col("clean").isNull(), "unlisted").when(F.size("differing") > 0, "differs").otherwise("equal"))
    checked = (stored.join(loaded, "ingested_at", "left").join(clean, KEY, "left").withColumn("differing", differing).withColumn("status", status)
               .withColumn("differing_columns", F.when(F.col("status") == "differs", F.col("differing")).otherwise(F.array().cast("array<string>")))
               .select(*KEY, "status", "differing_columns", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col"))
    day = F.lit(resolve_date(run_date))
    missing = (clean.where(F.col("ingested_at") == day).join(stored.where(F.col("ingested_at") == day).select("id").distinct(), "id", "left_anti")
               .select(*KEY, F.lit("not_loaded").alias("status"), F.array().cast("array<string>").alias("differing_columns")))
    return checked.unionByName(missing)


def silver_raw_audit(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Both stored silver tables against the raw pages; ``run_date`` defaults to the latest snapshot date."""
    pages = read_feed_pages(spark, source_dir)
    run_date = run_date or latest_snapshot_date(pages)
    return reduce(DataFrame.unionByName, [
        audit_table(read_silver(spark, source_dir, entity), backfill_entity(pages, entity), run_date).select(F.lit(name).alias("table_name"), *OUT[1:])
        for name, entity in SILVER_TABLES])


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same audit.

def _audit_sql(table: str, clean_sql: str, columns: list[str]) -> str:
    compare = [f"CASE WHEN s.{c} IS DISTINCT FROM {'CAST(c.adult AS BOOLEAN)' if c == 'adult' else f'c.{c}'} THEN '{c}' END" for c in columns]
    return f"""SELECT '{table}' AS table_name, id, ingested_at, status,
       CASE WHEN status = 'differs' THEN differing ELSE CAST([] AS VARCHAR[]) END AS differing_columns
FROM (SELECT s.id, s.ingested_at, list_filter([{", ".join(compare)}], lambda x: x IS NOT NULL) AS differing,
             CASE WHEN s.id IS NULL OR s.ingested_at IS NULL THEN 'no_key'
                  WHEN s.ingested_at NOT IN (SELECT snapshot_date FROM ({clean_sql})) THEN 'no_raw'
                  WHEN c.id IS NULL THEN 'unlisted' WHEN len(differing) > 0 THEN 'differs' ELSE 'equal' END AS status
      FROM {table} s LEFT JOIN ({clean_sql}) c ON c.id = s.id AND c.snapshot_date = s.ingested_at)
UNION ALL
SELECT '{table}', CAST(id AS BIGINT), snapshot_date, 'not_loaded', CAST([] AS VARCHAR[]) FROM ({clean_sql}) c
WHERE snapshot_date = (SELECT max(snapshot_date) FROM feed_pages)
  AND NOT EXISTS (SELECT 1 FROM {table} s WHERE s.id = c.id AND s.ingested_at = c.snapshot_date)"""


# The stored order of the columns, without the key.
STORED_COLUMNS = ["title", "original_title", "overview", "release_date", "vote_average", "vote_count", "popularity",
                  "adult", "original_language", "content_type"]

SILVER_RAW_AUDIT_SQL = (_audit_sql("silver_movies", BACKFILL_SILVER_MOVIES_SQL, STORED_COLUMNS) + "\nUNION ALL\n"
                        + _audit_sql("silver_series", BACKFILL_SILVER_SERIES_SQL, [c for c in STORED_COLUMNS if c != "adult"]))
