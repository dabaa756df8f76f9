"""Where clean rows come from, and how late pages change them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text_dates import utc_date
from cinelake.plans.history import CATALOG_SQL
from cinelake.plans.silver import (ITEM_FIELDS, catalog_pages, content_type, finish_catalog, item_priority,
                                   valid_rows, write_backfill)
from cinelake.schemas import ENTITY_CONTENT_TYPE, LIST_PRIORITY
from cinelake.sources import pages as P
from cinelake.sources.pages import CLEAN_ITEMS_SQL, LIST_PRIORITY_SQL
from cinelake.sources.tables import read_feed_pages

KEYS = ["snapshot_date", "content_type", "content_id"]
VALUES = ["title", "original_title", "overview", "release_date", "vote_average", "vote_count",
          "popularity", "adult", "original_language"]


def provenance(pages: DataFrame) -> DataFrame:
    """Page version and position behind every clean row, and how often its id was listed."""
    place = ["file_path", "version_id", "fetched_at", "list_name", "page"]
    items = P.page_items(P.current_versions(catalog_pages(pages)), keep=("snapshot_date", "entity", *place))
    typed = P.typed_items(items, id_bits=32, columns=["id", "title", "vote_count"])
    first = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(item_priority())], *place, "position",
                     valid_rows().alias("valid"))
    kept = typed.groupBy("snapshot_date", "entity", "id").agg(F.min(first).alias("_k"), F.count("*").alias("n_listings"))
    return kept.where("_k.valid").select(
        "snapshot_date", content_type().alias("content_type"), F.col("id").cast("int").alias("content_id"),
        *[F.col(f"_k.{c}").alias(c) for c in [*place, "position"]], "n_listings")


def silver_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed item that each clean row of each date was taken from."""
    return provenance(read_feed_pages(spark, source_dir))


def _shown_pages(pages: DataFrame) -> DataFrame:
    """Page versions that were current when the daily job had run (``loaded``), or are ``now``,
    on the dates and for the entities with a late version."""
    in_time = F.coalesce(utc_date(F.col("fetched_at")) <= F.col("snapshot_date"), F.lit(False))

    def landed(name: str, among: Column) -> Column:
        return F.bool_or((F.col("list_name") == name) & among)

    every = F.lit(True)
    days = (pages.groupBy("snapshot_date", "entity")
            .agg(F.bool_or(~in_time).alias("_late"), (landed("popular", every) & landed("top_rated", every)).alias("_complete"),
                 (landed("popular", in_time) & landed("top_rated", in_time)).alias("_loaded"))
            .where("_late AND _complete").select("snapshot_date", "entity", "_loaded"))
    known = pages.where(F.col("entity").isin(*ENTITY_CONTENT_TYPE) & F.col("list_name").isin(*LIST_PRIORITY))
    version = F.struct("fetched_at", "version_id", "snapshot_date", "entity", "list_name", "page", "payload", "_loaded")
    # A version is in one of the two aggregates, so its text is shuffled once.
    newest = (known.join(F.broadcast(days), ["snapshot_date", "entity"])       # a row per date and entity
              .groupBy("file_path").agg(F.max(F.when(in_time, version)).alias("before"), F.max(F.when(~in_time, version)).alias("after")))
    replaced = F.coalesce(F.col("after") > F.col("before"), F.lit(False))
    shown = F.explode(F.array(
        F.struct(F.col("before").alias("v"), F.col("before._loaded").alias("loaded"), (~replaced).alias("now")),
        F.struct(F.col("after").alias("v"), F.lit(False).alias("loaded"), (F.col("before").isNull() | replaced).alias("now"))))
    return newest.select(shown.alias("s")).where("s.v IS NOT NULL AND (s.loaded OR s.now)").select("s.v.*", "s.loaded", "s.now")


def late_corrections(pages: DataFrame) -> DataFrame:
    """Clean rows that pages landed after their snapshot day add, change or remove.

    Compares the rows built from versions landed in time with those built from all. Only
    dates and entities with a late version can differ, so only their pages are parsed. Most
    pages and items belong to both states; each is shuffled once, not once per state.
    """
    items = P.typed_items(P.page_items(_shown_pages(pages), keep=("snapshot_date", "entity", "list_name", "page", "loaded", "now")),
                          id_bits=32, columns=ITEM_FIELDS)
    pick = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(item_priority())],
                    F.struct(*[c for c in ITEM_FIELDS if c != "id"]).alias("item"))
    first = items.groupBy("snapshot_date", "entity", "id").agg(
        F.min(F.when(F.col("loaded") & F.col("now"), pick)).alias("_both"),
        F.min(F.when(F.col("loaded") & ~F.col("now"), pick)).alias("_loaded"),
        F.min(F.when(~F.col("loaded") & F.col("now"), pick)).alias("_now"))
    kept = first.select("snapshot_date", "entity", "id", F.least("_both", "_loaded")["item"].alias("loaded"),
                        F.least("_both", "_now")["item"].alias("now")).where("NOT loaded <=> now")
    states = kept.select("snapshot_date", "entity", "id", F.explode(F.array(
        F.struct(F.lit(False).alias("is_now"), F.col("loaded").alias("item")),
        F.struct(F.lit(True).alias("is_now"), F.col("now").alias("item")))).alias("state"))
    rows = finish_catalog(states.select("snapshot_date", "entity", "id", "state.is_now", "state.item.*"), "is_now")
    both = rows.withColumnRenamed("id", "content_id").groupBy(*KEYS).agg(
        F.max(F.when(~F.col("is_now"), F.struct(*VALUES))).alias("loaded"), F.max(F.when(F.col("is_now"), F.struct(*VALUES))).alias("now"))
    change = (F.when(F.col("loaded").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(~F.col("loaded").eqNullSafe(F.col("now")), "changed"))
    return (both.withColumn("change", change).where("change IS NOT NULL")
            .select(*KEYS, "change", *[F.col(f"now.{c}").alias(c) for c in VALUES]))


def late_load_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """What silver lacks because pages landed after the daily job had run."""
    return late_corrections(read_feed_pages(spark, source_dir))


def apply_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Dated clean rows (``KEYS`` and ``VALUES``) with corrections applied. Applying them
    twice changes nothing."""
    kept = rows.join(corrections, KEYS, "left_anti").select(*KEYS, *VALUES)
    return kept.unionByName(corrections.where("change <> 'removed'").select(*KEYS, *VALUES))


def correct_silver(spark: SparkSession, source_dir: str, silver_path: str, path: str) -> None:
    """Write the dated clean rows at ``silver_path`` to ``path``, corrected for late pages."""
    write_backfill(apply_corrections(spark.read.parquet(silver_path), late_load_corrections(spark, source_dir)), path)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

# The landed item behind each clean row.
SILVER_PROVENANCE_SQL = f"""WITH {CLEAN_ITEMS_SQL},
complete AS (
  SELECT snapshot_date, entity FROM feed_pages GROUP BY ALL
  HAVING count(DISTINCT CASE WHEN list_name IN ('popular', 'top_rated') THEN list_name END) = 2),
kept AS (
  SELECT *, count(*) OVER (PARTITION BY snapshot_date, entity, id) AS n_listings
  FROM clean_items JOIN complete USING (snapshot_date, entity)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, entity, id ORDER BY {LIST_PRIORITY_SQL}, page, position) = 1)
SELECT k.snapshot_date, CASE k.entity WHEN 'movies' THEN 'movie' ELSE 'series' END AS content_type,
       k.id AS content_id, c.file_path, c.version_id, c.fetched_at, k.list_name, k.page, k.position, k.n_listings
FROM kept k JOIN current_pages c USING (snapshot_date, entity, list_name, page)
WHERE k.id IS NOT NULL AND k.title IS NOT NULL AND k.vote_count >= 10"""

_IN_TIME = CATALOG_SQL.replace("feed_pages", "in_time")
_VALUES = ", ".join(f"n.{c}" for c in VALUES)
_SAME = " AND ".join(f"l.{c} IS NOT DISTINCT FROM n.{c}" for c in VALUES)

# Clean rows from pages landed in time against those from all pages.
LATE_LOAD_CORRECTIONS_SQL = f"""WITH in_time AS (
  SELECT * FROM feed_pages WHERE CAST(fetched_at AS DATE) <= snapshot_date),
loaded AS (WITH {_IN_TIME} SELECT * FROM cat),
now_rows AS (WITH {CATALOG_SQL} SELECT * FROM cat)
SELECT COALESCE(n.snapshot_date, l.snapshot_date) AS snapshot_date,
       COALESCE(n.content_type, l.content_type) AS content_type,
       COALESCE(n.content_id, l.content_id) AS content_id,
       CASE WHEN l.content_id IS NULL THEN 'added' WHEN n.content_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {_VALUES}
FROM loaded l FULL JOIN now_rows n
  ON l.snapshot_date = n.snapshot_date AND l.content_type = n.content_type AND l.content_id = n.content_id
WHERE l.content_id IS NULL OR n.content_id IS NULL OR NOT ({_SAME})"""
