"""Upkeep of the raw layer: new page versions come in, expired ones go, readers see it whole.

The layer is a ``VersionedTable`` whose days are landing dates. Versions expire by landing
date, so a day's versions all leave at once, and dropping them rewrites nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.text_dates import utc_date
from cinelake.plans.silver import latest_snapshot_date, resolve_date
from cinelake.schemas import RAW_PAGE_COLUMNS, RAW_RETENTION_DAYS
from cinelake.session import job_dir
from cinelake.sinks.versioned import VersionedTable
from cinelake.sources import pages as P
from cinelake.sources.tables import read_feed_pages

LAYER_SCHEMA = ("file_path string, version_id string, snapshot_date date, entity string, list_name string, "
                "page int, fetched_at timestamp, payload string, landed date")


def raw_table(spark: SparkSession, path: str) -> VersionedTable:
    """The raw layer at ``path``: every page version with the UTC date on which it ``landed``."""
    return VersionedTable(spark, path, LAYER_SCHEMA, "landed")


def land_and_expire(pages: DataFrame, layer: VersionedTable, as_of, days: int = RAW_RETENTION_DAYS) -> None:
    """Bring the layer to its state on ``as_of``: versions landed by then that are younger
    than ``days``, each once. Readers see the old state or the new one.

    Versions the layer has already are not written again, and a run that was stopped can be
    repeated. Only the names of stored versions are read, and only of the days that stay.
    """
    as_of = resolve_date(as_of)
    oldest = as_of - dt.timedelta(days=days - 1)
    landed = utc_date(F.col("fetched_at"))
    due = pages.where(landed.between(F.lit(oldest), F.lit(as_of))).withColumn("landed", landed)
    before = layer.listing()
    kept = [part for part in before.parts if oldest <= dt.date.fromisoformat(part[0]) <= as_of]
    key = ["file_path", "version_id"]
    if kept:
        due = due.join(layer.read({day for day, _ in kept}, before).select(key), key, "left_anti")
    # Rows that repeat a version are copies; page texts are shuffled only where there are any.
    repeated = due.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    once = due.join(repeated, key, "left_anti").unionByName(
        due.join(repeated, key, "left_semi").groupBy(key).agg(F.max(F.struct(*[c for c in due.columns if c not in key])).alias("v")).select(*key, "v.*"))
    parts = sorted([*kept, *layer.stage(once)])
    if parts != sorted(before.parts):
        layer.publish(before, parts)


def daily_log(pages: DataFrame, as_of, days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Per day up to ``as_of`` on which versions land or expire: how many do, and the versions
    and distinct pages in the layer at the end of that day.

    A page is in the layer while any of its versions is. Versions are first reduced to the
    days on which each page landed, so a page that lands thousands of times a day is one row.
    """
    as_of = F.lit(resolve_date(as_of))
    versions = (P.distinct_versions(pages, ["file_path", "version_id", "fetched_at"])
                .select("file_path", utc_date(F.col("fetched_at")).alias("landed")).where(F.col("landed") <= as_of))
    per_page = versions.groupBy("file_path", "landed").agg(F.count("*").alias("n"))
    by_page = Window.partitionBy("file_path").orderBy("landed")
    expires = F.date_add("landed", days)
    fresh = F.coalesce(F.lag(expires).over(by_page) <= F.col("landed"), F.lit(True))
    last = F.coalesce(F.lead("landed").over(by_page) >= expires, F.lit(True))
    none = F.lit(0).cast("long")
    stays = per_page.select("landed", "n", expires.alias("expires"), fresh.cast("long").alias("comes"), (-last.cast("long")).alias("goes"))
    events = stays.select(F.explode(F.array(
        F.struct(F.col("landed").alias("day"), F.col("n").alias("landed"), none.alias("expired"), F.col("comes").alias("pages")),
        F.struct(F.col("expires").alias("day"), none.alias("landed"), F.col("n").alias("expired"), F.col("goes").alias("pages")))).alias("e")).select("e.*")
    per_day = events.where(F.col("day") <= as_of).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("landed", "expired", "pages")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)    # one row per calendar day
    return per_day.select("day", F.col("landed").alias("n_landed"), F.col("expired").alias("n_expired"),
                          F.sum(F.col("landed") - F.col("expired")).over(so_far).alias("n_versions"), F.sum("pages").over(so_far).alias("n_pages"))


def maintain_raw_layer(spark: SparkSession, source_dir: str, path: str | None = None, as_of=None) -> DataFrame:
    """Land new page versions in the raw layer at ``path`` (by default a new one), take expired
    ones out, and return the log of what each day changed. ``as_of`` defaults to the latest
    snapshot date. Silver, staging and mart tables are not touched."""
    pages = read_feed_pages(spark, source_dir).select(RAW_PAGE_COLUMNS)
    as_of = as_of or latest_snapshot_date(pages)
    land_and_expire(pages, raw_table(spark, path or job_dir(spark, "raw_layer")), as_of)
    return daily_log(pages, as_of)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same log, used to test it: every day's layer is counted anew.
MAINTAIN_RAW_LAYER_SQL = f"""WITH v AS (
  SELECT DISTINCT file_path, version_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM feed_pages
  WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT max(snapshot_date) FROM feed_pages)),
days AS (SELECT landed AS day FROM v UNION SELECT landed + {RAW_RETENTION_DAYS} FROM v)
SELECT day, count(*) FILTER (WHERE landed = day) AS n_landed,
       count(*) FILTER (WHERE landed + {RAW_RETENTION_DAYS} = day) AS n_expired,
       count(*) FILTER (WHERE landed + {RAW_RETENTION_DAYS} > day) AS n_versions,
       count(DISTINCT file_path) FILTER (WHERE landed + {RAW_RETENTION_DAYS} > day) AS n_pages
FROM days JOIN v ON v.landed <= day
WHERE day <= (SELECT max(snapshot_date) FROM feed_pages) GROUP BY day"""
