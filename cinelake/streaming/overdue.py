"""Alerts for lists that haven't landed by their due hour.

The stream keeps the first landing of every list and date. What is missing shows once other
lists have landed after the due hour, and the alerts are then published in one step. They
follow from the landings alone, so the order of arrival doesn't matter, a restart repeats no
alert, and one is withdrawn if a page read later proves to have landed in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import job_dir
from cinelake.sinks.versioned import VersionedTable
from cinelake.sources.tables import read_feeds
from cinelake.streaming.jobs import read_pages_stream, run_to_end

ALERT_SCHEMA = "feed_key string, snapshot_date date, due_at timestamp"
LIST_DAY = ["entity", "list_name", "snapshot_date"]


def overdue(landings: DataFrame, feeds: DataFrame, due_hour: int) -> DataFrame:
    """Feeds without a landing before ``due_hour`` (UTC) of a date, for every calendar date in
    ``landings`` whose due hour has passed by the latest landing.

    ``landings`` has the ``first`` and ``last`` landing of each list and snapshot date.
    """
    known = landings.agg(F.min("snapshot_date").alias("start"), F.max("snapshot_date").alias("end"),
                         F.unix_micros(F.max("last")).alias("now")).first()
    if known.start is None:
        return landings.sparkSession.createDataFrame([], ALERT_SCHEMA)
    due_at = F.timestamp_seconds(F.unix_date("snapshot_date").cast("long") * 86400 + due_hour * 3600)
    expected = feeds.select("feed_key", "entity", "list_name", F.explode(F.sequence(F.lit(known.start), F.lit(known.end))).alias("snapshot_date"))
    return (expected.withColumn("due_at", due_at).where(F.unix_micros("due_at") <= known.now)
            .join(landings, LIST_DAY, "left").where(F.col("first").isNull() | (F.col("first") >= F.col("due_at")))
            .select("feed_key", "snapshot_date", "due_at"))


def alert_table(spark: SparkSession, base: str) -> VersionedTable:
    return VersionedTable(spark, f"{base}/alerts", ALERT_SCHEMA, "snapshot_date")


def watch_lists(spark: SparkSession, source_dir: str, base: str, due_hour: int = 8, max_files_per_trigger: int | None = None) -> None:
    """Keep the table of alerts under ``base`` up to date with the page stream."""
    landings = (read_pages_stream(spark, source_dir, max_files_per_trigger).groupBy(*LIST_DAY)
                .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")))
    feeds, table, checkpoint = read_feeds(spark, source_dir), alert_table(spark, base), f"{base}/checkpoint"

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not table.applied(checkpoint, batch_id):
            table.publish(table.listing(), table.stage(overdue(batch, feeds, due_hour)), checkpoint, batch_id)

    # All landings reach each batch: one row per list and date, whatever the number of pages.
    run_to_end(landings.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def overdue_list_alerts(spark: SparkSession, source_dir: str, due_hour: int = 8) -> DataFrame:
    base = job_dir(spark, "overdue_list_alerts")
    watch_lists(spark, source_dir, base, int(due_hour))
    return alert_table(spark, base).read()


# DuckDB SQL for the alerts once every page version is read.
OVERDUE_LIST_ALERTS_SQL = """WITH span AS (
  SELECT min(snapshot_date) AS a, max(snapshot_date) AS b, max(fetched_at) AS latest FROM feed_pages),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
due AS (SELECT feed_key, entity, list_name, day, (day + INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS due_at FROM feeds CROSS JOIN days)
SELECT feed_key, day AS snapshot_date, due_at FROM due
WHERE due_at <= (SELECT latest FROM span) AND NOT EXISTS (
  SELECT 1 FROM feed_pages p WHERE p.entity = due.entity AND p.list_name = due.list_name
    AND p.snapshot_date = due.day AND p.fetched_at < due.due_at)"""
