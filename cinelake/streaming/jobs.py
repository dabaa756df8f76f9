"""Streaming jobs over arriving page versions.

Page versions are read with the file stream source in landing order; every job
keeps its progress in a checkpoint under the shared folder, so a restart resumes
where the last committed micro-batch ended.

* ``land_pages``: adds each batch to the raw layer in one step, under its number, so a
  stop at any point loses nothing and a replayed batch changes nothing. Readers take each
  page's current version (latest fetched_at, then greater version_id), whatever the order
  of arrival.
* ``clean_catalog``: on top of the same raw layer, cleans the snapshot dates a batch
  touched again and merges the titles that changed there into the current catalogue
  (latest snapshot date wins).
* ``ingestion_counts``: streaming dedup of versions, then counts per feed and hourly
  tumbling window of ``fetched_at``; every window is kept, however late a version is.
* ``contract_alerts``: one alert per distinct failing version, appended through the
  exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.bronze import (LAND_RAW_SNAPSHOT_SQL, RAW_LAYER_COLUMNS, contract_failure,
                                   item_count)
from cinelake.plans.catalog_store import CatalogStore
from cinelake.plans.history import CURRENT_CATALOG_UPSERT_SQL
from cinelake.plans.silver import backfill_catalog
from cinelake.session import job_dir
from cinelake.sinks.versioned import VersionedTable
from cinelake.sources import pages as P
from cinelake.sources.tables import feed_key, table_path

RAW_LAYER_SCHEMA = ("file_path string, snapshot_date date, entity string, list_name string, "
                    "page int, fetched_at timestamp, version_id string, payload string")
MOST_PARTS = 16     # batches that add to a date before its files are merged


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_pages_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """``feed_pages`` as a stream of page versions (a dataset folder or a single file)."""
    path = table_path(source_dir, "feed_pages")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- raw layer

def current_layer(spark: SparkSession, layer_path: str) -> VersionedTable:
    """The streamed raw layer: page versions in the order of their batches, by snapshot date."""
    return VersionedTable(spark, layer_path, RAW_LAYER_SCHEMA, "snapshot_date")


def current_pages(pages: DataFrame) -> DataFrame:
    return P.current_versions(pages, RAW_LAYER_COLUMNS).select(*RAW_LAYER_COLUMNS)


def land_batch(layer: VersionedTable, batch: DataFrame, source: str, batch_id: int) -> None:
    """Append a batch's page versions as they came. The current version is chosen on reading;
    superseded ones leave a date's files when enough batches have added to it."""
    layer.append(batch, source, batch_id)
    layer.compact(current_pages, MOST_PARTS)


def read_raw_layer(spark: SparkSession, layer_path: str) -> DataFrame:
    return current_pages(current_layer(spark, layer_path).read())


def land_pages(spark: SparkSession, source_dir: str, layer_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    stream = read_pages_stream(spark, source_dir, max_files_per_trigger)
    layer = current_layer(spark, layer_path)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(layer, batch, checkpoint, batch_id)

    run_to_end(stream.writeStream.foreachBatch(land), checkpoint)


def stream_land_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the raw-layer stream to the end of the available versions; return the layer."""
    base = job_dir(spark, "stream_land_pages")
    land_pages(spark, source_dir, f"{base}/raw", f"{base}/checkpoint")
    return read_raw_layer(spark, f"{base}/raw")


# ---------------------------------------------------------------- clean catalogue

def clean_catalog(spark: SparkSession, source_dir: str, base: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Maintain ``base``/raw, ``base``/dated (clean rows per snapshot date) and
    ``base``/catalog from the page stream.

    A batch cleans the dates that it touches again and merges what changed there into the
    catalogue. The catalogue is published before the dated rows it was derived from are
    replaced, so a batch that is repeated after a stop finds the same differences or none.
    """
    stream = read_pages_stream(spark, source_dir, max_files_per_trigger)
    layer, checkpoint = current_layer(spark, f"{base}/raw"), f"{base}/checkpoint"
    store = CatalogStore(spark, base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        land_batch(layer, batch, checkpoint, batch_id)
        rows = backfill_catalog(P.without_superseded(layer.read(days)), current=True).withColumnRenamed("id", "content_id")
        store.merge(rows, days, checkpoint, batch_id)

    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint)


def stream_clean_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    base = job_dir(spark, "stream_clean_catalog")
    clean_catalog(spark, source_dir, base)
    return CatalogStore(spark, base).read()


# ---------------------------------------------------------------- hourly counts

def ingestion_counts(spark: SparkSession, source_dir: str, base: str,
                     max_files_per_trigger: int | None = None) -> None:
    stream = read_pages_stream(spark, source_dir, max_files_per_trigger)
    versions = stream.dropDuplicates(["file_path", "version_id"])
    counts = (versions
              .groupBy(feed_key(F.col("entity"), F.col("list_name")).alias("feed_key"),
                       F.window("fetched_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_versions"),
                   F.sum(item_count(F.col("payload"))).alias("n_items")))
    table = f"{base}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("feed_key", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"),
                           F.col("n_versions").cast("long"), F.col("n_items").cast("long"))
        out.write.mode("overwrite").parquet(table)

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/checkpoint")


def stream_ingestion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = job_dir(spark, "stream_ingestion_counts")
    ingestion_counts(spark, source_dir, base)
    return spark.read.parquet(f"{base}/counts")


# ---------------------------------------------------------------- contract alerts

def contract_alerts(spark: SparkSession, source_dir: str, base: str,
                    max_files_per_trigger: int | None = None) -> None:
    stream = read_pages_stream(spark, source_dir, max_files_per_trigger)
    versions = stream.dropDuplicates(["file_path", "version_id"])
    alerts = (versions.withColumn("reason", contract_failure(F.col("payload"), F.col("entity")))
              .where(F.col("reason").isNotNull())
              .select("file_path", "version_id", "snapshot_date", "entity", "list_name", "page",
                      "fetched_at", "reason"))
    writer = alerts.writeStream.format("parquet").option("path", f"{base}/alerts")
    run_to_end(writer, f"{base}/checkpoint")


def stream_page_contract_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = job_dir(spark, "stream_page_contract_alerts")
    contract_alerts(spark, source_dir, base)
    return spark.read.schema(
        "file_path string, version_id string, snapshot_date date, entity string, list_name string, "
        "page int, fetched_at timestamp, reason string").parquet(f"{base}/alerts")


# ---------------------------------------------------------------------------
# DuckDB SQL for the final state of each stream.

# The raw layer equals the batch raw layer once every version is consumed.
STREAM_LAND_PAGES_SQL = LAND_RAW_SNAPSHOT_SQL
# The streamed catalogue equals the batch upserted catalogue.
STREAM_CLEAN_CATALOG_SQL = CURRENT_CATALOG_UPSERT_SQL

# Distinct versions and items per feed and hourly window of landing time.
STREAM_INGESTION_COUNTS_SQL = """WITH v AS (SELECT DISTINCT ON (file_path, version_id) * FROM feed_pages),
c AS (SELECT entity || '_' || list_name AS feed_key,
             date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS ws,
             CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload::JSON, '$.results') = 'ARRAY'
                    THEN json_array_length(payload::JSON, '$.results') ELSE 0 END
             ELSE 0 END AS n
      FROM v)
SELECT feed_key, ws AT TIME ZONE 'UTC' AS window_start,
       (ws + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_items
FROM c GROUP BY feed_key, ws"""

# One alert per distinct version breaking the page contract.
STREAM_PAGE_CONTRACT_ALERTS_SQL = """WITH v AS (SELECT DISTINCT ON (file_path, version_id) * FROM feed_pages),
d AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM v),
r AS (SELECT *, CASE
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
        WHEN json_array_length(doc, '$.results') = 0 THEN 'empty_results'
        WHEN NOT COALESCE(json_type(doc, '$.results[0]') = 'OBJECT' AND CASE entity
               WHEN 'movies' THEN json_type(doc, '$.results[0].title') IS NOT NULL
                              AND json_type(doc, '$.results[0].vote_average') IS NOT NULL
                              AND json_type(doc, '$.results[0].popularity') IS NOT NULL
               WHEN 'series' THEN json_type(doc, '$.results[0].name') IS NOT NULL
               ELSE false END, false) THEN 'missing_keys' END AS reason
      FROM d)
SELECT file_path, version_id, snapshot_date, entity, list_name, page, fetched_at, reason
FROM r WHERE reason IS NOT NULL"""
