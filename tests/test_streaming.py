"""Streams over several micro-batches and restarts give the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinelake.plans import bronze
from cinelake.plans.catalog_store import DATED_SCHEMA, CatalogStore
from cinelake.sources import pages as P
from cinelake.streaming import jobs as streams
from fixtures import FEED_PAGES_SCHEMA, RUN_DATE, page_row


def _split_source(spark, data_root: str, folder: str, parts: int = 4) -> str:
    """A copy of feed_pages split into several files, so a stream sees several batches
    whose boundaries cut through dates and page versions."""
    src = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(f"{src}/feed_pages.parquet")
    (pages.repartition(parts, F.xxhash64("version_id"))
     .write.mode("overwrite").parquet(f"{folder}/feed_pages.parquet"))
    spark.read.parquet(f"{src}/feeds.parquet").write.mode("overwrite").parquet(f"{folder}/feeds.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_land_pages_over_batches_and_restart(spark, data_root, scratch_dir):
    src = _split_source(spark, data_root, f"{scratch_dir}/src")
    layer, ckpt = f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    streams.land_pages(spark, src, layer, ckpt, max_files_per_trigger=1)
    first = _rows(streams.read_raw_layer(spark, layer))
    assert first == _rows(bronze.land_raw_snapshot(spark, src))
    # A restart on the same checkpoint finds nothing new and changes nothing.
    streams.land_pages(spark, src, layer, ckpt, max_files_per_trigger=1)
    assert _rows(streams.read_raw_layer(spark, layer)) == first


def test_catalog_store_computes_a_batch_once(spark, scratch_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(i):
        computed.add(1)
        return RUN_DATE, "movie", i, f"Title {i}", None, "made up", None, 8.0, 50, 1.0, "en"

    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(50), 2).map(counted), DATED_SCHEMA)
    store = CatalogStore(spark, scratch_dir)
    store.merge(rows, [RUN_DATE], "test", 0)
    assert store.read().count() == 50 and computed.value == 50


def test_superseded_versions_leave_without_shuffling_texts(spark):
    rows = [page_row("movies", name, f'{{"made up": "{name} {version}"}}', version=version, fetched=dt.datetime.combine(RUN_DATE, dt.time(hour)))
            for name, version, hour in [("popular", "v1", 6), ("popular", "v3", 7), ("popular", "v2", 7), ("top_rated", "v1", 6), ("top_rated", "v1", 6)]]
    pages = spark.createDataFrame(rows, FEED_PAGES_SCHEMA)
    want = _rows(P.current_versions(pages).select("file_path", "version_id", "payload"))
    for most in (0, 250_000):
        found = P.without_superseded(pages, most)
        assert _rows(found.select("file_path", "version_id", "payload").distinct()) == want
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_counts_and_alerts_over_batches(spark, data_root, scratch_dir):
    src = _split_source(spark, data_root, f"{scratch_dir}/src", parts=3)
    streams.ingestion_counts(spark, src, f"{scratch_dir}/counts", max_files_per_trigger=1)
    counts = spark.read.parquet(f"{scratch_dir}/counts/counts")
    one_pass = streams.stream_ingestion_counts(spark, src)
    assert _rows(counts) == _rows(one_pass)
    streams.contract_alerts(spark, src, f"{scratch_dir}/alerts", max_files_per_trigger=1)
    streams.contract_alerts(spark, src, f"{scratch_dir}/alerts", max_files_per_trigger=1)
    alerts = spark.read.parquet(f"{scratch_dir}/alerts/alerts")
    assert alerts.count() == alerts.select("file_path", "version_id").distinct().count()
    assert alerts.count() == streams.stream_page_contract_alerts(spark, src).count()
