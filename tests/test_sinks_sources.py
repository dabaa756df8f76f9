"""Sinks and the feed source: table layouts, typed tables, warehouse rows, ingestion."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cinelake.plans import silver
from cinelake.sinks.warehouse import warehouse_rows
from cinelake.sources.feed_source import ingest
from fixtures import (FEEDS_ROWS, FEEDS_SCHEMA, RUN_DATE, item, page_payload, page_row,
                      write_tables)


def test_warehouse_rows(spark):
    movies = spark.createDataFrame([(1, "é" * 2500, True), (1, "x", None)], "id bigint, title string, adult boolean")
    movies = movies.select("id", "title", F.col("title").alias("original_title"),
                           F.lit("o").alias("overview"), F.lit(None).cast("date").alias("release_date"),
                           F.lit(7.5).alias("vote_average"), F.lit(10).alias("vote_count"),
                           F.lit(None).cast("double").alias("popularity"), "adult",
                           F.lit("fr").alias("original_language"), F.lit("movie").alias("content_type"),
                           F.lit(None).cast("date").alias("ingested_at"))
    series = movies.drop("adult").limit(1)
    rows = warehouse_rows(movies, series).collect()
    assert [r.table_name for r in rows].count("silver_movies") == 2
    assert max(len(r.title) for r in rows) == 2000
    assert all(r.adult is None for r in rows if r.table_name == "silver_series")


def test_ingest_from_recorded_responses(spark, tmp_path):
    # Recorded service responses, made up for the test: page 1 of each list holds one
    # item; the other requested pages answer with an empty page.
    service = tmp_path / "service"
    for _, entity, list_name, endpoint, _, _, _ in FEEDS_ROWS:
        os.makedirs(f"{service}{endpoint}", exist_ok=True)
        for page in (1, 2):
            items = [item(entity, (page, f"T{page}", "2020-01-01", 8.0, 20, 1.0, "en"))] if page == 1 else []
            (service / endpoint.lstrip("/") / f"page_{page}.json").write_text(page_payload(items, page))
    feeds = spark.createDataFrame(FEEDS_ROWS, FEEDS_SCHEMA)
    landing = str(tmp_path / "raw")
    counts = ingest(spark, feeds, f"file://{service}", RUN_DATE, landing, max_pages=2)
    got = {r.feed_key: (r.n_pages, r.n_items) for r in counts.collect()}
    assert got[None] == (8, 4)
    assert got["movies_popular"] == (2, 1)
    landed = spark.read.parquet(landing)
    assert landed.count() == 8
    # A rerun on the same day replaces the day's pages instead of adding to them.
    ingest(spark, feeds, f"file://{service}", RUN_DATE, landing, max_pages=2)
    assert spark.read.parquet(landing).count() == 8
    again = spark.read.parquet(landing)
    assert json.loads(again.where("page = 1").first().payload)["page"] == 1


def test_fetch_errors_never_show_the_api_key(monkeypatch):
    """The key travels only in the request; a failed fetch reports endpoint and page."""
    import pytest
    from cinelake.sources.feed_source import fetch_page
    secret = "made-up-key-for-the-test-0123456789"
    monkeypatch.setenv("CATALOG_API_KEY", secret)
    with pytest.raises(RuntimeError) as err:
        fetch_page("http://catalog.invalid", "/movie/popular", "fr-FR", 1, "CATALOG_API_KEY",
                   timeout=2, retries=0)
    assert secret not in str(err.value) and "/movie/popular" in str(err.value)


def test_ingest_groups_requests(spark, tmp_path):
    """Grouping pages per partition and capping partitions fetch the same pages."""
    from cinelake.sources.feed_source import fetch_pages
    service = tmp_path / "service"
    for _, entity, _, endpoint, _, _, _ in FEEDS_ROWS:
        os.makedirs(f"{service}{endpoint}", exist_ok=True)
        for page in (1, 2, 3):
            (service / endpoint.lstrip("/") / f"page_{page}.json").write_text(page_payload([], page))
    feeds = spark.createDataFrame(FEEDS_ROWS, FEEDS_SCHEMA)
    one = fetch_pages(spark, feeds, f"file://{service}", RUN_DATE)
    grouped = fetch_pages(spark, feeds, f"file://{service}", RUN_DATE, max_partitions=5)
    assert grouped.rdd.getNumPartitions() <= 5 and one.rdd.getNumPartitions() == 12
    assert sorted(r.file_path for r in one.collect()) == sorted(r.file_path for r in grouped.collect())


def test_job_writers_round_trip(spark, data_root, scratch_dir):
    from cinelake.plans import audit, bronze
    src = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(f"{src}/feed_pages.parquet")

    items = bronze.bronze_items(spark, src)
    bronze.write_bronze_items(items, f"{scratch_dir}/items")
    assert spark.read.parquet(f"{scratch_dir}/items").count() == items.count()

    corrupt = bronze.corrupt_page_quarantine(spark, src)
    bronze.write_page_quarantine(corrupt, f"{scratch_dir}/corrupt")
    # No page may be corrupt: an empty partitioned table has no file to infer a schema from.
    assert spark.read.schema(corrupt.schema).parquet(f"{scratch_dir}/corrupt").count() == corrupt.count()

    dropped = audit.item_quarantine(spark, src)
    audit.write_quarantine(dropped, f"{scratch_dir}/dropped")
    assert spark.read.schema(dropped.schema).parquet(f"{scratch_dir}/dropped").count() == dropped.count()

    backfill = silver.backfill_silver_movies(spark, src)
    silver.write_backfill(backfill, f"{scratch_dir}/backfill")
    assert spark.read.parquet(f"{scratch_dir}/backfill").count() == backfill.count()

    loaded = silver.load_silver(spark, src, "movies", f"{scratch_dir}/silver_movies")
    assert loaded == spark.read.parquet(f"{scratch_dir}/silver_movies").count() == \
        silver.clean_movies(spark, src).count()

    as_of = pages.agg(F.max("snapshot_date")).first()[0]
    bronze.write_retained_layer(pages, as_of, f"{scratch_dir}/retained")
    kept = spark.read.parquet(f"{scratch_dir}/retained")
    expired = bronze.raw_retention(spark, src, as_of).where("expired")
    assert kept.count() == pages.count() - pages.join(expired.select("file_path", "version_id"),
                                                      ["file_path", "version_id"], "left_semi").count()


def test_http_fetch(monkeypatch):
    """A page is asked for with language, page and key; only passing faults are tried again."""
    import io
    import urllib.error
    import urllib.request

    import pytest
    from cinelake.sources import feed_source
    asked, answers = [], []

    def answer(url, timeout):
        asked.append(url)
        found = answers.pop(0)
        if isinstance(found, int):
            raise urllib.error.HTTPError(url, found, "made up for the test", None, None)
        return io.BytesIO(found.encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setattr(feed_source.time, "sleep", lambda seconds: None)
    monkeypatch.setenv("CATALOG_API_KEY", "made-up-key")

    def fetch():
        return feed_source.fetch_page("https://catalog.invalid/3/", "/movie/popular", "fr-FR", 2, "CATALOG_API_KEY",
                                      timeout=1, retries=2)

    answers[:] = [503, '{"title": "Été"}']
    assert fetch() == '{"title": "Été"}'
    assert asked == ["https://catalog.invalid/3/movie/popular?language=fr-FR&page=2&api_key=made-up-key"] * 2
    answers[:] = [404, "never asked for"]
    with pytest.raises(RuntimeError):
        fetch()
    assert answers == ["never asked for"]


def test_fetch_and_refresh(spark, tmp_path):
    """One run takes the service's pages to silver and marts."""
    from cinelake.plans.refresh import fetch_and_refresh
    from fixtures import GOLDEN
    service = tmp_path / "service"
    for _, entity, list_name, endpoint, *_ in FEEDS_ROWS:
        os.makedirs(f"{service}{endpoint}", exist_ok=True)
        for page in (1, 2, 3):
            found = [item(entity, row) for row in GOLDEN[entity, list_name]] if page == 1 else []
            (service / endpoint.lstrip("/") / f"page_{page}.json").write_text(page_payload(found, page), encoding="utf-8")
    folder = write_tables(spark, str(tmp_path / "tables"), [], None)
    loaded = fetch_and_refresh(spark, folder, f"file://{service}", str(tmp_path / "warehouse"), "2026-05-06")
    assert loaded == {"silver_movies": 7, "silver_series": 3}
    top = spark.read.parquet(f"{tmp_path}/warehouse/mart/fct_top_content")
    assert {r.content_id for r in top.where("content_type = 'series'").collect()} == {1, 3}


def test_raw_layer_without_expired_versions(spark, tmp_path):
    from cinelake.plans.bronze import retain_raw_layer
    old, new = RUN_DATE - dt.timedelta(days=90), RUN_DATE - dt.timedelta(days=89)
    folder = write_tables(spark, str(tmp_path), [page_row("movies", "popular", "{}", day=day) for day in (old, new, RUN_DATE)])
    retain_raw_layer(spark, folder, f"{folder}/kept")
    assert {r[0] for r in spark.read.parquet(f"{folder}/kept").select("snapshot_date").collect()} == {new, RUN_DATE}
