"""Ingestion: fetch the paged lists of the catalogue service and land them whole.

``CatalogFeedSource`` is a Python Data Source. Its reader groups the planned page
requests (feed and page number) into input partitions (``pages_per_partition``), so
pages are fetched in parallel on executors rather than in a loop on the driver;
``max_partitions`` caps the concurrent fetches to respect the service's rate limit.
Each page body is kept exactly as received.

Transports:

* ``http(s)://`` base URLs: GET ``<base><endpoint>?language=..&page=..`` with the
  API key read on the executor from the environment variable named by
  ``api_key_env`` (never from options, so it stays out of rows, plans and errors),
  a timeout, and bounded retries; a page that still fails fails the job.
* ``file://`` base URLs or plain folders: ``<base><endpoint>/page_<n>.json``, for
  replaying recorded responses.

A source with side effects must be read once: ``ingest`` lands the fetched pages
(one write) and computes its counts from the landed rows, never from the source.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_PAGE_SCHEMA = ("file_path string, version_id string, snapshot_date date, entity string, "
                    "list_name string, page int, fetched_at timestamp, payload string")


class PageRequests(InputPartition):
    """A group of page requests fetched one after another by one task."""

    def __init__(self, requests: list[dict]):
        self.requests = requests


def fetch_page(base_url: str, endpoint: str, language: str, page: int, api_key_env: str,
               timeout: float, retries: int) -> str:
    """The body of one page as UTF-8 text; raises after ``retries`` failed attempts."""
    if base_url.startswith(("http://", "https://")):
        query = {"language": language, "page": page}
        key = os.environ.get(api_key_env)
        if key:
            query["api_key"] = key
        url = f"{base_url.rstrip('/')}{endpoint}?{urllib.parse.urlencode(query)}"
        last = None
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.read().decode("utf-8")
            except (urllib.error.URLError, TimeoutError) as exc:
                last = exc
                # Other client errors (a wrong key, an unknown page) don't go away by waiting.
                if isinstance(exc, urllib.error.HTTPError) and 400 <= exc.code < 500 and exc.code not in (408, 429):
                    break
                time.sleep(min(2 ** attempt, 30))
        # The URL carries the key: report the endpoint and page only.
        raise RuntimeError(f"fetching {endpoint} page {page} failed: {type(last).__name__}")
    folder = base_url[len("file://"):] if base_url.startswith("file://") else base_url
    path = f"{folder.rstrip('/')}{endpoint}/page_{page}.json"
    with open(path, encoding="utf-8", newline="") as fh:
        return fh.read()


class CatalogFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        """Requests grouped ``pages_per_partition`` at a time; ``max_partitions`` caps the
        number of groups, and so the number of concurrent fetches."""
        requests = json.loads(self.options["requests"])
        size = max(1, int(self.options.get("pages_per_partition", "1")))
        cap = int(self.options.get("max_partitions", "0"))
        if cap > 0:
            size = max(size, -(-len(requests) // cap))
        return [PageRequests(requests[i:i + size]) for i in range(0, len(requests), size)]

    def read(self, partition: PageRequests):
        for r in partition.requests:
            body = fetch_page(self.options["base_url"], r["endpoint"], r["language"], int(r["page"]),
                              self.options.get("api_key_env", "CATALOG_API_KEY"),
                              float(self.options.get("timeout", "30")),
                              int(self.options.get("retries", "3")))
            fetched = dt.datetime.now(dt.timezone.utc)
            yield (r["file_path"], uuid.uuid4().hex, dt.date.fromisoformat(r["run_date"]), r["entity"],
                   r["list_name"], int(r["page"]), fetched, body)


class CatalogFeedSource(DataSource):
    """``spark.read.format("catalog_feed")``: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return "catalog_feed"

    def schema(self) -> str:
        return FEED_PAGE_SCHEMA

    def reader(self, schema):
        return CatalogFeedReader(self.options)


def register_source(spark: SparkSession) -> None:
    """Register the source. Its module depends only on the standard library and
    PySpark, so it is shipped to the Python workers by value: executors need no
    installed copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(CatalogFeedSource)


def request_rows(feeds: DataFrame, run_date, max_pages: int | None = None) -> list[dict]:
    """The run's page requests (feeds x pages: a bounded plan, not data)."""
    from cinelake.plans.bronze import page_requests
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    reqs = page_requests(feeds, day, max_pages).join(
        feeds.select("feed_key", "entity", "list_name"), "feed_key")
    return [{**r.asDict(), "run_date": day.isoformat()} for r in reqs.collect()]


def fetch_pages(spark: SparkSession, feeds: DataFrame, base_url: str, run_date,
                max_pages: int | None = None, **options) -> DataFrame:
    """Page versions fetched from the service for ``run_date`` (lazy; read it once)."""
    register_source(spark)
    reqs = request_rows(feeds, run_date, max_pages)
    reader = (spark.read.format("catalog_feed").option("base_url", base_url)
              .option("requests", json.dumps(reqs)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def ingest(spark: SparkSession, feeds: DataFrame, base_url: str, run_date, landing_path: str,
           max_pages: int | None = None, **options) -> DataFrame:
    """Fetch, land under (snapshot_date, entity, list_name), and return item counts per
    feed and in total, computed from the landed pages.

    ``run_date`` None means today's UTC date, resolved once here and used for every
    path and row of the run, so a run crossing midnight stays on one date."""
    from cinelake.plans.bronze import ingestion_counts, write_raw_layer
    if run_date is None:
        run_date = dt.datetime.now(dt.timezone.utc).date()
    fetched = fetch_pages(spark, feeds, base_url, run_date, max_pages, **options)
    write_raw_layer(fetched.select("file_path", "snapshot_date", "entity", "list_name", "page",
                                   "fetched_at", "version_id", "payload"), landing_path)
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    landed = spark.read.schema(FEED_PAGE_SCHEMA).parquet(landing_path).where(
        F.col("snapshot_date") == F.lit(day))
    return ingestion_counts(landed)
