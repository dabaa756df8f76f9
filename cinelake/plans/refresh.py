"""The daily refresh: one run date end to end, as one Spark application.

1. Land: the run date's current page versions become the raw layer's partitions for
   that date (dynamic partition overwrite: other dates are untouched).
2. Clean: silver movies and series are built from the landed raw layer, never from
   the source again, so a rerun after a stop resumes without fetching.
3. Test: the six silver tests run on the written tables; any failure stops the run
   before the marts are replaced.
4. Model: staging views (namespace ``staging``) over the written silver, and the two
   marts as tables in namespace ``mart``.

Every write replaces its target, so running a date twice, or again after a stop at
any step, leaves the same tables and returns the same rows. Row counts
come from the footers of the written files.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.bronze import ingestion_counts, raw_layer, write_raw_layer
from cinelake.plans.marts import (DIM_LANGUAGES_SQL, FCT_TOP_CONTENT_SQL, language_share, stack_content,
                                  top_content)
from cinelake.plans.quality import SILVER_QUALITY_TESTS_SQL, silver_quality_tests, silver_tests
from cinelake.plans.silver import (CLEAN_MOVIES_SQL, CLEAN_SERIES_SQL, clean_entity,
                                   latest_snapshot_date, resolve_date)
from cinelake.plans.staging import STG_MOVIES_SQL, STG_SERIES_SQL, publish_staging, publish_staging_view
from cinelake.session import shared_dir
from cinelake.sinks.tables import save_table, write_sorted
from cinelake.sources.feed_source import ingest
from cinelake.sources.tables import read_feed_pages, read_feeds, table_path

log = logging.getLogger("cinelake.refresh")

RAW_SCHEMA = ("file_path string, snapshot_date date, entity string, list_name string, "
              "page int, fetched_at timestamp, version_id string, payload string")


class QualityError(RuntimeError):
    """Raised when a silver data test fails; the marts are left as they were."""


@dataclasses.dataclass
class RefreshResult:
    top_content: DataFrame
    languages: DataFrame
    items_per_list: dict
    rows_loaded: dict
    tests: list


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cinelake/warehouse/{tag}"


def run_daily_refresh(spark: SparkSession, source_dir: str, run_date=None,
                      warehouse_dir: str | None = None) -> RefreshResult:
    pages = read_feed_pages(spark, source_dir)
    day = resolve_date(run_date or latest_snapshot_date(pages))
    wh = warehouse_dir or default_warehouse(spark, source_dir)

    # 1. Land the run date's current versions.
    day_pages = pages.where(F.col("snapshot_date") == F.lit(day))
    write_raw_layer(raw_layer(day_pages), f"{wh}/raw")
    landed = (spark.read.schema(RAW_SCHEMA).parquet(f"{wh}/raw")
              .where(F.col("snapshot_date") == F.lit(day)))
    items_per_list = {r.feed_key: int(r.n_items) for r in
                      ingestion_counts(landed).where(~F.col("is_total")).collect()}
    log.info("items per list on %s: %s", day, items_per_list)

    # 2. Clean from the landed pages.
    present = {(r.entity, r.list_name) for r in landed.select("entity", "list_name").distinct().collect()}
    missing = [(e, ln) for e in ("movies", "series") for ln in ("popular", "top_rated")
               if (e, ln) not in present]
    if missing:
        raise ValueError(f"no pages for {missing} on {day}")
    rows_loaded = {}
    for entity, table in (("movies", "silver_movies"), ("series", "silver_series")):
        silver = clean_entity(landed, entity, day, check=False)
        write_sorted(silver, f"{wh}/silver/{table}", ["release_date", "vote_average"])
        rows_loaded[table] = spark.read.parquet(f"{wh}/silver/{table}").count()
    log.info("rows loaded: %s", rows_loaded)
    movies = spark.read.parquet(f"{wh}/silver/silver_movies")
    series = spark.read.parquet(f"{wh}/silver/silver_series")

    # 3. Test silver before touching the marts.
    tests = silver_tests({"silver_movies": movies, "silver_series": series}).collect()
    failed = [t for t in tests if not t.passed]
    if failed:
        raise QualityError(f"silver tests failed: {[(t.table_name, t.column_name, t.check_name) for t in failed]}")

    # 4. Staging views over the written silver, then the marts as tables.
    stg_m = spark.table(publish_staging_view(spark, f"{wh}/silver/silver_movies", "movies"))
    stg_s = spark.table(publish_staging_view(spark, f"{wh}/silver/silver_series", "series"))
    content = stack_content(stg_m, stg_s)
    save_table(top_content(content), "fct_top_content", "mart", f"{wh}/mart/fct_top_content")
    save_table(language_share(content), "dim_languages", "mart", f"{wh}/mart/dim_languages")

    top = spark.read.parquet(f"{wh}/mart/fct_top_content").orderBy(
        F.col("vote_average").desc(), F.col("popularity").desc_nulls_first(),
        F.col("content_type").asc(), F.col("content_id").asc())
    languages = spark.read.parquet(f"{wh}/mart/dim_languages").orderBy(
        F.col("content_type").asc(), F.col("nb_contenus").desc(),
        F.col("original_language").asc_nulls_last())
    return RefreshResult(top, languages, items_per_list, rows_loaded, tests)


def daily_refresh(spark: SparkSession, source_dir: str, run_date=None,
                  warehouse_dir: str | None = None) -> DataFrame:
    """Run the refresh for ``run_date`` (default: the latest landed date); return the
    rebuilt top-content mart."""
    return run_daily_refresh(spark, source_dir, run_date, warehouse_dir).top_content


def fetch_and_refresh(spark: SparkSession, source_dir: str, base_url: str, warehouse_dir: str,
                      run_date=None) -> dict[str, int]:
    """Fetch ``run_date``'s pages (default: today, UTC) of all ``feeds``, land them under
    ``warehouse_dir`` and refresh its tables from them; returns the rows loaded per table."""
    day = resolve_date(run_date or dt.datetime.now(dt.timezone.utc).date())
    landing = f"{warehouse_dir.rstrip('/')}/landing"
    ingest(spark, read_feeds(spark, source_dir), base_url, day, table_path(landing, "feed_pages"))
    return run_daily_refresh(spark, landing, day, warehouse_dir).rows_loaded


MODELS = [("staging", "view", "stg_movies"), ("staging", "view", "stg_series"),
          ("mart", "table", "fct_top_content"), ("mart", "table", "dim_languages")]


def _model_counts(spark: SparkSession) -> list[tuple[str, str, str, int]]:
    """``MODELS`` with the number of rows read back from each."""
    return [(*model, spark.table(f"{model[0]}.{model[2]}").count()) for model in MODELS]


def fetch_to_marts(spark: SparkSession, feeds: DataFrame, base_url: str, warehouse_dir: str, run_date,
                   max_pages: int | None = None) -> DataFrame:
    """Fetch one date's pages of all ``feeds``, land them, refresh all tables from them, and
    report the rows of each stage: ``stage``, ``name``, ``n_rows``.

    A page that can't be fetched stops the run before anything is landed, a failed data
    test before the marts change. Every write replaces its target, so a rerun agrees.
    """
    day, landing = resolve_date(run_date), f"{warehouse_dir.rstrip('/')}/landing"
    ingest(spark, feeds, base_url, day, table_path(landing, "feed_pages"), max_pages)
    result = run_daily_refresh(spark, landing, day, warehouse_dir)
    rows = [("landed", r.feed_key, result.items_per_list.get(r.feed_key, 0)) for r in feeds.select("feed_key").collect()]
    rows += [("silver", name, n) for name, n in result.rows_loaded.items()]
    rows += [(stage, name, n) for stage, _, name, n in _model_counts(spark)]
    return spark.createDataFrame(rows, "stage string, name string, n_rows bigint")


def publish_models(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the staging views and both marts from the stored silver tables, then run the
    data tests. One row per model and test: ``kind``, ``name``, ``n_rows`` (a test's
    failures) and ``passed`` (null for models). A failed test withdraws no model."""
    location = f"{warehouse_dir or default_warehouse(spark, source_dir)}/models"
    movies, series = (spark.table(name) for name in publish_staging(spark, source_dir))
    content = stack_content(movies, series)
    save_table(top_content(content), "fct_top_content", "mart", f"{location}/fct_top_content")
    save_table(language_share(content), "dim_languages", "mart", f"{location}/dim_languages")
    models = spark.createDataFrame([(kind, name, n, None) for _, kind, name, n in _model_counts(spark)],
                                   "kind string, name string, n_rows bigint, passed boolean")
    tests = silver_quality_tests(spark, source_dir).select(
        F.lit("test").alias("kind"), F.concat_ws(".", "table_name", "column_name", "check_name").alias("name"),
        F.col("failures").alias("n_rows"), "passed")
    return models.unionByName(tests)


# ---------------------------------------------------------------------------
# DuckDB SQL: each published model's rows, and the failures of the six data tests.
PUBLISH_MODELS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{kind}' AS kind, '{name}' AS name, count(*) AS n_rows, CAST(NULL AS BOOLEAN) AS passed FROM ({sql})"
     for (_, kind, name), sql in zip(MODELS, [STG_MOVIES_SQL, STG_SERIES_SQL, FCT_TOP_CONTENT_SQL, DIM_LANGUAGES_SQL])]
    + [f"SELECT 'test', concat_ws('.', table_name, column_name, check_name), failures, passed FROM ({SILVER_QUALITY_TESTS_SQL})"])


# DuckDB SQL: the refreshed top-content mart for the latest date.

def _refresh_sql() -> str:
    return f"""WITH m AS ({CLEAN_MOVIES_SQL}), s AS ({CLEAN_SERIES_SQL}),
staged AS (
  SELECT id AS content_id, title, 'movie' AS content_type, vote_average, vote_count, popularity,
         release_date, original_language, ingested_at FROM m
  UNION ALL
  SELECT id, title, 'series', vote_average, vote_count, popularity, release_date,
         original_language, ingested_at FROM s
)
SELECT *, CAST(row_number() OVER (PARTITION BY content_type ORDER BY vote_average DESC,
                                  popularity DESC NULLS FIRST, content_id) AS BIGINT) AS rank_by_type
FROM staged WHERE vote_average >= 7.0"""


# fct_top_content over the run date's clean rows.
DAILY_REFRESH_SQL = _refresh_sql()
