"""Bronze: the raw layer of landed pages and the jobs that watch it.

Every job here starts from ``feed_pages`` (one row per stored version of a page
object). Jobs that need only page metadata never carry ``payload``, so their scans
read a few narrow columns; jobs that parse payloads parse each current page once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import json_values as J
from cinelake.functions.text_dates import utc_date
from cinelake.plans.silver import latest_snapshot_date, resolve_date
from cinelake.schemas import BRONZE_ITEM_COLUMNS, ITEMS_PER_PAGE, PAGE_CONTRACT_KEYS, RAW_RETENTION_DAYS
from cinelake.operators.skew import attach_key_summary
from cinelake.sinks.tables import write_partitioned
from cinelake.sources import pages as P
from cinelake.sources.pages import CURRENT_PAGES_SQL, TYPED_ITEMS_SQL
from cinelake.sources.tables import feed_key, read_feed_pages, read_feeds

RAW_LAYER_COLUMNS = ["file_path", "snapshot_date", "entity", "list_name", "page",
                     "fetched_at", "version_id", "payload"]


# ---------------------------------------------------------------- raw layer

def raw_layer(pages: DataFrame) -> DataFrame:
    """Current version of every landed page, columns copied unchanged."""
    return P.current_versions(pages, RAW_LAYER_COLUMNS).select(*RAW_LAYER_COLUMNS)


def land_raw_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_layer(read_feed_pages(spark, source_dir))


def write_raw_layer(raw: DataFrame, path: str) -> None:
    """Write the raw layer partitioned by (snapshot_date, entity, list_name); a run over
    one date replaces only that date's partitions."""
    write_partitioned(raw, path, ["snapshot_date", "entity", "list_name"])


def bronze_items_of(pages: DataFrame) -> DataFrame:
    """One typed row per item of every current page version (64-bit ids)."""
    current = P.current_versions(pages)
    items = P.page_items(current)
    typed = P.typed_items(items, id_bits=64)
    return typed.select(*BRONZE_ITEM_COLUMNS)


def bronze_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_items_of(read_feed_pages(spark, source_dir))


def write_bronze_items(items: DataFrame, path: str) -> None:
    write_partitioned(items, path, ["snapshot_date"])


# ---------------------------------------------------------------- page checks

def item_count(payload: Column) -> Column:
    """Length of ``payload.results``; 0 for invalid JSON or a missing or non-array results."""
    return F.coalesce(F.array_size(P.results_array(payload)), F.lit(0))


def ingestion_counts(current: DataFrame) -> DataFrame:
    """Pages and items per (snapshot_date, feed_key), plus a total row per date.

    ``current`` holds current page versions with their ``payload`` or ``n_items``.
    """
    n_items = F.col("n_items") if "n_items" in current.columns else item_count(F.col("payload"))
    per_page = current.select("snapshot_date", feed_key(F.col("entity"), F.col("list_name")).alias("feed_key"),
                              n_items.alias("_n"))
    rolled = (per_page.rollup("snapshot_date", "feed_key")
              .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("_n").alias("n_items"),
                   F.grouping("snapshot_date").alias("_gd"), F.grouping("feed_key").alias("_gf")))
    return (rolled.where(F.col("_gd") == 0)
            .select("snapshot_date", "feed_key", (F.col("_gf") == 1).alias("is_total"),
                    F.col("n_pages").cast("long"), F.col("n_items").cast("long")))


def ingestion_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingestion_counts(P.current_facts(read_feed_pages(spark, source_dir), n_items=item_count(F.col("payload"))))


def contract_failure(payload: Column, entity: Column) -> Column:
    """Why a page breaks the page contract, or null when it passes.

    invalid_json (blank included), no_results (missing or not an array),
    empty_results, missing_keys (first item not an object with the entity's keys;
    a key present with null counts as present).
    """
    parsed = J.parse_json(payload)
    results = F.try_variant_get(parsed, "$.results", "array<variant>")
    first = F.get(results, 0)
    movie_ok = F.lit(True)
    for key in PAGE_CONTRACT_KEYS["movies"]:
        movie_ok = movie_ok & J.json_member(first, key).isNotNull()
    series_ok = F.lit(True)
    for key in PAGE_CONTRACT_KEYS["series"]:
        series_ok = series_ok & J.json_member(first, key).isNotNull()
    keys_ok = J.json_kind(first).startswith("OBJECT") & F.when(
        entity == "movies", movie_ok).when(entity == "series", series_ok).otherwise(F.lit(False))
    return (F.when(parsed.isNull(), F.lit("invalid_json"))
            .when(results.isNull(), F.lit("no_results"))
            .when(F.array_size(results) == 0, F.lit("empty_results"))
            .when(~keys_ok, F.lit("missing_keys")))


def page_contract(current: DataFrame) -> DataFrame:
    """Pages per list and date, and how many have ``failed`` the page contract."""
    return (current.groupBy("snapshot_date", "entity", "list_name")
            .agg(F.count(F.lit(1)).alias("n_pages"), F.count_if("failed").alias("n_failed"))
            .select("snapshot_date", "entity", "list_name", F.col("n_pages").cast("long"),
                    F.col("n_failed").cast("long")))


def page_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    failed = contract_failure(F.col("payload"), F.col("entity")).isNotNull()
    return page_contract(P.current_facts(read_feed_pages(spark, source_dir), failed=failed))


def quarantine_reason(payload: Column) -> Column:
    """Why a page yields no item: blank, invalid_json, no_results, empty_results; null
    when it has at least one item."""
    parsed = J.parse_json(payload)
    results = F.try_variant_get(parsed, "$.results", "array<variant>")
    return (F.when(payload.rlike(r"^[ \t\n\r\f\x0B]*\z"), F.lit("blank"))
            .when(parsed.isNull(), F.lit("invalid_json"))
            .when(results.isNull(), F.lit("no_results"))
            .when(F.array_size(results) == 0, F.lit("empty_results")))


def corrupt_pages(current: DataFrame) -> DataFrame:
    flagged = current.withColumn("reason", quarantine_reason(F.col("payload")))
    return flagged.where(F.col("reason").isNotNull()).select(
        "file_path", "version_id", "snapshot_date", "entity", "list_name", "page", "reason", "payload")


def corrupt_page_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrupt_pages(P.current_versions(read_feed_pages(spark, source_dir)))


def write_page_quarantine(quarantined: DataFrame, path: str, dates: Iterable[dt.date] = ()) -> None:
    """Write quarantined pages to their own table, apart from the raw layer. ``dates`` that
    were checked and have none are cleared."""
    write_partitioned(quarantined, path, ["snapshot_date"], dates=dates)


# ---------------------------------------------------------------- versions and landings

def page_versions(pages: DataFrame) -> DataFrame:
    """Pages landed more than once: versions, first and last landing, current version.

    Two stages: distinct (file_path, version_id) pairs are formed with a shuffle on both
    columns, which spreads a page's versions over many tasks; the per-page aggregate
    that follows is combined map-side. A ``count_distinct`` per page would instead send
    every version of a page re-landed by a retry storm to a single task.
    """
    versions = P.distinct_versions(
        pages, ["file_path", "version_id", "fetched_at", "snapshot_date", "entity", "list_name", "page"])
    agg = (versions.groupBy("file_path")
           .agg(F.count(F.lit(1)).alias("n_versions"),
                F.min("fetched_at").alias("first_fetched_at"),
                F.max("fetched_at").alias("last_fetched_at"),
                F.max(F.struct("fetched_at", "version_id")).alias("_cur"),
                F.max("snapshot_date").alias("snapshot_date"), F.max("entity").alias("entity"),
                F.max("list_name").alias("list_name"), F.max("page").alias("page")))
    return (agg.where(F.col("n_versions") > 1)
            .select("file_path", "snapshot_date", "entity", "list_name", "page",
                    F.col("n_versions").cast("long"), "first_fetched_at", "last_fetched_at",
                    F.col("_cur.version_id").alias("current_version_id")))


def page_versions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_versions(read_feed_pages(spark, source_dir))


def late_versions(pages: DataFrame) -> DataFrame:
    """Versions landed on a UTC day after their snapshot date, flagged when current.

    Late versions meet their page's current version through ``attach_key_summary``, so a
    page re-landed many times after its date does not put all its versions in one task.
    """
    meta = pages.select("file_path", "version_id", "snapshot_date", "fetched_at")
    days = F.datediff(utc_date(F.col("fetched_at")), F.col("snapshot_date"))
    late = P.distinct_versions(meta.where(days >= 1), ["file_path", "version_id", "snapshot_date", "fetched_at"])
    current = P.current_versions(meta, ["file_path", "fetched_at", "version_id"]).select(
        "file_path", F.col("version_id").alias("_cur_version"))
    per_page = late.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n")).join(current, "file_path")
    joined = attach_key_summary(late, per_page, ["file_path"], "_n", spread_cols=["version_id"])
    return joined.select("file_path", "version_id", "snapshot_date", "fetched_at",
                         F.datediff(utc_date(F.col("fetched_at")), F.col("snapshot_date")).alias("days_late"),
                         (F.col("version_id") == F.col("_cur_version")).alias("is_current"))


def late_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_versions(read_feed_pages(spark, source_dir))


def retention(pages: DataFrame, as_of, days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Every distinct page version with its age in days at ``as_of`` and whether it expired."""
    meta = P.distinct_versions(pages.select("file_path", "version_id", "snapshot_date", "fetched_at"),
                               ["file_path", "version_id", "snapshot_date", "fetched_at"])
    age = F.datediff(F.lit(resolve_date(as_of)), utc_date(F.col("fetched_at")))
    return meta.select("file_path", "version_id", "snapshot_date", "fetched_at",
                       age.alias("age_days"), (age >= days).alias("expired"))


def raw_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Age and expiry of every raw page version; ``as_of`` defaults to the latest snapshot date."""
    pages = read_feed_pages(spark, source_dir)
    as_of = as_of or latest_snapshot_date(pages)
    return retention(pages, as_of)


def retained_versions(pages: DataFrame, as_of, days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """The raw page versions that survive the lifecycle rule (younger than ``days``)."""
    age = F.datediff(F.lit(resolve_date(as_of)), utc_date(F.col("fetched_at")))
    return pages.where(age < days)


def write_retained_layer(pages: DataFrame, as_of, path: str, days: int = RAW_RETENTION_DAYS) -> None:
    """Write the raw layer without its expired versions to ``path``, a new location:
    the source layer is left in place for its owner's lifecycle rule to delete, and the
    silver, staging and mart tables are not touched."""
    write_partitioned(retained_versions(pages, as_of, days), path, ["snapshot_date", "entity", "list_name"])


def retain_raw_layer(spark: SparkSession, source_dir: str, path: str, as_of=None) -> None:
    """Write the stored pages without expired versions to ``path``; ``as_of`` as in ``raw_retention``."""
    pages = read_feed_pages(spark, source_dir)
    write_retained_layer(pages, as_of or latest_snapshot_date(pages), path)


# ---------------------------------------------------------------- gaps

def page_gaps(pages: DataFrame) -> DataFrame:
    """Page numbers below a list's last landed page that never landed, per date.

    Output-sensitive: each landed page emits only the gap since the previous landed
    page of its list and date.
    """
    landed = pages.select("snapshot_date", "entity", "list_name", "page").distinct()
    w = Window.partitionBy("snapshot_date", "entity", "list_name").orderBy("page")
    prev = F.coalesce(F.lag("page").over(w), F.lit(0))
    gaps = landed.where(F.col("page") >= 1).select("snapshot_date", "entity", "list_name", "page",
                                                  prev.alias("_prev"))
    gaps = gaps.where(F.col("page") - F.col("_prev") > 1)
    return gaps.select("snapshot_date", "entity", "list_name",
                       F.explode(F.sequence(F.col("_prev") + 1, F.col("page") - 1)).alias("page"))


def missing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_gaps(read_feed_pages(spark, source_dir))


def missing_lists(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """(date, feed) pairs where some list landed that date but this feed landed nothing.

    Each feed compares its own dates with the set of all dates. Both sets grow with the
    calendar, not with the data.
    """
    landed = pages.groupBy("entity", "list_name").agg(F.collect_set("snapshot_date").alias("_own"))
    dates = landed.agg(F.array_distinct(F.flatten(F.collect_list("_own"))).alias("_all"), F.lit(1).alias("_one"))
    expected = (feeds.select("feed_key", "entity", "list_name", F.lit(1).alias("_one"))
                .join(landed, ["entity", "list_name"], "left").join(dates, "_one"))
    missing = F.array_except("_all", F.coalesce("_own", F.array().cast("array<date>")))
    return expected.select(F.explode(missing).alias("snapshot_date"), "feed_key", "entity", "list_name")


def missing_list_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_lists(read_feed_pages(spark, source_dir), read_feeds(spark, source_dir))


def freshness(pages: DataFrame, feeds: DataFrame, as_of) -> DataFrame:
    per_list = (pages.groupBy("entity", "list_name")
                .agg(F.max("snapshot_date").alias("last_snapshot_date"),
                     F.max("fetched_at").alias("last_fetched_at"),
                     F.count_distinct("snapshot_date").alias("n_snapshot_dates")))
    joined = feeds.select("feed_key", "entity", "list_name").join(per_list, ["entity", "list_name"], "left")
    return joined.select("feed_key", "last_snapshot_date", "last_fetched_at",
                         F.datediff(F.lit(resolve_date(as_of)), F.col("last_snapshot_date")).alias("lag_days"),
                         F.coalesce(F.col("n_snapshot_dates"), F.lit(0)).cast("long").alias("n_snapshot_dates"))


def feed_freshness(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    pages = read_feed_pages(spark, source_dir)
    as_of = as_of or latest_snapshot_date(pages)
    return freshness(pages, read_feeds(spark, source_dir), as_of)


def page_requests(feeds: DataFrame, run_date, max_pages: int | None = None) -> DataFrame:
    """One request per feed and page 1..max_pages (each feed's own by default)."""
    day = resolve_date(run_date)
    n = F.lit(max_pages) if max_pages is not None else F.col("max_pages")
    exploded = feeds.select("feed_key", "endpoint", "language", "folder",
                            F.explode(F.sequence(F.lit(1), n)).alias("page"))
    path = F.concat(F.col("folder"), F.lit(f"/{day.isoformat()}/page_"),
                    F.col("page").cast("string"), F.lit(".json"))
    return exploded.select("feed_key", F.col("page").cast("int"), "endpoint", "language",
                           path.alias("file_path"))


def plan_page_requests(spark: SparkSession, source_dir: str, run_date=None,
                       max_pages: int | None = None) -> DataFrame:
    """Page requests of one run; ``run_date`` defaults to the latest landed snapshot date."""
    if run_date is None:
        run_date = latest_snapshot_date(read_feed_pages(spark, source_dir)) or dt.datetime.now(dt.timezone.utc).date()
    return page_requests(read_feeds(spark, source_dir), run_date, max_pages)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

# Current version of every page.
LAND_RAW_SNAPSHOT_SQL = f"""WITH {CURRENT_PAGES_SQL}
SELECT file_path, snapshot_date, entity, list_name, page, fetched_at, version_id, payload
FROM current_pages"""

# Typed items of every current page.
BRONZE_ITEMS_SQL = f"""WITH {TYPED_ITEMS_SQL}
SELECT snapshot_date, entity, list_name, page, position, id, title, original_title, overview,
       release_date_text, vote_average, vote_count, popularity, adult, original_language, fetched_at
FROM typed_items"""

RESULTS_LENGTH_SQL = ("CASE WHEN json_type(doc, '$.results') = 'ARRAY' "
                      "THEN json_array_length(doc, '$.results') ELSE 0 END")

# Pages and items per list and date, plus a total per date.
INGESTION_STATS_SQL = f"""WITH {CURRENT_PAGES_SQL},
per_page AS (SELECT snapshot_date, entity || '_' || list_name AS feed_key,
                    {RESULTS_LENGTH_SQL} AS n FROM page_docs)
SELECT snapshot_date, feed_key, false AS is_total, count(*) AS n_pages,
       CAST(sum(n) AS BIGINT) AS n_items
FROM per_page GROUP BY snapshot_date, feed_key
UNION ALL
SELECT snapshot_date, NULL, true, count(*), CAST(sum(n) AS BIGINT) FROM per_page GROUP BY snapshot_date"""

PAGE_PASSES_SQL = """COALESCE(json_type(doc, '$.results') = 'ARRAY'
  AND json_array_length(doc, '$.results') > 0
  AND json_type(doc, '$.results[0]') = 'OBJECT'
  AND CASE entity
        WHEN 'movies' THEN json_type(doc, '$.results[0].title') IS NOT NULL
                       AND json_type(doc, '$.results[0].vote_average') IS NOT NULL
                       AND json_type(doc, '$.results[0].popularity') IS NOT NULL
        WHEN 'series' THEN json_type(doc, '$.results[0].name') IS NOT NULL
        ELSE false END, false)"""

# Pages failing the page contract per list and date.
PAGE_CONTRACT_CHECK_SQL = f"""WITH {CURRENT_PAGES_SQL}
SELECT snapshot_date, entity, list_name, count(*) AS n_pages,
       count(*) FILTER (WHERE NOT {PAGE_PASSES_SQL}) AS n_failed
FROM page_docs GROUP BY ALL"""

UTC_DAY_SQL = "CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)"

# Age and expiry of every distinct version, as of the latest snapshot date.
RAW_RETENTION_SQL = f"""WITH v AS (SELECT DISTINCT file_path, version_id, snapshot_date, fetched_at FROM feed_pages),
as_of_day AS (SELECT max(snapshot_date) AS d FROM feed_pages)
SELECT file_path, version_id, snapshot_date, fetched_at,
       CAST((SELECT d FROM as_of_day) - {UTC_DAY_SQL} AS INTEGER) AS age_days,
       (SELECT d FROM as_of_day) - {UTC_DAY_SQL} >= {RAW_RETENTION_DAYS} AS expired
FROM v"""

# Pages with more than one version.
PAGE_VERSIONS_REPORT_SQL = f"""WITH {CURRENT_PAGES_SQL}
SELECT f.file_path, any_value(f.snapshot_date) AS snapshot_date, any_value(f.entity) AS entity,
       any_value(f.list_name) AS list_name, any_value(f.page) AS page,
       count(DISTINCT f.version_id) AS n_versions, min(f.fetched_at) AS first_fetched_at,
       max(f.fetched_at) AS last_fetched_at, any_value(c.version_id) AS current_version_id
FROM feed_pages f JOIN current_pages c ON f.file_path = c.file_path
GROUP BY f.file_path HAVING count(DISTINCT f.version_id) > 1"""

# Versions landed on a later UTC day than their snapshot date.
LATE_LANDINGS_SQL = f"""WITH {CURRENT_PAGES_SQL},
v AS (SELECT DISTINCT file_path, version_id, snapshot_date, fetched_at FROM feed_pages)
SELECT v.file_path, v.version_id, v.snapshot_date, v.fetched_at,
       CAST(CAST(v.fetched_at AT TIME ZONE 'UTC' AS DATE) - v.snapshot_date AS INTEGER) AS days_late,
       v.version_id = c.version_id AS is_current
FROM v JOIN current_pages c ON v.file_path = c.file_path
WHERE CAST(v.fetched_at AT TIME ZONE 'UTC' AS DATE) > v.snapshot_date"""

# Page numbers never landed below a list's last landed page, per date.
MISSING_PAGES_SQL = """WITH landed AS (SELECT DISTINCT snapshot_date, entity, list_name, page FROM feed_pages),
tops AS (SELECT snapshot_date, entity, list_name, max(page) AS top FROM landed GROUP BY ALL),
cand AS (SELECT snapshot_date, entity, list_name, CAST(unnest(range(1, top)) AS INTEGER) AS page FROM tops)
SELECT * FROM cand c WHERE NOT EXISTS (
  SELECT 1 FROM landed l WHERE l.snapshot_date = c.snapshot_date AND l.entity = c.entity
    AND l.list_name = c.list_name AND l.page = c.page)"""

# Feeds with no page on a date where some list landed pages.
MISSING_LIST_SNAPSHOTS_SQL = """WITH dates AS (SELECT DISTINCT snapshot_date FROM feed_pages),
present AS (SELECT DISTINCT snapshot_date, entity, list_name FROM feed_pages)
SELECT d.snapshot_date, f.feed_key, f.entity, f.list_name FROM dates d CROSS JOIN feeds f
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.snapshot_date = d.snapshot_date
                  AND p.entity = f.entity AND p.list_name = f.list_name)"""

# Current pages that yield no item, with the reason.
CORRUPT_PAGE_QUARANTINE_SQL = f"""WITH {CURRENT_PAGES_SQL},
r AS (SELECT *, CASE WHEN regexp_full_match(payload, '[ \\t\\n\\r\\f\\x0B]*') THEN 'blank'
                     WHEN doc IS NULL THEN 'invalid_json'
                     WHEN json_type(doc, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
                     WHEN json_array_length(doc, '$.results') = 0 THEN 'empty_results' END AS reason
      FROM page_docs)
SELECT file_path, version_id, snapshot_date, entity, list_name, page, reason, payload
FROM r WHERE reason IS NOT NULL"""

# Each feed's latest snapshot, landing, lag and number of dates.
FEED_FRESHNESS_SQL = """WITH per AS (SELECT entity, list_name, max(snapshot_date) AS last_snapshot_date,
                    max(fetched_at) AS last_fetched_at, count(DISTINCT snapshot_date) AS n
             FROM feed_pages GROUP BY ALL),
as_of_day AS (SELECT max(snapshot_date) AS d FROM feed_pages)
SELECT f.feed_key, p.last_snapshot_date, p.last_fetched_at,
       CAST((SELECT d FROM as_of_day) - p.last_snapshot_date AS INTEGER) AS lag_days,
       COALESCE(p.n, 0) AS n_snapshot_dates
FROM feeds f LEFT JOIN per p ON f.entity = p.entity AND f.list_name = p.list_name"""

# One request per feed and page for the latest snapshot date.
PLAN_PAGE_REQUESTS_SQL = """WITH d AS (SELECT strftime(max(snapshot_date), '%Y-%m-%d') AS d FROM feed_pages)
SELECT feed_key, CAST(p AS INTEGER) AS page, endpoint, language,
       folder || '/' || (SELECT d FROM d) || '/page_' || CAST(p AS VARCHAR) || '.json' AS file_path
FROM (SELECT *, unnest(range(1, max_pages + 1)) AS p FROM feeds)"""


# ---------------------------------------------------------------- lifecycle by partition

def expired_partitions(pages: DataFrame, as_of, days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Raw-layer partitions (snapshot_date, entity, list_name) whose every page version
    has expired at ``as_of``: whole folders the lifecycle rule can drop."""
    versions = P.distinct_versions(
        pages, ["file_path", "version_id", "snapshot_date", "entity", "list_name", "fetched_at"])
    newest = (versions.groupBy("snapshot_date", "entity", "list_name")
              .agg(F.count(F.lit(1)).alias("n_versions"),
                   F.max("fetched_at").alias("last_fetched_at")))
    age = F.datediff(F.lit(resolve_date(as_of)), utc_date(F.col("last_fetched_at")))
    return (newest.where(age >= days)
            .select("snapshot_date", "entity", "list_name", F.col("n_versions").cast("long"),
                    "last_fetched_at"))


def raw_expired_partitions(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    pages = read_feed_pages(spark, source_dir)
    as_of = as_of or latest_snapshot_date(pages)
    return expired_partitions(pages, as_of)


# Partitions whose newest version is 90 days old or more, as of the latest snapshot date.
RAW_EXPIRED_PARTITIONS_SQL = f"""WITH as_of_day AS (SELECT max(snapshot_date) AS d FROM feed_pages),
p AS (SELECT snapshot_date, entity, list_name,
             count(DISTINCT (file_path, version_id)) AS n_versions, max(fetched_at) AS last_fetched_at
      FROM feed_pages GROUP BY ALL)
SELECT * FROM p
WHERE (SELECT d FROM as_of_day) - CAST(last_fetched_at AT TIME ZONE 'UTC' AS DATE) >= {RAW_RETENTION_DAYS}"""


# ---------------------------------------------------------------- short pages

def short_page_report(current: DataFrame) -> DataFrame:
    """Current pages holding fewer than 20 items although a later page of the same list
    and date landed: a response cut short, since only a list's last page may be partial.
    Pages whose body yields no results array count as 0 items."""
    per_page = current.select("snapshot_date", "entity", "list_name", "page", "n_items")
    last = per_page.groupBy("snapshot_date", "entity", "list_name").agg(F.max("page").alias("last_page"))
    return (per_page.join(last, ["snapshot_date", "entity", "list_name"])
            .where((F.col("page") < F.col("last_page")) & (F.col("n_items") < ITEMS_PER_PAGE))
            .select("snapshot_date", "entity", "list_name", "page", F.col("n_items").cast("int"),
                    "last_page"))


def short_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return short_page_report(P.current_facts(read_feed_pages(spark, source_dir), n_items=item_count(F.col("payload"))))


# Current pages with fewer than 20 items below their list's last page of the day.
SHORT_PAGES_SQL = f"""WITH {CURRENT_PAGES_SQL},
per_page AS (SELECT snapshot_date, entity, list_name, page, {RESULTS_LENGTH_SQL} AS n_items FROM page_docs),
last AS (SELECT snapshot_date, entity, list_name, max(page) AS last_page FROM per_page GROUP BY ALL)
SELECT p.snapshot_date, p.entity, p.list_name, p.page, CAST(p.n_items AS INTEGER) AS n_items, l.last_page
FROM per_page p JOIN last l USING (snapshot_date, entity, list_name)
WHERE p.page < l.last_page AND p.n_items < {ITEMS_PER_PAGE}"""
