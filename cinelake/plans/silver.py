"""Silver: the clean movie and series tables built from raw page versions.

The daily rule, for one entity and one snapshot date:

* read both lists' current page versions and explode their items;
* type the fields strictly (id and vote_count 32-bit integer literals);
* keep one item per id -- popular before top_rated, then lower page, then lower
  position; null ids form one group -- *before* any validity filter, so an invalid
  copy can displace a valid one, exactly as the daily job behaves;
* then drop null id, null title, and vote_count null or under 10;
* parse the date strictly, cut strings to 2000 code points, tag the run date and
  content type.

The backfill applies the same rule to every snapshot date in one job: the dedup key
simply gains ``snapshot_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text_dates import cut_text, strict_date
from cinelake.operators.dedup import first_per_key
from cinelake.schemas import (ENTITY_CONTENT_TYPE, LIST_PRIORITY, MAX_TEXT_CHARS, MIN_VOTES,
                              SILVER_MOVIE_COLUMNS, SILVER_SERIES_COLUMNS)
from cinelake.sinks.tables import write_partitioned, write_sorted
from cinelake.sources import pages as P
from cinelake.sources.pages import CLEAN_ITEMS_SQL, LIST_PRIORITY_SQL, strict_date_sql
from cinelake.sources.tables import read_feed_pages

ITEM_FIELDS = ["id", "title", "original_title", "overview", "release_date_text",
               "vote_average", "vote_count", "popularity", "adult", "original_language"]


def silver_columns(entity: str) -> list[str]:
    return SILVER_MOVIE_COLUMNS if entity == "movies" else SILVER_SERIES_COLUMNS


def resolve_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_snapshot_date(pages: DataFrame) -> dt.date:
    """The newest snapshot date landed (one aggregated value)."""
    return pages.agg(F.max("snapshot_date")).first()[0]


def entity_pages(pages: DataFrame, entity: str, run_date=None) -> DataFrame:
    """Raw page versions of one entity's two lists (and one date), filtered at the scan."""
    out = pages.where((F.col("entity") == entity) & F.col("list_name").isin(*LIST_PRIORITY))
    if run_date is not None:
        out = out.where(F.col("snapshot_date") == F.lit(resolve_date(run_date)))
    return out


def clean_items(pages: DataFrame, current: bool = False) -> DataFrame:
    """Items of the current page versions, typed for the clean rule (32-bit ids).
    ``current=True`` says ``pages`` already holds one version per page (a raw layer)."""
    current = pages if current else P.current_versions(pages)
    items = P.page_items(current, keep=("snapshot_date", "entity", "list_name", "page"))
    return P.typed_items(items, id_bits=32, columns=ITEM_FIELDS)


def item_priority() -> list[Column]:
    """Order in which the dedup prefers an id's items: popular first, then page, then position."""
    return [P.list_priority(F.col("list_name")), F.col("page"), F.col("position")]


def dedup_items(items: DataFrame) -> DataFrame:
    """One item per (snapshot_date, entity, id), by ``item_priority``."""
    return first_per_key(items, ["snapshot_date", "entity", "id"], item_priority(), ITEM_FIELDS)


def valid_rows(col_id="id", col_title="title", col_votes="vote_count", min_votes=MIN_VOTES):
    """The silver validity rule: id and title present, at least ``min_votes`` votes."""
    return (F.col(col_id).isNotNull() & F.col(col_title).isNotNull()
            & F.col(col_votes).isNotNull() & (F.col(col_votes) >= min_votes))


def finish_silver(kept: DataFrame, entity: str, with_snapshot: bool,
                  max_chars: int = MAX_TEXT_CHARS, min_votes: int = MIN_VOTES) -> DataFrame:
    """Filter, parse dates, tag and cut the deduplicated items into silver rows."""
    content_type = ENTITY_CONTENT_TYPE[entity]
    rows = kept.where(valid_rows(min_votes=min_votes))
    cols = {
        "id": F.col("id").cast("int"),
        "title": cut_text(F.col("title"), max_chars),
        "original_title": cut_text(F.col("original_title"), max_chars),
        "overview": cut_text(F.col("overview"), max_chars),
        "release_date": strict_date(F.col("release_date_text")),
        "vote_average": F.col("vote_average"),
        "vote_count": F.col("vote_count"),
        "popularity": F.col("popularity"),
        "adult": F.col("adult").cast("int"),
        "original_language": cut_text(F.col("original_language"), max_chars),
        "ingested_at": F.col("snapshot_date"),
        "content_type": F.lit(content_type),
    }
    out = [cols[c].alias(c) for c in silver_columns(entity)]
    if with_snapshot:
        out = [F.col("snapshot_date")] + out
    return rows.select(*out)


def require_both_lists(pages: DataFrame, entity: str, run_date) -> None:
    """Fail when either list of ``entity`` has no page version on ``run_date``."""
    found = {r[0] for r in entity_pages(pages, entity, run_date)
             .select("list_name").distinct().collect()}
    missing = {"popular", "top_rated"} - found
    if missing:
        raise ValueError(f"no {entity} pages for list(s) {sorted(missing)} on {run_date}")


def clean_entity(pages: DataFrame, entity: str, run_date, check: bool = True) -> DataFrame:
    """Silver rows of one entity for one run date (the daily clean job's result)."""
    if check:
        require_both_lists(pages, entity, run_date)
    items = clean_items(entity_pages(pages, entity, run_date))
    return finish_silver(dedup_items(items), entity, with_snapshot=False)


def complete_dates(pages: DataFrame, entity: str) -> DataFrame:
    """Snapshot dates on which both lists of ``entity`` landed at least one page."""
    return (pages.where(F.col("entity") == entity)
            .groupBy("snapshot_date")
            .agg(F.count_distinct(F.when(F.col("list_name").isin("popular", "top_rated"),
                                         F.col("list_name"))).alias("_lists"))
            .where(F.col("_lists") == 2).select("snapshot_date"))


def backfill_entity(pages: DataFrame, entity: str) -> DataFrame:
    """Silver rows of one entity for every complete snapshot date at once.

    The set of complete dates has one row per date, so adaptive execution turns the
    semi join that prunes incomplete dates into a broadcast join from its measured
    size; incomplete dates are dropped before any item is parsed.
    """
    ent = entity_pages(pages, entity)
    ent = ent.join(complete_dates(pages, entity), "snapshot_date", "left_semi")
    return finish_silver(dedup_items(clean_items(ent)), entity, with_snapshot=True)


def clean_movies(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Clean movie table for ``run_date`` (default: the latest landed snapshot date)."""
    pages = read_feed_pages(spark, source_dir)
    run_date = run_date or latest_snapshot_date(pages)
    return clean_entity(pages, "movies", run_date)


def clean_series(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Clean series table for ``run_date`` (default: the latest landed snapshot date)."""
    pages = read_feed_pages(spark, source_dir)
    run_date = run_date or latest_snapshot_date(pages)
    return clean_entity(pages, "series", run_date)


def backfill_silver_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean movie rows of every snapshot date that has both movie lists."""
    return backfill_entity(read_feed_pages(spark, source_dir), "movies")


def backfill_silver_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean series rows of every snapshot date that has both series lists."""
    return backfill_entity(read_feed_pages(spark, source_dir), "series")


def complete_entity_dates(pages: DataFrame) -> DataFrame:
    """(snapshot_date, entity) pairs on which both lists of the entity landed a page."""
    return (pages.groupBy("snapshot_date", "entity")
            .agg(F.count_distinct(F.when(F.col("list_name").isin("popular", "top_rated"),
                                         F.col("list_name"))).alias("_lists"))
            .where(F.col("_lists") == 2).select("snapshot_date", "entity"))


def catalog_pages(pages: DataFrame) -> DataFrame:
    """Page versions that the clean rule reads: both lists of both entities, on the dates
    that have both lists of the entity."""
    known = pages.where(F.col("entity").isin(*ENTITY_CONTENT_TYPE) & F.col("list_name").isin(*LIST_PRIORITY))
    # A row per date and entity. Without the hint, page texts may be shuffled for this join.
    return known.join(F.broadcast(complete_entity_dates(pages)), ["snapshot_date", "entity"], "left_semi")


def content_type() -> Column:
    """'movie' or 'series', from the entity."""
    return (F.when(F.col("entity") == "movies", F.lit(ENTITY_CONTENT_TYPE["movies"]))
            .otherwise(F.lit(ENTITY_CONTENT_TYPE["series"])))


def backfill_catalog(pages: DataFrame, current: bool = False) -> DataFrame:
    """Both entities' backfilled rows stacked under the common schema, with
    ``content_type`` 'movie' or 'series' and ``adult`` null for series.

    One pass for both entities: the dedup key already holds the entity, so pages are
    scanned, versioned, parsed and deduplicated once, and the entity only decides the
    tags at the end. ``current=True`` skips versioning for a raw layer.
    """
    return finish_catalog(dedup_items(clean_items(catalog_pages(pages), current)))


def finish_catalog(kept: DataFrame, *more: str) -> DataFrame:
    """Filter, parse dates, tag and cut both entities' deduplicated items; ``more`` columns stay."""
    rows = kept.where(valid_rows())
    is_movie = F.col("entity") == "movies"
    return rows.select(
        "snapshot_date", F.col("id").cast("int").alias("id"),
        cut_text(F.col("title"), MAX_TEXT_CHARS).alias("title"),
        cut_text(F.col("original_title"), MAX_TEXT_CHARS).alias("original_title"),
        cut_text(F.col("overview"), MAX_TEXT_CHARS).alias("overview"),
        strict_date(F.col("release_date_text")).alias("release_date"),
        "vote_average", "vote_count", "popularity",
        F.when(is_movie, F.col("adult").cast("int")).alias("adult"),
        cut_text(F.col("original_language"), MAX_TEXT_CHARS).alias("original_language"),
        F.col("snapshot_date").alias("ingested_at"), content_type().alias("content_type"), *more)


def load_silver(spark: SparkSession, source_dir: str, entity: str, path: str, run_date=None) -> int:
    """Replace the silver table of ``entity`` at ``path`` with ``run_date``'s clean rows,
    sorted by release date and rating; returns the rows loaded, from the files' footers."""
    pages = read_feed_pages(spark, source_dir)
    rows = clean_entity(pages, entity, run_date or latest_snapshot_date(pages))
    write_sorted(rows, path, ["release_date", "vote_average"])
    return spark.read.parquet(path).count()


def write_backfill(df: DataFrame, path: str, dates: Iterable[dt.date] = ()) -> None:
    """Write backfilled silver rows partitioned by snapshot_date, replacing only the
    dates present in ``df`` and clearing other ``dates``, which gave no rows."""
    write_partitioned(df, path, ["snapshot_date"], dates=dates)


# ---------------------------------------------------------------------------
# DuckDB SQL: the same rules stated independently over the stored tables.

def _silver_sql(entity: str, per_date: bool) -> str:
    content_type = ENTITY_CONTENT_TYPE[entity]
    adult = "CAST(adult AS INTEGER) AS adult, " if entity == "movies" else ""
    if per_date:
        dates = f"""complete AS (
  SELECT snapshot_date FROM feed_pages WHERE entity = '{entity}' GROUP BY snapshot_date
  HAVING count(DISTINCT CASE WHEN list_name IN ('popular', 'top_rated') THEN list_name END) = 2)"""
        where = "snapshot_date IN (SELECT snapshot_date FROM complete)"
        lead = "snapshot_date, "
    else:
        dates = "complete AS (SELECT max(snapshot_date) AS snapshot_date FROM feed_pages)"
        where = "snapshot_date = (SELECT snapshot_date FROM complete)"
        lead = ""
    return f"""WITH {CLEAN_ITEMS_SQL},
{dates},
picked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, id
                               ORDER BY {LIST_PRIORITY_SQL}, page, position) AS rn
  FROM clean_items WHERE entity = '{entity}' AND {where}
)
SELECT {lead}id, left(title, {MAX_TEXT_CHARS}) AS title,
       left(original_title, {MAX_TEXT_CHARS}) AS original_title,
       left(overview, {MAX_TEXT_CHARS}) AS overview,
       {strict_date_sql('release_date_text')} AS release_date,
       vote_average, vote_count, popularity, {adult}
       left(original_language, {MAX_TEXT_CHARS}) AS original_language,
       snapshot_date AS ingested_at, '{content_type}' AS content_type
FROM picked
WHERE rn = 1 AND id IS NOT NULL AND title IS NOT NULL AND vote_count >= {MIN_VOTES}"""


# Clean movie rows of the latest snapshot date.
CLEAN_MOVIES_SQL = _silver_sql("movies", per_date=False)
# Clean series rows of the latest snapshot date.
CLEAN_SERIES_SQL = _silver_sql("series", per_date=False)
# Clean movie rows of every snapshot date with both movie lists.
BACKFILL_SILVER_MOVIES_SQL = _silver_sql("movies", per_date=True)
# Clean series rows of every snapshot date with both series lists.
BACKFILL_SILVER_SERIES_SQL = _silver_sql("series", per_date=True)


def skipped_backfill_dates(pages: DataFrame) -> DataFrame:
    """Per entity, the snapshot dates the backfill skips and the list missing on each."""
    seen = pages.select("snapshot_date", "entity").distinct()
    lists = F.array(F.lit("popular"), F.lit("top_rated"))
    expected = seen.select("snapshot_date", "entity", F.explode(lists).alias("list_name"))
    present = pages.select("snapshot_date", "entity", "list_name").distinct()
    return expected.join(present, ["snapshot_date", "entity", "list_name"], "left_anti")


def backfill_skipped_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return skipped_backfill_dates(read_feed_pages(spark, source_dir))


# Dates with pages of an entity where one of its lists landed nothing.
BACKFILL_SKIPPED_DATES_SQL = """WITH seen AS (SELECT DISTINCT snapshot_date, entity FROM feed_pages),
expected AS (SELECT snapshot_date, entity, unnest(['popular', 'top_rated']) AS list_name FROM seen)
SELECT * FROM expected e WHERE NOT EXISTS (
  SELECT 1 FROM feed_pages p WHERE p.snapshot_date = e.snapshot_date AND p.entity = e.entity
    AND p.list_name = e.list_name)"""
