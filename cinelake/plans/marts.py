"""Marts: top-rated content and the language share of the catalogue.

``fct_top_content`` stacks staged movies and series (content type restated, stored
value ignored), keeps ratings of 7.0 or more, and numbers rows per content type by
rating, then popularity (nulls first), then a total tie-break order. The numbering
uses ``number_rows``: two content types must not mean two tasks.

``dim_languages`` counts staged rows per content type and original language (exact
text, null its own group) and gives each language's share of its content type,
rounded half up in exact arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.text_dates import rounded_share
from cinelake.operators.ranking import number_rows, top_k_per_group
from cinelake.plans.history import CATALOG_SQL
from cinelake.plans.silver import backfill_catalog
from cinelake.plans.staging import stage
from cinelake.schemas import MIN_RATING, TOP_CONTENT_COLUMNS
from cinelake.sinks.tables import save_table
from cinelake.sources.tables import read_feed_pages, read_silver

def stack_content(movies: DataFrame, series: DataFrame) -> DataFrame:
    """Staged movies and series under one schema, keyed by (content_type, content_id)."""
    def part(df, key, content_type):
        return df.select(F.col(key).alias("content_id"), "title",
                         F.lit(content_type).alias("content_type"), "vote_average",
                         "vote_count", "popularity", "release_date", "original_language",
                         "ingested_at")
    return part(movies, "movie_id", "movie").unionByName(part(series, "series_id", "series"))


def rating_order() -> list[Column]:
    """Rank order: rating desc, popularity desc (nulls first), then a total tie-break."""
    return [F.col("vote_average").desc(), F.col("popularity").desc_nulls_first(),
            F.col("content_id").asc(), F.col("ingested_at").asc_nulls_first(),
            F.col("vote_count").asc_nulls_first(), F.col("release_date").asc_nulls_first(),
            F.col("title").asc_nulls_first(), F.col("original_language").asc_nulls_first()]


def output_order() -> list[Column]:
    return [F.col("vote_average").desc(), F.col("popularity").desc_nulls_first(),
            F.col("content_type").asc(), F.col("content_id").asc(), F.col("rank_by_type").asc()]


def top_content(content: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Rows rated ``min_rating`` or more with ``rank_by_type``, in output order."""
    rated = content.where(F.col("vote_average") >= min_rating)
    ranked = number_rows(rated, ["content_type"], rating_order(), "rank_by_type")
    return ranked.select(*TOP_CONTENT_COLUMNS).orderBy(*output_order())


def fct_top_content(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = stage(read_silver(spark, source_dir, "movies"), "movies")
    series = stage(read_silver(spark, source_dir, "series"), "series")
    return top_content(stack_content(movies, series))


def language_share(content: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per (by..., content_type, original_language) with count and rounded share.

    Counting is a partial aggregate; the per-type total is a window over the grouped
    rows only (one row per language), never over the catalogue.
    """
    by = list(by or [])
    counts = (content.groupBy(*by, "content_type", "original_language")
              .agg(F.count(F.lit(1)).alias("nb_contenus")))
    total = F.sum("nb_contenus").over(Window.partitionBy(*by, "content_type"))
    return counts.select(*by, "original_language", "content_type", "nb_contenus",
                         rounded_share(F.col("nb_contenus"), total).alias("pct_du_catalogue"))


def dim_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = stage(read_silver(spark, source_dir, "movies"), "movies")
    series = stage(read_silver(spark, source_dir, "series"), "series")
    out = language_share(stack_content(movies, series))
    return out.orderBy(F.col("content_type").asc(), F.col("nb_contenus").desc(),
                       F.col("original_language").asc_nulls_last())


def publish_marts(spark: SparkSession, source_dir: str, location: str,
                  namespace: str = "mart") -> list[str]:
    """Rebuild both marts from the stored silver tables as tables ``<namespace>.fct_top_content``
    and ``<namespace>.dim_languages`` under ``location`` (a full refresh of each)."""
    return [save_table(fct_top_content(spark, source_dir), "fct_top_content", namespace,
                       f"{location}/fct_top_content"),
            save_table(dim_languages(spark, source_dir), "dim_languages", namespace,
                       f"{location}/dim_languages")]


def daily_content(backfill: DataFrame) -> DataFrame:
    """Backfilled silver rows as content rows keyed by (snapshot_date, content_type, content_id)."""
    return backfill.select("snapshot_date", F.col("id").alias("content_id"), "title",
                           "content_type", "vote_average", "vote_count", "popularity",
                           "release_date", "original_language", "ingested_at")


def language_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language share per snapshot date and content type, from the backfilled clean rows."""
    content = daily_content(backfill_catalog(read_feed_pages(spark, source_dir)))
    return language_share(content, by=["snapshot_date"])


def top_content_daily(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` titles rated 7.0 or more per snapshot date and content type.

    Many (date, type) groups and a small k: Spark limits each group inside every map
    task before the shuffle, so no group is ever moved whole.
    """
    content = daily_content(backfill_catalog(read_feed_pages(spark, source_dir)))
    rated = content.where(F.col("vote_average") >= MIN_RATING)
    order = [F.col("vote_average").desc(), F.col("popularity").desc_nulls_first(),
             F.col("content_id").asc()]
    top = top_k_per_group(rated, ["snapshot_date", "content_type"], order, k, "rank_by_type")
    return top.select("snapshot_date", "content_type", "rank_by_type", "content_id", "title",
                      "vote_average", "popularity")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

STAGED_CONTENT_SQL = f"""staged AS (
  SELECT id AS content_id, title, 'movie' AS content_type, vote_average, vote_count, popularity,
         release_date, original_language, ingested_at
  FROM silver_movies WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
  UNION ALL
  SELECT id, title, 'series', vote_average, vote_count, popularity,
         release_date, original_language, ingested_at
  FROM silver_series WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
)"""

RATING_ORDER_SQL = ("vote_average DESC, popularity DESC NULLS FIRST, content_id ASC, "
                    "ingested_at ASC NULLS FIRST, vote_count ASC NULLS FIRST, "
                    "release_date ASC NULLS FIRST, title ASC NULLS FIRST, "
                    "original_language ASC NULLS FIRST")


def share_sql(part: str, total: str) -> str:
    """Rounded-half-up percentage in integer arithmetic, as a double."""
    return f"CAST(((20000 * {part} + {total}) // (2 * {total})) AS DOUBLE) / 100"


# Staged titles rated 7.0 or more, numbered per content type.
FCT_TOP_CONTENT_SQL = f"""WITH {STAGED_CONTENT_SQL}
SELECT content_id, title, content_type, vote_average, vote_count, popularity, release_date,
       original_language, ingested_at,
       CAST(row_number() OVER (PARTITION BY content_type ORDER BY {RATING_ORDER_SQL}) AS BIGINT)
         AS rank_by_type
FROM staged WHERE vote_average >= {MIN_RATING}
ORDER BY vote_average DESC, popularity DESC NULLS FIRST, content_type, content_id, rank_by_type"""

# Staged titles per content type and language, with the rounded share.
DIM_LANGUAGES_SQL = f"""WITH {STAGED_CONTENT_SQL},
counts AS (SELECT original_language, content_type, count(*) AS nb_contenus
           FROM staged GROUP BY ALL)
SELECT original_language, content_type, nb_contenus,
       {share_sql('nb_contenus', 'sum(nb_contenus) OVER (PARTITION BY content_type)')}
         AS pct_du_catalogue
FROM counts
ORDER BY content_type, nb_contenus DESC, original_language ASC NULLS LAST"""


# Language share per snapshot date and content type over the backfilled rows.
LANGUAGE_SHARE_DAILY_SQL = f"""WITH {CATALOG_SQL},
counts AS (SELECT snapshot_date, original_language, content_type, count(*) AS nb_contenus
           FROM cat GROUP BY ALL)
SELECT snapshot_date, original_language, content_type, nb_contenus,
       {share_sql('nb_contenus', 'sum(nb_contenus) OVER (PARTITION BY snapshot_date, content_type)')}
         AS pct_du_catalogue
FROM counts"""

# Top 10 titles rated 7.0 or more per snapshot date and content type.
TOP_CONTENT_DAILY_SQL = f"""WITH {CATALOG_SQL},
r AS (SELECT snapshot_date, content_type,
             row_number() OVER (PARTITION BY snapshot_date, content_type
                                ORDER BY vote_average DESC, popularity DESC NULLS FIRST, content_id)
               AS rank_by_type,
             content_id, title, vote_average, popularity
      FROM cat WHERE vote_average >= {MIN_RATING})
SELECT * FROM r WHERE rank_by_type <= 10"""
