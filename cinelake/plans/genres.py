"""Genres of the clean catalogue, per snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import json_values as J
from cinelake.functions.text_dates import rounded_share
from cinelake.operators.dedup import first_per_key
from cinelake.plans.marts import share_sql
from cinelake.plans.silver import catalog_pages, content_type, item_priority, valid_rows
from cinelake.sinks.tables import save_table
from cinelake.sources import pages as P
from cinelake.sources.pages import CLEAN_ITEMS_SQL, LIST_PRIORITY_SQL
from cinelake.sources.tables import read_feed_pages


def genre_share(pages: DataFrame) -> DataFrame:
    """Titles per (snapshot_date, content_type, genre_id) and their share of all titles.

    A title's genres are the distinct 32-bit integers in ``genre_ids`` of the item that the
    clean rule keeps; a title without any counts once under a null genre.
    """
    items = P.page_items(P.current_versions(catalog_pages(pages)), keep=("snapshot_date", "entity", "list_name", "page"))
    listed = F.try_variant_get(J.json_member(F.col("item"), "genre_ids"), "$", "array<variant>")
    numbers = F.array_distinct(F.array_compact(F.transform(listed, lambda g: J.as_integer(g, 32))))
    typed = P.typed_items(items.withColumn("genres", numbers), id_bits=32, columns=["id", "title", "vote_count"])
    kept = first_per_key(typed.withColumn("title", F.when(F.col("title").isNotNull(), F.lit(""))),
                         ["snapshot_date", "entity", "id"], item_priority(), ["title", "vote_count", "genres"])
    titles = kept.where(valid_rows()).select("snapshot_date", content_type().alias("content_type"), "genres")
    # One more entry per title counts the titles themselves.
    none = F.array(F.lit(None).cast("int"))
    genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(none)
    entries = F.concat(F.transform(genres, lambda g: F.struct(F.lit(False).alias("all"), g.alias("genre_id"))),
                       F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("int").alias("genre_id"))))
    counts = (titles.select("snapshot_date", "content_type", F.inline(entries))
              .groupBy("snapshot_date", "content_type", "all", "genre_id").agg(F.count("*").alias("nb_contenus")))
    total = F.max(F.when(F.col("all"), F.col("nb_contenus"))).over(Window.partitionBy("snapshot_date", "content_type"))
    return (counts.withColumn("total", total).where(~F.col("all"))
            .select("snapshot_date", "content_type", "genre_id", "nb_contenus",
                    rounded_share(F.col("nb_contenus"), F.col("total")).alias("pct_du_catalogue")))


def genre_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each genre's titles and share of the catalogue, for every snapshot date."""
    return genre_share(read_feed_pages(spark, source_dir))


def publish_genre_share(spark: SparkSession, source_dir: str, location: str, namespace: str = "mart") -> str:
    """Rebuild the mart table ``<namespace>.genre_share_daily`` under ``location``."""
    return save_table(genre_share_daily(spark, source_dir), "genre_share_daily", namespace, f"{location}/genre_share_daily")


# Titles per genre, date and content type, and their share of all titles.
GENRE_SHARE_DAILY_SQL = f"""WITH {CLEAN_ITEMS_SQL},
complete AS (
  SELECT snapshot_date, entity FROM feed_pages GROUP BY ALL
  HAVING count(DISTINCT CASE WHEN list_name IN ('popular', 'top_rated') THEN list_name END) = 2),
kept AS (
  SELECT * FROM clean_items JOIN complete USING (snapshot_date, entity)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, entity, id ORDER BY {LIST_PRIORITY_SQL}, page, position) = 1),
titles AS (
  SELECT k.snapshot_date, k.entity, k.id, r.item FROM kept k
  JOIN raw_items r USING (snapshot_date, entity, list_name, page, position)
  WHERE k.id IS NOT NULL AND k.title IS NOT NULL AND k.vote_count >= 10),
entries AS (
  SELECT snapshot_date, entity, id, unnest(CAST(json_extract(item, '$.genre_ids') AS JSON[])) AS g
  FROM titles WHERE json_type(item, '$.genre_ids') = 'ARRAY'),
genres AS (
  SELECT DISTINCT snapshot_date, entity, id, TRY_CAST(g AS INTEGER) AS genre_id FROM entries
  WHERE json_type(g) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(g AS INTEGER) IS NOT NULL),
counts AS (
  SELECT snapshot_date, entity, genre_id, count(*) AS n
  FROM titles LEFT JOIN genres USING (snapshot_date, entity, id) GROUP BY ALL),
totals AS (SELECT snapshot_date, entity, count(*) AS total FROM titles GROUP BY ALL)
SELECT snapshot_date, CASE entity WHEN 'movies' THEN 'movie' ELSE 'series' END AS content_type, genre_id,
       n AS nb_contenus, {share_sql('n', 'total')} AS pct_du_catalogue
FROM counts JOIN totals USING (snapshot_date, entity)"""
