"""What the clean rules drop, and why.

``item_quarantine`` lists every landed item that does not become a silver row with
the first rule that drops it; ``silver_bronze_reconcile`` counts the same funnel for
one run date. Both reuse the clean job's reading and dedup so the numbers agree
with silver by construction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import json_values as J
from cinelake.plans.silver import clean_items, latest_snapshot_date, resolve_date, valid_rows
from cinelake.operators.skew import attach_key_summary
from cinelake.schemas import ENTITY_CONTENT_TYPE, LIST_PRIORITY, MIN_VOTES
from cinelake.session import ensure_checkpoint_dir
from cinelake.sinks.tables import write_partitioned
from cinelake.sources import pages as P
from cinelake.sources.pages import CLEAN_ITEMS_SQL, LIST_PRIORITY_SQL, RAW_ITEMS_SQL, item_column_sql
from cinelake.sources.tables import read_feed_pages

KEY = ["snapshot_date", "entity", "id"]


def catalog_lists(pages: DataFrame) -> DataFrame:
    """Pages of the lists that the clean rules read; others may land beside them."""
    return pages.where(F.col("entity").isin(*ENTITY_CONTENT_TYPE) & F.col("list_name").isin(*LIST_PRIORITY))


def winners(items: DataFrame) -> DataFrame:
    """Per (snapshot_date, entity, id): the (list, page, position) of the kept item and
    the number of items of the key."""
    prio = F.struct(P.list_priority(F.col("list_name")).alias("_l"), F.col("page").alias("_pg"),
                    F.col("position").alias("_ps"), "list_name")
    return (items.groupBy(*KEY).agg(F.min(prio).alias("_w"), F.count(F.lit(1)).alias("_n"))
            .select(*KEY, F.col("_w.list_name").alias("_w_list"), F.col("_w._pg").alias("_w_page"),
                    F.col("_w._ps").alias("_w_position"), "_n"))


def quarantine(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Every item dropped by the clean rules, with the first matching reason.

    Items are joined to their key's winner with ``attach_key_summary``: a title promoted
    onto many pages is looked up from a broadcast table and its items are spread over
    many tasks, while ordinary keys take a shuffle join.
    """
    current = P.current_versions(catalog_lists(pages))
    items = P.page_items(current, keep=("snapshot_date", "entity", "list_name", "page"))
    raw_id = J.as_integer(P.item_value(F.col("entity"), "id"), 64)
    typed = P.typed_items(items.withColumn("raw_id", raw_id), id_bits=32, columns=["id", "title", "vote_count"])
    # The winners and the join both read the items: a checkpoint of these few columns, with an
    # empty text for any title, parses pages once.
    ensure_checkpoint_dir(typed.sparkSession)
    typed = typed.withColumn("title", F.when(F.col("title").isNotNull(), F.lit(""))).checkpoint()
    cols = ["snapshot_date", "entity", "list_name", "page", "position", "raw_id"]
    # Items without an id are all dropped for it, whoever wins their group: they skip the
    # join instead of forming one hot null key in it.
    null_ids = typed.where(F.col("id").isNull()).select(*cols, F.lit("null_id").alias("reason"))
    keyed = typed.where(F.col("id").isNotNull())
    joined = attach_key_summary(keyed, winners(keyed), KEY, "_n",
                                spread_cols=["list_name", "page", "position"])
    is_winner = ((F.col("list_name") == F.col("_w_list")) & (F.col("page") == F.col("_w_page"))
                 & (F.col("position") == F.col("_w_position")))
    votes = F.col("vote_count")
    reason = (F.when(~is_winner, F.lit("duplicate"))
              .when(F.col("title").isNull(), F.lit("null_title"))
              .when(votes.isNull() | (votes < min_votes), F.lit("low_votes")))
    dropped = joined.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
    return null_ids.unionByName(dropped)


def item_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine(read_feed_pages(spark, source_dir))


def write_quarantine(rows: DataFrame, path: str, dates: Iterable[dt.date] = ()) -> None:
    """Replace the quarantine of the dates in ``rows``; other ``dates`` are cleared."""
    write_partitioned(rows, path, ["snapshot_date"], dates=dates)


def reconcile(pages: DataFrame, run_date) -> DataFrame:
    """Per entity: items landed, removed by the dedup, removed by the filters, loaded.

    One pass: the dedup aggregate also counts the items of each key, so the funnel
    is summed from the per-key rows without a second read.
    """
    day_pages = catalog_lists(pages).where(F.col("snapshot_date") == F.lit(resolve_date(run_date)))
    items = clean_items(day_pages)
    priority = F.struct(P.list_priority(F.col("list_name")).alias("_l"), F.col("page").alias("_pg"),
                        F.col("position").alias("_ps"), "title", "vote_count")
    per_key = (items.groupBy(*KEY).agg(F.min(priority).alias("_w"), F.count(F.lit(1)).alias("_n"))
               .select("entity", "_n", F.col("id"), F.col("_w.title").alias("title"),
                       F.col("_w.vote_count").alias("vote_count")))
    funnel = (per_key.groupBy("entity")
              .agg(F.sum("_n").alias("n_items"), F.count(F.lit(1)).alias("_kept"),
                   F.count_if(valid_rows()).alias("n_loaded")))
    entities = items.sparkSession.createDataFrame([("movies",), ("series",)], "entity string")
    out = entities.join(funnel, "entity", "left")
    n_items = F.coalesce(F.col("n_items"), F.lit(0))
    kept = F.coalesce(F.col("_kept"), F.lit(0))
    loaded = F.coalesce(F.col("n_loaded"), F.lit(0))
    return out.select("entity", n_items.cast("long").alias("n_items"),
                      (n_items - kept).cast("long").alias("n_dedup_dropped"),
                      (kept - loaded).cast("long").alias("n_filter_dropped"),
                      loaded.cast("long").alias("n_loaded"))


def silver_bronze_reconcile(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    pages = read_feed_pages(spark, source_dir)
    run_date = run_date or latest_snapshot_date(pages)
    return reconcile(pages, run_date)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

# Every item the clean rules drop, with the first matching reason.
ITEM_QUARANTINE_SQL = f"""WITH {RAW_ITEMS_SQL},
q AS (SELECT snapshot_date, entity, list_name, page, position,
             {item_column_sql('id', 64, 'raw_id')},
             {item_column_sql('id', 32)},
             {item_column_sql('title', 32)},
             {item_column_sql('vote_count', 32)}
      FROM raw_items),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date, entity, id
                                   ORDER BY {LIST_PRIORITY_SQL}, page, position) AS rn
      FROM q WHERE list_name IN ('popular', 'top_rated')),
t AS (SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN rn > 1 THEN 'duplicate'
                     WHEN title IS NULL THEN 'null_title'
                     WHEN vote_count IS NULL OR vote_count < {MIN_VOTES} THEN 'low_votes' END AS reason
      FROM r)
SELECT snapshot_date, entity, list_name, page, position, raw_id, reason FROM t WHERE reason IS NOT NULL"""

# Items, dedup drops, filter drops and loaded rows per entity for the latest date.
SILVER_BRONZE_RECONCILE_SQL = f"""WITH {CLEAN_ITEMS_SQL},
d AS (SELECT max(snapshot_date) AS d FROM feed_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY {LIST_PRIORITY_SQL}, page, position) AS rn,
             (id IS NOT NULL AND title IS NOT NULL AND vote_count IS NOT NULL
              AND vote_count >= {MIN_VOTES}) AS ok
      FROM clean_items WHERE snapshot_date = (SELECT d FROM d) AND list_name IN ('popular', 'top_rated')),
e AS (SELECT * FROM (VALUES ('movies'), ('series')) t(entity))
SELECT e.entity, count(r.entity) AS n_items, count(*) FILTER (WHERE r.rn > 1) AS n_dedup_dropped,
       count(*) FILTER (WHERE r.rn = 1 AND NOT r.ok) AS n_filter_dropped,
       count(*) FILTER (WHERE r.rn = 1 AND r.ok) AS n_loaded
FROM e LEFT JOIN r ON r.entity = e.entity GROUP BY e.entity"""
