"""Approximate summaries with stated error bounds.

* distinct titles per list and day: HyperLogLog++ (``approx_count_distinct``) at
  1% relative standard deviation, well inside a 5% bound;
* popularity quantiles: Spark's mergeable quantile summary (``percentile_approx``)
  with accuracy 10,000, a rank error of at most 0.01% of the values;
* frequent titles: counts per title are a partial aggregate (one combined row per
  title and task), so the heavy hitters are found exactly at the cost of a sketch;
  the 1% threshold is applied against the entity's total.

All three merge partial states across tasks; no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.history import daily_values
from cinelake.plans.profiling import item_ids, raw_items
from cinelake.schemas import ENTITY_CONTENT_TYPE

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
FREQUENT_SHARE = 0.01


def distinct_titles(items: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    # Null ids don't count, but a list that holds nothing else still gets its row.
    return (items.groupBy("snapshot_date", "entity", "list_name")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_titles")))


def approx_distinct_titles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_titles(item_ids(spark, source_dir))


def popularity_quantiles(items: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    values = daily_values(items, "popularity")
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("entity", "original_language")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("entity", "original_language", F.col("n_values").cast("long"),
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_popularity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity_quantiles(raw_items(spark, source_dir))


def frequent_titles(items: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    ids = items.where(
        F.col("id").isNotNull() & F.col("entity").isin(*ENTITY_CONTENT_TYPE))
    counts = ids.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("_n"))
    # One row per known entity, so at most two rows: safe to broadcast.
    totals = ids.groupBy("entity").agg(F.count(F.lit(1)).alias("_total"))
    joined = counts.join(F.broadcast(totals), "entity")
    return (joined.where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("entity", "id", F.col("_n").cast("double").alias("approx_items"),
                    (F.col("_n") / F.col("_total")).cast("double").alias("share")))


def approx_frequent_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_titles(item_ids(spark, source_dir))
