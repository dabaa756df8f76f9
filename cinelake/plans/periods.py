"""Exact numbers of different titles over any period, from one bitmap set per day.

A day's titles on a list are stored as bitmaps, 32,768 neighbouring ids in each. Uniting the
bitmaps of several days counts every title once, so any period can be counted later without
reading pages again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.plans.lists import LIST, POSITIONS_SQL, positions
from cinelake.plans.profiling import item_ids
from cinelake.plans.silver import resolve_date
from cinelake.session import job_dir
from cinelake.sinks.tables import write_partitioned

PERIODS = (7, 30, 90)


def day_bitmaps(pos: DataFrame) -> DataFrame:
    """``titles`` of each list and date as bitmaps, one per ``bucket`` of ids."""
    return (pos.groupBy("snapshot_date", *LIST, F.bitmap_bucket_number("id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("titles")))


def titles_between(bitmaps: DataFrame, first, last) -> DataFrame:
    """``n_titles``, the different titles on each list from ``first`` to ``last``, both included."""
    days = bitmaps.where(F.col("snapshot_date").between(F.lit(resolve_date(first)), F.lit(resolve_date(last))))
    return (days.groupBy(*LIST, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("titles")).alias("n"))
            .groupBy(*LIST).agg(F.sum("n").alias("n_titles")))


def titles_by_period(bitmaps: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per list and date with titles, the different titles over each period that ends there.

    Buckets are united apart from each other. One that has no title on a date still counts for
    the period, so every bucket gets a row for each of its list's dates.
    """
    dates = bitmaps.groupBy(*LIST).agg(F.collect_set("snapshot_date").alias("dates"))     # one value per day
    every = (bitmaps.select(*LIST, "bucket").distinct().join(dates, LIST)
             .select(*LIST, "bucket", F.explode("dates").alias("snapshot_date")))
    filled = every.join(bitmaps, [*LIST, "bucket", "snapshot_date"], "left").withColumn("day", F.unix_date("snapshot_date"))
    bucket = Window.partitionBy(*LIST, "bucket").orderBy("day")

    def count(days: int) -> Column:
        return F.coalesce(F.bitmap_count(F.bitmap_or_agg("titles").over(bucket.rangeBetween(1 - days, 0))), F.lit(0))

    counted = filled.select("snapshot_date", *LIST, *[count(n).alias(f"titles_{n}d") for n in periods])
    return counted.groupBy("snapshot_date", *LIST).agg(*[F.sum(f"titles_{n}d").alias(f"titles_{n}d") for n in periods])


def distinct_titles_by_period(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Store each date's titles at ``path`` (by default a new place), and count those of the
    past week, month and quarter for every date."""
    path = path or job_dir(spark, "day_titles")
    write_partitioned(day_bitmaps(positions(item_ids(spark, source_dir))), path, ["snapshot_date"])
    return titles_by_period(spark.read.parquet(path))


# DuckDB SQL stating the same counts: every date's periods are counted anew.
DISTINCT_TITLES_BY_PERIOD_SQL = f"""WITH {POSITIONS_SQL}
SELECT d.snapshot_date, d.entity, d.list_name,
       {", ".join(f"count(DISTINCT id) FILTER (WHERE p.snapshot_date > d.snapshot_date - {n}) AS titles_{n}d" for n in PERIODS)}
FROM list_days d JOIN positions p
  ON p.entity = d.entity AND p.list_name = d.list_name AND p.snapshot_date <= d.snapshot_date
GROUP BY ALL"""
