"""Each title's popularity on the next day, with a backtest over the latest snapshots.

Popularity jumps around a level that moves slowly. The level is smoothed exponentially: every
new value moves it by a fixed share of the difference. Which share works best depends on the
list, so each entity uses the one whose forecasts were closest on all dates before. Nothing
from the target date or later enters a forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.plans.history import daily_values
from cinelake.plans.profiling import raw_items
from cinelake.session import ensure_checkpoint_dir

SHARES = [0.2, 0.05, 0.1, 0.35, 0.6, 1.0]    # the first is used until there are forecasts to compare
SPAN = 60           # earlier values of a title that its level is made from
BACKTEST_DATES = 14


def smoothed(past: Column, share: float) -> Column:
    return F.aggregate(past, F.get(past, F.lit(0)), lambda level, value: level + share * (value - level))


def forecasts(values: DataFrame, backtest_dates: int = BACKTEST_DATES) -> DataFrame:
    """Forecasts from one ``popularity`` per ``entity``, ``id`` and ``snapshot_date``.

    A row per title for the day after the latest snapshot (``actual`` is null), and for each of
    the ``backtest_dates`` latest snapshots on which the title has a value and had one before.
    """
    ensure_checkpoint_dir(values.sparkSession)
    values = values.select("entity", "id", "snapshot_date", "popularity").checkpoint()
    dates = [row[0] for row in values.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(backtest_dates).collect()]
    if not dates:
        return values.select(F.col("snapshot_date").alias("target_date"), "entity", "id", F.col("popularity").alias("forecast"), F.col("popularity").alias("actual"))
    next_day = F.date_add(F.lit(dates[0]), 1)
    ahead = values.where(F.col("snapshot_date") == F.lit(dates[0])).select("entity", "id", next_day.alias("snapshot_date"), F.lit(None).cast("double").alias("popularity"))
    before = Window.partitionBy("entity", "id").orderBy("snapshot_date").rowsBetween(-SPAN, -1)
    levels = (values.unionByName(ahead).withColumn("past", F.collect_list("popularity").over(before)).where(F.size("past") > 0)
              .select("entity", "id", "snapshot_date", "popularity", F.array(*[smoothed(F.col("past"), share) for share in SHARES]).alias("levels"))
              .checkpoint())

    errors = levels.groupBy("entity", "snapshot_date").agg(
        *[F.sum(F.abs(F.col("levels")[i] - F.col("popularity"))).alias(f"error_{i}") for i in range(len(SHARES))])
    earlier = Window.partitionBy("entity").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.struct(F.coalesce(F.sum(f"error_{i}").over(earlier), F.lit(0.0)).alias("error"), F.lit(i).alias("share")) for i in range(len(SHARES))]
    chosen = errors.select("entity", "snapshot_date", F.array_min(F.array(*totals))["share"].alias("share"))
    return (levels.where(F.col("snapshot_date") >= F.lit(dates[-1])).join(chosen, ["entity", "snapshot_date"])
            .select(F.col("snapshot_date").alias("target_date"), "entity", "id",
                    F.greatest(F.get("levels", F.col("share")), F.lit(0.0)).alias("forecast"), F.col("popularity").alias("actual")))


def popularity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts(daily_values(raw_items(spark, source_dir), "popularity"))
