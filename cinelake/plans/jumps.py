"""Lasting rises and falls in each title's popularity.

A date is compared by the median of the values before it and the median of those from it on,
so a single peak moves neither. Neighbouring dates that show the same rise or fall are one
jump, dated where the two medians are furthest apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.plans.history import POPULARITY_TREND_SQL, daily_values
from cinelake.plans.profiling import raw_items

TITLE = ["entity", "id"]
SPAN = 7        # values on each side; an odd number, so that the median is one of them
FACTOR = 1.25


def jumps(values: DataFrame, factor: float = FACTOR, span: int = SPAN) -> DataFrame:
    """Jumps by at least ``factor``, from one ``popularity`` per title and snapshot date."""
    title = Window.partitionBy(*TITLE).orderBy("snapshot_date")

    def median(first: int, last: int):
        side = F.sort_array(F.collect_list("popularity").over(title.rowsBetween(first, last)))
        return F.when(F.size(side) == span, F.get(side, span // 2))

    sides = values.select(*TITLE, "snapshot_date", F.row_number().over(title).alias("number"),
                          median(-span, -1).alias("median_before"), median(0, span - 1).alias("median_after"))
    before, after = F.col("median_before"), F.col("median_after")
    moved = (sides.where((before > 0) & (after > 0))
             .withColumn("direction", F.when(after >= factor * before, "up").when(before >= factor * after, "down"))
             .where(F.col("direction").isNotNull()))
    # Values next to each other share the difference between their number and their place.
    place = F.row_number().over(Window.partitionBy(*TITLE, "direction").orderBy("snapshot_date"))
    ratio = F.greatest(before, after) / F.least(before, after)
    widest = F.max(F.struct(ratio.alias("ratio"), (-F.unix_date("snapshot_date")).alias("earliest"), "snapshot_date", "median_before", "median_after"))
    return (moved.withColumn("jump", F.col("number") - place).groupBy(*TITLE, "direction", "jump").agg(widest.alias("w"))
            .select(*TITLE, "w.snapshot_date", "direction", "w.median_before", "w.median_after"))


def popularity_jumps(spark: SparkSession, source_dir: str, factor: float = FACTOR) -> DataFrame:
    return jumps(daily_values(raw_items(spark, source_dir), "popularity"), float(factor))


# DuckDB SQL stating the same jumps.
POPULARITY_JUMPS_SQL = f"""WITH t AS ({POPULARITY_TREND_SQL}),
m AS (SELECT entity, id, snapshot_date, row_number() OVER w AS n,
             count(*) OVER b AS nb, median(popularity) OVER b AS median_before,
             count(*) OVER a AS na, median(popularity) OVER a AS median_after
      FROM t WINDOW w AS (PARTITION BY entity, id ORDER BY snapshot_date),
        b AS (PARTITION BY entity, id ORDER BY snapshot_date ROWS BETWEEN {SPAN} PRECEDING AND 1 PRECEDING),
        a AS (PARTITION BY entity, id ORDER BY snapshot_date ROWS BETWEEN CURRENT ROW AND {SPAN - 1} FOLLOWING)),
q AS (SELECT *, CASE WHEN nb < {SPAN} OR na < {SPAN} OR median_before <= 0 OR median_after <= 0 THEN NULL
                     WHEN median_after >= {FACTOR} * median_before THEN 'up'
                     WHEN median_before >= {FACTOR} * median_after THEN 'down' END AS direction FROM m),
s AS (SELECT *, direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY entity, id ORDER BY n) AS starts FROM q),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY entity, id ORDER BY n) AS jump FROM s)
SELECT entity, id, snapshot_date, direction, median_before, median_after FROM g WHERE direction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, id, jump
  ORDER BY greatest(median_before, median_after) / least(median_before, median_after) DESC, snapshot_date) = 1"""
