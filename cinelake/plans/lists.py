"""List analytics: where each title stands in each list, day by day.

Built on ``daily_list_positions`` (one row per date, list and title). Comparisons
with a list's previous date use a small table of list dates (lists x days, which
grows with time, not with data volume) and one window per list and title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.plans.profiling import item_ids, list_ids
from cinelake.schemas import ITEMS_PER_PAGE
from cinelake.session import ensure_checkpoint_dir
from cinelake.sources.pages import TYPED_ITEMS_SQL

LIST = ["entity", "list_name"]


def positions(items: DataFrame) -> DataFrame:
    ids = list_ids(items)
    return (ids.groupBy("snapshot_date", *LIST, "id")
            .agg(F.min("list_position").alias("list_position"),
                 F.count(F.lit(1)).alias("n_occurrences"))
            .select("snapshot_date", *LIST, "id", F.col("list_position").cast("int"),
                    F.col("n_occurrences").cast("long")))


def daily_list_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return positions(item_ids(spark, source_dir))


def parsed_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions in a checkpoint, for plans that read them twice: pages are parsed once."""
    ensure_checkpoint_dir(spark)
    return positions(item_ids(spark, source_dir)).checkpoint()


def list_dates(pos: DataFrame) -> DataFrame:
    """Each list's dates with the previous and next list date."""
    dates = pos.select(*LIST, "snapshot_date").distinct()
    w = Window.partitionBy(*LIST).orderBy("snapshot_date")
    return dates.select(*LIST, "snapshot_date",
                        F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
                        F.lead("snapshot_date").over(w).alias("next_snapshot_date"))


def last_seen(pos: DataFrame) -> DataFrame:
    """Positions with their list's neighbouring dates and the title's own: one window per
    title and list, and a small table of list dates."""
    w = Window.partitionBy(*LIST, "id").orderBy("snapshot_date")
    return pos.select("*", F.lag(F.struct("snapshot_date", "list_position")).over(w).alias("_last"),
                      F.lead("snapshot_date").over(w).alias("_next")).join(
        list_dates(pos), [*LIST, "snapshot_date"])


def movement(pos: DataFrame) -> DataFrame:
    before = F.when(F.col("_last.snapshot_date") == F.col("prev_snapshot_date"), F.col("_last.list_position"))
    return (last_seen(pos).withColumn("prev_position", before)
            .select("snapshot_date", *LIST, "id", "list_position", "prev_snapshot_date", "prev_position",
                    (F.col("prev_position") - F.col("list_position")).cast("int").alias("change")))


def rank_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return movement(parsed_positions(spark, source_dir))


def life_on_list(pos: DataFrame) -> DataFrame:
    agg = (pos.groupBy(*LIST, "id")
           .agg(F.count(F.lit(1)).alias("n_days"), F.min("snapshot_date").alias("first_date"),
                F.max("snapshot_date").alias("last_date"),
                F.min(F.struct("list_position", "snapshot_date")).alias("_best")))
    return agg.select(*LIST, "id", F.col("n_days").cast("long"), "first_date", "last_date",
                      F.col("_best.list_position").alias("best_position"),
                      F.col("_best.snapshot_date").alias("best_position_date"))


def days_on_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return life_on_list(positions(item_ids(spark, source_dir)))


def entries_exits(pos: DataFrame) -> DataFrame:
    """Per list and list date: distinct ids, ids new since the previous list date, ids gone.

    An id that is missing on the list's next date counts there as gone.
    """
    seen = last_seen(pos)
    entered = F.col("_last").isNull() | (F.col("_last.snapshot_date") != F.col("prev_snapshot_date"))
    exited = F.col("next_snapshot_date").isNotNull() & ~F.col("_next").eqNullSafe(F.col("next_snapshot_date"))
    events = F.array(F.struct("snapshot_date", F.lit(1).alias("here"), entered.cast("int").alias("entered"),
                              F.lit(0).alias("exited")),
                     F.when(exited, F.struct(F.col("next_snapshot_date").alias("snapshot_date"), F.lit(0).alias("here"),
                                             F.lit(0).alias("entered"), F.lit(1).alias("exited"))))
    return (seen.select(*LIST, F.explode(F.array_compact(events)).alias("e")).select(*LIST, "e.*")
            .groupBy("snapshot_date", *LIST)
            .agg(F.sum("here").alias("n_titles"), F.sum("entered").alias("n_entered"), F.sum("exited").alias("n_exited")))


def list_entries_exits(spark: SparkSession, source_dir: str) -> DataFrame:
    return entries_exits(parsed_positions(spark, source_dir))


def overlap(pos: DataFrame) -> DataFrame:
    per_id = (pos.groupBy("snapshot_date", "entity", "id")
              .agg(F.max(F.col("list_name") == "popular").alias("_p"),
                   F.max(F.col("list_name") == "top_rated").alias("_t")))
    agg = (per_id.groupBy("snapshot_date", "entity")
           .agg(F.count_if(F.col("_p")).alias("n_popular"), F.count_if(F.col("_t")).alias("n_top_rated"),
                F.count_if(F.col("_p") & F.col("_t")).alias("n_both"),
                F.count_if(F.col("_p") | F.col("_t")).alias("_any")))
    return agg.select("snapshot_date", "entity", F.col("n_popular").cast("long"),
                      F.col("n_top_rated").cast("long"), F.col("n_both").cast("long"),
                      F.try_divide(F.col("n_both").cast("double"), F.col("_any").cast("double")).alias("jaccard"))


def list_overlap_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlap(positions(item_ids(spark, source_dir)))


def runs(pos: DataFrame) -> DataFrame:
    """Each title's unbroken runs on a list, over the dates on which the list has any title."""
    numbered = pos.select(*LIST, "snapshot_date").distinct().select(
        *LIST, "snapshot_date", F.row_number().over(Window.partitionBy(*LIST).orderBy("snapshot_date")).alias("number"),
        F.max("snapshot_date").over(Window.partitionBy(*LIST)).alias("latest"))
    # Within a run, the list's date number and the title's own rise together.
    own = F.row_number().over(Window.partitionBy(*LIST, "id").orderBy("snapshot_date"))
    return (pos.join(numbered, [*LIST, "snapshot_date"]).withColumn("run", F.col("number") - own)
            .groupBy(*LIST, "id", "run")
            .agg(F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"), F.count("*").alias("n_dates"),
                 F.min("list_position").alias("best_position"), F.max("latest").alias("latest"))
            .select(*LIST, "id", "first_date", "last_date", "n_dates", "best_position", (F.col("last_date") == F.col("latest")).alias("is_open")))


def list_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs(parsed_positions(spark, source_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

POSITIONS_SQL = f"""{TYPED_ITEMS_SQL},
positions AS (
  SELECT snapshot_date, entity, list_name, id,
         CAST(min((page - 1) * {ITEMS_PER_PAGE} + position) AS INTEGER) AS list_position,
         count(*) AS n_occurrences
  FROM typed_items WHERE id IS NOT NULL GROUP BY ALL
),
list_days AS (
  SELECT entity, list_name, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY entity, list_name ORDER BY snapshot_date) AS prev_snapshot_date
  FROM (SELECT DISTINCT entity, list_name, snapshot_date FROM positions)
)"""

# Each title's best position per list and day.
DAILY_LIST_POSITIONS_SQL = f"""WITH {POSITIONS_SQL}
SELECT snapshot_date, entity, list_name, id, list_position, n_occurrences FROM positions"""

# Position change since the list's previous date.
RANK_MOVEMENT_SQL = f"""WITH {POSITIONS_SQL}
SELECT p.snapshot_date, p.entity, p.list_name, p.id, p.list_position, d.prev_snapshot_date,
       q.list_position AS prev_position, q.list_position - p.list_position AS change
FROM positions p
JOIN list_days d ON d.entity = p.entity AND d.list_name = p.list_name AND d.snapshot_date = p.snapshot_date
LEFT JOIN positions q ON q.entity = p.entity AND q.list_name = p.list_name
                     AND q.snapshot_date = d.prev_snapshot_date AND q.id = p.id"""

# Days present, first and last day and best position per list and title.
DAYS_ON_LIST_SQL = f"""WITH {POSITIONS_SQL},
b AS (SELECT *, min(list_position) OVER (PARTITION BY entity, list_name, id) AS bp FROM positions)
SELECT entity, list_name, id, count(*) AS n_days, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, min(bp) AS best_position,
       min(snapshot_date) FILTER (WHERE list_position = bp) AS best_position_date
FROM b GROUP BY ALL"""

# Titles entering and leaving each list between consecutive list dates.
LIST_ENTRIES_EXITS_SQL = f"""WITH {POSITIONS_SQL},
flags AS (
  SELECT p.entity, p.list_name, p.snapshot_date, p.id,
         EXISTS (SELECT 1 FROM positions q WHERE q.entity = p.entity AND q.list_name = p.list_name
                 AND q.snapshot_date = d.prev_snapshot_date AND q.id = p.id) AS was
  FROM positions p JOIN list_days d
    ON d.entity = p.entity AND d.list_name = p.list_name AND d.snapshot_date = p.snapshot_date
),
exits AS (
  SELECT d.entity, d.list_name, d.snapshot_date, count(*) AS n_exited
  FROM list_days d JOIN positions q
    ON q.entity = d.entity AND q.list_name = d.list_name AND q.snapshot_date = d.prev_snapshot_date
  WHERE NOT EXISTS (SELECT 1 FROM positions c WHERE c.entity = d.entity AND c.list_name = d.list_name
                    AND c.snapshot_date = d.snapshot_date AND c.id = q.id)
  GROUP BY ALL
)
SELECT f.snapshot_date, f.entity, f.list_name, count(*) AS n_titles,
       count(*) FILTER (WHERE NOT f.was) AS n_entered, COALESCE(any_value(x.n_exited), 0) AS n_exited
FROM flags f LEFT JOIN exits x
  ON x.entity = f.entity AND x.list_name = f.list_name AND x.snapshot_date = f.snapshot_date
GROUP BY f.snapshot_date, f.entity, f.list_name"""

# Overlap of the two lists of an entity per day.
LIST_OVERLAP_DAILY_SQL = f"""WITH {POSITIONS_SQL},
per AS (SELECT snapshot_date, entity, id, bool_or(list_name = 'popular') AS p,
               bool_or(list_name = 'top_rated') AS t FROM positions GROUP BY ALL)
SELECT snapshot_date, entity, count(*) FILTER (WHERE p) AS n_popular,
       count(*) FILTER (WHERE t) AS n_top_rated, count(*) FILTER (WHERE p AND t) AS n_both,
       CAST(count(*) FILTER (WHERE p AND t) AS DOUBLE) / count(*) FILTER (WHERE p OR t) AS jaccard
FROM per GROUP BY ALL"""

# Unbroken runs: a title's date starts one where the list's date before lacks the title.
LIST_RUNS_SQL = f"""WITH {POSITIONS_SQL},
starts AS (
  SELECT p.*, q.id IS NULL AS starts
  FROM positions p JOIN list_days d USING (entity, list_name, snapshot_date)
  LEFT JOIN positions q ON q.entity = p.entity AND q.list_name = p.list_name AND q.id = p.id
                       AND q.snapshot_date = d.prev_snapshot_date),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY entity, list_name, id ORDER BY snapshot_date) AS run FROM starts)
SELECT entity, list_name, id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS n_dates,
       min(list_position) AS best_position,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM list_days l
                             WHERE l.entity = n.entity AND l.list_name = n.list_name) AS is_open
FROM numbered n GROUP BY entity, list_name, id, run"""
