"""Mixing sources to target weights by entropy balancing.

Each document gets a sampling rate r between 0 and ``max_copies``. Among all rates that
give every source its target number of words, entropy balancing picks those closest (in
relative entropy) to the neutral rate ``max_copies / 2``. They have the form
``r = max_copies / (1 + exp(-tilt * size / mean_size))`` with one tilt per source: an
exponential tilt of the odds that keeps rates below the bound. The tilts solve a convex
dual problem, one dimension per source, by Newton steps over (source, size) counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import stored, word_count
from cinelake.session import ensure_checkpoint_dir

TOLERANCE = 1e-4       # relative error of a source's expected words at which Newton stops
MAX_STEPS = 60         # the bracket halves at least every second step
MAX_TILT = 1e6         # tilts beyond this give rates of 0 or max_copies to all but tiny sizes
ROUNDING_CELLS = 64    # cells a rounding pass cuts a source's threshold range into
ROUNDING_PASSES = 4    # 64**4 cells in all


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   max_copies: int) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last,
    take the weights in turn and share ``share`` of all words by them. A target stops at
    ``max_copies`` times its source's size, and the excess goes to the others by weight
    until none is above. With sources ordered by size per weight, exactly a leading part
    of them is capped, so running sums find the split without repeating.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "turn")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(0, Window.unboundedFollowing)
    room = (F.col("source_size") * float(max_copies))
    level = (F.col("goal") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) \
        / F.sum("weight").over(later)
    return (sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("room", room)
            .withColumn("goal", F.sum("source_size").over(everything) * float(share))
            .withColumn("level", level)
            .withColumn("open", F.col("level") * F.col("weight") <= F.col("room"))
            # The first source that isn't capped sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("room") / F.col("weight"), "turn", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("room")), F.col("room")).alias("target")))


def _rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.lit(float(max_copies)) / (1 + F.exp(-tilt * size))


def solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """One row per source with its ``tilt``, by safeguarded Newton steps.

    ``counts`` has ``source``, ``size`` and the number ``n`` of documents. A step that
    leaves the bracket known to hold the root is replaced by the bracket's middle.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    state = (targets.where("source_size > 0")
             .join(counts.groupBy(F.col("source").alias("s")).agg(
                 (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean")),
                 F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .select("source", "target", "mean", F.lit(0.0).alias("tilt"),
                     F.lit(-MAX_TILT).alias("low"), F.lit(MAX_TILT).alias("high"),
                     F.lit(math.inf).alias("error")).checkpoint())
    for _ in range(MAX_STEPS):
        x = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), x, max_copies)
        sums = (counts.join(state.select(F.col("source").alias("s"), "mean", "tilt"),
                            F.col("source").eqNullSafe(F.col("s")))
                .groupBy("source").agg(
                    F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                    F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / max_copies)).alias("slope"))
                .withColumnRenamed("source", "s"))
        miss = F.col("target") - F.col("words")
        low = F.when(miss > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss <= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + miss / F.col("slope")
        # Doubling away from 0 reaches far roots as fast as halving finds near ones.
        middle = (F.when((low >= 0) & (high == MAX_TILT), low * 2 + 1)
                  .when((high <= 0) & (low == -MAX_TILT), high * 2 - 1).otherwise((low + high) / 2))
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high) \
            & (F.abs(newton) <= 4 * F.abs(F.col("tilt")) + 4)
        error = F.abs(miss) / F.greatest("target", F.lit(1.0))
        done = error <= TOLERANCE
        state = (state.drop("error").join(sums, F.col("source").eqNullSafe(F.col("s")))
                 .select("source", "target", "mean",
                         F.when(done, F.col("tilt")).when(inside, newton)
                         .otherwise(F.least(middle, F.lit(MAX_TILT))).alias("tilt"),
                         low.alias("low"), high.alias("high"), error.alias("error")).checkpoint())
        if (state.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("source", "mean", "tilt")


def _round_thresholds(flips: DataFrame, tilts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the threshold at which rounded copies come closest to its target.

    ``flips`` has one row per possible copy: its ``source``, its ``size`` and the tilt
    ``at`` which the copy appears. Each pass sums sizes in equal cells of the source's
    range and keeps the cell where the running sum crosses the target.
    """
    state = (tilts.join(targets.select(F.col("source").alias("s"), "target"),
                        F.col("source").eqNullSafe(F.col("s")))
             .select("source", "target", (F.col("tilt") - 1 - F.abs("tilt") / 4).alias("low"),
                     ((2 + F.abs("tilt") / 2) / ROUNDING_CELLS).alias("step")).checkpoint())
    for turn in range(ROUNDING_PASSES):
        # Cell -1 lies below the range; what lies above it can't matter.
        cell = F.greatest(F.lit(-1), F.floor((F.col("at") - F.col("low")) / F.col("step")))
        sums = (flips.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                .withColumn("cell", cell).where(F.col("cell") < ROUNDING_CELLS)
                .groupBy("source", "cell").agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        cut = (sums.withColumn("running", running).withColumnRenamed("source", "s")
               .join(state, F.col("source").eqNullSafe(F.col("s")))
               .groupBy("source").agg(F.max(F.when(F.col("running") <= F.col("target"), F.col("cell"))).alias("full"),
                                      F.min(F.when(F.col("running") > F.col("target"), F.col("cell"))).alias("over"),
                                      F.max(F.when(F.col("running") <= F.col("target"), F.col("running"))).alias("below"),
                                      F.min(F.when(F.col("running") > F.col("target"), F.col("running"))).alias("above"))
               .withColumnRenamed("source", "s"))
        # The crossing cell, or the end of the range when nothing crosses inside it.
        at = F.when(F.col("over").isNull(), F.lit(ROUNDING_CELLS)).otherwise(F.greatest("over", F.lit(0)))
        if turn == ROUNDING_PASSES - 1:
            # Take the last crossing copy too if that comes closer.
            at += F.when(F.col("above") + F.coalesce("below", F.lit(0)) < 2 * F.col("target"), 1).otherwise(0)
        state = (state.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
                 .select("source", "target", (F.col("low") + at * F.col("step")).alias("low"),
                         (F.col("step") / ROUNDING_CELLS).alias("step")).checkpoint())
    return state.select("source", F.col("low").alias("threshold"))


def _appears(k: int, id: Column, size: Column, mean: Column, max_copies: int) -> Column:
    """The tilt from which a document is taken at least ``k`` times: where its rate passes
    ``k - u``, with ``u`` uniform by the hash of the id."""
    spread = F.pmod(F.xxhash64(F.coalesce(id.cast("string"), F.lit("")), F.lit("mix")), F.lit(1 << 40))
    part = (k - (spread + 0.5) / float(1 << 40)) / float(max_copies)
    return F.log(part / (1 - part)) * mean / size


def plan_mix(sizes: DataFrame, weights: list[float], share: float, max_copies: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``mean``, ``threshold``.

    ``sizes`` has ``id``, ``source`` and ``size``. Newton steps read counts per (source,
    size), so a source that holds a third of all rows costs no more than its number of sizes.
    """
    counts = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing_counts")
    targets = stored(source_targets(
        counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
        weights, share, max_copies), "mixing_targets")
    tilts = stored(solve_tilts(counts.where("size > 0"), targets, max_copies), "mixing_tilts")
    means = tilts.select(F.col("source").alias("s"), "mean")
    flips = (sizes.where("size > 0").join(means, F.col("source").eqNullSafe(F.col("s")))
             .select("source", "size", F.explode(F.array(*[
                 _appears(k, F.col("id"), F.col("size"), F.col("mean"), max_copies)
                 for k in range(1, max_copies + 1)])).alias("at")))
    thresholds = _round_thresholds(flips, tilts, targets).withColumnRenamed("source", "t")
    found = (means.join(thresholds, F.col("s").eqNullSafe(F.col("t"))))
    # Targets at the bound take every copy.
    threshold = F.when(F.col("target") >= F.col("source_size") * max_copies, F.lit(math.inf)).otherwise(F.col("threshold"))
    return stored(targets.join(found, F.col("source").eqNullSafe(F.col("s")), "left")
                  .select("source", "source_size", "target", "mean", threshold.alias("threshold")), "mixing_plan")


def _copies(plan_row: str, id: Column, size: Column, max_copies: int) -> Column:
    mean, threshold = F.col(f"{plan_row}.mean"), F.col(f"{plan_row}.threshold")
    taken = sum((F.when(_appears(k, id, size, mean, max_copies) <= threshold, 1).otherwise(0)
                 for k in range(1, max_copies + 1)), F.lit(0))
    return F.when(size > 0, taken).otherwise(0).cast("int")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select(F.col("source").alias("s"), F.struct("source_size", "target", "mean", "threshold").alias("plan"))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("s")))


def mix_sources(docs: DataFrame, weights: list[float], share: float, max_copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (words, its
    source's), ``copies`` (0 to ``max_copies``) and ``taken`` (``size * copies``), one row
    per input row. Rates are rounded with a hash of the id, so reruns agree; one threshold
    per source is then set so that the words taken come within about one document of the
    target. A source of empty texts has size and target 0 and its documents 0 copies. Null
    texts are empty, a null source is a source of its own, rows that repeat an id share
    its rounding, and other columns are ignored. Only narrow columns are shuffled.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mixing_sizes")
    mixed = _with_plan(sizes, plan_mix(sizes, weights, share, max_copies))
    return (mixed.withColumn("copies", _copies("plan", F.col("id"), F.col("size"), max_copies))
            .select(F.col("id").alias(id_col), "size", "plan.source_size", "plan.target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def repeat_documents(docs: DataFrame, weights: list[float], share: float, max_copies: int = 2,
                     id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it.

    All columns stay. Rows only meet the small plan per source, so texts stay where they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    plan = plan_mix(stored(rows.select("id", "source", "size"), "mixing_sizes"), weights, share, max_copies)
    copies = _copies("plan", F.col("id"), F.col("size"), max_copies)
    return (_with_plan(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
            .select("row.*"))
