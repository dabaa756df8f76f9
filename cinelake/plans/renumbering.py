"""Titles that left the lists and came back under a new id.

Two ids are compared when they share the release date and a rare pair of letters: titles that
differ in few letters have most pairs in common, so one of the rarest pairs of each must be
shared. Of the pairs close enough, the best are taken one to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text_dates import strict_date
from cinelake.operators.dedup import first_per_key
from cinelake.plans.profiling import raw_items
from cinelake.session import ensure_checkpoint_dir
from cinelake.sources import pages as P

MAX_PERCENT = 20        # letters that may differ, of the longer title's length


def title_spans(items: DataFrame) -> DataFrame:
    """Per entity and id: first and last date on any list, and the comparable ``title`` and
    ``release_date`` of its latest listing. Ids without both are left out."""
    typed = P.typed_items(items, columns=["id", "original_title", "release_date_text"]).where(F.col("id").isNotNull())
    latest = first_per_key(typed, ["entity", "id"], [-F.unix_date("snapshot_date"), P.list_priority(F.col("list_name")), F.col("page"), F.col("position")],
                           ["original_title", "release_date_text"])
    seen = typed.groupBy("entity", "id").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    title = F.trim(F.regexp_replace(F.lower("original_title"), r"(?U)\s+", " "))
    return (latest.join(seen, ["entity", "id"])
            .select("entity", "id", "first", "last", title.alias("title"), strict_date(F.col("release_date_text")).alias("release_date"))
            .where((F.col("title") != "") & F.col("release_date").isNotNull()))


def letter_pairs(title: Column) -> Column:
    """The pairs of neighbouring letters with a mark at both ends, repeats numbered."""
    marked = F.concat(F.lit("\x02"), title, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(title) + 1), lambda i: F.substring(marked, i, F.lit(2)))
    return F.transform(pairs, lambda pair, i: F.concat(pair, F.size(F.filter(F.slice(pairs, 1, i + 1), lambda p: p == pair)).cast("string")))


def candidates(spans: DataFrame, max_percent: int = MAX_PERCENT) -> DataFrame:
    """Pairs of ids, the second first seen after the first was last seen, with equal release
    dates and titles at most ``max_percent`` of the longer one's length apart.

    An edit changes at most two letter pairs. So titles at most n edits apart share one of
    their 2n + 1 rarest pairs each, and only those are joined.
    """
    pairs = spans.select("entity", "id", "release_date", F.char_length("title").alias("length"), F.explode(letter_pairs(F.col("title"))).alias("pair"))
    rare = pairs.groupBy("pair").agg(F.count("*").alias("titles"))
    edits = F.floor(F.floor(F.col("length") * 100 / (100 - max_percent)) * max_percent / 100)      # to the longest title in reach
    keys = (pairs.join(rare, "pair").groupBy("entity", "id", "release_date", "length").agg(F.sort_array(F.collect_list(F.struct("titles", "pair"))).alias("pairs"))
            .select("entity", "id", "release_date", F.explode(F.slice("pairs", F.lit(1), (2 * edits + 1).cast("int"))).alias("key"))
            .select("entity", "id", "release_date", F.col("key.pair").alias("pair")))
    keyed = keys.join(spans.drop("release_date"), ["entity", "id"])
    old = keyed.select("entity", "release_date", "pair", F.col("id").alias("old_id"), F.col("last").alias("old_last"), F.col("title").alias("old_title"))
    new = keyed.select("entity", "release_date", "pair", F.col("id").alias("new_id"), F.col("first").alias("new_first"), F.col("title").alias("new_title"))
    distance = F.levenshtein("old_title", "new_title")
    longer = F.greatest(F.char_length("old_title"), F.char_length("new_title"))
    return (old.join(new, ["entity", "release_date", "pair"]).where(F.col("old_last") < F.col("new_first")).withColumn("distance", distance)
            .where(F.col("distance") * 100 <= longer * max_percent)
            .select("entity", "old_id", "new_id", "old_last", "new_first", "distance").distinct())


def best_pairs(found: DataFrame) -> DataFrame:
    """Pairs taken one to one: by distance, then days in between, then ids.

    Each round takes every pair that is the best left for both its ids, as taking them one by
    one in order would, and drops the pairs that share an id with it.
    """
    ensure_checkpoint_dir(found.sparkSession)
    order = F.struct("distance", F.datediff("new_first", "old_last").alias("days"), "old_id", "new_id")
    left, taken = found.withColumn("order", order).checkpoint(), None
    while not left.isEmpty():
        by_old = left.groupBy("entity", "old_id").agg(F.min("order").alias("best_old"))
        by_new = left.groupBy("entity", "new_id").agg(F.min("order").alias("best_new"))
        best = (left.join(by_old, ["entity", "old_id"]).join(by_new, ["entity", "new_id"])
                .where((F.col("order") == F.col("best_old")) & (F.col("order") == F.col("best_new"))).select(left.columns).checkpoint())
        taken = best if taken is None else taken.unionByName(best)
        left = (left.join(best.select("entity", "old_id"), ["entity", "old_id"], "left_anti")
                .join(best.select("entity", "new_id"), ["entity", "new_id"], "left_anti").select(left.columns).checkpoint())
    return (left if taken is None else taken).select("entity", "old_id", "new_id", "old_last", "new_first", "distance")


def renumbered_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return best_pairs(candidates(title_spans(raw_items(spark, source_dir)).checkpoint()))
