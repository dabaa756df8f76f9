"""Benchmark passages in training texts, found through a positional inverted index.

The index holds the places of every benchmark word in every document, as posting lists
within each file. A window of benchmark words is looked up by its two rarest words: their
lists, each moved back by the word's offset in the window, meet where the window may begin.
The few places left are intersected with the lists of all the other words, so a match is
exact. Where the two rarest words stand close to each other but not as in the window, the
passage is a near match.

Everything runs on DataFrame functions; tables that are small by measured size are
broadcast by the optimizer, larger ones joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of digits, ASCII letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands behind the last word of each document, so that its place is the number of words.
END = ""


def words(text: Column) -> Column:
    """The text's words with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def item_places(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item``, ``place`` (from 0), ``word`` and ``term`` of every benchmark word.

    Items that repeat an id are one item with several texts; rows without an id are left out.
    """
    texts = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).distinct()
    return stored(texts.select("item", F.xxhash64("text").alias("version"), F.posexplode(words(F.col("text"))).alias("place", "word"))
                  .withColumn("term", F.xxhash64("word")), "benchmark_places")


def build_index(docs: DataFrame, places: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Posting lists of the benchmark's words: ``term``, ``row`` and ``place``.

    Each document row has a number of its own, ``row``, and an end posting whose place is its
    number of words; only that one has the document's ``id``.
    """
    spark = docs.sparkSession
    terms = stored(places.select("word", "term").distinct().unionByName(
        spark.range(1).select(F.lit(END).alias("word"), F.xxhash64(F.lit(END)).alias("term"))), "benchmark_terms")
    numbered = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    postings = (numbered.select("id", "row", F.posexplode(F.array_append(words(F.col("text")), F.lit(END))).alias("place", "word"))
                .join(terms, "word")
                .select("term", "row", "place", F.when(F.col("word") == END, F.col("id")).alias("id")))
    return stored(postings.sortWithinPartitions("term", "row", "place"), "positional_index")


def window_anchors(places: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window of ``window`` benchmark words.

    Columns ``item``, ``version``, ``first`` and ``second`` (places) and their terms. An item
    with fewer words is one window; a window of one word has it twice. Windows with a word
    that no document has are left out.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    text = Window.partitionBy("item", "version")
    ahead = text.orderBy("place").rowsBetween(0, window - 1)
    known = places.join(counts, "term", "left").select(
        "item", "version", "place", F.count("*").over(text).alias("length"),
        F.sort_array(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "place", "term")).over(ahead)).alias("rare"))
    second = F.coalesce(F.get("rare", 1), F.get("rare", 0))
    return (known.where((F.size("rare") == F.least("length", F.lit(window))) & (F.get("rare", 0)["postings"] > 0))
            .select("item", "version", F.get("rare", 0)["place"].alias("first"), F.get("rare", 0)["term"].alias("first_term"),
                    second["place"].alias("second"), second["term"].alias("second_term")).distinct())


def phrase_matches(index: DataFrame, places: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Document words inside an exact occurrence of a window: ``row``, ``place``, ``item``.

    A document and an item are laid over each other at a ``shift``; there, a stretch of at
    least ``window`` equal words is a match.
    """
    lists = index.select("term", "row", F.col("place").alias("at"))
    begun = (anchors.join(lists.withColumnRenamed("term", "first_term"), "first_term")
             .select("item", "version", "row", (F.col("at") - F.col("first")).alias("shift"), "second", "second_term").distinct())
    # Only the lists that are looked up take part in the joins on places.
    second = lists.join(anchors.select(F.col("second_term").alias("term")).distinct(), "term", "left_semi")
    met = (begun.withColumn("at", F.col("shift") + F.col("second"))
           .join(second.withColumnRenamed("term", "second_term"), ["second_term", "row", "at"])
           .select("item", "version", "row", "shift").distinct())
    met = stored(met, "benchmark_candidates")
    equal = (met.join(places.select("item", "version", "place", "term"), ["item", "version"])
             .withColumn("at", F.col("shift") + F.col("place"))
             .join(lists.join(met.select("row").distinct(), "row", "left_semi"), ["term", "row", "at"]))
    length = places.groupBy("item", "version").agg(F.count("*").alias("length"))
    overlay = Window.partitionBy("row", "item", "version", "shift").orderBy("place")
    full = (equal.join(length, ["item", "version"])
            .withColumn("complete", F.count("*").over(overlay.rangeBetween(1 - window, 0)) == F.least("length", F.lit(window))))
    return (full.withColumn("hit", F.max("complete").over(overlay.rangeBetween(0, window - 1)))
            .where("hit").select("row", F.col("at").alias("place"), "item"))


def near_matches(index: DataFrame, anchors: DataFrame, distance: int) -> DataFrame:
    """Where the two rarest words of a window stand at most ``distance`` words apart, in any
    order: ``row``, ``item`` and the number of such ``places`` of the first word.

    Places are compared within and next to blocks of ``distance`` words, so a word that is
    frequent in a long document doesn't meet all its occurrences.
    """
    near = F.floor(F.col("at") / (distance + 1))
    lists = index.select("term", "row", F.col("place").alias("at"), near.alias("block"))
    one = (anchors.where("first <> second").select("item", "first_term", "second_term").distinct()
           .join(lists.withColumnRenamed("term", "first_term"), "first_term")
           .withColumn("block", F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1))))
    other = (lists.select(F.col("term").alias("second_term"), "row", "block", F.col("at").alias("other"))
             .join(anchors.select("second_term").distinct(), "second_term", "left_semi"))
    return (one.join(other, ["second_term", "row", "block"])
            .where((F.abs(F.col("at") - F.col("other")) <= distance) & (F.col("at") != F.col("other")))
            .select("row", "item", "at").distinct()
            .groupBy("row", "item").agg(F.count("*").alias("places")))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, near_words: int = 3, id_col: str = "doc_id",
                       item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Benchmark items in every whole document.

    Per row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words inside an exact occurrence
    of ``window`` consecutive item words, or of a whole shorter item), ``items`` (ids with
    such occurrences, sorted as text), and ``near_items`` (number of items whose rarest words
    only stand within ``near_words`` of each other). Null and empty texts have no words; rows
    that repeat an id are searched each; items without words or id match nothing; other
    columns are ignored.
    """
    places = item_places(items, item_col, text_col)
    index = build_index(docs, places, id_col, text_col)
    anchors = stored(window_anchors(places, index, window), "benchmark_anchors")
    hits = stored(phrase_matches(index, places, anchors, window), "benchmark_hits")
    per_row = (hits.select("row", "place").distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
               .join(hits.select("row", F.col("item").cast("string").alias("item")).distinct().groupBy("row")
                     .agg(F.sort_array(F.collect_list("item")).alias("items")), "row"))
    close = (near_matches(index, anchors, near_words).join(hits.select("row", "item").distinct(), ["row", "item"], "left_anti")
             .groupBy("row").agg(F.count("*").alias("near_items")))
    ends = index.where(F.col("term") == F.xxhash64(F.lit(END))).select("row", F.col("id").alias(id_col), F.col("place").cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    return (ends.join(per_row, "row", "left").join(close, "row", "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", nothing).alias("items"),
                    F.coalesce("near_items", F.lit(0)).cast("long").alias("near_items")))
