"""Attach a per-key summary to many rows without letting a hot key fill one task.

A shuffle join sends every row of a key to one task. When one key holds a large share
of the rows (a title promoted onto every page, a page landed thousands of times) that
task does a large share of the join. Adaptive execution's skew-join splitting cannot
help when the summary side reuses the partitioning of the aggregate that built it, so
``attach_key_summary`` splits the keys explicitly, in one pass over the rows:

* hot keys hold at least ``total / max_hot_keys`` rows each, so there are at most
  ``max_hot_keys`` of them: their summaries are broadcast and looked up where the rows
  already are, and their rows get a deterministic salt that spreads them over many
  partitions of the shuffle that follows;
* the other keys join their summaries in that shuffle, where no key holds more than
  ``total / max_hot_keys`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import ensure_checkpoint_dir

MAX_HOT_KEYS = 10_000


def attach_key_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str], count_col: str,
                       spread_cols: Sequence[str], max_hot_keys: int = MAX_HOT_KEYS,
                       spread: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``summary`` on non-null ``keys``.

    ``summary`` has one row per key and ``count_col``, the number of rows of the key;
    it is pinned with a reliable checkpoint so that its total and its hot keys are read
    once. ``spread_cols`` identify a row (they seed the salt). Returns the columns of
    ``rows`` and of ``summary``.
    """
    keys = list(keys)
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    summary = summary.checkpoint(eager=True)
    total = summary.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(1, -(-total // max_hot_keys))
    values = [c for c in summary.columns if c not in keys]
    hot = summary.where(F.col(count_col) >= threshold).select(
        *keys, *[F.col(c).alias(f"_h_{c}") for c in values])
    cold = summary.where(F.col(count_col) < threshold).select(
        *keys, F.lit(0).alias("_salt"), *[F.col(c).alias(f"_c_{c}") for c in values])
    n = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = rows.join(F.broadcast(hot), keys, "left")
    is_hot = F.col(f"_h_{count_col}").isNotNull()
    salt = F.when(is_hot, F.pmod(F.xxhash64(*spread_cols), F.lit(n)) + 1).otherwise(F.lit(0))
    joined = tagged.withColumn("_salt", salt).join(cold, [*keys, "_salt"], "left")
    out = joined.select(*[F.col(c) for c in rows.columns],
                        *[F.coalesce(F.col(f"_h_{c}"), F.col(f"_c_{c}")).alias(c) for c in values])
    return out.where(F.col(count_col).isNotNull())
