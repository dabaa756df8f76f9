"""Keep one row per key, chosen by a priority, as an aggregate.

Both helpers are ``groupBy(key).agg(min|max(struct(priority..., values...)))``. An
aggregate is combined on the map side first, so a hot key (a promoted title on
every page, the group of null ids, a page landed hundreds of times) is reduced
inside each task before the shuffle instead of being sent whole to one reducer,
which a ``row_number`` window would do. Priorities must be unique within a key, or
the rows they tie must be identical, so the survivor is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], priority: Sequence[Column | str],
          values: Sequence[str], agg) -> DataFrame:
    prio = [F.col(p) if isinstance(p, str) else p for p in priority]
    prio_named = [c.alias(f"_p{i}") for i, c in enumerate(prio)]
    values = [v for v in values if v not in keys]
    packed = agg(F.struct(*prio_named, *[F.col(v) for v in values])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def first_per_key(df: DataFrame, keys: Sequence[str], priority: Sequence[Column | str],
                  values: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``priority`` (compared left to right)."""
    return _pick(df, keys, priority, values, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], priority: Sequence[Column | str],
                 values: Sequence[str]) -> DataFrame:
    """One row per key: the one with the largest ``priority``."""
    return _pick(df, keys, priority, values, F.max)
