"""Silver columns that determine others: equal values in the first mean equal values in the second.

They show which columns identify a row, and which repeat what another already says. A set of
columns is searched only if it can still tell something new: once ``id`` determines ``title``,
neither ``id`` with another column is tried for ``title``, nor any set that holds both.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.quality import SILVER_TABLES
from cinelake.sources.tables import read_silver

MAX_COLUMNS = 2     # columns that determine another together
SHARES = 64         # candidates are first tried on one in so many of their values


def _digest(column: str) -> Column:
    """16 bytes that stand for the value; null is a value of its own."""
    return F.coalesce(F.unhex(F.md5(F.col(f"`{column}`").cast("string").cast("binary"))), F.unhex(F.lit("00" * 16)))


def _differing(digests: DataFrame, sets: Sequence[tuple[int, ...]], shares: int) -> dict[tuple[int, ...], tuple[int, set[int]]]:
    """Per set of columns: its number of different values, and the columns that differ within one.

    With ``shares`` above 1, only one in so many values of each set is looked at, with all
    its rows. A column that differs there is settled; one that doesn't needs a full look.
    """
    def tried(number: int, members: tuple[int, ...]) -> str:
        own = ", ".join(f"c{i}" for i in members) or "X''"
        return f"CASE WHEN pmod(xxhash64({own}), {shares}) = 0 THEN named_struct('set', {number}, 'value', md5(concat({own}))) END"

    columns = range(len(digests.columns))
    hashes = [F.xxhash64(f"c{i}").alias(f"h{i}") for i in columns]      # fixed width, so values are compared without sorting
    entries = (digests.select(*hashes, F.explode(F.expr(f"array({', '.join(tried(n, members) for n, members in enumerate(sets))})")).alias("entry"))
               .where(F.col("entry").isNotNull()).select("entry.*", *[f"h{i}" for i in columns]))
    values = entries.groupBy("set", "value").agg(*[(F.min(f"h{i}") != F.max(f"h{i}")).alias(f"d{i}") for i in columns])
    # One row per set of columns, whatever the table's size.
    found = values.groupBy("set").agg(F.count("*").alias("n"), *[F.max(f"d{i}").alias(f"d{i}") for i in columns]).collect()
    return {sets[row["set"]]: (row["n"], {i for i in columns if row[f"d{i}"]}) for row in found}


def column_dependencies(rows: DataFrame, max_columns: int = MAX_COLUMNS, shares: int = SHARES) -> DataFrame:
    """Every column and the smallest sets of up to ``max_columns`` others that determine it.

    ``determined_by`` is empty for a column with one value only. ``n_values`` is the number of
    different values of the set. Nulls equal each other. An empty table has no dependencies.
    Values are compared by 64-bit hashes within each value of a set.
    """
    names = rows.columns
    digests = rows.select(*[_digest(name).alias(f"c{i}") for i, name in enumerate(names)])
    found: list[tuple[tuple[int, ...], int, int]] = []
    for size in range(max_columns + 1):
        wanted = {}
        for members in combinations(range(len(names)), size):
            known = {target for by, target, _ in found if set(by) <= set(members)}
            if known.isdisjoint(members) and len(known) + size < len(names):
                wanted[members] = set(range(len(names))) - known - set(members)
        if wanted and size and shares > 1:
            for members, (_, differing) in _differing(digests, list(wanted), shares).items():
                wanted[members] -= differing
        wanted = {members: targets for members, targets in wanted.items() if targets}
        if wanted:
            for members, (n, differing) in sorted(_differing(digests, list(wanted), 1).items()):
                found += [(members, target, n) for target in sorted(wanted[members] - differing)]
    return rows.sparkSession.createDataFrame(
        [([names[i] for i in by], names[target], n) for by, target, n in found],
        "determined_by array<string>, column_name string, n_values long")


def silver_column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dependencies within each stored silver table."""
    tables = [column_dependencies(read_silver(spark, source_dir, entity)).select(F.lit(name).alias("table_name"), "*")
              for name, entity in SILVER_TABLES]
    return tables[0].unionByName(tables[1])
