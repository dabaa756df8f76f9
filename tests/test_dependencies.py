"""Column dependencies against all column sets tried one by one, on made-up rows."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from cinelake.plans.dependencies import column_dependencies


def by_brute_force(names: list[str], rows: list[tuple], max_columns: int) -> set:
    found = set()
    for size in range(max_columns + 1):
        for members in combinations(range(len(names)), size):
            for target in set(range(len(names))) - set(members):
                seen = {}
                holds = all(seen.setdefault(tuple(row[i] for i in members), row[target]) == row[target] for row in rows)
                smaller = any(name == names[target] and set(by) < {names[i] for i in members} for by, name, _ in found)
                if rows and holds and not smaller:
                    found.add((tuple(names[i] for i in members), names[target], len(seen)))
    return found


@pytest.mark.parametrize("seed, shares", [(1, 1), (2, 4), (3, 64)])
def test_dependencies_equal_brute_force(spark, seed, shares):
    random = Random(seed)
    rows = []
    for _ in range(60):
        a, b, c = random.choice([None, 1, 2, 3]), random.choice(["x", "y", "", None]), random.randint(0, 9)
        rows.append((a, b, f"{a}{b}", c, None if c < 3 else c / 2, "same", b))
    names = ["a", "b", "both", "c", "half", "constant", "b again"]
    table = spark.createDataFrame(rows, "a int, b string, both string, c int, half double, constant string, `b again` string")
    found = {(tuple(r.determined_by), r.column_name, r.n_values) for r in column_dependencies(table, 3, shares).collect()}
    assert found == by_brute_force(names, rows, 3)
    assert {(("a", "b"), "both"), ((), "constant"), (("c",), "half")} <= {(by, name) for by, name, _ in found}


def test_nulls_of_different_columns_are_told_apart(spark):
    table = spark.createDataFrame([("x", None, 1), (None, "x", 2)], "a string, b string, c int")
    assert {(tuple(r.determined_by), r.column_name) for r in column_dependencies(table).collect()} == {
        ((x,), y) for x in "abc" for y in "abc" if x != y}


def test_empty_table_has_none(spark):
    assert column_dependencies(spark.createDataFrame([], "a int, b string")).count() == 0
