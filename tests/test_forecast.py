"""Popularity forecasts: worked by hand, against the last value, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.plans.forecast import SHARES, forecasts

DAY = dt.date(2026, 3, 1)
SCHEMA = "entity string, id long, snapshot_date date, popularity double"


def rows_of(series: dict, entity: str = "movies") -> list:
    return [(entity, ident, DAY + dt.timedelta(days=age), float(value)) for ident, ages in series.items() for age, value in ages.items()]


def found(spark, rows: list, dates: int = 14) -> dict:
    result = forecasts(spark.createDataFrame(rows, SCHEMA), dates).collect()
    return {(r.entity, r.id, (r.target_date - DAY).days): (r.forecast, r.actual) for r in result}


def test_small_series(spark):
    # Title 1 rises steadily, so repeating the last value is best as soon as forecasts can be compared.
    rows = rows_of({1: {0: 10, 1: 20, 2: 30, 4: 40}, 2: {4: 7}, 3: {0: 5}})
    assert found(spark, rows) == {
        ("movies", 1, 1): (10, 20), ("movies", 1, 2): (pytest.approx(10 + SHARES[0] * 10), 30), ("movies", 1, 4): (30, 40),
        ("movies", 1, 5): (40, None), ("movies", 2, 5): (7, None)}
    assert set(found(spark, rows, dates=1)) == {("movies", 1, 4), ("movies", 1, 5), ("movies", 2, 5)}
    assert found(spark, []) == {}
