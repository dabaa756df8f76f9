"""Property tests: strict typing against a Python model of the rules, dedup laws, and
counts that must add up."""

from __future__ import annotations

import json
import os

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cinelake.operators.dedup import first_per_key
from cinelake.plans import bronze, marts, staging
from fixtures import page_row, write_tables

# JSON values of every kind a field may hold, made up for the test.
JSON_VALUE = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=8),
    st.lists(st.integers(0, 5), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)
MISSING = object()
FIELD = st.one_of(st.just(MISSING), JSON_VALUE)


def _expect_int(v, bits):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return v if lo <= v <= hi else None


def _expect_number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _expect(v, kind):
    if v is MISSING:
        return None
    if kind == "int64":
        return _expect_int(v, 64)
    if kind == "int32":
        return _expect_int(v, 32)
    if kind == "number":
        return _expect_number(v)
    if kind == "bool":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, str) else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD, FIELD, FIELD), min_size=1, max_size=30))
def test_typed_items_follow_the_json_rules(spark, tmp_path_factory, fields):
    items = []
    for ident, title, votes, popularity, adult in fields:
        it = {}
        for key, value in (("id", ident), ("title", title), ("vote_count", votes),
                           ("popularity", popularity), ("adult", adult)):
            if value is not MISSING:
                it[key] = value
        items.append(it)
    payload = json.dumps({"page": 1, "results": items})
    folder = write_tables(spark, str(tmp_path_factory.mktemp("typed")), [page_row("movies", "popular", payload)])
    got = sorted(bronze.bronze_items(spark, folder).collect(), key=lambda r: r.position)
    assert len(got) == len(items)
    for row, (ident, title, votes, popularity, adult) in zip(got, fields):
        assert row.id == _expect(ident, "int64")
        assert row.title == _expect(title, "str")
        assert row.vote_count == _expect(votes, "int32")
        expected_pop = _expect(popularity, "number")
        assert (row.popularity is None and expected_pop is None) or \
            abs(row.popularity - expected_pop) <= 1e-9 * max(1.0, abs(expected_pop))
        assert row.adult == _expect(adult, "bool")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(0, 1),
                          st.integers(1, 4), st.integers(1, 20)),
                min_size=1, max_size=60, unique_by=lambda r: (r[1], r[2], r[3])))
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "id int, l int, page int, pos int")
    once = first_per_key(df, ["id"], ["l", "page", "pos"], ["l", "page", "pos"])
    twice = first_per_key(once, ["id"], ["l", "page", "pos"], ["l", "page", "pos"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_language_counts_add_up_to_staged_rows(spark, data_root):
    src = os.path.join(data_root, "odd")
    langs = marts.dim_languages(spark, src)
    per_type = {r.content_type: r.n for r in langs.groupBy("content_type").agg(F.sum("nb_contenus").alias("n")).collect()}
    assert per_type["movie"] == staging.stg_movies(spark, src).count()
    assert per_type["series"] == staging.stg_series(spark, src).count()
    top = marts.fct_top_content(spark, src)
    ranks = {r.content_type: (r.lo, r.hi, r.n) for r in top.groupBy("content_type").agg(
        F.min("rank_by_type").alias("lo"), F.max("rank_by_type").alias("hi"), F.count(F.lit(1)).alias("n")).collect()}
    assert all(lo == 1 and hi == n for lo, hi, n in ranks.values())


DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13),
              st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1, 2100), st.integers(1, 12), st.integers(1, 31)),
    st.builds(lambda y, m, d, s: f"{y:04d}-{m:02d}-{d:02d}{s}", st.integers(1900, 2100), st.integers(1, 12),
              st.integers(1, 28), st.sampled_from([" ", "T10:00:00", " 10:00:00", "\n", "Z"])),
    st.text(max_size=12),
)


def _python_strict_date(text: str):
    import datetime as dt
    import re
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text.startswith("0000"):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=60))
def test_strict_dates_match_the_calendar(spark, texts):
    from cinelake.functions.text_dates import strict_date
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", strict_date(F.col("t")).alias("d")).collect()}
    assert got == {i: _python_strict_date(t) for i, t in enumerate(texts)}
