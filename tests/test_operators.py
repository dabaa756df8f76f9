"""Operator properties: distributed ranking, skew-safe dedup, current versions."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import  strategies as st
from pyspark.sql import functions as F

from cinelake.operators.dedup import first_per_key
from cinelake.sources import pages as P

ROW = st.tuples(st.sampled_from(["movie", "series"]), st.integers(1, 60),
                st.one_of(st.none(), st.sampled_from([7.0, 7.5, 8.0, 9.9])),
                st.one_of(st.none(), st.sampled_from([0.0, 1.5, 20.0])))


def test_first_per_key_ignores_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 19, 19, 19]), rnd.randint(0, 1), rnd.randint(1, 9), i, f"t{i}")
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, l int, page int, pos int, title string")
    prio = ["l", "page", "pos"]
    one = first_per_key(df.repartition(1), ["id"], prio, ["title", "pos"]).collect()
    many = first_per_key(df.repartition(13), ["id"], prio, ["title", "pos"]).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
    best = {}
    for r in rows:
        key = r[0]
        if key not in best or (r[1], r[2], r[3]) < (best[key][1], best[key][2], best[key][3]):
            best[key] = r
    assert {r.id: r.title for r in one} == {k: v[4] for k, v in best.items()}


def test_current_versions_hot_page(spark):
    base = dt.datetime(2026, 4, 20, 6, 0)
    rows = [("raw/movies/popular/2026-04-20/page_1.json", f"v{i:04d}", dt.date(2026, 4, 20),
             "movies", "popular", 1, base + dt.timedelta(minutes=i % 50), f"body{i}")
            for i in range(3000)]
    rows += [("raw/movies/popular/2026-04-20/page_2.json", "a", dt.date(2026, 4, 20), "movies",
              "popular", 2, base, "x"),
             ("raw/movies/popular/2026-04-20/page_2.json", "b", dt.date(2026, 4, 20), "movies",
              "popular", 2, base, "y")]
    df = spark.createDataFrame(rows, "file_path string, version_id string, snapshot_date date, "
                                     "entity string, list_name string, page int, "
                                     "fetched_at timestamp, payload string").repartition(9)
    got = {r.file_path: (r.version_id, r.payload) for r in P.current_versions(df).collect()}
    latest = max((r for r in rows if r[5] == 1), key=lambda r: (r[6], r[1]))
    assert got["raw/movies/popular/2026-04-20/page_1.json"] == (latest[1], latest[7])
    # Same landing time: the greater version id wins.
    assert got["raw/movies/popular/2026-04-20/page_2.json"] == ("b", "y")


def test_attach_key_summary_matches_a_plain_join(spark):
    from cinelake.operators.skew import attach_key_summary
    rnd = random.Random(11)
    # Key 19 holds a third of the rows; the others hold one to three each.
    rows = [(19 if i % 3 == 0 else rnd.randint(100, 1500), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, i long")
    summary = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("i").alias("first_i"))
    got = attach_key_summary(df, summary, ["k"], "n", spread_cols=["i"], max_hot_keys=50)
    want = df.join(summary, "k")
    assert sorted(map(tuple, got.select("k", "i", "n", "first_i").collect())) == \
        sorted(map(tuple, want.select("k", "i", "n", "first_i").collect()))
