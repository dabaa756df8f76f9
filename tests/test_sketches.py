"""The approximate summaries against brute-force exact answers and their stated bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cinelake.plans import sketches
from cinelake.plans.profiling import list_ids, raw_items

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_titles_within_five_percent(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    exact = {(r.snapshot_date, r.entity, r.list_name): r.n for r in
             list_ids(raw_items(spark, src)).groupBy("snapshot_date", "entity", "list_name")
             .agg(F.count_distinct("id").alias("n")).collect()}
    approx = {(r.snapshot_date, r.entity, r.list_name): r.approx_titles
              for r in sketches.approx_distinct_titles_daily(spark, src).collect()}
    # A list whose items all lack an id has a row too.
    lists = {(r.snapshot_date, r.entity, r.list_name) for r in
             raw_items(spark, src).select("snapshot_date", "entity", "list_name").distinct().collect()}
    assert approx.keys() == lists
    for key in lists:
        n = exact.get(key, 0)
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_titles_thresholds(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    ids = list_ids(raw_items(spark, src))
    counts = {(r.entity, r.id): r.n for r in ids.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals: dict = {}
    for (entity, _), n in counts.items():
        totals[entity] = totals.get(entity, 0) + n
    got = {(r.entity, r.id): r for r in sketches.approx_frequent_titles(spark, src).collect()}
    for key, n in counts.items():
        total = totals[key[0]]
        if n >= 0.01 * total:
            assert key in got
            assert abs(got[key].approx_items - n) <= 0.001 * total
            assert abs(got[key].share - got[key].approx_items / total) < 1e-12
        elif n < 0.009 * total:
            assert key not in got
    # Promoted titles fill far more than 1% of their entity's items.
    assert any(key[1] == 19 for key in got)
