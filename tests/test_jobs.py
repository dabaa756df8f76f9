"""Job behaviour: refresh idempotence and stop on failed tests, date selection,
retention boundaries, edge-case pages and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinelake.plans import bronze, marts, refresh, silver
from fixtures import RUN_DATE, golden_pages, item, page_payload, page_row, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_twice_gives_same_tables(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    first = refresh.run_daily_refresh(spark, src, warehouse_dir=scratch_dir)
    rows1, langs1 = _rows(first.top_content), _rows(first.languages)
    second = refresh.run_daily_refresh(spark, src, warehouse_dir=scratch_dir)
    assert _rows(second.top_content) == rows1
    assert _rows(second.languages) == langs1
    assert first.rows_loaded == second.rows_loaded
    assert sum(first.items_per_list.values()) > 0
    assert all(t.passed for t in first.tests)


def test_refresh_stops_before_marts_on_failed_test(spark, data_root, scratch_dir, monkeypatch):
    src = os.path.join(data_root, "sf0.001")
    real = refresh.silver_tests

    def failing(tables):
        return real(tables).withColumn("passed", F.lit(False))

    monkeypatch.setattr(refresh, "silver_tests", failing)
    with pytest.raises(refresh.QualityError):
        refresh.run_daily_refresh(spark, src, warehouse_dir=scratch_dir)
    assert os.path.isdir(f"{scratch_dir}/silver/silver_movies")
    assert not os.path.exists(f"{scratch_dir}/mart/fct_top_content")


def test_only_requested_date_and_missing_date(spark, tmp_path):
    earlier = RUN_DATE - dt.timedelta(days=1)
    other = [page_row(e, ln, page_payload([item(e, (99, "Old", "2000-01-01", 9.0, 99, 1.0, "en"))]),
                      day=earlier) for e in ("movies", "series") for ln in ("popular", "top_rated")]
    folder = write_tables(spark, str(tmp_path), golden_pages() + other)
    ids = {r.id for r in silver.clean_movies(spark, folder, RUN_DATE).collect()}
    assert 99 not in ids and 1 in ids
    assert {r.id for r in silver.clean_movies(spark, folder, earlier).collect()} == {99}
    with pytest.raises(ValueError):
        silver.clean_movies(spark, folder, RUN_DATE + dt.timedelta(days=1)).collect()
    backfill = silver.backfill_silver_movies(spark, folder)
    assert {r.snapshot_date for r in backfill.collect()} == {RUN_DATE, earlier}


def test_retention_boundary(spark, tmp_path):
    as_of = RUN_DATE
    rows = [page_row("movies", "popular", "{}", page=p, day=as_of - dt.timedelta(days=d),
                     fetched=dt.datetime.combine(as_of - dt.timedelta(days=d), dt.time(12)))
            for p, d in ((1, 89), (2, 90), (3, 0))]
    folder = write_tables(spark, str(tmp_path), rows)
    got = {r.file_path.rsplit("/", 1)[1]: (r.age_days, r.expired)
           for r in bronze.raw_retention(spark, folder, as_of).collect()}
    assert got == {"page_1.json": (89, False), "page_2.json": (90, True), "page_3.json": (0, False)}


def test_edge_case_pages(spark, tmp_path):
    # Titles, ids and page bodies below are made up for the test, including the
    # deliberately cut-off, blank and error bodies.
    long_overview = "é" * 2500
    items = [
        {**item("movies", (1, "  Padded  ", "2019-3-7", 8.0, 20, 3.0, "EN")), "overview": long_overview,
         "unknown_field": {"nested": 1}},
        item("movies", (3000000000, "Big id", "2020-01-01", 8.0, 20, 3.0, "en")),
        {**item("movies", (5, "", "2020-01-01", 8.0, 20, 3.0, "en")), "vote_average": "7,5"},
        {**item("movies", (6, "Float votes", "2020-01-01", 8.0, 20, 3.0, "en")), "vote_count": 20.0},
    ]
    pages = [
        page_row("movies", "popular", page_payload(items)),
        page_row("movies", "popular", page_payload([]), page=2),
        page_row("movies", "popular", '{"page": 3, "results": [{"id": 1', page=3),
        page_row("movies", "popular", "   ", page=4),
        page_row("movies", "popular", '{"success": false, "status_code": 25}', page=5),
        page_row("movies", "top_rated", page_payload([item("movies", (9, "T", "", 7.0, 10, 1.0, "fr"))])),
    ]
    folder = write_tables(spark, str(tmp_path), pages)
    rows = {r.id: r for r in silver.clean_movies(spark, folder, RUN_DATE).collect()}
    assert sorted(rows) == [1, 5, 9]
    assert rows[1].title == "  Padded  " and rows[1].original_language == "EN"
    assert rows[1].release_date is None and len(rows[1].overview) == 2000
    assert rows[5].title == "" and rows[5].vote_average is None
    reasons = {r.page: r.reason for r in bronze.corrupt_page_quarantine(spark, folder).collect()}
    assert reasons == {2: "empty_results", 3: "invalid_json", 4: "blank", 5: "no_results"}
    stats = {r.feed_key: (r.n_pages, r.n_items)
             for r in bronze.ingestion_stats(spark, folder).collect() if not r.is_total}
    assert stats["movies_popular"] == (5, 4)
    failed = {r.list_name: r.n_failed for r in bronze.page_contract_check(spark, folder).collect()}
    assert failed == {"popular": 4, "top_rated": 0}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    clean = silver.clean_movies(spark, src, "2026-05-06")
    plan = _plan(clean)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "PushedFilters: [IsNotNull(entity), IsNotNull(snapshot_date), EqualTo(entity,movies)" in plan \
        or "EqualTo(snapshot_date" in plan
    versions = _plan(bronze.page_versions_report(spark, src))
    assert "payload" not in versions.split("ReadSchema:")[1].split("\n")[0]
    top = _plan(marts.fct_top_content(spark, src))
    assert "BroadcastHashJoin" in top or "BroadcastExchange" in top


def test_hot_key_plans_combine_map_side(spark, data_root, monkeypatch):
    """Dedups on keys that can be hot (a re-landed page, a promoted title, null ids)
    must aggregate partially before their shuffle and never use a window on those keys.
    Steps that a job checkpoints count as part of its plan."""
    from cinelake.plans import audit, lists, profiling
    src = os.path.join(data_root, "sf0.01")
    current = _plan(bronze.land_raw_snapshot(spark, src))
    assert "partial_max" in current and "Window" not in current
    clean = _plan(silver.clean_movies(spark, src, "2026-05-06"))
    assert "partial_min" in clean and "Window" not in clean
    versions = _plan(bronze.page_versions_report(spark, src))
    assert "count(distinct" not in versions.lower()
    frame, steps = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df, *args, **kwargs):
        steps.append(_plan(df))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", noted)
    for job in (profiling.pagination_drift, lists.daily_list_positions, audit.item_quarantine):
        steps.clear()
        plan = "\n".join([_plan(job(spark, src)), *steps])
        assert "Window" not in plan
        assert "partial_" in plan


def test_refresh_publishes_views_and_marts(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.001")
    result = refresh.run_daily_refresh(spark, src, warehouse_dir=scratch_dir)
    assert spark.table("staging.stg_movies").count() == result.rows_loaded["silver_movies"]
    assert spark.table("staging.stg_series").columns[0] == "series_id"
    assert spark.table("mart.fct_top_content").count() == result.top_content.count()
    assert spark.table("mart.dim_languages").count() > 0


def test_list_movement_worked_by_hand(spark):
    from cinelake.plans import lists
    day = [None] + [dt.date(2026, 1, d) for d in (1, 2, 5)]
    pos = spark.createDataFrame(
        [(day[d], "movies", "popular", i, p, 1) for d, i, p in [(1, 7, 1), (1, 8, 2), (2, 8, 1), (3, 7, 3), (3, 8, 4)]],
        "snapshot_date date, entity string, list_name string, id long, list_position int, n_occurrences long")
    moved = {(r.snapshot_date.day, r.id): (r.prev_snapshot_date and r.prev_snapshot_date.day, r.prev_position, r.change)
             for r in lists.movement(pos).collect()}
    # Title 7 missed a date, so its return has no previous position.
    assert moved == {(1, 7): (None, None, None), (1, 8): (None, None, None), (2, 8): (1, 2, 1),
                     (5, 7): (2, None, None), (5, 8): (2, 1, -3)}
    counts = sorted((r.snapshot_date.day, r.n_titles, r.n_entered, r.n_exited) for r in lists.entries_exits(pos).collect())
    assert counts == [(1, 2, 2, 0), (2, 1, 0, 1), (5, 2, 1, 0)]


def test_staging_views_over_stored_silver(spark, data_root):
    from cinelake.plans import staging
    src = os.path.join(data_root, "odd")
    names = staging.publish_staging(spark, src, namespace="staging_odd")
    assert names == ["staging_odd.stg_movies", "staging_odd.stg_series"]
    assert _rows(spark.table(names[0])) == _rows(staging.stg_movies(spark, src))
    assert _rows(spark.table(names[1])) == _rows(staging.stg_series(spark, src))


def test_marts_published_as_tables(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "odd")
    names = marts.publish_marts(spark, src, scratch_dir, namespace="mart_odd")
    assert _rows(spark.table(names[0])) == _rows(marts.fct_top_content(spark, src))
    assert _rows(spark.table(names[1])) == _rows(marts.dim_languages(spark, src))


def test_refresh_stops_when_a_list_is_missing(spark, tmp_path, scratch_dir):
    pages = [p for p in golden_pages() if not (p[3] == "series" and p[4] == "top_rated")]
    folder = write_tables(spark, str(tmp_path), pages)
    with pytest.raises(ValueError, match="series"):
        refresh.run_daily_refresh(spark, folder, RUN_DATE, warehouse_dir=scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/silver/silver_movies")


def test_short_pages(spark, tmp_path):
    # Made-up pages: page 1 of movies/popular came back with 5 items, page 2 is full,
    # page 3 (the last) is partial; movies/top_rated page 1 is a cut-off body.
    def items(n, base):
        return [item("movies", (base + i, f"T{base + i}", "2020-01-01", 7.0, 20, 1.0, "en")) for i in range(n)]
    pages = [
        page_row("movies", "popular", page_payload(items(5, 0), 1), page=1),
        page_row("movies", "popular", page_payload(items(20, 100), 2), page=2),
        page_row("movies", "popular", page_payload(items(3, 200), 3), page=3),
        page_row("movies", "top_rated", '{"page": 1, "results": [', page=1),
        page_row("movies", "top_rated", page_payload(items(20, 300), 2), page=2),
    ]
    folder = write_tables(spark, str(tmp_path), pages)
    got = sorted((r.list_name, r.page, r.n_items, r.last_page) for r in bronze.short_pages(spark, folder).collect())
    assert got == [("popular", 1, 5, 3), ("top_rated", 1, 0, 2)]


def test_missing_pages(spark, tmp_path):
    # Made-up landings: pages 1, 3 and 6 of one list (page 3 twice, page 6 broken).
    pages = [page_row("movies", "popular", page_payload([], p), page=p) for p in (1, 3, 6)]
    pages.append(page_row("movies", "popular", page_payload([], 3), page=3, version="v2",
                          fetched=dt.datetime(2026, 5, 6, 9, 0)))
    pages[2] = page_row("movies", "popular", "", page=6)
    pages.append(page_row("series", "popular", page_payload([], 1), page=1))
    folder = write_tables(spark, str(tmp_path), pages)
    got = sorted((r.entity, r.page) for r in bronze.missing_pages(spark, folder).collect())
    assert got == [("movies", 2), ("movies", 4), ("movies", 5)]
