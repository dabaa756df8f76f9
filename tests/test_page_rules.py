"""Rules for odd pages and reruns, on small pages made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from cinelake.plans import audit, bronze, silver, sketches
from cinelake.sources import pages as P

DAY = dt.date(2026, 1, 6)
ITEM = {"id": 1, "title": "A", "vote_count": 50, "release_date": "2020-01-01", "vote_average": 7.5}
GOOD = json.dumps({"results": [ITEM]})


def feed(spark, *pages):
    rows = [(f"raw/movies/{name}/2026-01-06/page_{n}.json", f"v{n}", DAY, "movies", name, n,
             dt.datetime(2026, 1, 6, 5), body) for n, (name, body) in enumerate(pages, 1)]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.createDataFrame(rows, "file_path string, version_id string, snapshot_date date, entity string, "
                                       "list_name string, page int, fetched_at timestamp, payload string")


def test_a_page_is_exactly_one_json_value(spark):
    bodies = {GOOD: None, "\n " + GOOD + " \n": None, GOOD + GOOD: "invalid_json", GOOD + " x": "invalid_json",
              GOOD + "]": "invalid_json", GOOD + ",1": "invalid_json", GOOD + ',"end"]': "invalid_json", "": "blank",
              GOOD[:-1]: "invalid_json", '{"results": [{"id": 4, "id": 5}]}': None, "{}": "no_results"}
    pages = feed(spark, *[("popular", body) for body in bodies])
    found = {r.payload: r.reason for r in bronze.corrupt_pages(P.current_versions(pages)).collect()}
    assert found == {body: reason for body, reason in bodies.items() if reason}
    ids = {r.page: r.id for r in P.current_item_ids(pages).collect()}
    assert ids == {1: 1, 2: 1, 10: 5}


def test_silver_reads_the_two_lists_only(spark):
    other = json.dumps({"results": [ITEM | {"id": 2}]})
    pages = feed(spark, ("popular", GOOD), ("top_rated", GOOD), ("upcoming", other))
    assert [r.id for r in silver.clean_entity(pages, "movies", DAY).collect()] == [1]


def test_audits_read_the_two_lists_only(spark):
    pages = feed(spark, ("popular", GOOD), ("top_rated", GOOD), ("upcoming", GOOD))
    assert [(r.list_name, r.reason) for r in audit.quarantine(pages).collect()] == [("top_rated", "duplicate")]
    assert [r.n_items for r in audit.reconcile(pages, DAY).orderBy("entity").collect()] == [2, 0]


def test_lists_without_ids_keep_their_row(spark):
    pages = feed(spark, ("popular", '{"results": [{"id": null}, {"id": "7"}]}'))
    assert [r.approx_titles for r in sketches.distinct_titles(P.current_item_ids(pages)).collect()] == [0.0]


def test_missing_lists(spark):
    pages = feed(spark, ("popular", GOOD))
    feeds = spark.createDataFrame([("a", "movies", "popular"), ("b", "movies", "top_rated")],
                                  "feed_key string, entity string, list_name string")
    assert [(r.snapshot_date, r.feed_key) for r in bronze.missing_lists(pages, feeds).collect()] == [(DAY, "b")]


def test_page_texts_are_not_shuffled_for_counts(spark, data_root):
    for job in (bronze.ingestion_stats, bronze.page_contract_check, bronze.short_pages):
        plan = job(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
        combined = [line for line in plan.splitlines() if "Aggregate" in line]
        assert combined and not any("payload" in line for line in combined)
