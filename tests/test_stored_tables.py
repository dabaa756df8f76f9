"""Jobs that rebuild stored tables: repair, late corrections and the import of page files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cinelake.plans import corrections, repair
from cinelake.plans.quality import silver_tests
from cinelake.plans.silver import backfill_catalog
from cinelake.sources.tables import read_feed_pages, read_silver
from fixtures import FEED_PAGES_SCHEMA, RUN_DATE, item, page_payload, page_row


def test_repaired_tables_pass_and_account_for_every_row(spark, data_root, scratch_dir):
    path = os.path.join(data_root, "odd")
    repair.replace_silver_tables(spark, path, scratch_dir, namespace="repaired")
    tables = {f"silver_{e}": spark.table(f"repaired.silver_{e}") for e in ("movies", "series")}
    assert all(row.passed for row in silver_tests(tables).collect())
    for name, table in tables.items():
        stored = read_silver(spark, path, name.removeprefix("silver_"))
        left = spark.table(f"repaired.{name}_set_aside").agg(F.sum("n_rows")).first()[0] or 0
        assert table.dtypes == stored.dtypes and table.count() + left == stored.count()
        assert not repair.repaired(table).select(*table.columns).exceptAll(table).count()


def test_corrections_turn_loaded_rows_into_current_ones(spark, data_root):
    pages = read_feed_pages(spark, os.path.join(data_root, "odd"))
    columns = [*corrections.KEYS, *corrections.VALUES]
    late = pages.where("CAST(fetched_at AS DATE) > snapshot_date")
    loaded, now = (backfill_catalog(p).withColumnRenamed("id", "content_id").select(*columns)
                   for p in (pages.where("CAST(fetched_at AS DATE) <= snapshot_date"), pages))
    found = corrections.late_corrections(pages)
    once = corrections.apply_corrections(loaded, found)
    assert late.count() and found.count()
    for rows in (once, corrections.apply_corrections(once, found)):
        assert not rows.exceptAll(now).count() and not now.exceptAll(rows).count()


def test_corrections_shuffle_page_texts_once(spark):
    def page(name, ids, version="v1", days_late=0):
        body = page_payload([item("movies", (i, f"Title {i}", "2020-01-05", 8.0, 50, 1.0, "en")) for i in ids])
        fetched = dt.datetime.combine(RUN_DATE + dt.timedelta(days=days_late), dt.time(6))
        return page_row("movies", name, body, version=version, fetched=fetched)

    rows = [page("popular", [1, 2]), page("popular", [2, 3], "v2", days_late=1), page("top_rated", [4])]
    found = corrections.late_corrections(spark.createDataFrame(rows, FEED_PAGES_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(file_path") == 1 and "SortMergeJoin" not in plan
    assert {(row.content_id, row.change) for row in found.collect()} == {(1, "removed"), (3, "added")}
