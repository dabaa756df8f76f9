"""The raw layer under landing, expiry and interrupted writes, on made-up page versions."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.plans import bronze, raw_upkeep
from cinelake.sinks.versioned import CommitConflict
from fixtures import FEED_PAGES_SCHEMA, RUN_DATE, page_row


def landed(spark, *ages: int, list_name: str = "popular"):
    """Versions of page 1 of one list, landed ``ages`` days before the run date."""
    rows = [page_row("movies", list_name, f"body {age}", version=f"v{age}",
                     fetched=dt.datetime.combine(RUN_DATE - dt.timedelta(days=age), dt.time(6))) for age in ages]
    return spark.createDataFrame(rows + rows[:1], FEED_PAGES_SCHEMA)      # the first is listed twice


def bodies(layer):
    return sorted(r.payload for r in layer.read().collect())


def test_expired_versions_are_gone_for_readers(spark, scratch_dir):
    layer = raw_upkeep.raw_table(spark, f"{scratch_dir}/raw")
    assert bodies(layer) == []
    pages = landed(spark, 91, 90, 89, 1, 0, -1)
    raw_upkeep.land_and_expire(pages, layer, RUN_DATE)
    assert bodies(layer) == ["body 0", "body 1", "body 89"]
    kept = {r.version_id for r in bronze.retention(pages, RUN_DATE).where("NOT expired AND age_days >= 0").collect()}
    assert {r.version_id for r in layer.read().collect()} == kept
    first = layer.listing()
    raw_upkeep.land_and_expire(pages, layer, RUN_DATE)
    assert layer.listing() == first       # nothing to land or expire: no new state
    raw_upkeep.land_and_expire(pages, layer, RUN_DATE + dt.timedelta(days=1))
    assert bodies(layer) == ["body -1", "body 0", "body 1"]
    assert [folder.rsplit("=")[-1] for folder in layer.unlisted_folders()] == [str(RUN_DATE - dt.timedelta(days=89))]
    # A reader that holds an older state still finds it whole.
    assert layer.read(listing=first).count() == 3


def test_a_write_stopped_halfway_changes_nothing(spark, scratch_dir, monkeypatch):
    layer = raw_upkeep.raw_table(spark, f"{scratch_dir}/raw")
    raw_upkeep.land_and_expire(landed(spark, 3), layer, RUN_DATE)

    def stop(*_):
        raise RuntimeError("stopped before the new state was published")

    with monkeypatch.context() as patch:
        patch.setattr(type(layer), "publish", stop)
        with pytest.raises(RuntimeError):
            raw_upkeep.land_and_expire(landed(spark, 3, 2), layer, RUN_DATE)
    assert bodies(layer) == ["body 3"]
    raw_upkeep.land_and_expire(landed(spark, 3, 2), layer, RUN_DATE)
    assert bodies(layer) == ["body 2", "body 3"]


def test_only_one_of_two_writers_publishes(spark, scratch_dir):
    layer = raw_upkeep.raw_table(spark, f"{scratch_dir}/raw")
    before = layer.listing()
    layer.publish(before, [])
    with pytest.raises(CommitConflict):
        layer.publish(before, [])
    assert layer.listing().number == 1


def test_daily_log_counts_pages_that_leave_and_return(spark):
    pages = landed(spark, 100, 95, 5).unionByName(landed(spark, 95, list_name="top_rated"))
    day = {age: RUN_DATE - dt.timedelta(days=age) for age in (100, 95, 10, 5)}
    assert [tuple(r) for r in raw_upkeep.daily_log(pages, RUN_DATE).orderBy("day").collect()] == [
        (day[100], 1, 0, 1, 1), (day[95], 2, 0, 3, 2), (day[10], 0, 1, 2, 2), (day[5], 1, 2, 1, 1)]
