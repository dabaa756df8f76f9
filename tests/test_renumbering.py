"""Renumbered titles against all pairs compared one by one, on made-up titles."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from cinelake.plans import renumbering
from cinelake.sources import pages as P
from fixtures import FEED_PAGES_SCHEMA, RUN_DATE, item, page_payload, page_row


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def one_to_one(spans: list) -> set:
    found = []
    for old in spans:
        for new in spans:
            if old.entity == new.entity and old["last"] < new["first"] and old.release_date == new.release_date:
                distance = edits(old.title, new.title)
                if distance * 5 <= max(len(old.title), len(new.title)):
                    found.append((distance, (new["first"] - old["last"]).days, old.id, new.id, old.entity))
    taken, olds, news = set(), set(), set()
    for distance, _, old, new, entity in sorted(found):
        if (entity, old) not in olds and (entity, new) not in news:
            olds.add((entity, old))
            news.add((entity, new))
            taken.add((entity, old, new, distance))
    return taken


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_equal_brute_force(spark, seed):
    random = Random(seed)
    rows = []
    for number in range(260):
        title = "".join(random.choices("abé ", k=random.choice([1, 2, 3, 4, 5, 6, 10, 11, 15, 20])))
        if number % 3 and rows:      # like an earlier one
            letters = list(random.choice(rows)[4])
            for _ in range(random.randint(0, 4)):
                letters[random.randrange(len(letters))] = random.choice(["", "x", "ab"])
                letters = list("".join(letters)) or ["y"]
            title = "".join(letters)
        first = RUN_DATE + dt.timedelta(days=random.randint(0, 9))
        rows.append((random.choice(["movies", "series"]), number, first, first + dt.timedelta(days=random.randint(0, 4)), title, dt.date(2000, 1, random.randint(1, 2))))
    spans = spark.createDataFrame(rows, "entity string, id long, first date, last date, title string, release_date date")
    found = {(r.entity, r.old_id, r.new_id, r.distance) for r in renumbering.best_pairs(renumbering.candidates(spans)).collect()}
    assert found == one_to_one(spans.collect()) and len(found) > 20


def test_latest_listing_names_a_title(spark):
    def page(age, title, date="2020-01-05", ident=1, name="popular"):
        return page_row("movies", name, page_payload([item("movies", (ident, title, date, 8.0, 50, 1.0, "en"))]), day=RUN_DATE - dt.timedelta(days=age))

    rows = [page(5, "Old name"), page(3, " The  LONG Road\n"), page(3, "Other", name="top_rated"), page(1, "The long roads", ident=2),
            page(1, "A remake of the same name", ident=3, name="top_rated"), page(0, "the long road", "2021-01-05", ident=4), page(0, None, ident=5, name="top_rated")]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    items = P.page_items(P.current_versions(spark.createDataFrame(rows, FEED_PAGES_SCHEMA)))
    spans = renumbering.title_spans(items)
    assert {(r.id, r.title) for r in spans.where(F.col("id").isin(1, 5)).collect()} == {(1, "the long road")}
    assert [tuple(r) for r in renumbering.best_pairs(renumbering.candidates(spans)).collect()] == [
        ("movies", 1, 2, RUN_DATE - dt.timedelta(days=3), RUN_DATE - dt.timedelta(days=1), 1)]
