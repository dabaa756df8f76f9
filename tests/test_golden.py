"""The golden catalogue end to end: ingestion counts, silver, marts and checks."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.plans import bronze, marts, quality, silver
from cinelake.operators.quality import table_tests
from cinelake.sources import pages as P
from fixtures import RUN_DATE, golden_pages, item, page_payload, page_row, write_tables


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, folder, golden_pages())
    movies = silver.clean_movies(spark, folder, RUN_DATE)
    series = silver.clean_series(spark, folder, RUN_DATE)
    movies.write.mode("overwrite").parquet(f"{folder}/silver_movies.parquet")
    series.write.mode("overwrite").parquet(f"{folder}/silver_series.parquet")
    return folder


def test_ingestion_counts(spark, golden_dir):
    rows = {(r.feed_key, r.is_total): (r.n_pages, r.n_items)
            for r in bronze.ingestion_stats(spark, golden_dir).collect()}
    assert rows[("movies_popular", False)] == (1, 6)
    assert rows[("movies_top_rated", False)] == (1, 7)
    assert rows[("series_popular", False)] == (1, 2)
    assert rows[("series_top_rated", False)] == (1, 2)
    assert rows[(None, True)] == (4, 17)


def test_silver_rows(spark, golden_dir):
    movies = {r.id: r for r in silver.clean_movies(spark, golden_dir, RUN_DATE).collect()}
    series = {r.id: r for r in silver.clean_series(spark, golden_dir, RUN_DATE).collect()}
    assert sorted(movies) == [1, 2, 3, 7, 8, 9, 10]
    assert sorted(series) == [1, 2, 3]
    # Popular wins the dedup: movie 1 keeps 100 votes, movie 4 keeps 9 votes and is dropped.
    assert movies[1].vote_count == 100
    assert movies[2].release_date is None and movies[7].release_date is None
    assert movies[1].release_date == dt.date(2020, 1, 5)
    assert movies[2].adult == 1 and movies[1].adult == 0
    assert movies[1].ingested_at == RUN_DATE and movies[1].content_type == "movie"
    assert series[1].content_type == "series"


def test_fct_top_content(spark, golden_dir):
    rows = marts.fct_top_content(spark, golden_dir).collect()
    got = [(r.content_type, r.content_id, r.rank_by_type) for r in rows]
    assert got == [("series", 1, 1), ("movie", 9, 1), ("movie", 7, 2), ("movie", 8, 3),
                   ("movie", 1, 4), ("series", 3, 2), ("movie", 2, 5)]


def test_dim_languages(spark, golden_dir):
    rows = marts.dim_languages(spark, golden_dir).collect()
    got = [(r.original_language, r.content_type, r.nb_contenus, r.pct_du_catalogue) for r in rows]
    assert got == [("en", "movie", 3, 42.86), ("fr", "movie", 2, 28.57), ("ko", "movie", 1, 14.29),
                   (None, "movie", 1, 14.29), ("en", "series", 2, 66.67), ("ko", "series", 1, 33.33)]


def test_silver_tests_pass(spark, golden_dir):
    assert all(r.passed for r in quality.silver_quality_tests(spark, golden_dir).collect())


def test_checks_on_raw_movie_items(spark, golden_dir):
    pages = spark.read.parquet(f"{golden_dir}/feed_pages.parquet").where("entity = 'movies'")
    items = P.typed_items(P.page_items(P.current_versions(pages)), id_bits=32)
    rows = {(r.column_name, r.check_name): r.failures
            for r in table_tests(items, "raw_movies", ["id", "title"], ["id"]).collect()}
    assert items.count() == 13
    assert rows[("id", "not_null")] == 1
    assert rows[("title", "not_null")] == 1
    assert rows[("id", "unique")] == 2


def test_single_item_page(spark, tmp_path):
    """A page whose only item has a title and a rating: one item, a contract failure,
    no silver row."""
    payload = page_payload([{"title": "Test Film", "vote_average": 8.5}])
    other = page_payload([item("movies", (5, "E", "2020-01-01", 7.0, 20, 1.0, "en"))])
    folder = write_tables(spark, str(tmp_path), [
        page_row("movies", "popular", payload), page_row("movies", "top_rated", other)])
    stats = {r.feed_key: r.n_items for r in bronze.ingestion_stats(spark, folder).collect()
             if not r.is_total}
    assert stats["movies_popular"] == 1
    contract = {r.list_name: r.n_failed for r in bronze.page_contract_check(spark, folder).collect()}
    assert contract == {"popular": 1, "top_rated": 0}
    assert [r.id for r in silver.clean_movies(spark, folder, RUN_DATE).collect()] == [5]


def test_ratings_are_exact_doubles_and_entities_never_merge(spark, golden_dir):
    series = {r.id: r for r in silver.clean_series(spark, golden_dir, RUN_DATE).collect()}
    movies = {r.id: r for r in silver.clean_movies(spark, golden_dir, RUN_DATE).collect()}
    # 7.3 as a 32-bit float would read back as 7.300000190734863.
    assert series[3].vote_average == 7.3
    # Movie 1 and series 1 share an id but are different titles.
    assert movies[1].title == "Alpha" and series[1].title == "Uno"
    top = {(r.content_type, r.content_id) for r in marts.fct_top_content(spark, golden_dir).collect()}
    assert ("movie", 1) in top and ("series", 1) in top
