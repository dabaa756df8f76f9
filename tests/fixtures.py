"""Small hand-built catalogue pages for tests.

Every title, number and page below is made up for the tests; they exercise the
clean rules (dedup order, inclusive thresholds, null handling, strict dates, text
cuts) on rows whose expected results can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json

RUN_DATE = dt.date(2026, 5, 6)

FEED_PAGES_SCHEMA = ("file_path string, version_id string, snapshot_date date, entity string, "
                     "list_name string, page int, fetched_at timestamp, payload string")

FEEDS_ROWS = [
    ("movies_popular", "movies", "popular", "/movie/popular", "raw/movies/popular", 3, "fr-FR"),
    ("movies_top_rated", "movies", "top_rated", "/movie/top_rated", "raw/movies/top_rated", 3, "fr-FR"),
    ("series_popular", "series", "popular", "/tv/popular", "raw/series/popular", 3, "fr-FR"),
    ("series_top_rated", "series", "top_rated", "/tv/top_rated", "raw/series/top_rated", 3, "fr-FR"),
]
FEEDS_SCHEMA = ("feed_key string, entity string, list_name string, endpoint string, folder string, "
                "max_pages int, language string")

# (id, title, date text, rating, votes, popularity, language) per list, in page order.
GOLDEN = {
    ("movies", "popular"): [
        (1, "Alpha", "2020-01-05", 8.5, 100, 50.0, "en"),
        (2, "Bêta", "", 7.0, 10, 20.0, "fr"),
        (3, "Gamma", "2019-03-01", 6.9, 500, 90.0, "en"),
        (4, "Delta", "2018-07-14", 9.0, 9, 10.0, "ja"),
        (None, "No id", "2020-01-01", 8.0, 50, 5.0, "en"),
        (6, None, "2020-01-01", 8.0, 50, 5.0, "en"),
    ],
    ("movies", "top_rated"): [
        (1, "Alpha", "2020-01-05", 8.5, 101, 51.0, "en"),
        (4, "Delta", "2018-07-14", 9.0, 10, 10.0, "ja"),
        (7, "Eta", "2020-02-30", 8.5, 40, 60.0, None),
        (8, "Theta", "2001-09-09", 8.5, 40, 60.0, "en"),
        (9, "Iota", "2010-10-10", 8.5, 30, None, "fr"),
        (10, "Kappa", "2011-11-11", None, 30, 1.0, "ko"),
        (11, "Mu", "2012-12-12", 8.0, None, 1.0, "en"),
    ],
    ("series", "popular"): [
        (1, "Uno", "2021-04-01", 9.1, 200, 30.0, "ko"),
        (2, "Dos", "2022-05-02", 5.0, 15, 80.0, "en"),
    ],
    ("series", "top_rated"): [
        (1, "Uno", "2021-04-01", 9.1, 200, 30.0, "ko"),
        (3, "Tres", "2015-06-03", 7.3, 12, 2.0, "en"),
    ],
}


def item(entity: str, row, adult: bool = False) -> dict:
    ident, title, date_text, rating, votes, pop, lang = row
    out = {"id": ident, "overview": "Une histoire.", "vote_average": rating, "vote_count": votes,
           "popularity": pop, "original_language": lang}
    if entity == "movies":
        out.update({"title": title, "original_title": title, "release_date": date_text,
                    "adult": adult, "video": False})
    else:
        out.update({"name": title, "original_name": title, "first_air_date": date_text,
                    "origin_country": ["FR"]})
    return out


def page_payload(items: list, page: int = 1) -> str:
    return json.dumps({"page": page, "results": items, "total_pages": 1,
                       "total_results": len(items)}, indent=2, ensure_ascii=False)


def page_row(entity: str, list_name: str, payload: str, page: int = 1, day: dt.date = RUN_DATE,
             version: str = "v1", fetched: dt.datetime | None = None) -> tuple:
    fetched = fetched or dt.datetime.combine(day, dt.time(6, 0))
    path = f"raw/{entity}/{list_name}/{day.isoformat()}/page_{page}.json"
    return (path, version, day, entity, list_name, page, fetched, payload)


def golden_pages() -> list[tuple]:
    rows = []
    for (entity, list_name), items in GOLDEN.items():
        payload = page_payload([item(entity, r, adult=(entity == "movies" and r[0] == 2))
                                for r in items])
        rows.append(page_row(entity, list_name, payload))
    return rows


def write_tables(spark, folder: str, pages: list[tuple], silver: dict | None = None) -> str:
    """Write ``feed_pages`` (and ``feeds``, optional silver tables) as Parquet under ``folder``."""
    spark.createDataFrame(pages, FEED_PAGES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/feed_pages.parquet")
    spark.createDataFrame(FEEDS_ROWS, FEEDS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/feeds.parquet")
    for name, df in (silver or {}).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
