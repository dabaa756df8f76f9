"""Catalogue definitions: item fields, table columns and rule constants."""

from __future__ import annotations

# Rule constants of the clean job and the marts.
ITEMS_PER_PAGE = 20            # items on a full page; list position = (page - 1) * 20 + position
MIN_VOTES = 10                 # silver keeps vote_count >= 10
MIN_RATING = 7.0               # top content keeps vote_average >= 7.0
MAX_TEXT_CHARS = 2000          # strings are cut to 2000 code points before loading
RAW_RETENTION_DAYS = 90        # raw page versions expire at 90 days of age

# Which list wins the dedup of one entity's items: popular before top_rated.
LIST_PRIORITY = {"popular": 0, "top_rated": 1}

ENTITY_CONTENT_TYPE = {"movies": "movie", "series": "series"}

# Payload key read for each common item column, per entity.
# Series name their title fields differently and carry no adult flag.
ITEM_KEYS = {
    "movies": {
        "id": "id", "title": "title", "original_title": "original_title",
        "overview": "overview", "release_date_text": "release_date",
        "vote_average": "vote_average", "vote_count": "vote_count",
        "popularity": "popularity", "adult": "adult",
        "original_language": "original_language",
    },
    "series": {
        "id": "id", "title": "name", "original_title": "original_name",
        "overview": "overview", "release_date_text": "first_air_date",
        "vote_average": "vote_average", "vote_count": "vote_count",
        "popularity": "popularity", "adult": None,
        "original_language": "original_language",
    },
}

# JSON type each common item column must have; anything else reads as null.
ITEM_KINDS = {
    "id": "integer", "title": "string", "original_title": "string",
    "overview": "string", "release_date_text": "string",
    "vote_average": "number", "vote_count": "integer32",
    "popularity": "number", "adult": "boolean", "original_language": "string",
}

# Declared payload fields per entity, in declared order (used by field profiling).
DECLARED_FIELDS = {
    "movies": ["id", "title", "original_title", "overview", "release_date",
               "vote_average", "vote_count", "popularity", "adult", "original_language"],
    "series": ["id", "name", "original_name", "overview", "first_air_date",
               "vote_average", "vote_count", "popularity", "original_language"],
}

# Keys the first item of a page must hold for the page contract, per entity.
PAGE_CONTRACT_KEYS = {
    "movies": ["title", "vote_average", "popularity"],
    "series": ["name"],
}

RAW_PAGE_COLUMNS = ["file_path", "version_id", "snapshot_date", "entity", "list_name",
                    "page", "fetched_at", "payload"]

BRONZE_ITEM_COLUMNS = [
    "snapshot_date", "entity", "list_name", "page", "position", "id", "title",
    "original_title", "overview", "release_date_text", "vote_average", "vote_count",
    "popularity", "adult", "original_language", "fetched_at",
]

SILVER_MOVIE_COLUMNS = [
    "id", "title", "original_title", "overview", "release_date", "vote_average",
    "vote_count", "popularity", "adult", "original_language", "ingested_at", "content_type",
]
SILVER_SERIES_COLUMNS = [c for c in SILVER_MOVIE_COLUMNS if c != "adult"]

STAGING_COLUMNS = [
    "title", "original_title", "overview", "release_date", "vote_average", "vote_count",
    "popularity", "original_language", "content_type", "ingested_at",
]

TOP_CONTENT_COLUMNS = [
    "content_id", "title", "content_type", "vote_average", "vote_count", "popularity",
    "release_date", "original_language", "ingested_at", "rank_by_type",
]
