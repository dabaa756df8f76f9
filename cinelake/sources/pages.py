"""From landed page versions to typed items.

Three steps, shared by every job that reads raw pages:

1. ``current_versions`` keeps, per ``file_path``, the version with the latest
   ``fetched_at`` (a tie goes to the greater ``version_id``). It is an aggregate
   (``max`` of a struct ordered by those two fields), so each map task first
   collapses its own versions of a path: a page re-landed by a retry storm, holding
   a large share of all rows, never lands in a single task.
2. ``page_items`` parses each current payload once into a VARIANT and explodes its
   ``results`` array, keeping the 1-based position.
3. ``typed_items`` reads the item fields with their JSON types enforced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import json_values as J
from cinelake.schemas import ITEM_KEYS, ITEM_KINDS, LIST_PRIORITY
from cinelake.session import ensure_checkpoint_dir

PAGE_META = ["snapshot_date", "entity", "list_name", "page", "fetched_at", "version_id"]


def distinct_versions(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (file_path, version_id): identical repeated rows count once.

    Rows equal in file_path and version_id are copies, so any of them will do; an
    aggregate keeps the dedup combinable on the map side.
    """
    rest = [c for c in columns if c not in ("file_path", "version_id")]
    if not rest:
        return pages.select("file_path", "version_id").distinct()
    return (pages.groupBy("file_path", "version_id")
            .agg(F.max(F.struct(*rest)).alias("_v"))
            .select("file_path", "version_id", *[F.col(f"_v.{c}").alias(c) for c in rest]))


def current_versions(pages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per file_path: its latest version (latest fetched_at, then greater version_id).

    ``columns`` limits what is carried (``payload`` is by far the widest column, so
    jobs that only need page metadata leave it out and the scan never reads it).
    """
    columns = list(columns) if columns is not None else PAGE_META + ["payload"]
    rest = [c for c in columns if c not in ("file_path", "fetched_at", "version_id")]
    winner = F.max(F.struct("fetched_at", "version_id", *rest)).alias("_v")
    out = [c for c in ["fetched_at", "version_id", *rest] if c in columns]
    return (pages.groupBy("file_path").agg(winner)
            .select("file_path", *[F.col(f"_v.{c}").alias(c) for c in out]))


def without_superseded(pages: DataFrame, most: int = 250_000) -> DataFrame:
    """``pages`` without superseded versions; copies of a current version stay.

    Only pages with several versions need a look, so their current versions are sent to all
    tasks if there are at most ``most``, and page texts are not shuffled.
    """
    version = F.struct("fetched_at", "version_id")
    ensure_checkpoint_dir(pages.sparkSession)
    contested = (pages.groupBy("file_path").agg(F.max(version).alias("_newest"), F.min(version).alias("_oldest"))
                 .where("_newest <> _oldest").select("file_path", "_newest").checkpoint())
    few = contested.count() <= most
    return (pages.join(F.broadcast(contested) if few else contested, "file_path", "left")
            .where(F.col("_newest").isNull() | (version == F.col("_newest"))).select(pages.columns))


def current_facts(pages: DataFrame, **facts: Column) -> DataFrame:
    """Current page versions with facts drawn from their payload instead of the payload.

    Facts are computed per version, before the current one is chosen, so page texts are
    never shuffled. Superseded versions are parsed too; they are few.
    """
    narrow = pages.select("file_path", *PAGE_META, *[fact.alias(name) for name, fact in facts.items()])
    return current_versions(narrow, [*PAGE_META, *facts])


def current_item_ids(pages: DataFrame) -> DataFrame:
    """``position`` and 64-bit ``id`` of every item of every current page, with page
    metadata: what ``typed_items`` reads as id, without shuffling page texts."""
    ids = F.transform(results_array(F.col("payload")), lambda item: J.as_integer(J.json_member(item, "id")))
    keep = ["snapshot_date", "entity", "list_name", "page", "fetched_at"]
    return (current_facts(pages, ids=ids).select(*keep, F.posexplode("ids").alias("_pos", "id"))
            .select(*keep, (F.col("_pos") + 1).alias("position"), "id"))


def results_array(payload: Column) -> Column:
    """``payload.results`` as ARRAY<VARIANT>; null for invalid JSON or a missing or
    non-array ``results``."""
    return F.try_variant_get(J.parse_json(payload), "$.results", "array<variant>")


def page_items(current: DataFrame, keep: Sequence[str] = ("snapshot_date", "entity", "list_name",
                                                          "page", "fetched_at")) -> DataFrame:
    """One row per entry of each page's ``results``: ``item`` (VARIANT) and ``position`` from 1.

    Pages whose payload is not valid JSON or has no results array give no rows.
    """
    exploded = current.select(*keep, F.posexplode(results_array(F.col("payload"))).alias("_pos", "item"))
    return exploded.select(*keep, (F.col("_pos") + 1).alias("position"), "item")


def item_value(entity: Column, column: str) -> Column:
    """The VARIANT member holding common column ``column`` for the row's entity."""
    movie_key = ITEM_KEYS["movies"][column]
    series_key = ITEM_KEYS["series"][column]
    item = F.col("item")
    movie = J.json_member(item, movie_key) if movie_key else F.lit(None).cast("variant")
    series = J.json_member(item, series_key) if series_key else F.lit(None).cast("variant")
    if movie_key == series_key:
        return movie
    return F.when(entity == "movies", movie).when(entity == "series", series)


def typed_items(items: DataFrame, id_bits: int = 64,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Typed item columns next to the item's page metadata.

    A member that is missing, JSON null or of another JSON type reads as null. ``id``
    must be an integer literal within ``id_bits`` bits and ``vote_count`` within 32
    bits; ``"12"`` and ``12.0`` both read as null. Series read ``name``,
    ``original_name`` and ``first_air_date`` as the common title and date columns;
    ``adult`` is null for series. Texts are kept exactly as sent.
    """
    wanted = list(columns) if columns is not None else list(ITEM_KINDS)
    entity = F.col("entity")
    typed_cols = []
    for name in wanted:
        kind = ITEM_KINDS[name]
        if name == "id" and id_bits == 32:
            kind = "integer32"
        typed_cols.append(J.typed(item_value(entity, name), kind).alias(name))
    meta = [c for c in items.columns if c != "item"]
    return items.select(*meta, *typed_cols)


def list_priority(list_name: Column) -> Column:
    """Dedup rank of a list: popular first, then top_rated, then any other list."""
    expr = F.when(list_name == "popular", F.lit(LIST_PRIORITY["popular"]))
    return expr.when(list_name == "top_rated", F.lit(LIST_PRIORITY["top_rated"])).otherwise(F.lit(9))


# ---------------------------------------------------------------------------
# DuckDB SQL for the same three steps, an independent statement used to test the jobs above.
# Tables are read as views named after them (feed_pages, feeds, silver_movies, ...).

def typed_value_sql(kind: str, key: str) -> str:
    """DuckDB expression reading member ``key`` of ``item`` as column kind ``kind``."""
    path = f"'$.{key}'"
    jt = f"json_type(item, {path})"
    raw = f"json_extract(item, {path})"
    if kind == "integer":
        return (f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({raw} AS HUGEINT) "
                f"<= 9223372036854775807 THEN TRY_CAST({raw} AS BIGINT) END")
    if kind == "integer32":
        return (f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({raw} AS HUGEINT) "
                f"BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST({raw} AS INTEGER) END")
    if kind == "number":
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({raw} AS DOUBLE) END"
    if kind == "boolean":
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN TRY_CAST({raw} AS BOOLEAN) END"
    if kind == "string":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(item, {path}) END"
    raise ValueError(kind)


def item_column_sql(column: str, id_bits: int, alias: str | None = None) -> str:
    """DuckDB expression reading common item column ``column`` of the row's entity."""
    kind = ITEM_KINDS[column]
    if column == "id" and id_bits == 32:
        kind = "integer32"
    movie_key, series_key = ITEM_KEYS["movies"][column], ITEM_KEYS["series"][column]
    movie = typed_value_sql(kind, movie_key) if movie_key else "NULL"
    series = typed_value_sql(kind, series_key) if series_key else "NULL"
    return (f"CASE WHEN entity = 'movies' THEN {movie} WHEN entity = 'series' THEN {series} END "
            f"AS {alias or column}")


def _sql_typed_items(id_bits: int) -> str:
    cols = ",\n    ".join(item_column_sql(c, id_bits) for c in ITEM_KINDS)
    return ("SELECT snapshot_date, entity, list_name, page, position, fetched_at,\n    "
            f"{cols}\n  FROM raw_items")


# Current version of every page: latest fetched_at, then greater version_id.
CURRENT_PAGES_SQL = """current_pages AS (
  SELECT file_path, version_id, snapshot_date, entity, list_name, page, fetched_at, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path
                                     ORDER BY fetched_at DESC, version_id DESC) AS rn
        FROM feed_pages)
  WHERE rn = 1
),
page_docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM current_pages
)"""

# Entries of results of every current page, position from 1.
RAW_ITEMS_SQL = CURRENT_PAGES_SQL + """,
raw_items AS (
  SELECT snapshot_date, entity, list_name, page, fetched_at,
         unnest(arr) AS item, generate_subscripts(arr, 1) AS position
  FROM (SELECT *, CAST(json_extract(doc, '$.results') AS JSON[]) AS arr
        FROM page_docs WHERE json_type(doc, '$.results') = 'ARRAY')
)"""

# Typed items, ids as 64-bit integer literals.
TYPED_ITEMS_SQL = RAW_ITEMS_SQL + f""",
typed_items AS (
  {_sql_typed_items(64)}
)"""

# Typed items as the clean rule reads them, ids as 32-bit integer literals.
CLEAN_ITEMS_SQL = RAW_ITEMS_SQL + f""",
clean_items AS (
  {_sql_typed_items(32)}
)"""

# Strict yyyy-MM-dd calendar date of a text column, else null.
def strict_date_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND {text} NOT LIKE '0000%' THEN TRY_CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END")


LIST_PRIORITY_SQL = "CASE list_name WHEN 'popular' THEN 0 WHEN 'top_rated' THEN 1 ELSE 9 END"
