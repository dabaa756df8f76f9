"""Item profiling: field type errors, key drift, date failures, long texts, value
conflicts between listings, and repeated titles within a list.

All of them read the items of the current page versions and reduce them with
partial aggregates; an entity-level profile is one aggregate grouped by entity,
then unpivoted into one row per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import json_values as J
from cinelake.functions.text_dates import is_strict_date
from cinelake.schemas import DECLARED_FIELDS, ITEMS_PER_PAGE, MAX_TEXT_CHARS
from cinelake.sources import pages as P
from cinelake.sources.pages import RAW_ITEMS_SQL, TYPED_ITEMS_SQL, strict_date_sql, typed_value_sql
from cinelake.sources.tables import read_feed_pages

# JSON kind each declared payload field must hold (dates are plain strings here).
FIELD_KINDS = {
    "id": "integer", "vote_count": "integer32", "vote_average": "number",
    "popularity": "number", "adult": "boolean",
    "title": "string", "name": "string", "original_title": "string",
    "original_name": "string", "overview": "string", "release_date": "string",
    "first_air_date": "string", "original_language": "string",
}


def raw_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items (VARIANT) of every current page version, with page metadata."""
    return P.page_items(P.current_versions(read_feed_pages(spark, source_dir)))


def item_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the same items, for jobs that need nothing else."""
    return P.current_item_ids(read_feed_pages(spark, source_dir))


def _per_entity(agg_cols: list, rows_by_entity: dict[str, list], items: DataFrame) -> DataFrame:
    wide = items.groupBy("entity").agg(*agg_cols)
    parts = []
    for entity, rows in rows_by_entity.items():
        parts.append(wide.where(F.col("entity") == entity)
                     .select("entity", F.explode(F.array(*rows)).alias("_r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "_r.*")


def field_state(value, kind: str):
    """missing, null, wrong_type or ok for one member of an item."""
    return (F.when(value.isNull(), F.lit("missing"))
            .when(J.is_json_null(value), F.lit("null"))
            .when(~J.has_kind(value, kind), F.lit("wrong_type"))
            .otherwise(F.lit("ok")))


def field_errors(items: DataFrame) -> DataFrame:
    """Per entity and declared field: object items, and how many lack the field, hold
    null, or hold a value of the wrong JSON type.

    Each object item is classified once per declared field of its entity into a
    (field, state) pair; one aggregate then counts states per entity and field.
    """
    item = F.col("item")
    objects = items.where(J.json_kind(item).startswith("OBJECT")).select("entity", "item")
    per_entity = [
        F.when(F.col("entity") == entity, F.array(*[
            F.struct(F.lit(f).alias("field"), field_state(J.json_member(item, f), FIELD_KINDS[f]).alias("state"))
            for f in fields]))
        for entity, fields in DECLARED_FIELDS.items()]
    states = objects.select("entity", F.explode(F.coalesce(*per_entity)).alias("_s"))
    counts = (states.groupBy("entity", F.col("_s.field").alias("field"))
              .agg(F.count(F.lit(1)).alias("n_items"),
                   F.count_if(F.col("_s.state") == "missing").alias("n_missing"),
                   F.count_if(F.col("_s.state") == "null").alias("n_null"),
                   F.count_if(F.col("_s.state") == "wrong_type").alias("n_wrong_type")))
    # Every declared field is reported, with zeros when an entity has no object item.
    declared = items.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("entity"), F.lit(f).alias("field"))
        for e, fields in DECLARED_FIELDS.items() for f in fields])).alias("_d")).select("_d.*")
    return (declared.join(counts, ["entity", "field"], "left")
            .select("entity", "field",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_items", "n_missing", "n_null", "n_wrong_type")]))


def item_field_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return field_errors(raw_items(spark, source_dir))


def key_profile(items: DataFrame) -> DataFrame:
    spark = items.sparkSession
    objects = items.where(J.json_kind(F.col("item")).startswith("OBJECT")).select(
        "entity", "snapshot_date", "item")
    keys = objects.lateralJoin(spark.tvf.variant_explode(F.col("item").outer()))
    return (keys.groupBy("entity", F.col("key").alias("key_name"))
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.min("snapshot_date").alias("first_snapshot_date"),
                 F.max("snapshot_date").alias("last_snapshot_date"))
            .select("entity", "key_name", F.col("n_items").cast("long"),
                    "first_snapshot_date", "last_snapshot_date"))


def item_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_profile(raw_items(spark, source_dir))


def date_failures(items: DataFrame) -> DataFrame:
    text = J.as_string(P.item_value(F.col("entity"), "release_date_text"))
    dated = items.select("entity", text.alias("date_text"))
    bad = dated.where(F.col("date_text").isNotNull() & (F.col("date_text") != "")
                      & ~is_strict_date(F.col("date_text")))
    return bad.groupBy("entity", "date_text").agg(F.count(F.lit(1)).cast("long").alias("n_items"))


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_failures(raw_items(spark, source_dir))


def long_texts(items: DataFrame, max_chars: int = MAX_TEXT_CHARS) -> DataFrame:
    fields = ["title", "original_title", "overview"]
    typed = P.typed_items(items, columns=fields)
    aggs = []
    for f in fields:
        n = F.char_length(F.col(f))
        aggs += [F.count(F.col(f)).alias(f"{f}__n"), F.count_if(n > max_chars).alias(f"{f}__over"),
                 F.coalesce(F.max(n), F.lit(0)).alias(f"{f}__max")]
    rows = [F.struct(F.lit(f).alias("field"), F.col(f"{f}__n").cast("long").alias("n_items"),
                     F.col(f"{f}__over").cast("long").alias("n_over"),
                     F.col(f"{f}__max").cast("int").alias("max_length")) for f in fields]
    found = _per_entity(aggs, {"movies": rows, "series": rows}, typed)
    zeros = items.sparkSession.createDataFrame(
        [(e, f) for e in ("movies", "series") for f in fields], "entity string, field string")
    return (zeros.join(found, ["entity", "field"], "left")
            .select("entity", "field",
                    *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
                      for c, t in (("n_items", "long"), ("n_over", "long"), ("max_length", "int"))]))


def long_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return long_texts(raw_items(spark, source_dir))


def value_conflicts(items: DataFrame) -> DataFrame:
    typed = P.typed_items(items, columns=["id", "vote_average", "vote_count", "popularity"])
    typed = typed.where(F.col("id").isNotNull())
    figures = ["vote_average", "vote_count", "popularity"]
    aggs = [F.count(F.lit(1)).alias("n_items")]
    for f in figures:
        aggs += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}"),
                 F.count(f).alias(f"_nn_{f}")]
    grouped = typed.groupBy("snapshot_date", "entity", "id").agg(*aggs)
    differs = F.lit(False)
    for f in figures:
        some_null = F.col(f"_nn_{f}") < F.col("n_items")
        some_value = F.col(f"_nn_{f}") > 0
        differs = differs | (some_null & some_value) | (F.col(f"min_{f}") != F.col(f"max_{f}"))
    return (grouped.where((F.col("n_items") > 1) & differs)
            .select("snapshot_date", "entity", "id", F.col("n_items").cast("long"),
                    "min_vote_average", "max_vote_average", "min_vote_count", "max_vote_count",
                    "min_popularity", "max_popularity"))


def cross_list_value_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_conflicts(raw_items(spark, source_dir))


def list_ids(items: DataFrame) -> DataFrame:
    """Items with a non-null 64-bit id and their list position ((page - 1) * 20 + position)."""
    typed = items if "id" in items.columns else P.typed_items(items, columns=["id"])
    return typed.where(F.col("id").isNotNull()).withColumn("list_position",
                            ((F.col("page") - 1) * ITEMS_PER_PAGE + F.col("position")).cast("int"))


def repeated_titles(items: DataFrame) -> DataFrame:
    ids = list_ids(items)
    return (ids.groupBy("snapshot_date", "entity", "list_name", "id")
            .agg(F.count(F.lit(1)).alias("n_occurrences"),
                 F.array_sort(F.collect_set("page")).alias("pages"))
            .where(F.col("n_occurrences") > 1)
            .select("snapshot_date", "entity", "list_name", "id",
                    F.col("n_occurrences").cast("long"), "pages"))


def pagination_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_titles(item_ids(spark, source_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

def _field_errors_sql() -> str:
    parts = []
    for entity, fields in DECLARED_FIELDS.items():
        for f in fields:
            jt = f"json_type(item, '$.{f}')"
            typed = typed_value_sql(FIELD_KINDS[f], f)
            parts.append(
                f"SELECT '{entity}' AS entity, '{f}' AS field, count(*) AS n_items, "
                f"count(*) FILTER (WHERE {jt} IS NULL) AS n_missing, "
                f"count(*) FILTER (WHERE {jt} = 'NULL') AS n_null, "
                f"count(*) FILTER (WHERE {jt} <> 'NULL' AND ({typed}) IS NULL) AS n_wrong_type "
                f"FROM objs WHERE entity = '{entity}'")
    return f"""WITH {RAW_ITEMS_SQL},
objs AS (SELECT entity, item FROM raw_items WHERE json_type(item) = 'OBJECT')
""" + "\nUNION ALL\n".join(parts)


# Missing, null and wrongly typed declared fields per entity.
ITEM_FIELD_ERRORS_SQL = _field_errors_sql()

# Top-level item keys per entity with counts and first and last dates.
ITEM_KEY_PROFILE_SQL = f"""WITH {RAW_ITEMS_SQL},
keys AS (SELECT entity, snapshot_date, unnest(json_keys(item)) AS key_name
         FROM raw_items WHERE json_type(item) = 'OBJECT')
SELECT entity, key_name, count(*) AS n_items, min(snapshot_date) AS first_snapshot_date,
       max(snapshot_date) AS last_snapshot_date
FROM keys GROUP BY ALL"""

# Distinct non-empty date texts failing the strict format, per entity.
DATE_PARSE_FAILURES_SQL = f"""WITH {TYPED_ITEMS_SQL}
SELECT entity, release_date_text AS date_text, count(*) AS n_items FROM typed_items
WHERE release_date_text IS NOT NULL AND release_date_text <> ''
  AND ({strict_date_sql('release_date_text')}) IS NULL
GROUP BY ALL"""

# Titles listed more than once in one list and day.
PAGINATION_DRIFT_SQL = f"""WITH {TYPED_ITEMS_SQL}
SELECT snapshot_date, entity, list_name, id, count(*) AS n_occurrences,
       list_sort(list_distinct(list(page))) AS pages
FROM typed_items WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def _long_text_sql() -> str:
    parts = []
    for entity in ("movies", "series"):
        for f in ("title", "original_title", "overview"):
            parts.append(
                f"SELECT '{entity}' AS entity, '{f}' AS field, count({f}) AS n_items, "
                f"count(*) FILTER (WHERE length({f}) > {MAX_TEXT_CHARS}) AS n_over, "
                f"CAST(COALESCE(max(length({f})), 0) AS INTEGER) AS max_length "
                f"FROM typed_items WHERE entity = '{entity}'")
    return f"WITH {TYPED_ITEMS_SQL}\n" + "\nUNION ALL\n".join(parts)


# Text lengths against the cut, per entity and field.
LONG_TEXT_REPORT_SQL = _long_text_sql()


def _differs_sql(c: str) -> str:
    return f"count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INTEGER) > 1"


# Titles whose figures disagree between their listings of one day.
CROSS_LIST_VALUE_CONFLICTS_SQL = f"""WITH {TYPED_ITEMS_SQL}
SELECT snapshot_date, entity, id, count(*) AS n_items,
       min(vote_average) AS min_vote_average, max(vote_average) AS max_vote_average,
       min(vote_count) AS min_vote_count, max(vote_count) AS max_vote_count,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM typed_items WHERE id IS NOT NULL GROUP BY ALL
HAVING count(*) > 1 AND ({_differs_sql('vote_average')} OR {_differs_sql('vote_count')}
                         OR {_differs_sql('popularity')})"""
