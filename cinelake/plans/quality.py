"""Quality jobs on the stored silver tables: the six data tests, the rows behind
their failures, a row-count audit and a language-code audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.quality import row_count, table_tests
from cinelake.sources.tables import read_silver

SILVER_TABLES = [("silver_movies", "movies"), ("silver_series", "series")]


def silver_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """not_null on id and title and unique on id, for each named table."""
    out = None
    for name, df in tables.items():
        part = table_tests(df, name, ["id", "title"], ["id"])
        out = part if out is None else out.unionByName(part)
    return out


def _silver(spark, source_dir) -> dict[str, DataFrame]:
    return {name: read_silver(spark, source_dir, entity) for name, entity in SILVER_TABLES}


def silver_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_tests(_silver(spark, source_dir))


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name, df in _silver(spark, source_dir).items():
        part = row_count(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def not_null_failing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per silver row and failed not-null column (id or title)."""
    out = None
    for name, df in _silver(spark, source_dir).items():
        for column in ("id", "title"):
            part = df.where(F.col(column).isNull()).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("failed_column"),
                F.col("id").cast("long").alias("id"), "title", "vote_count", "ingested_at")
            out = part if out is None else out.unionByName(part)
    return out


def unique_failing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated non-null id: its rows, distinct whole rows and load dates.

    Distinct whole rows are counted with a partial aggregate on (id, row) first, so
    an id repeated across millions of rows is combined on the map side.
    """
    out = None
    for name, df in _silver(spark, source_dir).items():
        cols = df.columns
        per_row = (df.where(F.col("id").isNotNull())
                   .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))
        part = (per_row.groupBy("id")
                .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                     F.array_sort(F.collect_set("ingested_at")).alias("ingested_dates"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"),
                        F.col("n_rows").cast("long"), F.col("n_distinct_rows").cast("long"),
                        "ingested_dates"))
        out = part if out is None else out.unionByName(part)
    return out


def language_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language codes (null included) that are not exactly two lower-case ASCII letters."""
    out = None
    for name, df in _silver(spark, source_dir).items():
        lang = F.col("original_language")
        part = (df.where(lang.isNull() | ~lang.rlike(r"^[a-z]{2}\z"))
                .groupBy("original_language").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("table_name"), "original_language",
                        F.col("n_rows").cast("long")))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

def _tests_sql() -> str:
    parts = []
    for table, _ in SILVER_TABLES:
        for column in ("id", "title"):
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"'not_null' AS check_name, count(*) FILTER (WHERE {column} IS NULL) AS failures "
                         f"FROM {table}")
        parts.append(f"SELECT '{table}', 'id', 'unique', count(*) FROM "
                     f"(SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)")
    return ("SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)")


# The six silver tests.
SILVER_QUALITY_TESTS_SQL = _tests_sql()

# Rows per silver table.
ROW_COUNT_AUDIT_SQL = """SELECT 'silver_movies' AS table_name, count(*) AS nb_lignes FROM silver_movies
UNION ALL SELECT 'silver_series', count(*) FROM silver_series"""

# Silver rows failing not-null on id or title, once per failed column.
NOT_NULL_FAILING_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS failed_column, id, title, vote_count, ingested_at "
    f"FROM {table} WHERE {column} IS NULL"
    for table, _ in SILVER_TABLES for column in ("id", "title"))

# Repeated ids per silver table with their rows and load dates.
UNIQUE_FAILING_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, r.id, r.n_rows, d.n_distinct_rows, r.ingested_dates
FROM (SELECT id, count(*) AS n_rows,
             list_sort(list_distinct(list(ingested_at))) AS ingested_dates
      FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r
JOIN (SELECT id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM {table} WHERE id IS NOT NULL)
      GROUP BY id) d ON d.id = r.id"""
    for table, _ in SILVER_TABLES)

# Language codes that are not two lower-case ASCII letters, per silver table.
LANGUAGE_CODE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, original_language, count(*) AS n_rows FROM {table} "
    f"WHERE original_language IS NULL OR NOT regexp_full_match(original_language, '[a-z]{{2}}') "
    f"GROUP BY original_language"
    for table, _ in SILVER_TABLES)
