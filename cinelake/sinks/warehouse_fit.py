"""Silver values that don't fit the warehouse's columns, found before a load fails on them.

The warehouse counts text widths in UTF-8 bytes, so a text of 400 accented letters needs a
width of 800.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.quality import SILVER_TABLES
from cinelake.sinks.tables import write_partitioned
from cinelake.sinks.warehouse import warehouse_load_prepared

#: Declared widths in bytes; ``id`` is a 32-bit integer.
WIDTHS = {"title": 500, "original_title": 500, "overview": 5000, "original_language": 10, "content_type": 10}
COLUMNS = ["id", *WIDTHS]


def rejected(column: str) -> Column:
    """Whether the row's value doesn't fit; false for null."""
    if column == "id":
        return F.coalesce(~F.col("id").between(-2**31, 2**31 - 1), F.lit(False))
    return F.coalesce(F.octet_length(column) > WIDTHS[column], F.lit(False))


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that the warehouse takes, and the others with their ``rejected_columns``."""
    names = F.filter(F.array(*[F.when(rejected(c), F.lit(c)) for c in COLUMNS]), lambda c: c.isNotNull())
    checked = rows.withColumn("rejected_columns", names)
    return checked.where(F.size("rejected_columns") == 0).drop("rejected_columns"), checked.where(F.size("rejected_columns") > 0)


def write_rejected(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows that don't fit to a table of their own; returns those to load."""
    fitting, others = split_rows(rows)
    write_partitioned(others, path, ["table_name"])
    return fitting


def fit_report(rows: DataFrame) -> DataFrame:
    """Per table and column: values, rejected ones, and the longest in bytes. One pass over the rows."""
    facts = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_values").alias("n_values"), F.col(f"{c}_rejected").alias("n_rejected"),
                      F.col(f"{c}_bytes").alias("max_bytes")) for c in COLUMNS]
    counted = rows.groupBy("table_name").agg(*[agg for c in COLUMNS for agg in (
        F.count(c).alias(f"{c}_values"), F.count_if(rejected(c)).alias(f"{c}_rejected"),
        (F.lit(None).cast("int") if c == "id" else F.coalesce(F.max(F.octet_length(c)), F.lit(0))).alias(f"{c}_bytes"))])
    tables = rows.sparkSession.createDataFrame([(name,) for name, _ in SILVER_TABLES], "table_name string")
    every = tables.select("table_name", F.explode(F.array(*map(F.lit, COLUMNS))).alias("column_name"))
    found = counted.select("table_name", F.inline(F.array(*facts)))
    return every.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("n_values", F.lit(0)).alias("n_values"), F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"),
        F.when(F.col("column_name") != "id", F.coalesce("max_bytes", F.lit(0))).alias("max_bytes"))


def warehouse_fit_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_report(warehouse_load_prepared(spark, source_dir))


def _column_sql(table: str, column: str) -> str:
    cut = f"left({column}, 2000)"
    if column == "id":
        return (f"SELECT '{table}' AS table_name, 'id' AS column_name, count(id) AS n_values, "
                f"count(*) FILTER (WHERE id NOT BETWEEN -2147483648 AND 2147483647) AS n_rejected, CAST(NULL AS INTEGER) AS max_bytes FROM {table}")
    return (f"SELECT '{table}', '{column}', count({column}), count(*) FILTER (WHERE strlen({cut}) > {WIDTHS[column]}), "
            f"CAST(COALESCE(max(strlen({cut})), 0) AS INTEGER) FROM {table}")


# DuckDB SQL stating the same report; texts are cut to 2000 characters before the load.
WAREHOUSE_FIT_CHECK_SQL = "\nUNION ALL ".join(_column_sql(table, column) for table, _ in SILVER_TABLES for column in COLUMNS)
