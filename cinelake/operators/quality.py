"""Data tests as DataFrames: not null and unique.

Each test gives one row ``(table_name, column_name, check_name, failures, passed)``.
A table's not-null tests share one aggregate pass; the unique test is a partial
aggregate on the key followed by a count of repeated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_checks(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
    return (wide.select(F.explode(F.array(*rows)).alias("_r"))
            .select(F.lit(table_name).alias("table_name"), "_r.column_name",
                    F.lit("not_null").alias("check_name"), F.col("_r.failures").cast("long").alias("failures")))


def unique_check(df: DataFrame, table_name: str, column: str) -> DataFrame:
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("check_name"), F.col("failures").cast("long"))


def with_passed(checks: DataFrame) -> DataFrame:
    return checks.withColumn("passed", F.col("failures") == 0)


def table_tests(df: DataFrame, table_name: str, not_null: Sequence[str],
                unique: Sequence[str]) -> DataFrame:
    out = not_null_checks(df, table_name, not_null)
    for c in unique:
        out = out.unionByName(unique_check(df, table_name, c))
    return with_passed(out)


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, nb_lignes)``; an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).alias("nb_lignes")).select(
        F.lit(table_name).alias("table_name"), F.col("nb_lignes").cast("long"))
