"""Readers for the catalogue's stored tables.

Each table is a Parquet dataset named ``<table>.parquet`` inside a source folder.
Readers return lazy DataFrames so that Catalyst prunes columns and pushes filters
(snapshot date, entity) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_feed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw landed page versions: one row per stored version of a page object.

    Pages may repeat a key inside an object; the session is told to keep the last value
    instead of rejecting the page.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, source_dir, "feed_pages")


def read_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list definitions (feed_key, entity, list_name, endpoint, folder, max_pages, language)."""
    return read_table(spark, source_dir, "feeds")


def read_silver(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """A stored silver table: ``silver_movies`` or ``silver_series``."""
    name = {"movies": "silver_movies", "series": "silver_series"}[entity]
    return read_table(spark, source_dir, name)


def feed_key(entity, list_name):
    """``movies_popular`` style key of a list."""
    return F.concat_ws("_", entity, list_name)
