"""Staging views over the stored silver tables.

The silver tables are also loaded by other writers, so staging re-applies the
validity rule (id and title present, at least 10 votes) without deduplicating and
renames the key to ``movie_id`` / ``series_id``. Views are published in their own
``staging`` namespace so they never shadow the silver tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.silver import valid_rows
from cinelake.schemas import MIN_VOTES, STAGING_COLUMNS
from cinelake.sources.tables import read_silver, table_path

STAGING_KEY = {"movies": "movie_id", "series": "series_id"}


def stage(silver: DataFrame, entity: str, min_votes: int = MIN_VOTES) -> DataFrame:
    """Valid silver rows, key renamed, ``adult`` dropped, every other column unchanged."""
    key = STAGING_KEY[entity]
    return (silver.where(valid_rows(min_votes=min_votes))
            .select(F.col("id").alias(key), *STAGING_COLUMNS))


def stg_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(read_silver(spark, source_dir, "movies"), "movies")


def stg_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(read_silver(spark, source_dir, "series"), "series")


def publish_staging_view(spark: SparkSession, silver_path: str, entity: str,
                         namespace: str = "staging", min_votes: int = MIN_VOTES) -> str:
    """Publish ``<namespace>.stg_movies`` / ``stg_series`` as a view over the stored
    silver table at ``silver_path``, in its own namespace so it never shadows the
    silver tables. The view re-reads silver on every query. Returns its name."""
    key = STAGING_KEY[entity]
    name = f"{namespace}.stg_{entity}"
    cols = ", ".join(STAGING_COLUMNS)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT id AS {key}, {cols} "
              f"FROM parquet.`{silver_path}` "
              f"WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= {min_votes}")
    return name


def publish_staging(spark: SparkSession, source_dir: str, namespace: str = "staging") -> list[str]:
    """Publish both staging views over the stored silver tables of ``source_dir``."""
    return [publish_staging_view(spark, table_path(source_dir, f"silver_{entity}"), entity, namespace)
            for entity in ("movies", "series")]


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to test the jobs above.

def _staging_sql(table: str, key: str) -> str:
    cols = ", ".join(STAGING_COLUMNS)
    return (f"SELECT id AS {key}, {cols} FROM {table} "
            f"WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= {MIN_VOTES}")


# Valid stored movie rows under the staging schema.
STG_MOVIES_SQL = _staging_sql("silver_movies", "movie_id")
# Valid stored series rows under the staging schema.
STG_SERIES_SQL = _staging_sql("silver_series", "series_id")
