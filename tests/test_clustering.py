"""Clustered files: the same rows, narrow files in every column, and an order worked out by hand."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from cinelake.sinks import clustering

SCHEMA = "number int, release_date date, vote_average double"


def test_filters_on_either_column_skip_most_files(spark, scratch_dir):
    random = Random(1)
    rows = [(n, dt.date(1990, 1, 1) + dt.timedelta(days=random.randint(0, 9999)), random.uniform(0, 10)) for n in range(6400)]
    table = spark.createDataFrame(rows, SCHEMA)
    clustering.write_clustered(table, f"{scratch_dir}/both", num_files=64)
    written = spark.read.parquet(f"{scratch_dir}/both")
    assert sorted(map(tuple, written.collect())) == rows
    report = {r.column_name: r for r in clustering.files_read(written).collect()}
    for column in clustering.COLUMNS:
        assert report[column].n_files == 64 and report[column].files_read < 64 / 4
    # One filter tried on the files themselves. Across a border it reads two of the eight columns of files.
    files = written.groupBy(F.input_file_name()).agg(F.min("vote_average").alias("low"), F.max("vote_average").alias("high")).collect()
    assert sum(f.low < 5.1 and f.high >= 5.0 for f in files) < 64 / 3


def test_files_read_by_hand(spark, scratch_dir):
    """Two files, ratings 1 to 4 and 3 to 6, and no dates. Of the filters up to 2, above 2 up to 4 and
    above 4, the first reads one file, the second both and the third one."""
    for name, ratings in (("a", [1.0, 2.0, 4.0]), ("b", [3.0, 5.0, 6.0])):
        spark.createDataFrame([(1, None, r) for r in ratings], SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/{name}")
    table = spark.read.parquet(f"{scratch_dir}/a", f"{scratch_dir}/b")
    found = {r.column_name: (r.n_files, r.files_read) for r in clustering.files_read(table, filters=3).collect()}
    assert found == {"release_date": (2, 0.0), "vote_average": (2, 1.33)}


def test_key_interleaves_bits(spark):
    """With four ranges each, rows 0 to 3 of both columns have range numbers 0 to 3."""
    table = spark.createDataFrame([(x, y) for x in range(4) for y in range(4)], "x int, y int")
    keys = {(r.x, r.y): r._cluster for r in clustering.with_cluster_key(table, ["x", "y"], bits=2).collect()}
    assert keys == {(x, y): (x >> 1) * 8 + (y >> 1) * 4 + (x & 1) * 2 + (y & 1) for x in range(4) for y in range(4)}


@pytest.mark.parametrize("rows", [[], [(n, None, None) for n in range(3000)]])
def test_rows_without_values(spark, scratch_dir, rows):
    clustering.write_clustered(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/both", num_files=8)
    written = spark.read.parquet(f"{scratch_dir}/both")
    assert written.count() == len(rows)
    if rows:      # not all in one file
        assert written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 1000


def test_too_many_columns(spark):
    with pytest.raises(ValueError, match="63 bits"):
        clustering.with_cluster_key(spark.range(1), ["id"] * 8)
