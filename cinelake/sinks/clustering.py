"""Files clustered by several columns alike, so that a filter on any one of them skips most files.

Sorted files serve filters on the first sort column only. Here each column's values are cut into
ranges of about equal row counts, and the bits of the range numbers are interleaved, highest
first. Rows that are close in that order are close in every column, so each file spans a small
part of each, and its Parquet statistics tell scans to leave it out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.silver import backfill_catalog
from cinelake.session import ensure_checkpoint_dir, job_dir
from cinelake.sinks.tables import write_sorted
from cinelake.sources.tables import read_feed_pages

COLUMNS = ("release_date", "vote_average")
RANGE_BITS = 8              # 256 ranges per column
ROWS_PER_FILE = 1_000_000
FILTERS = 100               # equal parts of the rows that the report filters by


def _number(rows: DataFrame, column: str) -> Column:
    kind = rows.schema[column].dataType.typeName()
    return (F.unix_date(column) if kind == "date" else F.col(column)).cast("double")


def _bounds(rows: DataFrame, columns: Sequence[str], parts: int) -> list[list[float]]:
    """Per column, the greatest values of ``parts`` ranges of about equal row counts, but the last."""
    numbers = rows.select(*[_number(rows, c).alias(c) for c in columns])
    return [sorted(set(found)) for found in numbers.approxQuantile(list(columns), [i / parts for i in range(1, parts)], 0.1 / parts)]


def _with_range_numbers(rows: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """Replace each of the numeric columns by how many of its ``bounds`` are below the value; 0 for null."""
    present = {c: F.coalesce(F.nanvl(c, F.lit(math.inf)), F.lit(-math.inf)) for c in bounds}
    splits = [[-math.inf, *(math.nextafter(bound, math.inf) for bound in found or [0.0]), math.inf] for found in bounds.values()]
    numbered = Bucketizer(splitsArray=splits, inputCols=list(bounds), outputCols=[f"_range_{c}" for c in bounds]).transform(rows.withColumns(present))
    return numbered.withColumns({c: F.col(f"_range_{c}").cast("long") for c in bounds}).select(rows.columns)


def with_cluster_key(rows: DataFrame, columns: Sequence[str], bits: int = RANGE_BITS) -> DataFrame:
    """Add ``_cluster``, the interleaved range numbers of numeric, date or timestamp ``columns``."""
    if bits * len(columns) > 63:
        raise ValueError(f"{len(columns)} columns of {bits} bits don't fit a key of 63 bits")
    names = [f"_number_{i}" for i in range(len(columns))]
    numbered = _with_range_numbers(rows.withColumns({name: _number(rows, c) for name, c in zip(names, columns)}),
                                   dict(zip(names, _bounds(rows, columns, 1 << bits))))
    placed = [f"shiftleft(shiftright({name}, {bit}) & 1L, {(bit + 1) * len(columns) - 1 - i})" for i, name in enumerate(names) for bit in range(bits)]
    return numbered.withColumn("_cluster", F.expr(" | ".join(placed))).select(*rows.columns, "_cluster")


def file_count(rows: DataFrame) -> int:
    """A file for each million rows, and at least one for each shuffle partition."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_FILE))


def write_clustered(rows: DataFrame, path: str, columns: Sequence[str] = COLUMNS, num_files: int | None = None) -> None:
    """Write ``rows`` to the new folder ``path`` in files clustered by all ``columns`` alike.

    ``rows`` are read several times, so pass a stored table. Rows that agree in all columns, such
    as those without any value, are spread over several files where there are many.
    """
    by = ["_cluster", *columns]
    (with_cluster_key(rows, columns).withColumn("_spread", F.xxhash64(*rows.columns))
     .repartitionByRange(num_files or file_count(rows), *by, "_spread").sortWithinPartitions(*by)
     .drop("_cluster", "_spread").write.parquet(path))


def files_read(table: DataFrame, columns: Sequence[str] = COLUMNS, filters: int = FILTERS) -> DataFrame:
    """Per column, the files of a stored table, and how many of them a filter has to read that
    keeps one in ``filters`` of the rows: the mean over all such filters, by the smallest and
    largest value of each file. Files without any value are never read."""
    bounds = dict(zip(columns, _bounds(table, columns, filters)))
    ends = [end for c in columns for end in (F.min(_number(table, c)).alias(f"low_{c}"), F.max(_number(table, c)).alias(f"high_{c}"))]
    files = table.groupBy("_metadata.file_path").agg(*ends, *[(F.count(c) > 0).alias(f"any_{c}") for c in columns])
    numbered = _with_range_numbers(files, {f"{end}_{c}": bounds[c] for c in columns for end in ("low", "high")})
    reports = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("n_files"),
                        F.round(F.coalesce(F.sum(F.when(F.col(f"any_{c}"), F.col(f"high_{c}") - F.col(f"low_{c}") + 1)), F.lit(0)) / (len(bounds[c]) + 1), 2)
                        .alias("files_read")) for c in columns]
    return numbered.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def cluster_silver(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write the clean rows of all dates to the new folder ``path``, clustered by release date and rating."""
    ensure_checkpoint_dir(spark)
    write_clustered(backfill_catalog(read_feed_pages(spark, source_dir)).checkpoint(), path)


def silver_layout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many files of the clean rows a filter by release date or rating reads, if they are
    sorted by both or clustered by both."""
    ensure_checkpoint_dir(spark)
    rows, folder = backfill_catalog(read_feed_pages(spark, source_dir)).checkpoint(), job_dir(spark, "silver_layout")
    count = file_count(rows)
    write_sorted(rows, f"{folder}/sorted", COLUMNS, count)
    write_clustered(rows, f"{folder}/clustered", COLUMNS, count)
    reports = [files_read(spark.read.parquet(f"{folder}/{layout}")).select(F.lit(layout).alias("layout"), "*") for layout in ("sorted", "clustered")]
    return reports[0].unionByName(reports[1])
