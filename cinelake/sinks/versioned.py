"""Parquet tables that readers always see whole.

A table is a folder with ``data``, where each write has a folder of its own, and ``commits``,
numbered lists of the partitions that are valid. A write adds files first and then publishes
the next list in one rename, so a reader finds the old state or the new one. A write that
stops halfway leaves files that no list names, and can simply run again.

Partitions hold the rows with one value of a column, such as a day. A partition that is
replaced or expires leaves the list; its files are not read any more and can be removed once
no reader uses an older list (``unlisted_folders``).
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class CommitConflict(RuntimeError):
    """Another writer published the next list first."""


@dataclass(frozen=True)
class Listing:
    """One published state: ``parts`` are (value, folder below ``data``); ``done`` holds the
    last batch applied by each source that numbers its batches."""

    number: int = 0
    parts: tuple[tuple[str, str], ...] = ()
    done: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """The table of rows with ``schema`` at ``path``, partitioned by column ``by``, which holds
    dates or whole numbers and is never null."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, by: str):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by
        self.schema = spark.createDataFrame([], schema).schema
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._files = hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def listing(self) -> Listing:
        """The newest published state."""
        folder = self._path(f"{self.path}/commits")
        if not self._files.exists(folder):
            return Listing()
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
        if not numbers:
            return Listing()
        text = self.spark.read.text(f"{self.path}/commits/{max(numbers):010d}.json", wholetext=True).first()[0]
        found = json.loads(text)
        return Listing(max(numbers), tuple(map(tuple, found["parts"])), found["done"])

    def read(self, values: Iterable | None = None, listing: Listing | None = None) -> DataFrame:
        """The table's rows, with these partition ``values`` only if given. No other files are opened."""
        listing = listing or self.listing()
        wanted = None if values is None else set(map(str, values))
        parts = [(value, folder) for value, folder in listing.parts if wanted is None or value in wanted]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data")
                .parquet(*[f"{self.path}/data/{folder}/{self.by}={value}" for value, folder in parts])
                .select(self.schema.names))

    def stage(self, rows: DataFrame) -> list[tuple[str, str]]:
        """Write ``rows`` to a folder of their own that no reader sees yet. Returns its parts."""
        folder = f"write={uuid.uuid4().hex}"
        (rows.select(self.schema.names).hint("rebalance", self.by)
         .write.partitionBy(self.by).parquet(f"{self.path}/data/{folder}"))
        found = [f.getPath().getName() for f in self._files.listStatus(self._path(f"{self.path}/data/{folder}"))]
        return sorted((name.split("=", 1)[1], folder) for name in found if name.startswith(f"{self.by}="))

    def publish(self, before: Listing, parts: Iterable[tuple[str, str]], source: str | None = None, batch: int = -1) -> Listing:
        """Make ``parts`` the table's state, in one step. Fails if ``before`` is no longer the
        newest state. ``batch`` is remembered as the last one of ``source``."""
        done = before.done | ({source: batch} if source else {})
        after = Listing(before.number + 1, tuple(sorted(parts)), done)
        jvm = self.spark.sparkContext._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        draft = self._path(f"{self.path}/commits/_draft-{uuid.uuid4().hex}")
        target = self._path(f"{self.path}/commits/{after.number:010d}.json")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps({"parts": after.parts, "done": after.done}).encode()))
        out.close()
        try:
            # Without the option to overwrite, renaming fails where the target exists.
            context.rename(draft, target, self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as error:
            if self._files.exists(target):
                raise CommitConflict(f"{target} was published by another writer") from error
            raise
        return after

    def applied(self, source: str, batch: int) -> bool:
        """Whether ``source`` has written this numbered ``batch`` or a later one."""
        return self.listing().done.get(source, -1) >= batch

    def append(self, rows: DataFrame, source: str, batch: int) -> None:
        """Add the ``rows`` of a numbered ``batch``, unless ``source`` has applied it before."""
        if not self.applied(source, batch):
            before = self.listing()
            self.publish(before, [*before.parts, *self.stage(rows)], source, batch)

    def replace(self, rows: DataFrame, values: Iterable, source: str, batch: int) -> None:
        """Replace the partitions of ``values`` by ``rows``, unless ``source`` has applied the
        ``batch`` before. Partitions without rows become empty."""
        if not self.applied(source, batch):
            before, gone = self.listing(), set(map(str, values))
            self.publish(before, [*(p for p in before.parts if p[0] not in gone), *self.stage(rows)], source, batch)

    def compact(self, rows_of: Callable[[DataFrame], DataFrame], most_parts: int) -> None:
        """Rewrite partitions of more than ``most_parts`` parts as one part each, reduced by
        ``rows_of`` (for instance to each page's current version)."""
        before = self.listing()
        parts = Counter(value for value, _ in before.parts)
        full = {value for value, n in parts.items() if n > most_parts}
        if full:
            staged = self.stage(rows_of(self.read(full, before)))
            self.publish(before, [*(p for p in before.parts if p[0] not in full), *staged])

    def unlisted_folders(self) -> list[str]:
        """Partition folders that the newest list doesn't name, for their owner to remove."""
        listed = {f"{folder}/{self.by}={value}" for value, folder in self.listing().parts}
        data = self._path(f"{self.path}/data")
        if not self._files.exists(data):
            return []
        found = [f"{write.getPath().getName()}/{part.getPath().getName()}" for write in self._files.listStatus(data)
                 for part in self._files.listStatus(write.getPath()) if part.isDirectory()]
        return sorted(f"{self.path}/data/{name}" for name in found if name not in listed)
