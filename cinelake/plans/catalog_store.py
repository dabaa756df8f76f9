"""The current catalogue, kept up to date by changed titles.

When snapshot dates are cleaned again, the catalogue rows of the titles on those dates follow
from their old rows and what came and went. Other dates are consulted only for titles that
are gone from the first or last date on which they had been seen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.dedup import last_per_key
from cinelake.plans.history import CATALOG_VALUES, KEY, upsert_catalog
from cinelake.session import ensure_checkpoint_dir
from cinelake.sinks.versioned import Listing, VersionedTable

VALUES_SCHEMA = ("title string, original_title string, overview string, release_date date, vote_average double, "
                 "vote_count int, popularity double, original_language string")
DATED_SCHEMA = f"snapshot_date date, content_type string, content_id int, {VALUES_SCHEMA}"
CATALOG_SCHEMA = f"content_type string, content_id int, {VALUES_SCHEMA}, first_seen date, last_seen date, n_snapshots bigint"
CATALOG_COLUMNS = [*KEY, *CATALOG_VALUES, "first_seen", "last_seen", "n_snapshots"]


def catalog_changes(catalog: DataFrame, before: DataFrame, after: DataFrame, dated: DataFrame, days: Iterable) -> DataFrame:
    """New catalogue rows of all titles whose rows on ``days`` differ; ``n_snapshots`` is 0 for
    titles that are gone.

    ``before`` and ``after`` are the dated rows of ``days``; ``dated`` has the dated rows of all
    other days, and is read for few titles.
    """
    days = list(days)
    # Rows are compared by digest, which is much shorter to shuffle than their texts.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CATALOG_VALUES)), 256))
    old = before.select("snapshot_date", *KEY, digest.alias("was"))
    new = after.select("snapshot_date", *KEY, digest.alias("is"))
    changed = old.join(new, ["snapshot_date", *KEY], "full").where(~F.col("was").eqNullSafe(F.col("is"))).select(KEY).distinct()
    here = changed.join(after.groupBy(KEY).agg(
        F.min("snapshot_date").alias("first_here"), F.max(F.struct("snapshot_date", F.struct(*CATALOG_VALUES).alias("is"))).alias("last_here"),
        F.count("*").alias("n_here")), KEY, "left")
    gone = old.groupBy(KEY).agg(F.count("*").alias("n_gone"))
    rows = here.join(gone, KEY, "left").join(catalog, KEY, "left")
    first, last = F.col("first_here"), F.col("last_here.snapshot_date")
    # An edge on another day stands; one on these days stands if the title is still seen there or beyond it.
    known = F.col("n_snapshots").isNull() | (
        (~F.col("first_seen").isin(days) | F.coalesce(first <= F.col("first_seen"), F.lit(False)))
        & (~F.col("last_seen").isin(days) | F.coalesce(last >= F.col("last_seen"), F.lit(False))))
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("known", known).checkpoint()
    newer = F.coalesce(last >= F.col("last_seen"), last.isNotNull())
    merged = rows.where("known").select(
        *KEY, *[F.when(newer, F.col(f"last_here.is.{c}")).otherwise(F.col(c)).alias(c) for c in CATALOG_VALUES],
        F.least(first, "first_seen").alias("first_seen"), F.greatest(last, "last_seen").alias("last_seen"),
        (F.coalesce("n_snapshots", F.lit(0)) - F.coalesce("n_gone", F.lit(0)) + F.coalesce("n_here", F.lit(0))).alias("n_snapshots"))
    unknown = rows.where("NOT known").select(KEY)
    history = dated.unionByName(after.select(dated.columns)).join(unknown, KEY, "left_semi")
    again = unknown.join(upsert_catalog(history), KEY, "left").withColumn("n_snapshots", F.coalesce("n_snapshots", F.lit(0)))
    return merged.select(CATALOG_COLUMNS).unionByName(again.select(CATALOG_COLUMNS))


class CatalogStore:
    """The catalogue and its dated rows under ``base``.

    The catalogue is stored as the rows of each batch; a title's newest row counts. The rows
    are merged into one set from time to time.
    """

    def __init__(self, spark: SparkSession, base: str, most_batches: int = 16):
        self.dated = VersionedTable(spark, f"{base}/dated", DATED_SCHEMA, "snapshot_date")
        self.catalog = VersionedTable(spark, f"{base}/catalog", f"{CATALOG_SCHEMA}, batch bigint", "batch")
        self.most_batches = most_batches

    def read(self) -> DataFrame:
        newest = last_per_key(self.catalog.read(), KEY, ["batch"], CATALOG_COLUMNS)
        return newest.where("n_snapshots > 0").select(CATALOG_COLUMNS)

    def merge(self, rows: DataFrame, days: Iterable, source: str, batch: int) -> None:
        """Replace the dated rows of ``days`` by ``rows`` and update the catalogue to match."""
        days, listing = list(days), self.dated.listing()
        if self.dated.applied(source, batch):
            return
        # Stored first, because the rows are read several times.
        new = self.dated.stage(rows)
        rows = self.dated.read(listing=Listing(parts=tuple(new)))
        others = {value for value, _ in listing.parts} - set(map(str, days))
        if not self.catalog.applied(source, batch):
            changes = catalog_changes(self.read(), self.dated.read(days, listing), rows, self.dated.read(others, listing), days)
            before = self.catalog.listing()
            staged = self.catalog.stage(changes.withColumn("batch", F.lit(before.number + 1).cast("long")))
            self.catalog.publish(before, [*before.parts, *staged], source, batch)
        kept = [part for part in listing.parts if part[0] in others]
        self.dated.publish(listing, [*kept, *new], source, batch)
        before = self.catalog.listing()
        if len(before.parts) > self.most_batches:
            self.catalog.publish(before, self.catalog.stage(self.read().withColumn("batch", F.lit(before.number + 1).cast("long"))))
