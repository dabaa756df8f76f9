"""What each landing day changes in the current catalogue: inserts, updates and withdrawals.

A landing day can add a snapshot date, correct an old one, or complete one whose second list
came late. Instead of rebuilding the catalogue for every day, each page version is given the
days on which it is the current one, and these spans are carried through the clean rules: to
items, to each title's row on a snapshot date, and to its row in the catalogue. All work is
grouped by title, and a title has a few spans per snapshot date at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.text_dates import cut_text, strict_date, utc_date
from cinelake.operators.dedup import last_per_key
from cinelake.plans.history import CATALOG_VALUES, KEY
from cinelake.plans.silver import ITEM_FIELDS, content_type, item_priority, valid_rows
from cinelake.schemas import ENTITY_CONTENT_TYPE, LIST_PRIORITY, MAX_TEXT_CHARS
from cinelake.session import ensure_checkpoint_dir
from cinelake.sinks.tables import write_partitioned
from cinelake.sources import pages as P
from cinelake.sources.tables import read_feed_pages

OPEN = dt.date(9999, 12, 31)    # the end of a span that still lasts
CHANGE_COLUMNS = [*CATALOG_VALUES, "first_seen", "last_seen", "n_snapshots"]


def version_spans(pages: DataFrame) -> DataFrame:
    """Page versions that are current at the end of some day: from ``since`` to before ``until``.

    Only names and dates are grouped by page. A page that landed thousands of times in a day
    is one row of that day.
    """
    by_day = pages.groupBy("file_path", utc_date(F.col("fetched_at")).alias("since")).agg(
        F.max(F.struct("fetched_at", "version_id")).alias("v"))
    until = F.lead("since", 1, OPEN).over(Window.partitionBy("file_path").orderBy("since"))
    return by_day.select("file_path", F.col("v.version_id").alias("version_id"), "since", until.alias("until"))


def complete_since(pages: DataFrame) -> DataFrame:
    """Per snapshot date and entity, the landing day from which both lists have a page."""
    return (pages.groupBy("snapshot_date", "entity", "list_name").agg(F.min(utc_date(F.col("fetched_at"))).alias("day"))
            .groupBy("snapshot_date", "entity").agg(F.max("day").alias("complete"), F.count("*").alias("lists"))
            .where(F.col("lists") == len(LIST_PRIORITY)).drop("lists"))


def dated_spans(pages: DataFrame) -> DataFrame:
    """Every title's clean row on every snapshot date, with the landing days (``since`` to
    before ``until``) on which it is that. ``row`` is null while the title has none."""
    pages = pages.where(F.col("entity").isin(*ENTITY_CONTENT_TYPE) & F.col("list_name").isin(*LIST_PRIORITY))
    bodies = P.distinct_versions(pages, ["file_path", "version_id", "snapshot_date", "entity", "list_name", "page", "payload"])
    shown = (bodies.join(version_spans(pages), ["file_path", "version_id"])
             .join(complete_since(pages), ["snapshot_date", "entity"])
             .withColumn("since", F.greatest("since", "complete")).where("since < until"))
    items = P.typed_items(P.page_items(shown, keep=("snapshot_date", "entity", "list_name", "page", "since", "until")), id_bits=32, columns=ITEM_FIELDS)
    title = ["snapshot_date", "entity", "id"]
    best = (items.where(F.col("id").isNotNull()).groupBy(*title, "since", "until")
            .agg(F.min(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(item_priority())], *[c for c in ITEM_FIELDS if c != "id"])).alias("item")))
    spans = best.groupBy(title).agg(F.collect_list(F.struct("since", "until", "item")).alias("spans"))
    # At each day on which something begins or ends, the best of the items then shown wins.
    days = F.array_sort(F.array_distinct(F.concat(F.transform("spans", lambda s: s["since"]), F.transform("spans", lambda s: s["until"]))))
    winners = F.transform("days", lambda day, i: F.struct(
        day.alias("since"), F.get("days", i + 1).alias("until"),
        F.array_min(F.transform(F.filter("spans", lambda s: (s["since"] <= day) & (day < s["until"])), lambda s: s["item"])).alias("item")))
    rows = spans.withColumn("days", days).select(*title, F.inline(winners)).where(F.col("since") < F.lit(OPEN))
    text = {c: cut_text(F.col(f"item.{c}"), MAX_TEXT_CHARS).alias(c) for c in ("title", "original_title", "overview", "original_language")}
    values = F.struct(*[strict_date(F.col("item.release_date_text")).alias(c) if c == "release_date" else text.get(c, F.col(f"item.{c}").alias(c))
                        for c in CATALOG_VALUES])
    return rows.select(content_type().alias("content_type"), F.col("id").cast("int").alias("content_id"), "snapshot_date", "since", "until",
                       F.when(valid_rows("id", "item.title", "item.vote_count"), values).alias("row"))


def catalog_states(spans: DataFrame) -> DataFrame:
    """Every title's catalogue row (``state``, null if it has none) at the end of each
    landing day (``landing_date``) on which any of its dated rows changes.

    Titles only ever gain dates as a rule; then running totals give all states. For titles
    that were withdrawn from a date, the dates that last on each day are looked up instead.
    """
    before = F.lag("row").over(Window.partitionBy(*KEY, "snapshot_date").orderBy("since"))
    ensure_checkpoint_dir(spans.sparkSession)
    events = (spans.withColumn("before", before).where(~F.col("row").eqNullSafe(F.col("before")))
              .withColumn("gone", F.col("row").isNull()).withColumn("came", F.col("before").isNull().cast("long"))
              .withColumn("until", F.lead("since", 1, OPEN).over(Window.partitionBy(*KEY, "snapshot_date").orderBy("since")))
              .drop("before").checkpoint())
    withdrawn = events.where("gone").select(KEY).distinct()

    def state(newest, first, dates):
        return F.when(dates > 0, F.struct(*[newest["row"][c].alias(c) for c in CATALOG_VALUES], first.alias("first_seen"),
                                          newest["snapshot_date"].alias("last_seen"), dates.alias("n_snapshots"))).alias("state")

    so_far = Window.partitionBy(KEY).orderBy("since")       # whole days: rows of one day are peers
    newest = F.struct("snapshot_date", "since", "row")
    steady = (events.join(withdrawn, KEY, "left_anti")
              .select(*KEY, "since", F.max(newest).over(so_far).alias("newest"), F.min("snapshot_date").over(so_far).alias("first"), F.sum("came").over(so_far).alias("dates"))
              .dropDuplicates([*KEY, "since"]))
    changing = events.join(withdrawn, KEY, "left_semi")
    lasting = changing.where("NOT gone").select(*KEY, F.col("since").alias("start"), "until", newest.alias("newest"))
    looked_up = (changing.select(*KEY, "since").distinct().join(lasting, KEY)
                 .withColumn("newest", F.when((F.col("start") <= F.col("since")) & (F.col("since") < F.col("until")), F.col("newest")))
                 .groupBy(*KEY, "since").agg(F.max("newest").alias("newest"), F.min("newest.snapshot_date").alias("first"), F.count("newest").alias("dates")))
    return steady.unionByName(looked_up).select(*KEY, F.col("since").alias("landing_date"), state(F.col("newest"), F.col("first"), F.col("dates")))


def change_feed(pages: DataFrame) -> DataFrame:
    """One row per landing day and title whose catalogue row differs from the day before."""
    before = F.lag("state").over(Window.partitionBy(KEY).orderBy("landing_date"))
    stepped = catalog_states(dated_spans(pages)).withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("state").isNull(), "delete").otherwise("update")
    return stepped.select("landing_date", *KEY, change.alias("change"), *[F.col(f"state.{c}").alias(c) for c in CHANGE_COLUMNS])


def catalog_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_feed(read_feed_pages(spark, source_dir))


def write_changes(changes: DataFrame, path: str) -> None:
    """Write change sets partitioned by landing date; a rerun replaces only its dates."""
    write_partitioned(changes, path, ["landing_date"])


def apply_changes(catalog: DataFrame, changes: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """The catalogue after the change sets of ``dates`` (all by default), in their order.

    Titles that they withdraw are removed, all others they name replaced. Applying the newest
    dates again changes nothing.
    """
    if dates is not None:
        changes = changes.where(F.col("landing_date").isin(list(dates)))
    latest = last_per_key(changes, KEY, ["landing_date"], ["change", *CHANGE_COLUMNS])
    kept = catalog.join(latest.select(KEY), KEY, "left_anti")
    return kept.select(*KEY, *CHANGE_COLUMNS).unionByName(latest.where("change <> 'delete'").select(*KEY, *CHANGE_COLUMNS))
