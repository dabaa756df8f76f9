"""Packing documents into fixed-length training sequences.

Best fit with conflicts: a sequence takes each duplicate cluster once and each source a limited
number of times. Every open sequence keeps its free room and one bitmap for sources and one
for clusters. A document goes to the sequence with the least room that holds it and whose
bitmaps allow it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import stored

# Pieces packed together. A shard leaves about as many part-filled sequences at any size
# of the table, so the loss from packing shards apart stays constant per piece.
SHARD_PIECES = 4096


def source_limits(sizes: Iterable[int], sources: Iterable[int], capacity: int) -> list[int]:
    """How many documents of each source a sequence may hold, by source number.

    Four times as many as a sequence would hold if it had the source's share of all words in
    documents of its mean size, because the smallest documents come together, at the end; four
    at least. So sources are spread, and sequences fill up whatever the number of sources and
    the size of documents.
    """
    count, total = Counter(sources), sum(sizes)
    return [max(4, -(-4 * capacity * count[source] // total)) for source in range(len(count))]


def best_fit(items: Iterable[tuple[int, int, int | None]], capacity: int,
             limits: list[int]) -> Iterator[tuple[int, int]]:
    """Sequence number and offset for each ``(size, source, cluster)``, in order given.

    ``source`` and ``cluster`` are small numbers (bit positions); a cluster of None
    conflicts with nothing. ``limits`` has the most documents per source in a sequence. Give
    items largest first, equal ones next to each other.
    """
    fields = [0, *accumulate(limits)]
    open_bins: list[tuple[int, int]] = []   # (room, sequence), tightest first
    sources: list[int] = []                 # a field of as many bits as its limit per source
    clusters: list[int] = []
    before, passed = None, (0, -1)
    for item in items:
        size, source, cluster = item
        field, limit = fields[source], limits[source]
        source_full = 1 << (field + limit - 1)
        cluster_bit = 0 if cluster is None else 1 << cluster
        # Sequences that refused the same document before still refuse it.
        start = max((size, -1), passed) if cluster_bit and item == before else (size, -1)
        at = bisect_left(open_bins, start)
        while at < len(open_bins):
            number = open_bins[at][1]
            if not (sources[number] & source_full or clusters[number] & cluster_bit):
                break
            at += 1
        if at < len(open_bins):
            passed = open_bins.pop(at)
            room, number = passed
        else:
            room, number = capacity, len(sources)
            passed = (capacity, number)
            sources.append(0)
            clusters.append(0)
        before = item
        held = sources[number] >> field & ((1 << limit) - 1)
        sources[number] |= (held << 1 | 1) << field
        clusters[number] |= cluster_bit
        if room > size:
            insort(open_bins, (room - size, number))
        yield number, capacity - room


def pack_sequences(sizes: DataFrame, capacity: int, max_per_source: int | None = None,
                   id_col: str = "doc_id", size_col: str = "size", source_col: str = "source",
                   cluster_col: str = "cluster") -> DataFrame:
    """Assign every document to a place in a sequence of ``capacity`` units.

    Returns ``id_col``, ``piece``, ``piece_start`` (offset in the document), ``length``,
    ``sequence`` and ``sequence_start`` (offset in the sequence). Documents longer than a
    sequence are cut into full pieces and a rest; all pieces keep the document's source
    and cluster. Documents whose size is null or below 1 take no room: they get one row
    with length 0 and a null sequence. A null source is a source of its own, a null
    cluster conflicts with nothing, repeated rows are packed as often as they occur, and
    other columns are ignored. Without ``max_per_source``, limits follow from each source's
    share (``source_limits``).

    Pieces are dealt by hash into shards of about ``SHARD_PIECES``, each packed by one
    task, so hot sources and clusters spread over all shards. Only sizes are shuffled.
    """
    size = F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    pieces = sizes.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.col(cluster_col).alias("cluster"), size.alias("size"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(size / capacity) - 1, F.lit(0).cast("long")))).alias("piece"))
    pieces = stored(pieces.select(
        "id", "source", F.xxhash64("cluster").alias("cluster_hash"), F.col("cluster").isNotNull().alias("clustered"), "piece",
        (F.col("piece") * capacity).alias("piece_start"),
        F.greatest(F.lit(0), F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity)).cast("long").alias("length")),
        "packing_pieces")
    shards = max(1, -(-pieces.where("length > 0").count() // SHARD_PIECES))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "cluster_hash", "source", "id", "piece"],
                                  ascending=[False, True, True, True, True], kind="stable")
        source = pd.factorize(shard["source"], use_na_sentinel=False)[0].tolist()
        number = pd.factorize(shard["cluster_hash"])[0].tolist()
        cluster = [n if known else None for n, known in zip(number, shard["clustered"])]
        limits = [max_per_source] * (max(source) + 1) if max_per_source else source_limits(shard["length"].tolist(), source, capacity)
        places = list(best_fit(zip(shard["length"].tolist(), source, cluster), capacity, limits))
        shard["sequence"] = [(int(shard["shard"].iloc[0]) << 32) + n for n, _ in places]
        shard["sequence_start"] = [start for _, start in places]
        return shard[["id", "piece", "piece_start", "length", "sequence", "sequence_start"]]

    id_type = pieces.schema["id"].dataType.simpleString()
    packed = (pieces.where("length > 0")
              .withColumn("shard", F.pmod(F.xxhash64("id", "piece", "source", "length"), F.lit(shards)))
              .groupBy("shard").applyInPandas(
                  pack, f"id {id_type}, piece long, piece_start long, length long, sequence long, sequence_start long"))
    empty = pieces.where("length = 0").select("id", "piece", "piece_start", "length",
                                              F.lit(None).cast("long").alias("sequence"),
                                              F.lit(None).cast("long").alias("sequence_start"))
    return packed.unionByName(empty).withColumnRenamed("id", id_col)
