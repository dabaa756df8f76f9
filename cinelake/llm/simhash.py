"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints that differ in at most two bits agree fully in one of three
segments, and differ by at most two bits in the next one. For that one a perfect code
gives fuzzy keys: the binary Golay code puts every 23-bit word within three bits of
exactly one codeword. The codewords nearest to a word and to its 23 neighbours number one
or six, and two words at most two bits apart have one of them in common. So a key made of
one exact segment (21 or 22 bits) and one codeword (12 bits) brings every linked pair
together, and few others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinelake.llm.common import connected_components, stored, word_runs

SEGMENTS = ((0, 21), (21, 21), (42, 22))   # first bit and width
GOLAY_POLYNOMIAL = 0b101011100011          # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
# Fingerprints under one key that are compared pair by pair; fuller keys take the way
# over common neighbours, whose groups never exceed 65.
PAIRED_KEY_ROWS = 64


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash over word shingles: a bit is 1 if set in over half their hashes.

    Texts with fewer words are one shingle; texts without words have fingerprint 0.
    """
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for words in word_runs(text or ""):
        words = carry + words
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64,
                                 len(words) - shingle_words + 1)
            for part in np.array_split(hashes, len(hashes) // 65536 + 1):
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(hashes)
            words = words[len(words) - shingle_words + 1:]
        carry = words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carry), seed) if carry else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial: 0 for codewords."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GOLAY_POLYNOMIAL << (bit - 11)), word)
    return word


@lru_cache(1)
def _error_of_syndrome() -> np.ndarray:
    """The one error of at most three bits behind each of the 2048 syndromes."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndrome(errors)] = errors
    return table


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Codeword numbers (12 bits) near each word: a row of 24, repeats set to -1."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    codewords = near ^ _error_of_syndrome()[_syndrome(near)]
    numbers = np.sort(codewords >> 11, axis=1)
    numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = -1
    return numbers


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of uint64 fingerprints: a row each, -1 where there is none."""
    parts = [(fingerprints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
             for first, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        fuzzy = golay_indices(parts[(i + 1) % 3])
        keys.append(np.where(fuzzy < 0, -1, (i << 34 | exact << 12)[:, None] | fuzzy))
    return np.concatenate(keys, axis=1)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id``, ``digest`` (a hash of the text) and ``fingerprint`` (long, the 64 bits as a
    signed number) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             ["id", "digest", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.xxhash64(text_col), F.col(text_col))
            .mapInArrow(run, f"id {id_type}, digest long, fingerprint long"))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` between the nodes of fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``fingerprint`` values, each with its ``node``. The edges
    connect exactly what the links connect; not every link has an edge of its own.
    """
    @F.pandas_udf(ArrayType(LongType()))
    def keys_of(column):
        return column.__class__([row[row >= 0] for row in golay_keys(column.to_numpy().astype(np.int64).view(np.uint64))])

    keyed = prints.select("node", "fingerprint", F.explode(keys_of("fingerprint")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = stored(keyed.join(shared, "key"), "simhash_keys")
    few = shared.where(F.col("rows") <= PAIRED_KEY_ROWS).drop("rows")
    other = few.select("key", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    pairs = (few.join(other, "key").where("fingerprint < other")
             .where(F.bit_count(F.expr("fingerprint ^ other")) <= max_bits)
             .select(F.col("node").alias("a"), "b"))
    # Fingerprints two bits apart share a neighbour one bit from both, so under full keys
    # each is handed to its neighbours, where at most 65 meet.
    masks = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)])
    met = (shared.where(F.col("rows") > PAIRED_KEY_ROWS).select("node", "fingerprint").distinct()
           .select("node", "fingerprint", F.explode(masks).alias("mask"))
           .groupBy(F.expr("fingerprint ^ mask").alias("neighbour"))
           .agg(F.collect_set("node").alias("nodes"), F.max(F.when(F.col("mask") == 0, F.col("node"))).alias("centre"))
           .where(F.size("nodes") > 1))
    if max_bits == 1:
        met = met.where("centre IS NOT NULL").withColumn("low", F.col("centre"))
    else:
        met = met.withColumn("low", F.array_min("nodes"))
    met = met.where(F.lit(max_bits > 0))
    return pairs.unionByName(met.select(F.explode("nodes").alias("a"), F.col("low").alias("b")))


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id
    reachable over fingerprints that differ in at most ``max_bits`` (0 to 2) bits, one row
    per input row. Ids are integers. Null, empty and blank texts have fingerprint 0 and
    are linked like any other; rows that repeat an id count as one document
    for the component; rows without an id never name a component, and have a null one if no
    document with an id has their fingerprint; other columns are ignored.

    Copies collapse into one fingerprint before anything is compared, so the size of a
    group of copies doesn't matter.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    found = stored(fingerprints(docs, shingle_words, id_col, text_col).drop("digest"), "simhash_fingerprints")
    prints = found.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node"))
    prints = stored(prints, "simhash_distinct")
    edges = link_fingerprints(prints.where("node IS NOT NULL"), max_bits)
    components = connected_components(edges)
    classes = (prints.join(components, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return found.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicate texts: the one with the smallest id.

    Rows are judged by their own text, so a row stays if no other text is close to its own,
    whatever its id: ids may repeat or be null (such rows stay only where no row of the group
    has an id). Of rows that repeat both id and text, one stays. Null, empty and blank
    texts are one group. Returns the columns of ``docs``.
    """
    found = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash_rows")
    prints = found.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    components = connected_components(link_fingerprints(stored(prints, "simhash_distinct"), max_bits))
    rows = (found.groupBy("id", "digest", "fingerprint").agg(F.count("*").alias("copies"))
            .select("fingerprint", F.struct(F.col("id").isNull().alias("no_id"), "id", "digest", "copies").alias("row")))
    # Copies share a fingerprint, so each fingerprint's first row is found before the join.
    first = (rows.groupBy("fingerprint").agg(F.min("row").alias("row"))
             .join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("row").alias("row")))
    first = stored(first.select("row.*"), "simhash_first")

    def kept(which: DataFrame) -> DataFrame:
        same = docs[id_col].eqNullSafe(which["id"]) & (F.xxhash64(docs[text_col]) == which["digest"])
        return docs.join(which, same, "left_semi")

    single, repeated = kept(first.where("copies = 1")), first.where("copies > 1")
    if repeated.isEmpty():
        return single
    digest = F.xxhash64(text_col)
    once = kept(repeated).withColumn("__digest", digest).dropDuplicates([id_col, "__digest"]).drop("__digest")
    return single.unionByName(once)
