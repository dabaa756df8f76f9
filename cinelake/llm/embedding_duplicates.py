"""Near-duplicate embeddings by random-hyperplane signs and exact cosine.

A table of hyperplanes gives every vector a signature, one sign per plane. Vectors with
the same label and signature are compared by exact cosine. Enough tables are used for a
pair right at the threshold to meet with the wanted probability; closer pairs meet more
surely.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinelake.llm.common import connected_components, stored

BUCKET_VECTORS = 64     # vectors a signature bucket is expected to hold
BLOCK_VECTORS = 1024    # vectors compared at once; fuller buckets are compared block by block


def table_plan(largest_label: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per signature and number of tables.

    Signatures grow with the logarithm of the largest label, which keeps buckets alike at
    any size; the number of tables follows from the chance ``p`` that one sign of a pair at
    the threshold agrees.
    """
    bits = min(48, max(4, math.ceil(math.log2(max(1, largest_label) / BUCKET_VECTORS))))
    p = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - p ** bits))


def signatures(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One signature per vector and table. Planes depend on the seed and the width only."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def roots_of(links: np.ndarray) -> np.ndarray:
    """For a square matrix of links, the first row that each row can reach."""
    root = np.arange(len(links))
    while True:
        low = np.minimum(root, np.where(links, root, len(links)).min(1, initial=len(links)))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def near_embeddings(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.995, seed: int = 7,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Links and component of every vector, among vectors with the same label.

    Returns ``id_col``, ``n_links`` (other rows at a cosine of ``threshold`` or more),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (it is that id),
    one row per input row. Cosines are computed in double precision. Null or zero vectors,
    vectors with a null or non-finite component, and rows with a null label link with
    nothing. Ids are integers and expected once; other columns are ignored.

    Equal vectors of a label collapse into one with a count. Buckets of more than
    ``BLOCK_VECTORS`` are compared block against block, each pair of blocks its own group of
    work. A pair that meets in several tables counts in the first one only, so no list of
    pairs is ever made.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.col("vector").isNotNull() & F.col("id").isNotNull()
             & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
             & F.exists("vector", lambda x: x != 0))
    # The plus turns -0.0 into 0.0, so that equal vectors are equal bytes.
    texts = stored(rows.where(F.coalesce(sound, F.lit(False)))
                   .groupBy("label", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector"))
                   .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "embedding_distinct")
    largest = texts.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(largest, threshold, recall)

    @F.pandas_udf(ArrayType(LongType()))
    def sign(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        for _, group in column.groupby(column.map(len)):
            out.loc[group.index] = list(signatures(np.stack(group.to_list()), bits, tables, seed))
        return out

    signed = texts.withColumn("signs", sign("vector")).select(
        "label", "node", "copies", "vector", "signs", F.posexplode("signs").alias("table", "sign"))
    buckets = (signed.groupBy("label", "table", "sign").agg(F.count("*").alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda other: F.struct(F.least(other, F.col("own")).alias("i"), F.greatest(other, F.col("own")).alias("j")))
    work = (signed.join(buckets, ["label", "table", "sign"]).withColumn("parts", parts).withColumn("own", own)
            .withColumn("pair", F.explode(blocks)).select("label", "table", "sign", "pair.i", "pair.j", "own", "node", "copies", "vector", "signs"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        table, i, j = (int(block[c].iloc[0]) for c in ("table", "i", "j"))
        for _, group in block.groupby(block["vector"].map(len)):
            group = group.sort_values("node")
            unit = np.stack(group["vector"].to_list())
            unit = unit / np.abs(unit).max(1, keepdims=True)
            unit /= np.sqrt((unit * unit).sum(1, keepdims=True))
            links = unit @ unit.T >= threshold
            np.fill_diagonal(links, False)
            signs, side = np.stack(group["signs"].to_list()), group["own"].to_numpy()
            if i != j:
                links &= side[:, None] != side
            a, b = np.nonzero(links)
            first = np.ones(len(a), bool)
            for earlier in range(table):
                first &= signs[a, earlier] != signs[b, earlier]
            node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            counted = np.bincount(a[first], copies[b[first]], len(node)).astype(np.int64)
            root = node[roots_of(links)]
            keep = (counted > 0) | (root != node)
            found.append(pd.DataFrame({"node": node, "links": counted, "root": root})[keep])
        return pd.concat(found)

    links = stored(work.groupBy("label", "table", "sign", "i", "j")
                   .applyInPandas(compare, "node long, links long, root long"), "embedding_links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (texts.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(components, "node", "left")
               .select(F.col("label"), F.col("vector"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    same = F.transform("vector", lambda x: x + F.lit(0.0))
    return (rows.withColumn("vector", same).join(classes, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
