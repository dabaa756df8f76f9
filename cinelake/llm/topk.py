"""Exact top-k search by integer inner product.

Candidates are searched block by block. A block's vectors become posting lists, one per
component, and every query adds its weight times the list's weights into a dense array of
scores, component by component. No candidate is skipped, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors per block. Each (query block, candidate block) pair is one group of work, so
# memory stays the same at any table size.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
# A list that covers this share of a block is kept as a full row with zeros in it.
DENSE_SHARE = 0.25


def score_block(queries: np.ndarray, candidates: np.ndarray):
    """Yield each query's scores against all candidates, as one reused array.

    Sums are exact: the number type holds the largest sum that the vectors can reach.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    lists = []
    for weights in np.ascontiguousarray(candidates.T).astype(kind):
        at = np.flatnonzero(weights)
        lists.append((None, weights) if len(at) >= DENSE_SHARE * len(weights) else (at, weights[at]))
    scores, product = np.empty(len(candidates), kind), np.empty(len(candidates), kind)
    for query in queries.astype(kind):
        scores[:] = 0
        for term in np.flatnonzero(query):
            at, weights = lists[term]
            if at is None:
                scores += np.multiply(weights, query[term], out=product)
            elif len(at):
                scores[at] += weights * query[term]
        yield scores


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, best first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_k(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both tables have an integer id and an array of whole numbers. Returns ``query_id``,
    ``rank`` (from 1), the candidate's ``id_col`` and ``score``. A query never meets a
    candidate with its own id; equal scores go to the smaller id; queries with fewer than k
    candidates get all. Rows whose id or vector is null, or whose vector holds a null or is
    not as long as the query's, take no part. Ids are expected once; other columns are
    ignored.

    Work is dealt by (query block, candidate block). Each pair returns at most k rows per
    query, so what is merged grows with the number of blocks, not with the scores.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                       & ~F.exists("vector", lambda x: x.isNull())))

    queries, candidates = usable(queries), usable(candidates)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def placed(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    left = placed(queries, "q", query_blocks, "c", candidate_blocks)
    right = placed(candidates, "c", candidate_blocks, "q", query_blocks)

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        by_width = {width: (rows["id"].to_numpy(), np.stack(rows["vector"].to_list()))
                    for width, rows in block.groupby(block["vector"].map(len)) if width}
        for width, rows in some.groupby(some["vector"].map(len)):
            if width not in by_width:
                continue
            ids, vectors = by_width[width]
            place = {i: n for n, i in enumerate(ids.tolist())}
            wanted = rows["id"].tolist()
            for query, scores in zip(wanted, score_block(np.stack(rows["vector"].to_list()), vectors)):
                at = best(ids, scores, k + (query in place))
                at = at[ids[at] != query][:k]
                found.append((np.full(len(at), query), ids[at], scores[at].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))

    merged = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (merged.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
