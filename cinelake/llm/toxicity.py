"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors. Word stems that are evidence of toxic examples have a dimension
each, and all ordinary words share one, so a weak stem counts by how much of a text it makes
up: one in a long text means little, several in a short one a lot. A text's nearest examples
by exact cosine, found in a block-max inverted index, vote with their similarity, and the vote
is calibrated on the examples themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import stored

LETTERS = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 6, 9)    # crude stems: a word's first letters, for inflected forms
MAX_EXAMPLES = 20_000   # labelled texts that a model is fitted on at most
CHANCE_TERMS = 0.05     # stems expected to pass the test of evidence by chance


def stems(word: str) -> list[str]:
    """The word's first 4, 6 and 9 letters, as far as it has them, or the short word itself."""
    return list(dict.fromkeys(word[:n] for n in STEM_LETTERS))


class Stems(dict):
    """Numbers of a word's telling stems, none for ordinary words; remembers words it has seen."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.number = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = tuple(self.number[s] for s in stems(word) if s in self.number)
        return found

    def counts(self, text: str) -> dict[int, int]:
        """How often the text has each telling stem and, under the next number, ordinary words.

        Texts without telling stems point the same way whatever their length, so they count
        as one ordinary word.
        """
        words = Counter(map(self.__getitem__, LETTERS.findall(text.lower())))
        ordinary, found = words.pop((), 0), Counter()
        for terms, n in words.items():
            for term in terms:
                found[term] += n
        if ordinary or not found:
            found[len(self.number)] = ordinary if found else 1
        return dict(found)


class CosineIndex:
    """Exact cosine search over unit vectors, given as ``{term: weight}``, by block maxima.

    Vectors with the same heaviest term lie together in blocks of ``BLOCK``. Each term's
    postings know their highest weight in every block, which bounds the similarity of all its
    vectors. Blocks are read from the highest bound on, until none can hold a nearer vector.
    """

    BLOCK = 32

    def __init__(self, vectors: list[dict[int, float]]):
        self.vectors = vectors
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get, default=-1), i)), np.int64)
        self.blocks_read = 0        # over all searches
        postings: dict[int, list[tuple[int, float]]] = {}
        for place, i in enumerate(self.order.tolist()):
            for term, weight in vectors[i].items():
                postings.setdefault(term, []).append((place, weight))
        self.postings = {}
        for term, found in postings.items():
            places, weights = np.array([p for p, _ in found]), np.array([w for _, w in found])
            block = places // self.BLOCK
            blocks, starts = np.unique(block, return_index=True)
            self.postings[term] = places, weights, block, blocks, np.maximum.reduceat(weights, starts)

    def nearest(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The k most similar vectors as (similarity, number), ties to smaller numbers."""
        known = [(weight, *self.postings[term]) for term, weight in query.items() if term in self.postings]
        bounds = np.zeros(-(-len(self.vectors) // self.BLOCK))
        for weight, _, _, _, blocks, highest in known:
            bounds[blocks] += weight * highest
        queue = np.argsort(-bounds, kind="stable")[:np.count_nonzero(bounds)]
        scores, least, at, size = np.zeros(len(self.vectors)), 0.0, 0, 4
        while at < len(queue) and bounds[queue[at]] * (1 + 1e-9) >= least:
            chosen = np.zeros(len(bounds), bool)
            chosen[queue[at:at + size]] = True
            for weight, places, weights, block, _, _ in known:
                read = chosen[block]
                scores[places[read]] += weight * weights[read]
            self.blocks_read += int(chosen.sum())
            at, size = at + size, 2 * size
            least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        near = np.flatnonzero((scores >= least) & (scores > 0))
        found = sorted(zip((-scores[near]).tolist(), self.order[near].tolist()))[:k]
        return [(-score, i) for score, i in found]


class ToxicityModel:
    """Labelled examples, ready to score texts. Build it with ``fit_toxicity``."""

    def __init__(self, terms: list[str], idf: list[float], examples: list[tuple[int, dict[int, int], int]], k: int,
                 calibration: tuple[float, float] | None = None):
        self.k, self.idf, self.ordinary = k, idf, len(terms)
        self.stems = Stems(terms)
        # Examples with equal vectors become one with all their votes.
        groups: dict[tuple, list[int]] = {}
        for example_id, counts, toxic in sorted(examples, key=lambda e: e[0]):
            group = groups.setdefault(tuple(sorted(counts.items())), [0, 0, example_id])
            group[toxic] += 1
        self.groups = list(groups.values())
        self.index = CosineIndex([self._vector(dict(key)) for key in groups])
        self.slope, self.shift = calibration or (1.0, 0.0)
        self._known: dict[tuple, tuple[float, list[int]]] = {}
        if not calibration:
            self._calibrate()

    def _vector(self, counts: dict[int, int]) -> dict[int, float]:
        # The shared dimension is as long as the vector of n different words would be.
        raw = {t: math.sqrt(n) if t == self.ordinary else n * self.idf[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    def _vote(self, vector: dict[int, float], own: int = -1) -> tuple[float, list[int]]:
        """Log odds of the neighbours' votes, each weighted by similarity; their ids. A
        group that the text itself belongs to (``own``) votes without it."""
        votes, ids = [0.0, 0.0], []
        for similarity, i in self.index.nearest(vector, self.k):
            clean, toxic, example_id = self.groups[i]
            if i == own:
                if clean + toxic == 1:
                    continue
                clean, toxic = (clean - 1, toxic) if clean > toxic else (clean, toxic - 1)
            share = similarity / (clean + toxic)
            votes[0] += clean * share
            votes[1] += toxic * share
            ids.append(example_id)
        return math.log((votes[1] + 0.1) / (votes[0] + 0.1)), ids

    def _calibrate(self) -> None:
        """Fit the slope and shift that turn votes into probabilities, each example judged
        by the others (a few Newton steps of a ridge logistic regression)."""
        rows = [(self._vote(vector, i)[0], *self.groups[i][:2]) for i, vector in enumerate(self.index.vectors)]
        if not rows:
            return
        vote, clean, toxic = np.array(rows, float).T
        x, both = np.stack([vote, np.ones_like(vote)], 1), clean + toxic
        w = np.array([1.0, 0.0])
        for _ in range(20):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            gradient = x.T @ (toxic - both * p) - (w - [1.0, 0.0])
            w = w + np.clip(np.linalg.solve((x * (both * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient), -1, 1)
        self.slope, self.shift = max(w[0], 0.1), w[1]

    def score(self, text: str) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the ids of the examples it rests on."""
        counts = self.stems.counts(text)
        key = tuple(sorted(counts.items()))
        if key not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            vote, ids = self._vote(self._vector(counts))
            self._known[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * vote + self.shift)))), ids
        return self._known[key]


def fit_toxicity(docs: DataFrame, labels: DataFrame, k: int = 15, max_examples: int = MAX_EXAMPLES,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict:
    """Fit on at most ``max_examples`` labelled texts, picked by a hash of their id.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1). Null ids, texts and labels teach
    nothing; a text that occurs several times counts once, with its highest label. Returns
    the model's data, for ``score_toxicity``: the kept stems and the examples' counts.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id IS NOT NULL AND toxic IN (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
                   .join(F.broadcast(picked), "id")   # at most max_examples rows
                   .groupBy(F.xxhash64("text").alias("same"))
                   .agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"), F.first("text").alias("text")),
                   "toxicity_examples")

    def list_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for stem in set().union(*map(stems, set(LETTERS.findall(text.as_py().lower())))):
                    total.setdefault(stem, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), *(pa.array([n[c] for n in total.values()], pa.int64()) for c in (1, 0))],
            ["stem", "a", "b"])

    total = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = max(1, total.get(1, 0)), max(1, total.get(0, 0))
    found = stored(texts.select("text", "toxic").mapInArrow(list_stems, "stem string, a long, b long")
                   .groupBy("stem").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "toxicity_stems")
    # Evidence is the log-likelihood ratio of the stem's label shares to the overall ones.
    base, n = toxic / (toxic + clean), F.col("a") + F.col("b")
    evidence = (F.col("a") * F.log(F.col("a") / (n * base))
                + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (n * (1 - base)))).otherwise(0))
    kept = (found.where("a > 0").withColumn("evidence", evidence)
            .where((F.col("evidence") >= math.log(max(1, found.count()) / CHANCE_TERMS)) & (F.col("a") > n * base))
            .orderBy(F.desc("evidence"), "stem").collect())     # at most the stems of max_examples texts
    terms = [r["stem"] for r in kept]
    idf = [math.log((1 + toxic + clean) / (1 + r["a"] + r["b"])) + 1 for r in kept]

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Stems(terms)
        for batch in batches:
            counts = [list(known.counts(text.as_py()).items()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([[t for t, _ in c] for c in counts], pa.list_(pa.int64())),
                 pa.array([[n for _, n in c] for c in counts], pa.list_(pa.int64()))], ["id", "toxic", "terms", "counts"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = texts.select("id", "toxic", "text").mapInArrow(
        count_stems, f"id {id_type}, toxic int, terms array<long>, counts array<long>").collect()
    model = {"terms": terms, "idf": idf, "k": k,
             "examples": [(r["id"], dict(zip(r["terms"], r["counts"])), r["toxic"]) for r in rows]}
    fitted = ToxicityModel(**model)
    return model | {"calibration": (float(fitted.slope), float(fitted.shift))}


def score_toxicity(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) per row.

    Whole texts are read. Null and empty texts score like texts of ordinary words only. Rows that repeat an id are scored each; other
    columns are ignored. Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(**shared.value)
        for batch in batches:
            found = [fitted.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], ["id", "score", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, score double, evidence array<long>")
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: dict, threshold: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(**shared.value)
        for batch in batches:
            yield batch.filter(pa.array([fitted.score(text.as_py() or "")[0] < threshold for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
