"""Token counts of whole texts, huge ones in overlapping chunks.

Encoding time and memory of one call grow with the text, so a huge text is encoded in
chunks with offsets. Neighbouring chunks overlap, and their tokens are spliced where both
have a token start at a boundary that is proven stable: a space after a character that
isn't white space, under a vocabulary in which no piece holds a space after another
character. No merge crosses such a boundary, so the tokens on either side don't depend on
the other. When an overlap has no common boundary, it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
SPACE_MARK = "▁"      # stands for a space inside pieces
BOUNDARY = re.compile(r"(?<=\S) ")


def tokens_before_splice(starts: np.ndarray, offset: int, cut: int, splice: int) -> int:
    return int(np.searchsorted(starts, splice - offset) - np.searchsorted(starts, cut - offset))


def count_spliced(text: str, token_starts: Callable[[str], np.ndarray],
                  chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, from chunks spliced at stable boundaries.

    ``token_starts`` encodes a text and returns each token's start, in ascending order.
    """
    begin, end, cut, total = 0, min(chunk, len(text)), 0, 0
    starts = token_starts(text[begin:end])
    while end < len(text):
        width = overlap
        while True:
            next_begin = max(cut, end - width)
            next_end = min(len(text), next_begin + max(chunk, 2 * width))
            next_starts = token_starts(text[next_begin:next_end])
            # The chunks' own edges can cut words, so boundaries lie strictly inside both.
            stable = np.array([m.start() for m in BOUNDARY.finditer(text, next_begin + 1, end)
                               if next_begin + 1 < m.start()], np.int64)
            common = np.intersect1d(stable[np.isin(stable - begin, starts)], next_starts + next_begin)
            if len(common):
                break
            if next_begin == cut:   # nothing to splice at: take more text at once
                end = min(len(text), end + (end - begin))
                starts = token_starts(text[begin:end])
                if end == len(text):
                    return total + tokens_before_splice(starts, begin, cut, end)
                width = overlap
            else:
                width *= 2
        splice = int(common[-1])
        total += tokens_before_splice(starts, begin, cut, splice)
        begin, end, cut, starts = next_begin, next_end, splice, next_starts
    return total + tokens_before_splice(starts, begin, cut, len(text) + 1)


@lru_cache(4)
def _processor(model: bytes):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    proven = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces)
    return processor, proven


def count_tokens(text: str, model: bytes) -> int:
    """Tokens of ``text`` under a SentencePiece model, without begin and end tokens."""
    processor, proven = _processor(model)
    if len(text) <= CHUNK_CHARS or not proven:
        return len(processor.encode(text))

    def token_starts(part: str) -> np.ndarray:
        offsets = processor.encode(part, return_type="offset_mapping")["offsets"]
        return np.array(offsets, np.int64).reshape(-1, 2)[:, 0]

    return count_spliced(text, token_starts)


def token_counts(docs: DataFrame, model_path: str, max_tokens: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``model_path`` names a SentencePiece model that the driver can read; its bytes go to
    the executors with the tasks. Null and empty texts have 0 tokens; rows that repeat an
    id are counted each; other columns are ignored. Nothing is shuffled.
    """
    with open(os.path.expanduser(model_path), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_tokens(t.as_py() or "", model.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > max_tokens).alias("over_limit")))
