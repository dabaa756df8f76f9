"""Token ids of documents in compact binary files.

Ids are replaced by their rank in a block of documents (0 for the most frequent), so most
need one byte. Ranks are stored in one to four little-endian bytes, with the lengths of
four ranks in each byte of a separate control stream. Decoding looks every control byte up
in a table and needs no loop over tokens.

A file set is a folder of Parquet files with one row per block. Blocks hold whole documents
in ascending id order: ``file`` and ``block`` number, ``first`` token within the file,
``n_tokens``, document ``ids`` and ``lengths``, the token of each rank (``order``), and the
``control`` and ``data`` streams.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import TEXT_BATCH_ROWS

BLOCK_TOKENS = 1 << 21      # a block ends with the document that reaches this
CACHED_WORDS = 1_000_000    # words a worker remembers before it starts anew
#: For each control byte, which of the 4 x 4 bytes of four numbers are stored.
STORED_BYTES = (np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of uint32 numbers."""
    numbers = np.concatenate([numbers.astype("<u4"), np.zeros(-len(numbers) % 4, "<u4")])
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1).astype(np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 16)[STORED_BYTES[control]]
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` uint32 numbers behind ``encode_numbers``."""
    kept = STORED_BYTES[np.frombuffer(control, np.uint8)]
    out = np.zeros(kept.shape, np.uint8)
    out[kept] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:count]


class Growing:
    """A numpy array that values are appended to."""

    def __init__(self, kind: type):
        self.held, self.size = np.zeros(1024, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.held):
            self.held = np.concatenate([self.held[:self.size], np.zeros(max(end, 2 * self.size) - self.size, self.held.dtype)])
        self.held[self.size:end] = values
        self.size = end


class Sequences:
    """Ids of many short texts: added at the end, taken by position."""

    def __init__(self):
        self.ids, self.starts, self.lengths = Growing(np.uint32), Growing(np.int32), Growing(np.int32)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.starts.extend(self.ids.size + np.cumsum(lengths) - lengths)
        self.lengths.extend(lengths)
        self.ids.extend(ids)

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts at ``at``, one after another, and how many each has."""
        n = self.lengths.held[at]
        ids = np.repeat(self.starts.held[at] - (np.cumsum(n, dtype=np.int32) - n), n)
        ids += np.arange(len(ids), dtype=np.int32)
        return self.ids.held[ids], n


def strings(column: pa.Array) -> list[str]:
    """The column's strings, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file, each distinct word once.

    Only for tokenizers that drop white space, never join text across it and ignore case; for others,
    ``encode`` hands whole texts to the library. Both ways give the library's ids.

    A word is a core and a tail: "word," is "word" and ",". That gives fewer texts to encode
    and the same ids, because a run of letters is always a token group of its own.
    """

    # Characters that str.split takes for white space and tokenizers don't.
    CONTROLS = re.compile("[\x1c-\x1f]")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        split = next((p for p in json.loads(definition)["pre_tokenizer"].get("pretokenizers", [])
                      if p["type"] == "Split"), {})
        apart = self._whole("it's 1 a")
        self.by_word = split.get("behavior") == "Removed" and bool(split.get("invert")) \
            and not self._whole(" \n") and apart == self._whole("it's") + self._whole("1") + self._whole("a") \
            and self._whole("Ab") == self._whole("ab")
        ends = [i for token, i in self.library.get_vocab().items() if token.endswith("</w>")]
        self.is_end = np.zeros(self.library.get_vocab_size() + 1, bool)
        self.is_end[ends] = True
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}             # positions in word_ids
        self.parts: dict[str, int] = {"": 0}        # positions in part_ids
        self.word_ids, self.part_ids = Sequences(), Sequences()
        self.part_ids.add(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    @staticmethod
    def _is_letters(text: str) -> bool:
        """Whether a text is letters only, also as the tokenizer sees it. "İ" in lower case, for
        one, is a letter and a mark, which punctuation behind it joins."""
        return text.isalpha() and (text.isascii() or unicodedata.normalize("NFC", text).lower().isalpha())

    def _learn_parts(self, plain: list[str], rest: list[str]) -> None:
        """Encode parts. The ``plain`` ones are letters only and end in exactly one word-end token
        each, so they are encoded as one text and cut apart there."""
        ids = np.array(self.library.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.is_end[ids]) + 1
        if len(ends) == len(plain) and (not plain or ends[-1] == len(ids)):
            self.part_ids.add(ids, np.diff(ends, prepend=0))
        else:
            plain, rest = [], plain + rest
        found = [encoding.ids for encoding in self.library.encode_batch_fast(rest, add_special_tokens=False)]
        self.part_ids.add(np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int32, len(found)))
        self.parts.update(zip(plain + rest, range(len(self.parts), len(self.parts) + len(plain) + len(rest))))

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Split distinct new words into cores and tails, and encode those not seen before.
        Returns the words' positions."""
        trimmed = pc.utf8_rtrim(new, ".,!?")
        letters = pc.ascii_is_alpha(trimmed).to_numpy(zero_copy_only=False).copy()
        other = np.flatnonzero(~letters & pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False))
        letters[other] = [self._is_letters(core) for core in strings(trimmed.take(pa.array(other)))]
        cores = strings(pc.if_else(pa.array(letters), pc.ascii_lower(trimmed), new))
        tails = [""] * len(new)
        cut = np.flatnonzero(letters & (pc.binary_length(trimmed).to_numpy() < pc.binary_length(new).to_numpy()))
        for i, word in zip(cut.tolist(), strings(new.take(pa.array(cut)))):
            tails[i] = word[len(cores[i]):]
        plain = set(compress(cores, letters)).difference(self.parts)
        rest = set(compress(cores, ~letters)).union(tails).difference(self.parts)
        if plain or rest:
            self._learn_parts(list(plain), list(rest))
        both = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(zip(cores, tails))), np.int32, 2 * len(new))
        ids, lengths = self.part_ids.take(both)
        self.word_ids.add(ids, lengths.reshape(-1, 2).sum(1))
        at = np.arange(len(self.words), len(self.words) + len(new), dtype=np.int32)
        self.words.update(zip(strings(new), at.tolist()))
        return at

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(self._whole(text), np.uint32) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self._forget()
        whole = [bool(self.CONTROLS.search(text)) for text in texts]
        split = pc.utf8_split_whitespace(pa.array(["" if odd else text for text, odd in zip(texts, whole)], pa.string()))
        coded = split.flatten().dictionary_encode()
        distinct = strings(coded.dictionary)
        found = np.fromiter(map(self.words.get, distinct, repeat(-1)), np.int32, len(distinct))
        new = found < 0
        if new.any():
            found[new] = self._learn(coded.dictionary.filter(pa.array(new)))
        words, bounds = coded.indices.to_numpy(), split.offsets.to_numpy()
        return [np.array(self._whole(text), np.uint32) if odd else self.word_ids.take(found[words[start:end]])[0]
                for text, odd, start, end in zip(texts, whole, bounds, bounds[1:])]


@lru_cache(2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the tokens of every whole text, each followed by ``end_id``, under ``path``.

    ``tokenizer_path`` names a ``tokenizers`` file that the driver can read. Null texts are
    empty; rows with a null id come first; rows that repeat an id lie next to each other, in
    any order; an empty table gives no blocks; other columns are ignored.

    Texts are range-partitioned by id once and encoded where they land, so tokens are
    neither shuffled nor stored anywhere but in the files.
    """
    with open(os.path.expanduser(tokenizer_path), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition.value), np.array([end_id], np.uint32)
        file, block, first = TaskContext.get().partitionId(), 0, 0
        ids, parts, held = [], [], 0

        def row(id_type: pa.DataType) -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            counts = np.bincount(tokens)
            order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
            rank = np.zeros(len(counts), np.uint32)
            rank[order] = np.arange(len(order))
            control, data = encode_numbers(rank[tokens])
            values = {"file": pa.array([file]), "block": pa.array([block]), "first": pa.array([first]),
                      "n_tokens": pa.array([held]), "ids": pa.array([ids], pa.list_(id_type)),
                      "lengths": pa.array([list(map(len, parts))]), "order": pa.array([order.astype("<u4").tobytes()]),
                      "control": pa.array([control]), "data": pa.array([data])}
            return pa.RecordBatch.from_pydict(values)

        for whole in batches:
            for batch in (whole.slice(i, TEXT_BATCH_ROWS) for i in range(0, len(whole), TEXT_BATCH_ROWS)):
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for key, tokens in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids.append(key)
                    parts.append(np.concatenate([tokens, end]))
                    held += len(parts[-1])
                    if held >= BLOCK_TOKENS:
                        yield row(batch.column(0).type)
                        block, first, ids, parts, held = block + 1, first + held, [], [], 0
        if ids:
            yield row(batch.column(0).type)

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(write, f"file long, block long, first long, n_tokens long, ids array<{id_type}>, "
                        "lengths array<long>, order binary, control binary, data binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``id``, ``start`` (tokens of all documents before it) and ``tokens``
    (its ids as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(path)
    # One row per file, however many documents there are.
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = (blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(before, F.lit(0)).alias("earlier")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                first, ids, lengths, order, control, data = (batch.column(c)[i] for c in range(6))
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                ranks = decode_numbers(control.as_py(), data.as_py(), int(ends[-1]))
                tokens = np.frombuffer(order.as_py(), "<u4")[ranks]
                for at in range(0, len(ends), TEXT_BATCH_ROWS):
                    part = slice(at, at + TEXT_BATCH_ROWS)
                    yield pa.RecordBatch.from_arrays(
                        [ids.values[part], pa.array((first.as_py() + ends - lengths)[part]),
                         pa.array([tokens[b - n:b].tobytes() for n, b in zip(lengths[part], ends[part])], pa.binary())],
                        ["id", "start", "tokens"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return (blocks.join(files, "file")
            .select((F.col("first") + F.col("earlier")).alias("first"), "ids", "lengths", "order", "control", "data")
            .mapInArrow(unpack, f"id {id_type}, start long, tokens binary"))
