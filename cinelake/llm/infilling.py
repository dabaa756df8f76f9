"""Fill-in-the-middle training texts, made from seekable compressed documents.

A document is stored as a list of frames. Each is a zstandard frame of its own with whole
lines, and knows how many lines and characters come before it. Cutting a document opens the
two frames that hold the cuts; all others move to their new place as they are, compressed.
Digests and texts come from the frames one after the other, so a long document is never
unpacked whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import TEXT_BATCH_ROWS, stored

FRAME_CHARS = 1 << 16       # a frame ends with the line that reaches this
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME = pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
FRAME_SQL = "struct<lines:bigint,chars:bigint,data:binary>"


@lru_cache(1)
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def pack(text: str) -> bytes:
    return _codec()[0].compress(text.encode("utf-8", "replace"))


def unpack(data: bytes) -> str:
    return _codec()[1].decompress(data).decode("utf-8")


def text_frames(text: str, frame_chars: int = FRAME_CHARS) -> Iterator[dict]:
    """The text's frames in order, each with the lines and characters before it.

    A line ends behind its line feed. No line is split, so a frame exceeds ``frame_chars``
    by at most its last line.
    """
    start = lines = 0
    while start < len(text):
        end = text.find("\n", min(len(text), start + frame_chars) - 1) + 1 or len(text)
        part = text[start:end]
        yield {"lines": lines, "chars": start, "data": pack(part)}
        lines += part.count("\n")
        start = end


def line_count(frames: list[dict]) -> int:
    if not frames:
        return 0
    last = unpack(frames[-1]["data"])
    return frames[-1]["lines"] + last.count("\n") + (not last.endswith("\n"))


class Cut:
    """Where a document is cut: the frames before the cut, and the two halves of its frame."""

    def __init__(self, frames: list[dict], line: int):
        self.frame = max(0, bisect_right(frames, line, key=lambda f: f["lines"]) - 1)
        self.left, self.right = "", unpack(frames[self.frame]["data"])
        at = 0
        for _ in range(line - frames[self.frame]["lines"]):
            at = self.right.find("\n", at) + 1 or len(self.right)
        self.left, self.right = self.right[:at], self.right[at:]
        self.chars = frames[self.frame]["chars"] + at


def infill(frames: list[dict], first: int, second: int, suffix_first: bool) -> tuple[list[bytes], int, int]:
    """The rearranged document as frames' data, and its prefix and middle characters.

    The middle lies between line ``first`` and line ``second``. Each part begins a frame
    with its mark.
    """
    a, b = Cut(frames, first), Cut(frames, second)
    between = [f["data"] for f in frames[a.frame + 1:b.frame]]
    if a.frame == b.frame:
        middle = [pack(MIDDLE + a.right[:b.chars - a.chars])]
    else:
        middle = [pack(MIDDLE + a.right), *between, pack(b.left)]
    prefix = [pack(PREFIX), *(f["data"] for f in frames[:a.frame]), pack(a.left)]
    suffix = [pack(SUFFIX + b.right), *(f["data"] for f in frames[b.frame + 1:])]
    return (suffix + prefix if suffix_first else prefix + suffix) + middle, a.chars, b.chars - a.chars


def restored(frames: Iterable[bytes], form: str) -> Iterator[str]:
    """The original text, piece by piece, from a rearranged document and its form."""
    if form == "plain":
        yield from map(unpack, frames)
        return
    parts: dict[str, list[bytes]] = {}
    for data in frames:
        mark = _codec()[1].stream_reader(data).read(3).decode("utf-8", "replace")
        if mark in (PREFIX, SUFFIX, MIDDLE):
            part = parts.setdefault(mark, [])
        part.append(data)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for at, data in enumerate(parts[mark]):
            yield unpack(data)[0 if at else 3:]


def digest(pieces: Iterable[str]) -> str:
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.encode())
    return state.hexdigest()


def _per_row(df: DataFrame, schema: str, types: list[pa.DataType], make: Callable[..., tuple]) -> DataFrame:
    """Columns made from each row by ``make``, behind the first column, which stays."""
    names = [df.columns[0], *(part.split()[0] for part in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXT_BATCH_ROWS):
                batch = whole.slice(at, TEXT_BATCH_ROWS)
                rows = [make(*(column[i].as_py() for column in batch.columns)) for i in range(len(batch))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(values, kind) for values, kind in zip(zip(*rows), types))], names)

    return df.mapInArrow(run, f"`{names[0]}` {df.schema[0].dataType.simpleString()}, {schema}")


def store_frames(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Write every whole text as frames to the shared folder, and read the table back.

    Columns ``id_col`` and ``frames``. A null text is empty and has no frames; other columns
    are left out; rows that repeat an id stay apart.
    """
    found = _per_row(docs.select(id_col, text_col), f"frames array<{FRAME_SQL}>", [pa.list_(FRAME)],
                     lambda _, text: (list(text_frames(text or "", frame_chars)),))
    return stored(found, "text_frames")


def fill_in_middle(store: DataFrame, seed: int = 7, infill_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange stored documents into prefix, suffix and middle, cut between lines.

    Per row of ``store_frames``: its id, ``n`` lines, ``form`` ('psm', 'spm' with the suffix
    first, or 'plain' for unchanged), ``prefix_chars`` and ``middle_chars`` (null if plain),
    and ``output``, the new text's frames. Cuts and form follow from ``seed`` and the id, so
    reruns agree; a null id counts as an empty one. Empty texts, texts that hold one of the
    marks, and all but ``infill_percent`` of the rest stay plain. Nothing is shuffled.
    """
    def rearrange(doc_id, frames: list[dict]) -> tuple:
        lines = line_count(frames)
        key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, chance, order = (int(key[i:i + 8], 16) for i in range(0, 32, 8))
        plain = not frames or chance % 100 >= infill_percent or any(
            mark in text for text in (unpack(f["data"]) for f in frames) for mark in (PREFIX, SUFFIX, MIDDLE))
        if plain:
            return lines, "plain", None, None, [f["data"] for f in frames]
        suffix_first = order % 100 < suffix_first_percent
        output, prefix, middle = infill(frames, *sorted((one % (lines + 1), two % (lines + 1))), suffix_first)
        return lines, "spm" if suffix_first else "psm", prefix, middle, output

    return _per_row(store, "n long, form string, prefix_chars long, middle_chars long, output array<binary>",
                    [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())], rearrange)


def output_digests(made: DataFrame) -> DataFrame:
    """``made`` (from ``fill_in_middle``) with SHA-256 digests instead of the output: of the
    output itself, and of the text restored from it."""
    columns = [c for c in made.columns if c not in ("form", "output")]
    found = _per_row(made.select(F.struct(*columns).alias("row"), "form", "output"),
                     "form string, output_sha256 string, restored_sha256 string", [pa.string()] * 3,
                     lambda _, form, output: (form, digest(map(unpack, output)), digest(restored(output, form))))
    return found.select("row.*", "form", "output_sha256", "restored_sha256")


def output_text(made: DataFrame) -> DataFrame:
    """``made`` with ``output`` as text, for documents that fit into a row."""
    others = [c for c in made.columns if c != "output"]
    return (_per_row(made.select(F.struct(*others).alias("row"), "output"), "output string", [pa.string()],
                     lambda _, output: ("".join(map(unpack, output)),)).select("row.*", "output"))
