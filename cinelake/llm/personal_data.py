"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find the regular forms. A character tagger, trained on labelled examples, adds what
the patterns miss: written-out addresses, phone numbers without a country code, numbers
that run into each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.char_tagger import CharTagger, character_ids
from cinelake.llm.common import TEXT_BATCH_ROWS

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits that it doesn't begin with, and no shorter run
# would match where the whole one doesn't; saying so keeps long numbers linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 64, 32
# Whatever the tagger may add holds an at sign, in some form, or four digits close together.
CUES = re.compile(r"(?:[0-9@]|[(\[{] ?at ?[)\]}])(?:[^0-9@]{0,6}+[0-9@])*+", re.I)
AT = re.compile(r"@|[(\[{] ?at ?[)\]}]", re.I)
NAME = re.compile(r"\S+ ?(?:@|[(\[{] ?at ?[)\]}])", re.I)
DOT = re.compile(r"\.|[(\[{] ?dot ?[)\]}]", re.I)

Span = tuple[int, int, str]     # start, end, kind


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(end, at + 1))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(_digits(m[0]))]
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_windows(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Training windows with a label per character: 0, or 1 + the kind's number.

    The examples are composed from random numbers, made-up names and reserved domains, in
    the forms that people use, between random words and numbers that are none of the kinds.
    """
    random = Random(seed)

    def pick(*options):
        return random.choice(options)

    def digits(n: int) -> str:
        return "".join(random.choices("0123456789", k=n))

    def word() -> str:
        letters = "".join(random.choices("eeeettaaoinshrdlucmfwypgbvkäéñß", k=random.randint(1, 9)))
        return pick(letters, letters, letters.capitalize(), letters.upper()) + pick("", "", "", ",", ".", "!!", "###", ":")

    def card() -> str:
        body = str(random.randint(3, 6)) + digits(14)
        number = next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))
        return pick(" ", "-", "", "", "", ".").join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = str(random.randint(2, 9)) + digits(2), digits(3), digits(4)
        local = pick(f"({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")
        return pick("", "+1 ", f"+{random.randint(1, 98)} ") + local

    def email() -> str:
        name = "".join(random.choices("aeinorstlmk", k=random.randint(2, 7))) + pick("", ".", "_") + pick("", digits(2))
        host = pick("mail", "post", "web") + pick("", digits(1)) + pick(".", ".", "-x.") + "example"
        at, dot = pick(("@", "."), ("@", "."), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" (at) ", "."), ("[at]", "."))
        return name + at + (host + "." + pick("com", "org", "net")).replace(".", dot)

    def other() -> str:
        return pick(digits(random.randint(1, 8)), f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"{digits(2)}:{digits(2)}",
                    f"v{digits(1)}.{digits(1)}.{digits(2)}", f"${digits(2)}.{digits(2)}", f"{digits(1)},{digits(3)},{digits(3)}",
                    'key = "' + "".join(random.choices("0123456789abcdef", k=40)) + '"',
                    "".join(random.choices("0123456789abcdef", k=24)), "@" + word(), "(" + word() + ")", digits(24))

    makers = (email, lambda: ".".join(str(random.randint(0, 255)) for _ in range(4)), card, phone)
    ids, labels = np.zeros((count, WINDOW), np.uint8), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, marks = "", []
        while len(text) < 3 * WINDOW:
            draw = random.random()
            for _ in range(pick(1, 1, 1, 2)):
                kind = random.randrange(4) if draw < 0.25 else -1
                piece = makers[kind]() if kind >= 0 else other() if draw < 0.35 else word()
                text += piece
                marks += [kind + 1] * len(piece)
                gap = pick(" ", " ", " ", " ", "\n", ", ")
                text += gap
                marks += [0] * len(gap)
        start = random.randint(0, len(text) - WINDOW)
        ids[row] = character_ids(np.array([ord(c) for c in text[start:start + WINDOW]]))
        labels[row] = marks[start:start + WINDOW]
    return ids, labels


@lru_cache(1)
def trained_tagger(examples: int = 5000, steps: int = 250, batch: int = 144, hidden: int = 16, seed: int = 5) -> CharTagger:
    """The tagger, trained once per process. Equal parameters give equal weights."""
    tagger = CharTagger(len(KINDS) + 1, hidden, seed)
    tagger.train(*labelled_windows(examples, seed), steps=steps, batch=batch, rate=0.02, seed=seed)
    return tagger


def _windows(text: str) -> list[int]:
    """Numbers of the overlapping windows over every part of the text that the tagger can mark.
    Window n begins at n strides."""
    numbers: list[int] = []
    following = 0
    for cue in CUES.finditer(text):
        if len(_digits(cue[0])) >= 4 or AT.search(cue[0]):
            first = max(0, cue.start() - STRIDE) // STRIDE
            last = (min(len(text), cue.end() + STRIDE) - 1) // STRIDE
            numbers += range(max(following, first), max(first + 1, last))
            following = max(following, first + 1, last)
    return numbers


def _plausible(piece: str, kind: str) -> bool:
    digits = _digits(piece)
    if kind == "email":
        at = AT.search(piece)
        return bool(at and at.start() and DOT.search(piece, at.end()) and piece[-1].isalnum())
    if kind == "ip":
        return _is_ip(piece)
    if kind == "card":
        return _is_card(digits) and not re.search(r"[^0-9 .-]", piece)
    return 10 <= len(digits) <= 15 and not re.search(r"[^0-9 ().+-]", piece) and len(piece) > len(digits)


def _labels(texts: list[str], tagger: CharTagger) -> dict[int, list[tuple[int, np.ndarray]]]:
    """By text, the labels of its pieces of one stride, each with its number.

    A piece lies in up to two windows, and takes each character's scores from the one whose
    edge is further away. Pieces side by side are decoded as one, over all window borders.
    """
    places = [(t, number) for t, text in enumerate(texts) for number in _windows(text)]
    pieces, scores = [], []
    for at in range(0, len(places), 1024):
        part = places[at:at + 1024]
        codes = [np.frombuffer(texts[t][n * STRIDE:n * STRIDE + WINDOW].ljust(WINDOW).encode("utf-32-le", "replace"), "<u4") for t, n in part]
        for (t, n), window in zip(part, tagger.scores(character_ids(np.stack(codes)))):
            if pieces and pieces[-1] == (t, n):
                scores[-1] = np.concatenate([scores[-1][:STRIDE // 2], window[STRIDE // 2:STRIDE]])
            else:
                pieces.append((t, n))
                scores.append(window[:STRIDE])
            pieces.append((t, n + 1))
            scores.append(window[STRIDE:])
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    if pieces:
        follows = np.array([False, *((t, n - 1) == before for before, (t, n) in zip(pieces, pieces[1:]))])
        for (t, n), labels in zip(pieces, tagger.decode(np.stack(scores), follows)):
            if labels.any():
                found.setdefault(t, []).append((n, labels))
    return found


def tagger_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans that the tagger marks in each text: equal labels in a row, however long."""
    out: list[list[Span]] = [[] for _ in texts]
    for t, pieces in _labels(texts, tagger).items():
        text = texts[t]
        at = np.concatenate([n * STRIDE + np.arange(STRIDE) for n, _ in pieces])
        labels = np.concatenate([labels for _, labels in pieces])
        at, labels = at[labels > 0], labels[labels > 0]
        edges = np.flatnonzero((np.diff(at) != 1) | (np.diff(labels) != 0)) + 1
        for first, end in zip([0, *edges.tolist()], [*edges.tolist(), len(at)]):
            begin, kind = int(at[first]), KINDS[labels[first] - 1]
            piece = text[begin:at[end - 1] + 1]
            start = begin + len(piece) - len(piece.lstrip(" ,.:;"))
            piece = piece.strip(" ,.:;")
            if kind == "email":      # a name has no spaces
                lead = NAME.search(piece)
                start, piece = (start + lead.start(), piece[lead.start():]) if lead else (start, piece)
            if piece and _plausible(piece, kind):
                out[t].append((start, start + len(piece), kind))
    return out


def all_spans(texts: list[str], tagger: CharTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and all spans: the tagger's join where they touch none."""
    for text, more in zip(texts, tagger_spans(texts, tagger)):
        base = pattern_spans(text)
        # Both lists are in order. The furthest end of the pattern spans that begin before a
        # tagger span's end says whether any of them touches it.
        free, reach, at = [], 0, 0
        for span in more:
            while at < len(base) and base[at][0] < span[1]:
                reach = max(reach, base[at][1])
                at += 1
            if reach <= span[0]:
                free.append(span)
        yield base, sorted(base + free, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns ``id_col``, ``base`` and ``spans``: arrays of (``kind``, ``start``, ``end``) in
    code points, end exclusive, by start and then kind. ``base`` has what the patterns find,
    ``spans`` also what the tagger adds. Null and empty texts have none; rows that repeat an
    id are searched each; other columns are ignored. Nothing is shuffled.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, TEXT_BATCH_ROWS) for i in range(0, len(whole), TEXT_BATCH_ROWS)):
                found = list(all_spans([t or "" for t in batch.column(1).to_pylist()], tagger.value))
                columns = [pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in spans[i]] for spans in found], kind)
                           for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "base", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, base {spans}, spans {spans}").withColumnRenamed("id", id_col)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``[EMAIL]``.

    All rows and columns stay. Overlapping spans are replaced as one, under the first's kind.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger())
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, TEXT_BATCH_ROWS) for i in range(0, len(whole), TEXT_BATCH_ROWS)):
                texts = batch.column(names.index(text_col)).to_pylist()
                clean = []
                for text, (_, spans) in zip(texts, all_spans([t or "" for t in texts], tagger.value)):
                    parts, end = [], 0
                    for start, stop, kind in spans:
                        if start >= end:
                            parts += [text[end:start], f"[{kind.upper()}]"]
                        end = max(end, stop)
                    clean.append(text and "".join(parts) + text[end:])
                yield batch.set_column(names.index(text_col), text_col, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)
