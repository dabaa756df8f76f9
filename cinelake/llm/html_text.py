"""Main text of web pages by a conditional random field over their text blocks.

A page is cut into leaf blocks: text between the tags that start or end a block. A
linear-chain CRF labels each as part of the article or not, from the tags and class names
around it and from its text, and takes neighbouring labels into account. It is trained on
labelled pages composed from common page layouts, and decoded by Viterbi.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


from cinelake.llm.common import TEXT_BATCH_ROWS

# Elements whose content is never shown as text, comments, declarations, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?:svg|annotation(?:-xml)?)\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"      # ends at once
    r"|<(?P<unseen>script|style|title|textarea|noscript|template|iframe|svg|annotation-xml|annotation)\b.*?(?:</(?P=unseen)\s*>|(?P<open_end>\Z))"
    r"|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+(?:[\"'][^>]*+)?)>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
CONTROLS = frozenset("button select datalist optgroup option".split())      # parts of forms that show text
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes".split())   # any other tag ends the head
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
CLOSED_BY_SIBLING = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}


@dataclass(slots=True, eq=False)
class Element:
    """An open element: its own features, and the element around it."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None
    score: float | None = None      # of the features of this element and all around it


@dataclass
class Block:
    text: str
    around: Element | None
    linked: float               # share of the text inside links

    def features(self) -> list[str]:
        found, element = text_features(self), self.around
        while element:
            found += element.names
            element = element.parent
        return found


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = [f"<{tag}>"]
    for values in NAMES.findall(attributes) if attributes else ():
        found += WORDS.findall("".join(values).lower())
    return tuple(dict.fromkeys(found))


def leaf_blocks(page: str) -> list[Block]:
    """Text blocks in page order, with references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = hidden = 0
    control = ""        # the part of a form that the text is in

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, stack[-1] if stack else None, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        nonlocal hidden
        if hidden and text.strip():
            hidden = 0      # text can't stand in a head either
        if text and not hidden and not control:
            parts.append(text)
            linked += len(text) if links else 0

    end, last = 0, page.rfind(">") + 1      # no tag ends behind the last ">"
    for match in MARKUP.finditer(page, 0, last):
        add(page[end:match.start()])
        end = match.end()
        if match["open_comment"] is not None or match["open_end"] is not None:
            end = len(page)
        tag, closing = match["tag"] and match["tag"].lower(), match["close"]
        if not tag:
            continue
        if control:
            if closing and tag == control:
                control = ""
                continue
            if tag in INLINE or tag in CONTROLS:
                continue
            control = ""        # left open: a block can't stand in it
        elif tag in CONTROLS:
            control = "" if closing else tag
            add(" ")
            continue
        if tag == "head":
            hidden = not closing
        elif tag not in IN_HEAD:
            hidden = 0
        if tag == "a":
            links = not closing
        elif tag in ("br", "mtd"):
            add(" ")
        if tag in INLINE or tag == "br":
            continue
        end_block()
        if closing:
            while opened[tag]:
                ended = stack.pop().tag
                opened[ended] -= 1
                if ended == tag:
                    break
        elif tag not in VOID:
            # An open paragraph, item or cell ends where the next one starts.
            if stack and tag in CLOSED_BY_SIBLING and CLOSED_BY_SIBLING.get(stack[-1].tag) == CLOSED_BY_SIBLING[tag]:
                opened[stack.pop().tag] -= 1
            stack.append(Element(tag, _names(tag, match["attributes"]), stack[-1] if stack else None))
            opened[tag] += 1
    add(page[end:].partition("<!--")[0])
    end_block()
    return blocks


def text_features(block: Block) -> list[str]:
    text = block.text
    return [f"length {min(4, len(text) // 40)}", f"links {round(2 * block.linked)}",
            "sentence" if text[-1] in ".!?…" else "no sentence", *(["©"] if "©" in text else [])]


def labelled_pages(count: int, seed: int) -> list[tuple[str, list[int]]]:
    """Pages of made-up text in common layouts, with a label per block: 1 for the article."""
    random = Random(seed)
    pick = random.choice
    sites = {
        "nav": (["nav", "ul class=menu", "div class=navbar", "div id=navigation", "div class=breadcrumbs", "div role=navigation", "div class=pagination"], "links"),
        "header": (["header", "div id=header", "div class=masthead", "div class=topbar", "header class=site-header", "div role=banner"], "short"),
        "footer": (["footer", "div id=footer", "div class=copyright", "footer class=site-footer", "div role=contentinfo"], "short"),
        "side": (["aside", "div class=sidebar", "div id=sidebar", "aside class=related", "div class=widget", "div role=complementary"], "links"),
        "ad": (["div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "div class=promo", "div id=banner-ad"], "prose"),
        "notice": (["div class=cookie", "div class=notice", "div class=consent", "div class=alert", "div class=cookie-banner", "div class=popup", "div class=newsletter", "div class=disclaimer"], "prose"),
        "form": (["form", "form class=search", "form class=subscribe", "form class=login"], "short"),
        "comments": (["section id=comments", "div class=comments", "div class=comment", "ol class=commentlist", "div id=disqus", "section class=reader-comments", "div class=replies"], "prose"),
        "share": (["div class=share", "div class=social", "ul class=tags", "div class=buttons"], "links"),
    }
    articles = ["article", "article class=post", "main", "div class=content", "div id=content", "div class=entry", "div class=article-body",
                "div class=story", "div class=post-content", "section class=text", "div id=main", "div role=main", "div class=page"]

    def words(low: int, high: int) -> str:
        text = " ".join("".join(random.choices("etaoinshrdlu", k=random.randint(2, 9))) for _ in range(random.randint(low, high)))
        return pick([text.capitalize(), text.capitalize(), text.upper()])

    def region(kind: str) -> tuple[str, list[int]]:
        wrap, style = sites[kind]
        opening = pick(wrap)
        if style == "links":
            tags = ["li" if random.random() < 0.6 else "p"] * random.randint(2, 6)
            inner = "".join(f"<{t}><a href=x>{words(1, 4)}</a></{t}>" for t in tags)
        elif style == "short":
            tags = ["p"] * random.randint(1, 3)
            inner = "".join(f"<p>{pick(['© ', '', ''])}{words(1, 9)}{pick(['', '.'])}</p>" for _ in tags)
        else:
            tags = [pick(["p", "div"]) for _ in range(random.randint(1, 3))]
            inner = "".join(f"<{t}>{words(3, 60)}.</{t}>" for t in tags)
        if len(tags) == 1 and random.random() < 0.7:
            inner = re.sub(r"^<\w+>|</\w+>$", "", inner)
        elif random.random() < 0.4:
            heading = pick(["h1", "h2", "h3"])
            inner, tags = f"<{heading}>{words(1, 4)}</{heading}>{inner}", [heading, *tags]
        return f"<{opening}>{inner}</{opening.split()[0]}>", [0] * len(tags)

    def article() -> tuple[str, list[int]]:
        opening = pick(articles)
        parts, labels = [], []
        for at in range(random.randint(1, 12)):
            if at and random.random() < 0.12:
                part, more = region(pick(["ad", "share", "side", "notice", "comments", "form"]))
            else:
                tag = pick(["h1", "h1", "p"]) if not at else pick(["p", "p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"])
                part, more = f"<{tag}>{words(1, pick([3, 12, 80, 80]))}{pick(['.', '.', ''])}</{tag}>", [1]
            parts.append(part)
            labels += more
        if random.random() < 0.25:
            part, more = region("comments")
            parts.append(part)
            labels += more
        return f"<{opening}>{''.join(parts)}</{opening.split()[0]}>", labels

    pages = []
    for _ in range(count):
        before = [k for k in ("notice", "header", "nav", "ad", "form") if random.random() < 0.5]
        after = [k for k in ("share", "side", "ad", "comments", "form", "nav", "footer") if random.random() < 0.4]
        made = [*map(region, before), article(), *map(region, after)]
        body = "".join(part for part, _ in made)
        if random.random() < 0.4:
            opening = pick(["div class=wrapper", "div id=page", "div class=container", "div"])
            body = f"<{opening}>{body}</div>"
        pages.append((f"<html><head><title>{words(2, 5)}</title></head><body>{body}</body></html>", [y for _, labels in made for y in labels]))
    return pages


class BlockLabeller:
    """Weights of the CRF: per feature, and per move between labels."""

    def __init__(self, pages: list[tuple[str, list[int]]], steps: int = 200):
        blocks = [leaf_blocks(page) for page, _ in pages]
        features = [[b.features() for b in page] for page in blocks]
        self.number = {f: i for i, f in enumerate(sorted({f for page in features for b in page for f in b}))}
        longest = max(map(len, features))
        x = np.zeros((longest, len(pages), len(self.number)), np.float32)
        y, known = np.zeros((longest, len(pages)), np.int64), np.zeros((longest, len(pages)), bool)
        for p, (page, (_, labels)) in enumerate(zip(features, pages)):
            if len(page) != len(labels):
                raise ValueError(f"page {p} has {len(page)} blocks and {len(labels)} labels")
            for b, (found, label) in enumerate(zip(page, labels)):
                np.add.at(x[b, p], [self.number[f] for f in found], 1)
                y[b, p], known[b, p] = label, True
        self._train(x, y, known, steps)
        self._known: dict[tuple[str, ...], float] = {}

    def _train(self, x: np.ndarray, y: np.ndarray, known: np.ndarray, steps: int) -> None:
        """Maximise the likelihood with a ridge penalty, by Adam on all pages at once. A
        block's score is that of label 1; label 0 scores 0."""
        flat, shape = x.reshape(-1, x.shape[2]), y.shape
        weights, move = np.zeros(x.shape[2]), np.zeros((2, 2))
        m, v = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
        both = known[1:]
        for step in range(1, steps + 1):
            scores = np.stack([np.zeros(shape), (flat @ weights).reshape(shape)], 2)
            alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
            for t in range(1, len(scores)):
                onward = np.logaddexp.reduce(alpha[-1][:, :, None] + move, 1) + scores[t]
                alpha.append(np.where(both[t - 1][:, None], onward, alpha[-1]))
            for t in range(len(scores) - 1, 0, -1):
                back = np.logaddexp.reduce(move + (scores[t] + beta[-1])[:, None, :], 2)
                beta.append(np.where(both[t - 1][:, None], back, beta[-1]))
            alpha, beta = np.stack(alpha), np.stack(beta[::-1])
            total = np.logaddexp.reduce(alpha[-1], 1)
            wrong = np.where(known, np.exp(alpha + beta - total[:, None])[:, :, 1] - y, 0)
            pairs = np.exp(alpha[:-1, :, :, None] + move + (scores + beta)[1:, :, None, :] - total[:, None, None])[both].sum(0)
            np.subtract.at(pairs, (y[:-1][both], y[1:][both]), 1)
            grad = np.concatenate([wrong.ravel() @ flat + 0.5 * weights, pairs.ravel() + 0.5 * move.ravel()]) / shape[1]
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            change = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            weights, move = weights - change[:-4], move - change[-4:].reshape(2, 2)
        self.weight = dict(zip(self.number, weights.tolist()))
        self.move = move.tolist()

    def _around(self, element: Element | None) -> float:
        """Score of all features around a block; each element is scored once."""
        path = []
        while element and element.score is None:
            path.append(element)
            element = element.parent
        total = element.score if element else 0.0
        for element in reversed(path):
            own = self._known.get(element.names)
            if own is None:
                if len(self._known) > 100_000:
                    self._known.clear()
                own = self._known[element.names] = sum(self.weight.get(f, 0.0) for f in element.names)
            total = element.score = total + own
        return total

    def main_text(self, page: str) -> str:
        """The article's blocks, joined by line breaks."""
        blocks = leaf_blocks(page)
        (stay0, to1), (to0, stay1) = self.move
        came: list[tuple[int, int]] = []
        zero = one = 0.0
        for block in blocks:
            score = self._around(block.around) + sum(self.weight.get(f, 0.0) for f in text_features(block))
            if came:
                ways = (zero + stay0, one + to0), (zero + to1, one + stay1)
                came.append(tuple(int(b > a) for a, b in ways))
                zero, one = max(ways[0]), max(ways[1]) + score
            else:
                came.append((0, 0))
                one = score
        label, kept = int(one > zero), []
        for block, origin in zip(reversed(blocks), reversed(came)):
            if label:
                kept.append(block.text)
            label = origin[label]
        return "\n".join(reversed(kept))


@lru_cache(1)
def trained_labeller(pages: int = 600, seed: int = 3) -> BlockLabeller:
    """The labeller, trained once per process. Equal parameters give equal weights."""
    return BlockLabeller(labelled_pages(pages, seed))


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns in ``keep`` and ``text``, the article of each whole page.

    Null and empty pages, and pages without an article, give an empty text. Rows that repeat
    an id are read each; columns not in ``keep`` are ignored. Nothing is shuffled.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, TEXT_BATCH_ROWS) for i in range(0, len(whole), TEXT_BATCH_ROWS)):
                texts = [labeller.value.main_text(page.as_py() or "") for page in batch.column(len(keep))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    return pages.select(*keep, html_col).mapInArrow(
        run, StructType([*pages.select(*keep).schema.fields, StructField("text", StringType())]))
