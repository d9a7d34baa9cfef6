"""Main text of web pages by a linear-chain conditional random field.

A page is cut into its leaf blocks, the stretches of text between block-level
tags. The field labels each block as article or not from the tags, classes and
ids around it, from its text, and from its neighbours' labels. It is trained on
labelled pages, and Viterbi's algorithm finds the likeliest labels of a page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import bound_batches
from cutover.llm.labelled_pages import labelled_pages
from cutover.sources.tables import read_table

TRAINING_PAGES = 500

#: Elements whose content is plain characters up to their end tag and not part of the text.
RAW = frozenset("script style title textarea iframe".split())
#: Others whose content is never shown as text; one that nothing closes hides nothing.
HIDDEN = RAW | frozenset("template noscript svg math object canvas".split())
#: Elements that a slash closes, as in ``<svg/>``.
SELF_CLOSING = frozenset(("svg", "math"))
#: Elements that are followed inwards; text deeper down belongs to the last of them.
DEEPEST = 200
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same group.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements that an unclosed paragraph ends before.
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

_TAG = re.compile(r"""<(/?)([a-z][^\s/>]*+)(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""", re.IGNORECASE)
_BROKEN_TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)[^>]*+>", re.IGNORECASE)
_MARK = re.compile("<[a-z/!?]", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_MAIN = re.compile(r'data-main="([01])"')
_PARTS = re.compile(r"[a-z]+")

Block = tuple[tuple[str, ...], str, int]  # opening tags around it, text, characters of it inside links
Tag = tuple[int, int, str, bool, str]  # start, end, name (none: not an element), whether it ends one, the tag itself


@cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}\s*>", re.IGNORECASE)


def markup(page: str) -> Iterator[Tag]:
    """The tags of a page, with comments and hidden elements as single ones.

    Takes time in proportion to the page, however broken it is: what was once looked
    for in vain up to the end of the page is not looked for again.
    """
    tag, never_closed, at = _TAG, set(), 0
    while mark := _MARK.search(page, at):
        start, at = mark.start(), 0
        if page.startswith("<!--", start):
            at = page.find("-->", start + 4) + 3
            yield start, at if at > 2 else len(page), "", False, ""
            if at < 3:
                return
            continue
        found = tag.match(page, start)
        if not found and page[start + 1 : start + 3].strip("/")[:1].isalpha():
            # A quote that stays open: from here on tags end at the next bracket.
            tag = _BROKEN_TAG
            found = tag.match(page, start)
        if not found:
            at = page.find(">", start) + 1
            if not at:
                return  # no further tag can end: the rest is text
            yield start, at, "", False, ""
            continue
        at, name = found.end(), found[2].lower()
        if name in HIDDEN and not found[1] and name not in never_closed and not (name in SELF_CLOSING and found[0].endswith("/>")):
            if end := _end_of(name).search(page, at):
                at, name = end.end(), ""
            elif name in RAW:
                yield start, len(page), "", False, ""
                return
            else:
                never_closed.add(name)
        yield start, at, "" if name in HIDDEN else name, bool(found[1]), found[0]


def leaf_blocks(page: str) -> Iterator[Block]:
    """The leaf blocks of a page that have text, in order. White space in a block
    becomes one space and character references are decoded."""
    open_tags: list[str] = []
    names: list[str] = []
    pieces: list[str] = []
    linked = 0

    def block() -> Iterator[Block]:
        nonlocal linked
        if text := " ".join(html.unescape("".join(pieces)).split()):
            yield tuple(open_tags), text, linked
        pieces.clear()
        linked = 0

    at = 0
    for start, end, name, closes, tag in markup(page):
        if start > at:
            pieces.append(page[at:start])
            if "a" in names:
                linked += start - at
        at = end
        if not name:
            continue
        if name not in INLINE:
            yield from block()
        elif name in ("br", "img"):
            pieces.append(" ")
        if closes:
            if name in names:
                last = len(names) - names[::-1].index(name) - 1
                del names[last:], open_tags[last:]
        elif name not in VOID:
            ends = "p" if name in _ENDS_P else SIBLINGS.get(name, "")
            if ends and names:
                for k in range(len(names) - 1, -1, -1):
                    if names[k] in ends.split():
                        del names[k:], open_tags[k:]
                        break
                    if names[k] not in INLINE:
                        break
            if len(names) < DEEPEST:
                names.append(name)
                open_tags.append(tag.lower())
    pieces.append(page[at:])
    yield from block()


@lru_cache(100_000)
def _tag_features(tag: str) -> tuple[str, ...]:
    name = re.match(r"<([^\s/>]+)", tag)[1]
    parts = {p for names in _NAMES.findall(tag) for p in _PARTS.findall(names)}
    kind = () if name in INLINE else ("<" + name,)
    return (*kind, *("." + p for p in parts), *("." + p[:6] + "*" for p in parts if len(p) > 6))


def around(tags: tuple[str, ...]) -> set[str]:
    """Features of the elements around a block; the innermost also count by themselves."""
    found = {f for tag in tags for f in _tag_features(tag)}
    inner = [f for f in map(_tag_features, tags) if f]
    return found | {"in" + f for f in (inner[-1] if inner else ())} | {"top"} - ({"top"} if len(inner) > 2 else set())


def about(text: str, linked: int) -> list[str]:
    """Features of a block's own text."""
    share = min(1, linked / len(text))
    return [
        f"long{min(9, len(text).bit_length())}",
        f"linked{round(3 * share)}",
        f"ends{text[-1] if text[-1] in '.!?:,' else ''}",
        f"commas{min(3, text.count(','))}",
        *(["copyright"] if "©" in text else []),
    ]


class Field:
    """A conditional random field with the labels 0 (other) and 1 (article)."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights  # by feature: for label 1 against label 0
        self.steps = steps.tolist()  # from label to label
        self.known: dict[tuple[str, ...], float] = {}

    def score(self, tags: tuple[str, ...], text: str, linked: int) -> float:
        if tags not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[tags] = sum(self.weights.get(f, 0.0) for f in around(tags))
        return self.known[tags] + sum(self.weights.get(f, 0.0) for f in about(text, linked))

    def label(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        (s00, s01), (s10, s11) = self.steps
        other = article = 0.0
        came: list[tuple[int, int]] = []
        for block in blocks:
            came.append((int(article + s10 > other + s00), int(article + s11 > other + s01)))
            other, article = max(other + s00, article + s10), max(other + s01, article + s11) + self.score(*block)
        now, labels = int(article > other), []
        for back in reversed(came):
            labels.append(now)
            now = back[now]
        return labels[::-1]

    def text(self, page: str | None) -> str:
        blocks = list(leaf_blocks(page or ""))
        return "\n".join(b[1] for b, main in zip(blocks, self.label(blocks)) if main)


def true_labels(blocks: list[Block]) -> list[int]:
    """The labels that a labelled page's ``data-main`` attributes give its blocks."""
    return [next((int(m[1]) for tag in reversed(tags) if (m := _MAIN.search(tag))), 0) for tags, _, _ in blocks]


def train(pages: list[str], rounds: int = 120, prior: float = 0.02) -> Field:
    """Fits the field to labelled pages by gradient ascent on their likelihood."""
    rows = [(b, true_labels(b)) for b in (list(leaf_blocks(p)) for p in pages) if b]
    longest, index = max(len(b) for b, _ in rows), {}
    labels, real = np.zeros((len(rows), longest), int), np.zeros((len(rows), longest), bool)
    where, which = [], []
    for n, (blocks, truth) in enumerate(rows):
        labels[n, : len(truth)], real[n, : len(truth)] = truth, True
        for k, (tags, text, linked) in enumerate(blocks):
            for feature in (*around(tags), *about(text, linked)):
                where.append(n * longest + k)
                which.append(index.setdefault(feature, len(index)))
    where, which = np.array(where), np.array(which)
    weights, steps = np.zeros(len(index)), np.zeros((2, 2))
    squares, step_squares = np.full(len(index), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        emit = np.bincount(where, weights[which], labels.size).reshape(labels.shape)
        scores = np.stack([np.zeros_like(emit), emit], axis=-1)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, longest):
            ahead[:, k] = np.logaddexp.reduce(ahead[:, k - 1, :, None] + steps, axis=1) + scores[:, k]
            ahead[:, k] = np.where(real[:, k, None], ahead[:, k], ahead[:, k - 1])
        for k in range(longest - 2, -1, -1):
            back = np.logaddexp.reduce(steps + (scores[:, k + 1] + behind[:, k + 1])[:, None], axis=2)
            behind[:, k] = np.where(real[:, k + 1, None], back, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
        slope = np.bincount(which, np.where(real, labels - chance, 0).ravel()[where], len(index)) - prior * weights
        pair = ahead[:, :-1, :, None] + steps + (scores[:, 1:] + behind[:, 1:])[:, :, None]
        pair = np.where(real[:, 1:, None, None], np.exp(pair - total[:, None, None, None]), 0).sum(axis=(0, 1))
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:, :-1][real[:, 1:]], labels[:, 1:][real[:, 1:]]), 1)
        squares += slope**2
        step_squares += (seen - pair) ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        steps += 0.2 * (seen - pair) / np.sqrt(step_squares)
    return Field({f: float(weights[k]) for f, k in index.items()}, steps)


def main_text(spark: SparkSession, page: Column | str, field: Field) -> Column:
    """The main text of a column of pages; empty if there is none or the page is null."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast((field.weights, np.array(field.steps)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Field(*shared.value)
        for pages in batches:
            yield pa.array(map(own.text, pages.to_pylist()), pa.string())

    return F.arrow_udf(run, "string")(page)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page: page_id, url, text and n_chars."""
    pages = read_table(spark, folder, "pages")
    text = main_text(spark, "html", train(labelled_pages(TRAINING_PAGES)))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
