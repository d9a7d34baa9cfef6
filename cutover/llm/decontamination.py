"""Benchmark items in training texts, even with other numbers, names or units.

Each word becomes itself in lower case or, if it is a number, a name or a unit,
a placeholder of that kind. Texts and items are compared by windows of these
templates, looked up in a hash table of the items' windows. Then the values
behind the placeholders are checked: an item asked again with new values still
replaces each value by one other throughout.

Only capitals tell a name from other words, and a copy may be written in other
ones. So windows are also looked up with names standing for themselves in lower
case; there, an item is found in any letter case if its names are the same.

Items too short for a window, or with too few words beside numbers and units,
are found where all their words stand in a row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import bound_batches
from cutover.sources.tables import read_table

WINDOW = 5
SIMILARITY = 0.8
#: Words of a window that must stand for themselves.
LEAST_PLAIN = 2
#: Characters of items whose windows are broadcast at once; more items go in further passes.
ITEM_CHARACTERS = 50_000_000
REMEMBERED_WORDS = 500_000

#: Kinds of words, which are also the codes of their placeholders.
NUMBER, NAME, UNIT, PLAIN = range(4)
#: Codes of words that no item holds, and of the first word that one does.
OTHER, FIRST_WORD = 3, 4
_FOUND = pa.schema([("item_id", pa.int64()), ("share", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("same_values", pa.bool_())])
_FOUND_TYPE = pa.struct(list(_FOUND))
_EDGES = "\"'()[]{}.,;:!?*_"
_NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*%?")
#: Common units of measure and money.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers kilometres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros mph kph kmh celsius fahrenheit percent".split()
)


def kind_and_word(word: str) -> tuple[int, str]:
    """The kind of a word, and the word in lower case without marks around it."""
    bare = word.strip(_EDGES) or word
    lower = bare.casefold()
    if _NUMBER.fullmatch(bare):
        return NUMBER, lower
    if lower in UNITS:
        return UNIT, lower
    return NAME if bare[:1].isupper() and bare[1:].islower() else PLAIN, lower


def templates(kinds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's words with placeholders for names, and with names as words."""
    return np.where(kinds == PLAIN, words, kinds), np.where((kinds == PLAIN) | (kinds == NAME), words, kinds)


class Items:
    """The items' templates and a hash table of their windows.

    Ids may be null or repeat: inside, an item is known by its place in the list.
    """

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [key for key, _ in items]
        self.words = {k: text.split() for k, (_, text) in enumerate(items)}
        self.codes: dict[str, int] = {}
        self.seen: dict[str, int] = {}
        rows, windows = [], []
        #: For each item, the words that windows of either template cover.
        self.coverable: dict[int, list[set[int]]] = {}
        #: Items without windows by the code of their first word, with all their codes.
        self.sequences: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
        for key, words in self.words.items():
            for _, word in map(kind_and_word, words):
                self.codes.setdefault(word, len(self.codes) + FIRST_WORD)
            found: dict[tuple[int, ...], None] = {}
            covered = []
            for codes in templates(*self.encode(words)):
                places = set()
                for at in range(len(codes) - WINDOW + 1):
                    window = codes[at : at + WINDOW].tolist()
                    if sum(c >= FIRST_WORD for c in window) >= LEAST_PLAIN:
                        found[at, *window] = None
                        places.update(range(at, at + WINDOW))
                if places:
                    covered.append(places)
            self.coverable[key] = covered
            if words and not covered:
                codes = self.encode(words)[1].tolist()
                self.sequences[codes[0]].append((key, codes))
            rows += [(key, at) for at, *_ in found]
            windows += [window for _, *window in found]
        self.windows = np.array(windows, np.int64).reshape(-1, WINDOW)
        hashes = self.hash(self.windows.ravel())[::WINDOW] if rows else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.windows, self.rows = hashes[order], self.windows[order], [rows[k] for k in order]

    @staticmethod
    def hash(codes: np.ndarray) -> np.ndarray:
        """The hash of the window that starts at each code."""
        total = np.zeros(max(len(codes) - WINDOW + 1, 0), np.uint64)
        for k in range(WINDOW):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(total)].astype(np.uint64) + np.uint64(1)
        return total

    def code(self, word: str) -> int:
        """A word's code and kind in one number."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        kind, lower = kind_and_word(word)
        code = self.seen[word] = self.codes.get(lower, OTHER) << 2 | kind
        return code

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The kinds and codes of words."""
        seen, code = self.seen.get, self.code
        both = np.array([c if (c := seen(w)) is not None else code(w) for w in words], np.int64)
        return both & 3, both >> 2

    def find(self, text: str | None) -> Iterator[tuple[int, float, int, int, bool]]:
        """Items in a text: id, share of the item's words found, first and last
        word of the place in the text, and whether all its values are the same."""
        words = (text or "").split()
        kinds, plain = self.encode(words)
        yield from self._find_sequences(plain)
        if len(words) < WINDOW or not self.rows:
            return
        places = defaultdict(list)
        for codes in templates(kinds, plain):
            hashes = self.hash(codes)
            first = np.searchsorted(self.hashes, hashes)
            hits = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == hashes)
            for at in hits.tolist():
                row = int(first[at])
                while row < len(self.hashes) and self.hashes[row] == hashes[at]:
                    if (self.windows[row] == codes[at : at + WINDOW]).all():
                        key, start = self.rows[row]
                        places[key].append((at, start))
                    row += 1
        for key, found in places.items():
            best = max((self._compare(key, group, words) for group in self._groups(key, found)), key=lambda p: p[0])
            if best[0] >= SIMILARITY:
                yield (self.ids[key], *best)

    def _find_sequences(self, codes: np.ndarray) -> Iterator[tuple[int, float, int, int, bool]]:
        """The first place of each item without windows whose words stand there in a row."""
        if not self.sequences:
            return
        found = set()
        for at in np.flatnonzero(np.isin(codes, list(self.sequences))).tolist():
            for key, sequence in self.sequences[int(codes[at])]:
                end = at + len(sequence)
                if key not in found and codes[at:end].tolist() == sequence:
                    found.add(key)
                    yield self.ids[key], 1.0, at, end - 1, True

    def _groups(self, key: int, found: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
        """Windows of one item that lie within about its length of each other in the text."""
        group: list[tuple[int, int]] = []
        origin = 0
        for at, start in sorted(found, key=lambda p: (p[0] - p[1], p[0])):
            if group and at - start > origin + len(self.words[key]) // 5:
                yield group
                group = []
            if not group:
                origin = at - start
            group.append((at, start))
        yield group

    def _compare(self, key: int, group: list[tuple[int, int]], words: list[str]) -> tuple[float, int, int, bool]:
        """Share of the item's words that a group of windows covers with
        consistent values, its place in the text, and whether values are equal."""
        pairs = {start + k: at + k for at, start in group for k in range(WINDOW)}
        item = self.words[key]
        forth, back = {}, {}
        fit, same = set(), True
        for mine, theirs in sorted(pairs.items()):
            kind, a = kind_and_word(item[mine])
            if kind != PLAIN:
                a, b = (kind, a), (kind, kind_and_word(words[theirs])[1])
                if forth.setdefault(a, b) != b or back.setdefault(b, a) != a:
                    continue
                same &= a == b
            fit.add(mine)
        share = max(len(fit & places) / len(places) for places in self.coverable[key])
        return share, min(pairs.values()), max(pairs.values()), same


def search_items(items: DataFrame) -> list[Callable[[Column | str], Column]]:
    """What turns a column of texts into arrays of the items found in each.

    There is one such function for each block of items; usually there is one.
    ``items`` has item_id and text. Texts that share an id, or have none, are
    items of their own; rows with equal id and text count once. A null text or
    one without words is no item.
    """
    spark = items.sparkSession
    bound_batches(spark)
    items = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_CHARACTERS) or 1

    def search(block: int) -> Callable[[Column | str], Column]:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in chosen.collect()])

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = Items(shared.value)
            for texts in batches:
                yield pa.array([[dict(zip(_FOUND.names, hit)) for hit in table.find(t)] for t in texts.to_pylist()], pa.list_(_FOUND_TYPE))

        return F.arrow_udf(run, "array<struct<item_id: long, share: double, first_word: int, last_word: int, same_values: boolean>>")

    return [search(k) for k in range(blocks)]


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a text of ``docs`` (doc_id, text) and an item (item_id, text) it contains.

    An item is found where windows of five template words, with consistent
    values, cover at least 0.8 of its words; a shorter one where it stands word for
    word, in any letter case. Null texts contain nothing. Returns
    doc_id, item_id, share, first_word and last_word (from 0, in the text) and
    same_values (false: asked with other values).
    """
    parts = [docs.select("doc_id", F.explode(search("text")).alias("found")) for search in search_items(items)]
    return reduce(DataFrame.unionByName, parts).select("doc_id", "found.*")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
