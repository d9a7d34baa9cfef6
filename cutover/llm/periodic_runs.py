"""Stretches of a text that repeat themselves, and texts without the repetition.

A run is a stretch of words with a period: each word equals the one a period
before it. For every period, places on a grid as wide as the shortest run needs
are extended to both sides, so that no run falls between them; all periods
together have about n log n places.

How far two places of a text agree (their longest common extension) comes from a
difference cover: of every 31 suffixes only six are sorted, but any two places
meet sorted ones within 31 words. Those words are compared; from there the answer
is a minimum over the sorted suffixes, which a sparse table gives at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.llm.common import bound_batches, text_groups

#: Words of the shortest run.
SHORTEST = 12
#: Every difference modulo 31 occurs between two of these.
CYCLE = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
#: Places of the grid that are looked at together.
PLACES = 2_000_000

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ORDER = np.full(CYCLE, -1)
_ORDER[COVER] = np.arange(len(COVER))
# For each difference of two places, the residue at which the first meets the cover with the second.
_MEET = np.zeros(CYCLE, np.int64)
for _first in COVER:
    _MEET[(COVER - _first) % CYCLE] = _first


class Extensions:
    """How many words from two places on are the same, for many pairs at once.

    ``words`` are numbers of words; the last must not occur elsewhere, so that no
    two places agree to the end.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * CYCLE, -1, words.dtype)])
        starts = np.arange(0, len(words), CYCLE)
        places = (starts[:, None] + COVER).ravel()
        self.levels = [self._number_blocks(np.minimum(places, len(words)))]
        m, step = len(places), len(COVER)
        while self.levels[-1].max() < m - 1:
            rank = self.levels[-1]
            after = np.full(m, -1, np.int64)
            after[: max(m - step, 0)] = rank[step:]
            if step >= m:  # only padding is left: keep its order
                after = np.arange(m)
            self.levels.append(np.unique(rank * (m + 1) + after + 1, return_inverse=True)[1])
            step *= 2
        self.rank = self.levels[-1]
        self.least = self._sparse_table(np.argsort(self.rank))

    def _number_blocks(self, places: np.ndarray) -> np.ndarray:
        """A number for each block of words from ``places``, the same for equal blocks only."""
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[places]
        draw = np.random.default_rng(len(places))
        while True:
            sums = blocks @ draw.integers(1, 2**62, CYCLE)
            _, first, number = np.unique(sums, return_index=True, return_inverse=True)
            if (blocks == blocks[first[number]]).all():
                return number

    def _sparse_table(self, order: np.ndarray) -> np.ndarray:
        """Common blocks of neighbours in ``order``, and their minima over 2, 4, 8 ... neighbours."""
        one, two = order[:-1], order[1:]
        common = np.zeros(len(one), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            a, b = (side + common * len(COVER) for side in (one, two))
            inside = np.maximum(a, b) < len(order)
            same = self.levels[k][np.where(inside, a, 0)] == self.levels[k][np.where(inside, b, 0)]
            common += (inside & same) << k
        rows = [common]
        while 2 ** len(rows) <= len(common):
            half, last = 2 ** (len(rows) - 1), rows[-1]
            rows.append(np.minimum(last, np.concatenate([last[half:], last[len(last) - half :]])))
        return np.stack(rows)

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, at most ``limit``, one by one."""
        same = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit > 0)
        for k in range(1, CYCLE + 1):
            active = active[self.words[a[active] + k - 1] == self.words[b[active] + k - 1]]
            same[active] = k
            active = active[limit[active] > k]
            if not len(active):
                break
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        to_cover = (_MEET[(b - a) % CYCLE] - a) % CYCLE
        same = self._compare(a, b, to_cover)
        met = np.flatnonzero(same == to_cover)
        if not len(met):
            return same
        a, b = a[met] + same[met], b[met] + same[met]
        ranks = [self.rank[p // CYCLE * len(COVER) + _ORDER[p % CYCLE]] for p in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        power = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.minimum(self.least[power, low], self.least[power, high - (1 << power)]) * CYCLE
        same[met] += blocks + self._compare(a + blocks, b + blocks, np.full(len(a), CYCLE))
        return same


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of several texts, as rows of text, start, length and period.

    ``words`` has the texts' words as numbers from 0, one text after the other. A
    run has the smallest possible period, twice that length and ``SHORTEST`` words
    or more, and can't be extended. Rows are in order of text, start and period.
    """
    n = len(lengths)
    # A word of its own before, between and behind the texts.
    firsts = np.cumsum(lengths) - lengths
    marks = words.max(initial=-1) + 1 + np.arange(n + 1)
    text = np.insert(words, np.append(firsts, len(words)), marks)
    firsts = firsts + np.arange(n) + 1

    periods = np.where(lengths >= SHORTEST, lengths // 2, 0)
    of = np.repeat(np.arange(n), periods)
    period = np.arange(len(of)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(period, SHORTEST - period)
    places = (lengths[of] - period - 1) // width + 1
    ends = np.cumsum(places)
    found, both, at = [], None, 0
    while at < len(of):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] - places[at] + PLACES)))
        row = np.repeat(np.arange(at, stop), places[at:stop])
        turn = np.arange(len(row)) - np.repeat(np.cumsum(places[at:stop]) - places[at:stop], places[at:stop])
        place = firsts[of[row]] + turn * width[row]
        same = text[place] == text[place + period[row]]
        row, place = row[same], place[same]
        if len(row):
            both = both or (Extensions(text), Extensions(text[::-1].copy()))
            shift = period[row]
            after = both[0](place, place + shift)
            before = both[1](len(text) - place - shift, len(text) - place)
            long = after + before >= width[row]
            row, start = row[long], (place - before)[long]
            found.append(np.stack([of[row], start - firsts[of[row]], (after + before + shift)[long], period[row]], axis=1))
        at = stop
    if not found:
        return np.zeros((0, 4), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[[3, 2, 1, 0]])]
    # A stretch also has the multiples of its period: the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort(runs.T[[3, 1, 0]])]


def runs_of_texts(texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
    """Each text's runs (start, length, period) and its words without repetitions."""
    split = [WORD.findall(text) for text in texts]
    numbers: dict[str, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in split for w in text], np.int64)
    lengths = np.array(list(map(len, split)), np.int64)
    runs = find_runs(words, lengths)
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for k, text in enumerate(split):
        own = runs[ends[k] : ends[k + 1], 1:]
        if len(own):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, " ".join(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text of ``docs`` (doc_id, text), and the text without them.

    Words are separated by spaces, tabs and line ends. Returns doc_id; ``runs``,
    each with its start (a word's number from 0), length and period in words, in
    order of start and period; and ``collapsed``, the words joined by one space,
    leaving out those that a run repeats (all after its first period). A null text
    counts as empty; repeated rows are searched each; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    run = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in text_groups(batch.column(1).to_pylist()):
                runs, collapsed = zip(*runs_of_texts(group))
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                fields = [pa.array(column) for column in np.concatenate(runs).T.copy()]
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(run)))
                ids = batch.column(0)[done : done + len(group)]
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])
                done += len(group)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """A summary of ``periodic_runs``: each text's number of runs, its longest one (of
    equal ones the first, then the one with the smallest period; null if there is
    none), how often that repeats in thousandths, and digests of all runs and of the
    collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[n].cast("string") for n in ("start", "length", "period"))))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    length, start, period = (F.col("longest")[n] for n in ("length", "col2", "col3"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
