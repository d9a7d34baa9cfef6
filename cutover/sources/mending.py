"""Mending records that were broken over several lines of an extract file.

A bad line break leaves two or more malformed lines in a row. Joined, they are a
record again once their quotes balance and they have as many fields as the header.
Whether they do follows from three numbers a line (its quotes, and its commas outside
and inside of them), so the search never handles text.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.sources.lines import PIECE, clean_text

_SPANS = "file_name string, chunk_no int, first_line int, last_line int"


def _spans(lines: np.ndarray, odd: np.ndarray, outside: np.ndarray, inside: np.ndarray, fields: int) -> Iterator[tuple[int, int]]:
    """The mended records among lines that follow each other without a gap.

    ``odd`` tells whether a line's quotes are odd in number; ``outside`` and ``inside``
    count the commas between an even and an odd number of them. Before each line and
    after the last, a state holds whether a quote is open since the first line, and the
    commas so far that separate fields, both if reading begins with no quote open and
    with one open. A record runs from one state to the next that has the same quote and
    the right number of commas more. Each search is one lookup.
    """
    is_open = np.concatenate([[0], np.cumsum(odd) % 2])
    entered = is_open[:-1].astype(bool)
    commas = [np.concatenate([[0], np.cumsum(c)]) for c in (np.where(entered, inside, outside), np.where(entered, outside, inside))]
    states = [(int(q), int(commas[q][i])) for i, q in enumerate(is_open)]
    ahead: dict[tuple[int, int], int] = {}
    end_of = [0] * len(lines)
    for i in range(len(lines) - 1, -1, -1):
        ahead[states[i + 1]] = i + 1
        quote, count = states[i]
        end_of[i] = ahead.get((quote, count + fields - 1), 0)
    at = 0
    while at < len(lines):
        if end_of[at]:
            yield int(lines[at]), int(lines[end_of[at] - 1])
        at = end_of[at] or at + 1


def _search_piece(bad: pd.DataFrame) -> pd.DataFrame:
    bad = bad.sort_values("line_no")
    found = []
    for _, run in bad.groupby((bad.line_no.diff() != 1).cumsum()):
        numbers = (run[c].to_numpy() for c in ("line_no", "odd", "outside", "inside"))
        found += _spans(*numbers, int(run.expected.iloc[0]))
    return pd.DataFrame([(bad.file_name.iloc[0], bad.chunk_no.iloc[0], *span) for span in found], columns=["file_name", "chunk_no", "first_line", "last_line"])


def mended_records(bad: DataFrame) -> DataFrame:
    """The records that malformed lines make when joined.

    ``bad`` has the columns of ``quarantined``. In each piece the search begins at the
    first line not yet tried and adds the malformed lines right after it until the text
    is well-formed; if it never is, the line is passed over. Lines lose their trailing
    carriage return and nothing is put between them. No line is in two records.

    Columns: file_name, chunk_no, first_line, last_line and record_text. A task holds
    five numbers for each malformed line of a piece.
    """
    text = clean_text(F.col("line_text"), F.col("line_no"))
    parts = F.split(text, '"', -1)

    def commas(parity: int):
        chosen = F.array_join(F.filter(parts, lambda _, i: i % 2 == parity), "")
        return F.length(chosen) - F.length(F.replace(chosen, F.lit(","), F.lit("")))

    numbers = bad.where("expected IS NOT NULL").select(
        *PIECE, "line_no", "expected", ((F.size(parts) - 1) % 2).alias("odd"), commas(0).alias("outside"), commas(1).alias("inside")
    )
    spans = numbers.groupBy(*PIECE).applyInPandas(_search_piece, _SPANS)
    lines = spans.select("*", F.explode(F.sequence("first_line", "last_line")).alias("line_no"))
    texts = lines.join(bad.select(*PIECE, "line_no", text.alias("text")), [*PIECE, "line_no"])
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "")
    return texts.groupBy(*PIECE, "first_line", "last_line").agg(joined.alias("record_text"))


def still_bad(bad: DataFrame, mended: DataFrame) -> DataFrame:
    """The malformed lines that are in no mended record."""
    used = mended.select(*PIECE, F.explode(F.sequence("first_line", "last_line")).alias("line_no"))
    return bad.join(used, [*PIECE, "line_no"], "left_anti")
