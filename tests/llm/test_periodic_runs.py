"""Periodic runs against a search that compares words one by one."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.llm import periodic_runs as pr


def plain_runs(words):
    """Every maximal stretch by its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(pr.SHORTEST, 2 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapsed(words, runs):
    repeated = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_cover_has_every_difference():
    assert {(a - b) % pr.CYCLE for a in pr.COVER for b in pr.COVER} == set(range(pr.CYCLE))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=2, max_size=300))
def test_extensions(words):
    words = np.array([*words, 9])
    a, b = np.triu_indices(len(words), 1)
    same = pr.Extensions(words)(a, b)
    for x, y, n in zip(a, b, same):
        assert (words[x : x + n] == words[y : y + n]).all() and words[x + n] != words[y + n]


_piece = st.lists(st.sampled_from("abc"), min_size=1, max_size=9)
_text = st.lists(st.tuples(_piece, st.integers(1, 12)).map(lambda p: p[0] * p[1]), max_size=6).map(lambda parts: sum(parts, []))


@settings(max_examples=300, deadline=None)
@given(st.lists(_text, min_size=1, max_size=4), st.sampled_from([1, 50, 10**6]))
def test_runs_equal_plain_search(texts, places):
    old, pr.PLACES = pr.PLACES, places
    try:
        got = list(pr.runs_of_texts([" ".join(t) for t in texts]))
    finally:
        pr.PLACES = old
    for words, (runs, collapsed) in zip(texts, got, strict=True):
        want = plain_runs(words)
        assert [tuple(r) for r in runs.tolist()] == want
        assert collapsed == plain_collapsed(words, want)


def test_long_periods_and_long_texts():
    many = [f"w{k}" for k in range(30_000)]
    texts = [["x"] * 100_000, many * 3 + ["end"], many]
    runs = [r.tolist() for r, _ in pr.runs_of_texts([" ".join(t) for t in texts])]
    assert runs == [[[0, 100_000, 1]], [[0, 90_000, 30_000]], []]


def test_documents(docs, no_docs, texts):
    rows = pr.run_digests(pr.periodic_runs(docs)).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, 6])
    for r in rows:
        words = pr.WORD.findall(texts[r.doc_id] or "")
        # The long texts repeat 977 words and 13 others in turn.
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 120_000, 2 * 977 * 13)]
        longest = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        want = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        assert (r.n_runs, r.start, r["length"], r.period, r.exponent_milli) == (len(runs), *want)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert [r.runs_sha256, r.collapsed_sha256] == [
            hashlib.sha256(t.encode()).hexdigest() for t in (lines, plain_collapsed(words, runs))
        ]
    assert pr.run_digests(pr.periodic_runs(no_docs)).count() == 0
