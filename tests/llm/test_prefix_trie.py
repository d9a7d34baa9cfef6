"""The conversation trie against one built turn by turn, on made-up conversations."""

import hashlib
import random
import re

import pytest

from cutover.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, x long, level string"


def plain_trie(rows, others=()):
    """The same result from dictionaries."""
    talks = {c: [] for c in [*others, *(r[0] for r in rows)] if c is not None}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if c is not None:
            talks[c].append((role or "", text or ""))
    members, ends = {}, {}
    for c, turns in talks.items():
        ends.setdefault(tuple(turns), []).append(c)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(pt.WORD, node[-1][1])) if node else 0
        below = [totals[c] for c in children.get(node, ())]
        leaves, saved = (sum(t[k] for t in below) for k in (0, 1))
        totals[node] = (leaves or 1, saved + (len(members[node]) - 1) * words)
    return sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, ())), *totals[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, ())))).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def talks():
    """Made-up turns: shared beginnings, whole copies, nulls, one long conversation, odd ids."""
    draw = random.Random(5)
    rows = []
    for c in range(-3, 40):
        texts = [draw.choice(["yes", "no it is", None, "", "a\tb  c"]) for _ in range(draw.randrange(1, 7))]
        rows += [(c, t if t else None, draw.choice(["user", None]) if t > 1 else "user", x) for t, x in enumerate(texts)]
    for c in (200_001, 300_002, 300_003):
        rows += [(c, t, "user", f"say {t % 7}") for t in range(90 if c == 300_002 else 40)]
    rows += [(500 + k, 0, "user", "the same") for k in range(9)] + [(None, 1, "user", "of no one")]
    return [(*r, 7, "z") for r in rows]


@pytest.mark.parametrize("band", [2, 3, 32])
def test_equals_plain_trie(spark, talks, monkeypatch, band):
    monkeypatch.setattr(pt, "BAND", band)
    monkeypatch.setattr(pt, "ID_STEP", 4)
    turns = pt.digest_turns(spark.createDataFrame(talks, SCHEMA))
    others = spark.createDataFrame([(0,), (77,), (78,)], "conv_id long")
    assert found(pt.prefix_trie(turns, others)) == plain_trie(talks, [0, 77, 78])


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "again", 0, "")] * 3 + [(2, 0, "user", "again", 0, "")]
    assert found(pt.prefix_trie(pt.digest_turns(spark.createDataFrame(rows, SCHEMA)))) == plain_trie(rows)
    assert pt.prefix_trie(pt.digest_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found(pt.conversation_trie(spark, sf0001)) == plain_trie(rows)
