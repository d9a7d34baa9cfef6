"""Quality rules learnt from labelled texts as an ordered decision list.

Sequential covering finds one rule after another: a conjunction of thresholds on
a text's statistics is grown until it covers low-quality texts only, pruned on
texts it was not grown on, and its covered texts are set aside. Each rule
rejects; a text that no rule covers is kept. The list reads as plain conditions
and runs as one Spark expression.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import bound_batches
from cutover.sources.tables import read_table

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Labelled texts that the rules are fitted on at most, the same ones each time.
LABELLED_TEXTS = 20_000
#: Share of low-quality texts that a rule must reach where it was not grown.
LEAST_PRECISION = 0.95
LEAST_COVERED = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_caps_words", "n_calls", "n_distinct_words")

#: What the rules may test, from a struct of the counts: mostly shares of words or lines.
FEATURES = {
    "words": lambda c: c["n_words"],
    "word_length": lambda c: c["word_chars"] / F.greatest(c["n_words"], F.lit(1)),
    "symbols_per_word": lambda c: c["n_symbols"] / F.greatest(c["n_words"], F.lit(1)),
    "repeated_lines": lambda c: c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
    "repeated_words": lambda c: c["n_repeat_words"] / F.greatest(c["n_words"], F.lit(1)),
    "capital_words": lambda c: c["n_caps_words"] / F.greatest(c["n_words"], F.lit(1)),
    "exclamations": lambda c: c["n_calls"] / F.greatest(c["n_words"], F.lit(1)),
    "distinct_words": lambda c: c["n_distinct_words"] / F.greatest(c["n_words"], F.lit(1)),
}

Rule = list[tuple[str, str, float]]  # conditions (feature, "<=" or ">", threshold), all of which must hold


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text. Words are split at ASCII white space only."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    spaces = len(raw) - len(raw.translate(None, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + WINDOW - max(at, end)
                end = at + WINDOW
    capitals = sum(len(w) > 1 and w.isupper() for w in words)
    return (
        len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), repeated,
        len(lines), capitals, raw.count(b"!"), len(set(words)),
    )


def count_text(text: Column | str) -> Column:
    """A struct of the ``COUNTS`` of each text of a column."""

    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(COUNTS))

    return F.arrow_udf(run, ", ".join(f"{n} long" for n in COUNTS))(text)


def covered(rule: Rule, data: dict[str, np.ndarray]) -> np.ndarray:
    """Which rows fulfil all conditions of a rule."""
    return reduce(and_, (data[f] <= t if sign == "<=" else data[f] > t for f, sign, t in rule))


def grow_rule(data: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Adds the condition with the highest gain in information until only
    low-quality rows are covered or nothing gains."""
    rule: Rule = []
    inside = np.ones(len(low), bool)
    while low[inside].sum() < inside.sum():
        p, n = low[inside].sum(), inside.sum()
        best = (1e-9, None)
        for name, values in data.items():
            here = values[inside]
            order = np.argsort(here, kind="stable")
            cuts = np.flatnonzero(np.diff(here[order])) + 1  # rows below each threshold
            if not len(cuts):
                continue
            hits = np.cumsum(low[inside][order])[cuts - 1]
            middle = (here[order][cuts - 1] + here[order][cuts]) / 2
            for sign, good, all_ in (("<=", hits, cuts), (">", p - hits, n - cuts)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(good > 0, good * (np.log2(good / all_) - np.log2(p / n)), 0)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (name, sign, float(middle[k])))
        if best[1] is None:
            break
        rule.append(best[1])
        inside = covered(rule, data)
    return rule


def prune_rule(rule: Rule, data: dict[str, np.ndarray], low: np.ndarray) -> tuple[Rule, float, int]:
    """The beginning of a rule that does best on other rows, its share of
    low-quality rows there and how many of them it covers."""
    best: tuple[float, Rule, float, int] = (-2.0, rule, 0.0, 0)
    for size in range(len(rule), 0, -1):
        inside = covered(rule[:size], data)
        good, bad = int(low[inside].sum()), int((~low[inside]).sum())
        worth = (good - bad) / max(1, good + bad)
        if worth >= best[0]:
            best = (worth, rule[:size], good / max(1, good + bad), good)
    return best[1:]


def learn_rules(data: dict[str, np.ndarray], low: np.ndarray) -> list[Rule]:
    """An ordered list of rules for the rows where ``low`` is true.

    Two thirds of the rows grow rules and the others prune them. Learning ends
    with the first rule that is not precise enough on the latter.
    """
    grown_on = np.arange(len(low)) % 3 != 0
    left, rules = np.ones(len(low), bool), []
    while low[left & grown_on].sum() >= LEAST_COVERED:
        grow, prune = left & grown_on, left & ~grown_on
        rule = grow_rule({f: v[grow] for f, v in data.items()}, low[grow])
        if not rule:
            break
        rule, precision, hits = prune_rule(rule, {f: v[prune] for f, v in data.items()}, low[prune])
        inside = covered(rule, data)
        sure = low[inside & grow].sum() >= LEAST_PRECISION * (inside & grow).sum()
        if precision < LEAST_PRECISION or hits < LEAST_COVERED or not sure:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fails_base(counts: str) -> Column:
    """Whether a struct of counts is of a text that is too short or repeats itself."""
    c = F.col(counts)
    return (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])


def first_rule(rules: list[Rule], counts: str) -> Column:
    """The number of the first rule, from 1, that covers a struct of counts; else null."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        tests = ((FEATURES[f](F.col(counts)), sign, t) for f, sign, t in rule)
        found = F.when(reduce(and_, (x <= t if sign == "<=" else x > t for x, sign, t in tests)), number).otherwise(found)
    return found


def learn_quality(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for low-quality texts of ``docs`` (doc_id, text), learnt from
    ``labels`` (doc_id, quality, 0 for low; null is left out)."""
    bound_batches(docs.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED_TEXTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").withColumn("counts", count_text("text"))
    features = [f(F.col("counts")).cast("double").alias(name) for name, f in FEATURES.items()]
    sample = sample.select("doc_id", "quality", fails_base("counts").alias("failed"), *features).where("NOT failed")
    table = sample.toPandas().sort_values("doc_id", kind="stable")
    return learn_rules({f: table[f].to_numpy(float) for f in FEATURES}, table["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judges each text of ``docs`` (doc_id, text) by rules learnt from ``labels``.

    Every text is counted whole. Before the learnt rules, a base rule rejects
    texts under 10 words or with over a fifth of their words in repeated windows
    of five. A null text counts as empty; without labels only the base rule
    applies. Returns doc_id, the counts, base_failed, rule (the first learnt rule
    that covers the text) and kept.
    """
    rule = first_rule(learn_quality(docs, labels), "counts").alias("rule")
    counted = docs.select("doc_id", count_text("text").alias("counts"))
    judged = counted.select("doc_id", "counts.*", fails_base("counts").alias("base_failed"), rule)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they rest on."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
