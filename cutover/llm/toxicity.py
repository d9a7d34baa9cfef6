"""Toxicity scores from models of single words with shared backoff.

Two models, one of toxic and one of ordinary texts, count in how many texts of
their class an expression stands. An expression is a word or, where the word is
too rare, its longest beginning that is not: inflected and compound forms thus
share their counts. As in Kneser-Ney smoothing, both models take a discount off
each count and give it to one distribution common to both classes, so that what
neither knows well speaks for neither. Unlike there, words have no contexts, and
the common distribution counts texts instead of continuations: several words that
are harmless by themselves stay so together.

A text's score compares its two log-likelihoods over its distinct words, leaves
small differences to chance, is normalised by length, and is calibrated on texts
that the compared models did not count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import batch_of, bound_batches
from cutover.llm.pretokens import forget_words
from cutover.sources.tables import materialize, read_table

DISCOUNT = 0.75
#: Texts that must hold an expression before it is judged by itself.
LEAST_TEXTS = 10
#: Expressions that are collected and broadcast at once; more go in further blocks.
EXPRESSIONS = 300_000
#: Differences in log-probability up to this one are left to chance.
MARGIN = 2.0
#: Words a task counts before it passes them on, and scores a worker remembers.
WORDS_AT_ONCE = 300_000

LETTERS = re.compile(r"[^\W\d_]+")
_COUNTS = ("ordinary", "toxic", "ordinary_kept", "toxic_kept")


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set(LETTERS.findall((text or "").lower()))


def count_expressions(labelled: DataFrame) -> DataFrame:
    """For each word, closed by ``$``, and each of its beginnings: in how many
    texts of each class it stands.

    ``labelled`` has text, toxic (0 or 1) and kept (boolean), which marks the
    texts counted apart for calibration.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        schema = pa.schema([("word", pa.string())] + [(n, pa.int64()) for n in _COUNTS])
        counts: dict[str, list[int]] = {}

        def rows() -> pa.RecordBatch:
            return batch_of((list(counts), *zip(*counts.values())), schema)

        for batch in batches:
            for text, toxic, kept in zip(*(c.to_pylist() for c in batch.columns)):
                which = toxic + 2 * kept
                for word in words_of(text):
                    if word not in counts:
                        counts[word] = [0, 0, 0, 0]
                    counts[word][which] += 1
                if len(counts) > WORDS_AT_ONCE:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    each = labelled.select("text", F.col("toxic").cast("int"), F.col("kept").cast("int"))
    words = each.mapInArrow(count, "word string, " + ", ".join(f"{n} long" for n in _COUNTS))
    sums = [F.sum(n).alias(n) for n in _COUNTS]
    words = words.groupBy("word").agg(*sums)
    beginnings = F.transform(F.sequence(F.lit(2), F.length("word") + 1), lambda n: F.substring(F.concat("word", F.lit("$")), F.lit(1), n))
    return words.select(F.explode(beginnings).alias("expression"), *_COUNTS).groupBy("expression").agg(*sums)


class WordScores(dict):
    """For each word, how much likelier it is among toxic texts: the difference
    of its log-probabilities beyond the margin, else 0.

    ``changes`` has what each expression adds to the value of its beginnings. With
    a part of the expressions, the scores are that part's share of the sum.
    """

    def __init__(self, changes: dict[str, float]):
        super().__init__()
        self.changes = changes

    def __missing__(self, word: str) -> float:
        if len(self) > WORDS_AT_ONCE:
            self.clear()
        closed, change = word + "$", self.changes.get
        score = self[word] = sum(change(closed[:end], 0.0) for end in range(2, len(closed) + 1))
        return score

    def text(self, text: str | None) -> float:
        """The text's difference in log-likelihood, normalised by length."""
        words = words_of(text)
        return sum(map(self.__getitem__, words)) / (len(words) + 1) ** 0.5


def compare_models(counts: DataFrame, ordinary: Column, toxic: Column) -> Column:
    """Each expression's difference of log-probabilities between the models of
    two columns of ``counts``, beyond the margin; null if it is too rare."""
    sums = [F.sum(c) for c in (ordinary, toxic)] + [F.sum(F.least(c, F.lit(DISCOUNT))) for c in (ordinary, toxic)]
    *totals, free_ordinary, free_toxic = counts.agg(*(x.alias(f"sum{k}") for k, x in enumerate(sums))).first()
    if not all(totals):
        return F.lit(None).cast("double")  # one class only: nothing to compare
    shared = (ordinary + toxic) / sum(totals)
    logs = [
        F.log((F.greatest(c - DISCOUNT, F.lit(0.0)) + free * shared) / total)
        for c, free, total in zip((ordinary, toxic), (free_ordinary, free_toxic), totals)
    ]
    ratio = logs[1] - logs[0]
    return F.when(ordinary + toxic >= LEAST_TEXTS, F.signum(ratio) * F.greatest(F.abs(ratio) - MARGIN, F.lit(0.0)))


def changes_of_value(counts: DataFrame) -> DataFrame:
    """What each expression adds to the value of its longest proper beginning, in
    the models without the texts kept apart (``first``) and with them (``whole``).

    An expression's beginnings stand in no fewer texts than it does, so they are
    known where it is. Those that say the same as their beginning are left out.
    """
    o, t, o_kept, t_kept = map(F.col, _COUNTS)
    values = counts.select("expression", compare_models(counts, o, t).alias("first"), compare_models(counts, o + o_kept, t + t_kept).alias("whole"))
    shorter = values.select(F.col("expression").alias("beginning"), F.col("first").alias("first_before"), F.col("whole").alias("whole_before"))
    beginning = F.expr("substring(expression, 1, length(expression) - 1)")
    change = lambda n: F.coalesce(F.col(n) - F.coalesce(f"{n}_before", F.lit(0.0)), F.lit(0.0)).alias(n)
    changes = values.withColumn("beginning", beginning).join(shorter, "beginning", "left").select("expression", change("first"), change("whole"))
    return changes.where("first != 0 OR whole != 0")


def calibrate(x: np.ndarray, toxic: np.ndarray, texts: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns ``x`` into a score, from
    the number of ``texts`` with each ``x`` and label.

    The slope is that of a logistic regression with a weak prior, so it stays
    finite when the classes separate. The curve crosses 0.5 at the cut with the
    best F1 on these texts, midway between the values on either side.
    """
    weights, data = np.array([1.0, -1.0]), np.column_stack([x, np.ones(len(x))])
    centre, strength = weights.copy(), np.array([0.5, 0.1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (texts * (p - toxic)) + strength * (weights - centre)
        bend = (data * (texts * p * (1 - p))[:, None]).T @ data + np.diag(strength)
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    steep = max(float(weights[0]), 0.1)
    values = np.unique(x)
    if not toxic.any() or len(values) < 2:
        return steep, float(weights[1])
    order = np.argsort(x)
    below = np.searchsorted(x[order], values[1:])
    from_cut = lambda n: n.sum() - np.concatenate([[0], np.cumsum(n[order])])[below]
    f1 = 2 * from_cut(texts * toxic) / (from_cut(texts) + (texts * toxic).sum())
    best = int(f1.argmax())
    return steep, -steep * float(values[best] + values[best + 1]) / 2


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0)) == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """Learns from the labelled texts of ``docs`` (doc_id, text) and returns what
    turns a column of texts into scores from 0 to 1.

    ``labels`` has doc_id and toxic (0 or 1; null is left out). Labels of a fifth
    of the documents, those whose doc_id as text has a CRC-32 divisible by 5, are
    never used. Without labels of both classes every text gets the same low score.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = labels.where(F.col("toxic").isin(0, 1) & ~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 4

    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(words_of(t)) for t in texts.to_pylist()], pa.string())

    # Only the distinct words travel to the labels, and the same way at every size.
    words = docs.where(~_held_out()).select("doc_id", F.arrow_udf(distinct, "string")("text").alias("text"))
    labelled = words.join(known.hint("merge"), "doc_id").withColumn("kept", kept)
    counts = count_expressions(labelled).where(sum(F.col(n) for n in _COUNTS) >= LEAST_TEXTS)
    changes = materialize(changes_of_value(materialize(counts, "expressions")), "expression-values")
    blocks = -(-changes.count() // EXPRESSIONS) or 1

    def share(block: int) -> tuple[Broadcast, Broadcast]:
        table = changes.where(F.pmod(F.xxhash64("expression"), F.lit(blocks)) == block).toPandas()
        held = (table.loc[table[n] != 0, ["expression", n]] for n in ("first", "whole"))
        return tuple(spark.sparkContext.broadcast(dict(zip(t.iloc[:, 0], t.iloc[:, 1].tolist()))) for t in held)

    first, whole = zip(*map(share, range(blocks)))

    def compared(shares: tuple[Broadcast, ...], text: Column | str) -> Column:
        def partial(share: Broadcast) -> Column:
            def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                forget_words()
                model = WordScores(share.value)
                for texts in batches:
                    yield pa.array(map(model.text, texts.to_pylist()), pa.float64())

            return F.arrow_udf(run, "double")(text)

        return reduce(add, map(partial, shares))

    # Calibration needs no more than the number of texts at each rounded score.
    tried = docs.where(~_held_out() & kept).select("doc_id", F.round(compared(first, "text"), 2).alias("x"))
    steps = tried.join(known, "doc_id").groupBy("toxic", "x").count().toPandas()
    slope, shift = calibrate(*(steps[n].to_numpy(float) for n in ("x", "toxic", "count")))
    for values in first:
        values.unpersist()
    return lambda text: 1 / (1 + F.exp(-(compared(whole, text) * slope + shift)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores each text of ``docs`` with what ``learn_toxicity`` learns from it.

    A null text counts as empty; rows that repeat a doc_id are scored each.
    Returns doc_id, held_out (its label was not used), score and predicted (1
    from a score of 0.5).
    """
    score = learn_toxicity(docs, labels)
    scored = docs.select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
