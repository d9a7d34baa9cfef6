"""Quality rules, near duplicates, toxicity, decontamination and the pipeline."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cutover.llm import decontamination, quality_rules, simhash, toxicity
from cutover.sources.tables import materialize


def brute_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, counted plainly."""
    import re

    text = text or ""
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    words, lines = split(text), [x for x in text.split("\n") if split(x)]
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_text_counts(texts):
    pick = random.Random(1)
    some = ["".join(pick.choices("ab \n\x0b\x1c é#|", k=pick.randint(0, 80))) for _ in range(400)]
    for text in [*texts.values(), *some]:
        assert quality_rules.text_counts(text)[:5] == brute_counts(text)


def test_rules_find_made_up_junk(spark, docs, no_docs):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(1, 9)))
    rows = []
    for k in range(600):  # one text in four has a mark behind every word
        words = [word() for _ in range(60)]
        rows.append((k, " ".join(w + "#" * (k % 4 == 0) for w in words), int(k % 4 > 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge_quality(made.drop("quality"), made.where("doc_id < 300").select("doc_id", "quality"))
    assert {(r.doc_id % 4 > 0, r.kept) for r in judged.collect()} == {(True, True), (False, False)}
    labels = made.select("doc_id", "quality").limit(0)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert kept[8] is False and not any(kept[k] for k in (1, 2, 3, 4, 7))
    assert quality_rules.judge_quality(no_docs, labels).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(bits):
    """The smallest key that links of four or fewer bits lead to."""
    found = {}
    for key in sorted(bits):
        if key in found:
            continue
        found[key], queue = key, [key]
        while queue:
            at = queue.pop()
            for other in bits:
                if other not in found and (bits[at] ^ bits[other]).bit_count() <= 4:
                    found[other] = key
                    queue.append(other)
    return found


def test_fingerprints_and_empty_texts(docs, no_docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    bits = {k: brute_fingerprint(t) for k, t in texts.items()}
    assert sorted((r.doc_id, r.fingerprint) for r in rows) == sorted((k, f"{bits[k]:016x}") for k in [*bits, 6])
    assert {r.doc_id: r.component_id for r in rows} == brute_components(bits)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("shard", [20_000, 40])
def test_links_and_chains(spark, monkeypatch, shard):
    """Clusters, long chains and lone fingerprints, also where shards are split."""
    monkeypatch.setattr(simhash, "SHARD", shard)
    pick, bits = random.Random(3), {}
    for _ in range(60):
        centre = pick.getrandbits(64)
        for _ in range(pick.choice((1, 2, 12))):
            bits[len(bits)] = centre
            for _ in range(pick.choice((1, 3, 5))):  # the next one moves on from here
                centre ^= 1 << pick.randrange(64)
    order = pick.sample(range(1000), len(bits))
    bits = dict(zip(order, {b: None for b in bits.values()}))
    rows = [(k, b - (b >> 63 << 64)) for k, b in bits.items()]
    nodes = spark.createDataFrame(rows, "node long, bits long")
    links = simhash.shard_links(simhash.deal_shards(nodes, 4), 4)
    found = {k: k for k in bits} | {r.node: r.component for r in simhash.join_components(links).collect()}
    assert found == brute_components(bits)


def test_toxicity_on_held_out_texts(spark, sf001, docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.score_toxicity(spark.read.parquet(f"{sf001}/documents.parquet"), labels)
    table = scored.where("held_out").join(labels.where("toxic IS NOT NULL"), "doc_id").toPandas()
    toxic, ordinary = (table.loc[table["toxic"] == k, "score"].to_numpy() for k in (1, 0))
    assert (toxic[:, None] > ordinary).mean() > 0.9
    none = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert len(none) == docs.count() and len({r.score for r in none}) == 1 and none[0].predicted == 0
    assert toxicity.score_toxicity(no_docs, labels.limit(0)).count() == 0


def test_toxicity_needs_all_expressions(spark, sf001, monkeypatch):
    """Scores are the same where the expressions come in many blocks."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scores = lambda: {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    whole = scores()
    monkeypatch.setattr(toxicity, "EXPRESSIONS", 40)
    assert scores() == pytest.approx(whole, abs=1e-9) and len(set(whole.values())) > 10


def test_calibration_counts_every_text():
    """A large group of ordinary texts at one value isn't rejected for a few toxic ones."""
    x, toxic = np.array([0.0, 1.0, 1.0, 2.0]), np.array([0.0, 0.0, 1.0, 1.0])
    slope, shift = toxicity.calibrate(x, toxic, np.array([10.0, 90_000.0, 9_000.0, 9_000.0]))
    assert -shift / slope == pytest.approx(1.5)
    slope, shift = toxicity.calibrate(x, toxic, np.array([10.0, 10_000.0, 9_000.0, 9_000.0]))
    assert -shift / slope == pytest.approx(0.5)


ITEM = "Tom has 12 apples and gives Anna 5 apples after a long walk of 3 km so how many apples does Tom have now"
OTHER = "Eve has 40 apples and gives Paul 9 apples after a long walk of 7 mi so how many apples does Eve have now"


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (f"Some words before. {ITEM} and some after", True),
        (f"Some words before. {OTHER} and some after", False),
        (OTHER.replace("does Eve", "does Max").replace("gives Paul", "gives Eve"), False),
        ("Tom has 12 apples and gives Anna 5 apples. That is another story altogether, as you will see.", None),
        (None, None),
        ("", None),
    ],
)
def test_items_with_other_values(text, want):
    found = list(decontamination.Items([(1, ITEM), (2, "too short")]).find(text))
    assert [f[4] for f in found] == ([] if want is None else [want])


@pytest.mark.parametrize("change", [str.upper, str.lower, str.title, str.swapcase])
def test_items_in_another_letter_case(change):
    item = "Will Tom or Anna or Paul or Eve walk 3 km to Rome and then see Max or Ben or Kim there"
    table = decontamination.Items([(1, item)])
    ((key, share, first, last, same),) = table.find("so " + change(item))
    assert (key, share, first, last, same) == (1, 1.0, 1, len(item.split()), True)
    assert [f[4] for f in table.find(change(item).replace("3", "8"))] == [False]


def test_inconsistent_values_are_no_match():
    item = "If x1 is 5 and Bob adds 5 then Bob takes 5 from it and Bob is left with 5 in all"
    mixed = "If x1 is 5 and Ann adds 6 then Joe takes 7 from it and Max is left with 8 in all"
    table = decontamination.Items([(1, item)])
    assert list(table.find(item)) and not list(table.find(mixed))


def test_short_items_and_shared_ids(spark):
    texts = ["Who wrote Faust?", ITEM, "7 8 9 10 11 12", "Rome", ""]
    items = spark.createDataFrame([(0, t) for t in texts] + [(None, "blue whale"), (0, "Rome")], "item_id long, text string")
    rows = [(1, "so who wrote faust then"), (2, ITEM), (3, "count 7 8 9 10 11 12 13"), (4, "a blue whale, a BLUE whale"), (5, "who wrote it? 7 8 9 10 11"), (6, "ROME")]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    want = [(1, 0, 1, 3), (2, 0, 0, len(ITEM.split()) - 1), (3, 0, 1, 6), (4, None, 1, 2), (6, 0, 0, 0)]
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in found) == want


def test_find_items(spark, docs, no_docs):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (None, ITEM)], "item_id long, text string")
    more = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(99)).withColumn("text", F.lit("so " + OTHER)))
    found = decontamination.find_items(more, items).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.first_word, r.same_values) for r in found) == [(99, 0, 1, False), (99, 1, 1, False)]
    assert decontamination.find_items(no_docs, items).count() == decontamination.find_items(more, items.limit(0)).count() == 0


def test_pipeline(spark, sf001):
    import corpus_pipeline

    kept = materialize(spark.read.parquet(f"{sf001}/documents.parquet").withColumn("counts", F.lit(1)), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = materialize(stage(spark, kept, sf001), "stage")
        assert after.columns == kept.columns, name
        assert 0.8 * kept.count() < after.count() < kept.count(), name
        kept = after
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    whole = packed.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole"))
    assert whole.where("whole").count() == kept.count()


def test_pipeline_without_documents(spark, sf001, no_docs):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, sf001).count() == 0, name
