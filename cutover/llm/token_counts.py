"""Token counts of whole texts, without shuffling a single pre-token.

Two tiers answer for a word's number of tokens. The first is a compact table of
the words that are frequent in the corpus, which is broadcast. Words outside it are
encoded once and kept in a cache of the worker process. To find the frequent words,
each task counts those of its own texts and passes on the most common ones alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import batch_of, bound_batches, text_groups, vocabulary_path
from cutover.llm.pretokens import WORD, worker_cache
from cutover.sources.tables import read_table

#: Words that the first tier holds at most, and that each task passes on.
FREQUENT_WORDS = 50_000
#: Words that a task counts at a time. Beyond that it drops its rarer half, which
#: can cost a word its place in the first tier but no text a token.
COUNTED_WORDS = 400_000

_WORD_COUNT = pa.schema([("word", pa.string()), ("n", pa.int64())])


def frequent_lengths(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """Numbers of tokens of the most frequent words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for group in text_groups(batch.column(0).to_pylist()):
                for text in group:
                    seen.update(WORD.findall(text))
                if len(seen) > COUNTED_WORDS:
                    seen = Counter(dict(seen.most_common(COUNTED_WORDS // 2)))
        yield batch_of(tuple(zip(*seen.most_common(FREQUENT_WORDS))) or ((), ()), _WORD_COUNT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            encoded = worker_cache(tokenizer, lengths=True).tokenizer.encode_batch_fast(words, add_special_tokens=False)
            yield batch_of((words, [len(e) for e in encoded]), _WORD_COUNT)

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = counted.orderBy(F.col("n").desc(), "word").limit(FREQUENT_WORDS)
    return dict(map(tuple, common.mapInArrow(encode, "word string, n long").collect()))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """The number of tokens of each text of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a tokenizer file in JSON. Texts are taken
    whole, without begin, end or padding tokens; a null text counts as empty
    and has none. Repeated rows are counted each; other columns are left out.
    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens).
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = file.read()
    shared = spark.sparkContext.broadcast((tokenizer, frequent_lengths(docs, tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(shared.value[0], lengths=True, frequent=shared.value[1])
        for batch in batches:
            counts = [n for group in text_groups(batch.column(1).to_pylist()) for n in cache.counts(group)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", size.alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2,048 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"))
