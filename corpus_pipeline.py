"""Prepares a corpus of documents for training, stage by stage.

Each stage takes what the one before it kept, and its result is stored and read
back before the next begins. All stages but the last return documents.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import vocabulary_path
from cutover.llm.decontamination import search_items
from cutover.llm.packing import pack_documents
from cutover.llm.quality_rules import count_text, fails_base, first_rule, learn_quality
from cutover.llm.simhash import near_duplicates
from cutover.llm.toxicity import learn_toxicity
from cutover.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score 0.5 or more for toxicity."""
    score = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(score("text") < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the base rule or a learnt quality rule rejects."""
    rules = learn_quality(docs, read_table(spark, folder, "labels"))
    judged = docs.select(F.struct("*").alias("doc"), count_text("text").alias("counts"))
    return judged.where(~fails_base("counts") & first_rule(rules, "counts").isNull()).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates.

    A document without doc_id stays, as it can't be told from its group.
    """
    groups = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    searches = search_items(read_table(spark, folder, "benchmark"))
    return docs.where(reduce(and_, (F.size(search("text")) == 0 for search in searches)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs documents into sequences of 4,096 tokens: one row a piece, with its place."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
