"""Packing documents into training sequences of fixed length.

Documents are cut at every full sequence; what is left over is packed by a
histogram of lengths alone: the longest pieces are placed first, each into the
emptiest sequences that have room, and whole groups of equally filled sequences
are handled at once. The plan thus has a few thousand rows whatever the corpus,
and each piece finds its place by its rank among pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.llm.common import batch_of, bound_batches, text_groups, vocabulary_path
from cutover.llm.pretokens import worker_cache
from cutover.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 4096
#: Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 250_000

#: Words a worker remembers; few, as other stages of a pipeline share its memory.
REMEMBERED_WORDS = 300_000

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """The pieces of each text of ``docs`` (doc_id, text), of ``size`` tokens at most.

    Returns doc_id, start (tokens of the document before the piece), length,
    ids_crc32 (of the ids as unsigned 32-bit little-endian integers) and
    doc_tokens (with the ``end_id`` that closes each document). With
    ``keep_ids`` the ids follow as such bytes. A null text counts as empty and
    gives a piece of one token; repeated rows give their pieces again.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end, width = end_id.to_bytes(4, "little"), 4 * size
    fields = [(f.split()[0], pa.int64()) for f in _PIECE.split(", ")] + [("ids", pa.binary())] * keep_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(shared.value, limit=REMEMBERED_WORDS)
        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for group in text_groups(batch.column(1).to_pylist()):
                rows = []
                for ids in cache.ids(group):
                    ids, name = ids + end, next(names)
                    for at in range(0, len(ids), width):
                        piece = ids[at : at + width]
                        rows.append((name, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[: len(fields)])
                yield batch_of(zip(*rows), schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, _PIECE + ", ids binary" * keep_ids)


def plan_sequences(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``histogram`` (number of pieces by length), longest first.

    Each row (length, first rank, sequences, first sequence, offset) places
    pieces of one length by rank: one into each of that many consecutive
    sequences at ``offset``, then, while ranks remain, again behind those.
    """
    plan = []
    groups: list[tuple[int, int, int]] = []  # tokens so far, first sequence, sequences; emptiest first
    used = 0
    for length in sorted((n for n, count in histogram.items() if count), reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if groups and groups[0][0] + length <= size:
                filled, first, many = heapq.heappop(groups)
            else:
                filled, first, many = 0, used, -(-left // (size // length))
                used += many
            if many > left:
                heapq.heappush(groups, (filled, first + left, many - left))
                many = left
            copies = min((size - filled) // length, left // many)
            plan.append((length, rank, many, first, filled))
            rank, left = rank + many * copies, left - many * copies
            if filled + copies * length < size:
                heapq.heappush(groups, (filled + copies * length, first, many))
    return np.array(plan, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each; sequences have no gaps.

    ``pieces`` must be a stored table with doc_id, start, length and ids_crc32,
    as it is read several times. Other columns are kept.
    """
    spark = pieces.sparkSession
    # At most one row a length; the longest possible table has ``size`` rows.
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, size)
    shared = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    # A common length is ranked in several buckets, so that no task holds all of it.
    buckets = [(n, -(-count // RANKED_TOGETHER)) for n, count in histogram.items()]
    buckets = spark.createDataFrame(buckets, "length long, buckets long")
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.col("buckets"))
    dealt = pieces.join(F.broadcast(buckets), "length").withColumn("bucket", bucket).drop("buckets")
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("many"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(F.broadcast(sizes), ["length", "bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        table, n = shared.value, length.to_numpy()
        key = table[:, 0] * 2**40 + table[:, 1]
        row = table[np.searchsorted(key, n * 2**40 + rank.to_numpy(), "right") - 1]
        turn, place = np.divmod(rank.to_numpy() - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + place, "offset": row[:, 4] + turn * n})

    found = place("length", F.col("rank") + F.col("before"))
    return ranked.withColumn("place", found).select(*pieces.columns, "place.sequence_id", "place.offset")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, as bytes, from pieces cut with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(whole.alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Cuts and packs ``docs``: one row a piece, with its place in its sequence."""
    return place_pieces(materialize(cut_documents(docs, vocabulary), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"))
