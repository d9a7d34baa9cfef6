"""Token ids as compact binary files.

A file holds whole documents in order. Its ids are cut into blocks; each block
stores its smallest id, the differences to it packed at a bit width that a
percentile of them fits, and a list of exceptions for the larger ones. An index
gives each block's start, so a reader can go straight to any id.

Layout, little-endian: ``PFR1``; numbers of documents and of ids (8 bytes
each), ids a block (4); for each document its id (8), whether the id is null
(1) and its number of ids (8); the start of each block and of the end (8 each);
the blocks, each smallest id (4), width (1), number of exceptions (4), packed
differences, positions of exceptions (4 each) and their differences (4 each);
a zero byte.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.llm.common import batch_of, bound_batches, read_files, text_groups, vocabulary_path, write_files
from cutover.llm.pretokens import worker_cache
from cutover.sources.tables import materialize, read_table, work_folder

MAGIC = b"PFR1"
BLOCK_IDS = 1024
FILE_IDS = 4_000_000
PERCENTILE = 98


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each row's values, packed; one row of bytes a block."""
    step = 2 if width <= 16 else 4
    raw = values.astype(f">u{step}").view(np.uint8)
    bits = np.unpackbits(raw, axis=1).reshape(len(values), -1, 8 * step)[:, :, 8 * step - width :]
    return np.packbits(bits.reshape(len(values), -1), axis=1)


def _unpack(packed: np.ndarray, width: int, n: int) -> np.ndarray:
    step = 2 if width <= 16 else 4
    bits = np.unpackbits(packed, axis=1, count=n * width).reshape(len(packed), n, width)
    wide = np.zeros((len(packed), n, 8 * step), np.uint8)
    wide[:, :, 8 * step - width :] = bits
    return np.packbits(wide.reshape(len(packed), -1), axis=1).view(f">u{step}").astype(np.uint32)


def write_blocks(ids: np.ndarray) -> list[bytes]:
    """The ids (unsigned, 32 bits) as patched frame-of-reference blocks."""
    blocks = []
    for at in range(0, len(ids), 64 * BLOCK_IDS):
        some = ids[at : at + 64 * BLOCK_IDS]
        whole = len(some) // BLOCK_IDS * BLOCK_IDS
        for part in (some[:whole].reshape(-1, BLOCK_IDS), some[None, whole:]):
            if part.size:
                blocks += _write_equal(part)
    return blocks


def _write_equal(rows: np.ndarray) -> list[bytes]:
    """Blocks of equal length."""
    least = rows.min(axis=1)
    above = rows - least[:, None]
    rank = min(rows.shape[1] - 1, rows.shape[1] * PERCENTILE // 100)
    fits = np.partition(above, rank, axis=1)[:, rank]
    widths = np.maximum(1, np.ceil(np.log2(fits.astype(np.float64) + 1))).astype(int)
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        packed = _pack(above[chosen], int(width))
        large = above[chosen] >> np.uint64(width) > 0
        for k, row in enumerate(chosen):
            at = np.flatnonzero(large[k]).astype("<u4")
            head = int(least[row]).to_bytes(4, "little") + bytes([width]) + len(at).to_bytes(4, "little")
            out[row] = head + packed[k].tobytes() + at.tobytes() + above[row][at].astype("<u4").tobytes()
    return out


def read_block(data: bytes, start: int, n: int) -> np.ndarray:
    """The ``n`` ids of the block at ``start``."""
    least, width = int.from_bytes(data[start : start + 4], "little"), data[start + 4]
    extra = int.from_bytes(data[start + 5 : start + 9], "little")
    size = -(-n * width // 8)
    values = _unpack(np.frombuffer(data, np.uint8, size, start + 9)[None], width, n)[0]
    end = start + 9 + size
    values[np.frombuffer(data, "<u4", extra, end)] = np.frombuffer(data, "<u4", extra, end + 4 * extra)
    return values + np.uint32(least)


def write_file(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """A file of documents, each with its ids as 32-bit little-endian bytes."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = write_blocks(ids)
    none = np.array([d is None for d in doc_ids], np.uint8)
    head = MAGIC + len(doc_ids).to_bytes(8, "little") + len(ids).to_bytes(8, "little") + BLOCK_IDS.to_bytes(4, "little")
    head += np.array([d or 0 for d in doc_ids], "<i8").tobytes() + none.tobytes()
    head += np.array([len(t) // 4 for t in texts], "<i8").tobytes()
    starts = np.cumsum([len(head) + 8 * (len(blocks) + 1), *map(len, blocks)]).astype("<i8")
    return b"".join([head, starts.tobytes(), *blocks, b"\0"])


def read_index(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """A file's document ids, their numbers of ids, and the starts of its blocks and end."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    docs, ids = (int.from_bytes(data[k : k + 8], "little") for k in (4, 12))
    block = int.from_bytes(data[20:24], "little")
    keys, none = np.frombuffer(data, "<i8", docs, 24), np.frombuffer(data, np.uint8, docs, 24 + 8 * docs)
    lengths = np.frombuffer(data, "<i8", docs, 24 + 9 * docs)
    starts = np.frombuffer(data, "<i8", -(-ids // block) + 1, 24 + 17 * docs)
    return [None if n else int(k) for k, n in zip(keys, none)], lengths, starts


def read_ids(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (excluded) of a file, reading only their blocks."""
    total, block = (int.from_bytes(data[a:b], "little") for a, b in ((12, 20), (20, 24)))
    last = total if last is None else min(last, total)
    if first >= last:
        return np.zeros(0, np.uint32)
    starts = read_index(data)[2]
    parts = [
        read_block(data, int(starts[k]), min(block, total - k * block))
        for k in range(first // block, -(-last // block))
    ]
    return np.concatenate(parts)[first - first // block * block :][: last - first]


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encodes each text of ``docs`` (doc_id, text), appends ``end_id`` and
    writes files under ``path`` in ascending doc_id order, null ids first.

    ``vocabulary`` is the path of a tokenizer file in JSON. A null text counts
    as empty. Rows that repeat a doc_id are all kept, in any order.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("content", pa.binary())])
        cache = worker_cache(shared.value)
        keys, texts, size = [], [], 0
        for batch in batches:
            done = 0
            names = batch.column(0).to_pylist()
            for group in text_groups(batch.column(1).to_pylist()):
                keys += names[done : done + len(group)]
                done += len(group)
                texts += [ids + end for ids in cache.ids(group)]
                size += sum(map(len, texts[-len(group) :])) // 4
                if size >= FILE_IDS:
                    yield batch_of(([write_file(keys, texts)],), schema)
                    keys, texts, size = [], [], 0
        if keys:
            yield batch_of(([write_file(keys, texts)],), schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_files(ordered.mapInArrow(encode, "content binary"), "content", path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files under ``path``: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as unsigned 32-bit
    little-endian integers)."""
    bound_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if n == "file" else pa.int64()) for n in ("file", "doc_id", "at", "n_tokens", "ids_crc32")])
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                keys, lengths, _ = read_index(data)
                ends = np.cumsum(lengths)
                sums, first, part = [], 0, np.zeros(0, np.uint32)
                for n, last in zip(lengths, ends):
                    if last - first > len(part):  # the next million ids or more
                        first = int(last - n)
                        part = read_ids(data, first, max(int(last), first + 1_000_000)).astype("<u4")
                    sums.append(zlib.crc32(part[int(last - n) - first : int(last) - first].tobytes()))
                yield batch_of(([name] * len(keys), keys, ends - lengths, lengths, sums), schema)

    columns = "file string, doc_id long, at long, n_tokens long, ids_crc32 long"
    rows = materialize(read_files(spark, path).mapInArrow(read, columns), "token-index")
    # One row a file: the ids of all files before it. Files that share a first
    # document (only where a doc_id repeats) follow each other by name.
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("at")).alias("start")
    return rows.join(F.broadcast(files), "file").select("doc_id", start, "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids, each document ended by id 0, and reads the files back."""
    path = work_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)
