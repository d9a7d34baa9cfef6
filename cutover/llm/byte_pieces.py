"""Byte-level BPE through a sentencepiece model made from the vocabulary alone.

A byte-level vocabulary lists byte sequences by rank. Each byte becomes one
character, each sequence a piece scored by its negative rank, and the text is
not normalised: sentencepiece then merges in the order of the ranks, as the
vocabulary's own library does. Texts are first split by the vocabulary's
pattern and each part is encoded by itself; decoding looks ids up backwards.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import bound_batches, text_groups, vocabulary_path
from cutover.sources.tables import read_table

#: How these vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts a task remembers, and the longest that is worth it.
REMEMBERED_PARTS = 200_000
REMEMBERED_LENGTH = 48

#: The character that stands for each byte: visible ASCII for itself, others beyond Latin-1.
BYTE_CHARACTERS = {b: chr(b) if 33 <= b <= 126 else chr(256 + b) for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte sequences of a vocabulary file (a base64 sequence and its rank a line)."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


def as_characters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(BYTE_CHARACTERS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """A protocol buffer field: whole numbers, 32-bit floats, or bytes with their length."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose k-th piece has the k-th rank, an unknown piece last."""
    pieces = [
        _field(1, _field(1, as_characters(piece).encode()) + _field(2, -float(rank)))
        for piece, rank in sorted(ranks.items(), key=lambda item: item[1])
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    bpe, no_id = 2, 2**64 - 1
    trainer = _field(3, bpe) + _field(4, len(ranks) + 1) + _field(40, len(ranks))
    trainer += b"".join(_field(number, no_id) for number in (41, 42, 43))  # begin, end and padding
    as_it_is = _field(1, b"identity") + b"".join(_field(number, 0) for number in (3, 4, 5))
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, as_it_is)


def newer_characters() -> frozenset[str]:
    """Letters and numbers that ``regex`` knows and tiktoken does not yet.

    The two follow different versions of Unicode. tiktoken is asked itself, with
    a vocabulary of single bytes: it drops what its pattern does not match.
    """
    import regex
    import tiktoken

    kind = r"[\p{L}\p{N}]"
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    found = regex.findall(kind, every)
    single = {bytes([b]): b for b in range(256)}
    library = tiktoken.Encoding("kinds", pat_str=kind, mergeable_ranks=single, special_tokens={})
    return frozenset(found).difference(library.decode(library.encode_ordinary("".join(found))))


class PieceEncoder:
    """Turns texts into ranks, as unsigned 32-bit little-endian bytes."""

    def __init__(self, ranks: dict[bytes, int], newer: frozenset[str], model: bytes | None = None):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.ranks, self.newer = ranks, newer
        self.values = np.array(sorted(ranks.values()), "<u4")
        self.model = SentencePieceProcessor(model_proto=model or piece_model(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    @cached_property
    def split_newer(self) -> Callable[[str], list[str]]:
        """As ``split``, with newer characters taken for neither letters nor numbers."""
        import regex

        own = "[" + "".join(sorted(self.newer)) + "]"
        exact = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||{own}]")
        for kind in (r"\p{L}", r"\p{N}"):
            exact = exact.replace(rf" ?{kind}+", rf" ?[{kind}--{own}]+")
        return regex.compile(exact, regex.V1).findall

    def parts(self, text: str) -> list[str]:
        return self.split(text) if self.newer.isdisjoint(text) else self.split_newer(text)

    def _encode(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Parts that are in the vocabulary have its rank, whatever merging would give."""
        raw = [part.encode() for part in parts]
        merged = [k for k, piece in enumerate(raw) if piece not in self.ranks]
        pieces = dict(zip(merged, self.model.encode([as_characters(raw[k]) for k in merged], num_threads=1)))
        for k, part in enumerate(parts):
            ids = self.values[pieces[k]] if k in pieces else np.array([self.ranks[raw[k]]], "<u4")
            yield part, ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.parts(text) for text in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        known = self.known
        new = list(set(chain.from_iterable(split)).difference(known))
        known.update(self._encode(new))
        ids = [b"".join(map(known.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > REMEMBERED_LENGTH:
                del known[part]
        return ids


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The ids of each text of ``docs`` (doc_id, text), without special tokens.

    ``vocabulary`` is the path of a file of ranks. Texts are taken whole, and the
    strings of special tokens are ordinary text; a null text counts as empty and
    has no ids. Repeated rows are encoded each; other columns are left out.
    Returns doc_id and ids.
    """
    bound_batches(docs.sparkSession)
    ranks = read_ranks(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, newer_characters(), piece_model(ranks)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(*shared.value)
        for batch in batches:
            done = 0
            for group in text_groups(batch.column(1).to_pylist()):
                ids = encoder.encode(group)
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[done : done + len(group)], lists], ["doc_id", "ids"])
                done += len(group)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``decoded`` bytes of each row; null ids have none.

    An id that the vocabulary lacks is an error.
    """
    bound_batches(encoded.sparkSession)
    pieces_of = encoded.sparkSession.sparkContext.broadcast({rank: piece for piece, rank in read_ranks(vocabulary).items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of.value
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, ids.as_py() or ())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns digests of both results."""
    vocabulary = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    rows = decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
