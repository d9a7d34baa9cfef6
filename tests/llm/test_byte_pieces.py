"""Byte-level BPE through sentencepiece against the tiktoken library."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.llm import byte_pieces as bp
from cutover.llm.common import vocabulary_path

FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")


def library(name):
    ranks = bp.read_ranks(vocabulary_path(name))
    return tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module", params=FILES)
def both(request):
    ranks = bp.read_ranks(vocabulary_path(request.param))
    return library(request.param), bp.PieceEncoder(ranks, bp.newer_characters())


def ids_of(encoded):
    return [int.from_bytes(encoded[k : k + 4], "little") for k in range(0, len(encoded), 4)]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(st.sampled_from("ab Zé's'llßİ \n\t  \x1c\x85.!<|>_19́漢ʼ\U00010940࢏▁"))))
def test_ids_equal_the_library(both, text):
    own, encoder = both
    assert ids_of(encoder.encode([text])[0]) == own.encode_ordinary(text)


def test_every_piece_of_the_vocabulary_and_long_runs(both):
    own, encoder = both
    texts = [piece.decode(errors="ignore") for piece in own._mergeable_ranks]
    texts += ["a" * 50_000, " " * 30_000, "xyz" * 20_000 + "!" * 9_999]
    assert [ids_of(i) for i in encoder.encode(texts)] == [own.encode_ordinary(t) for t in texts]


def test_round_trip(spark, docs, no_docs, texts):
    vocabulary = vocabulary_path(FILES[1])
    own = library(FILES[1])
    rows = bp.decode_ids(bp.encode_texts(docs, vocabulary), vocabulary).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, 6])
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.ids, bytes(r.decoded)) == (own.encode_ordinary(text), text.encode())
    assert bp.decode_ids(bp.encode_texts(no_docs, vocabulary), vocabulary).count() == 0


def test_digests(spark, sf0001):
    own = library(FILES[1])
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = bp.document_piece_digests(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = own.encode_ordinary(texts[r.doc_id])
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), texts[r.doc_id].encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]
