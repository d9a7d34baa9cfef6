"""Token counts, token files and packing against the tokenizers library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cutover.llm import packing, token_files
from cutover.llm.common import vocabulary_path
from cutover.llm.pretokens import WordCache
from cutover.llm.token_counts import count_tokens
from cutover.sources.tables import work_folder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def encode(name, text):
    return Tokenizer.from_file(vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=FILES)
def both(request):
    with open(vocabulary_path(request.param), encoding="utf-8") as file:
        content = file.read()
    return Tokenizer.from_str(content), WordCache(content)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abZé'sßİΣ \n\t  \x1c\x85.!<|>end_19́漢ʼ")))
def test_cached_ids_equal_the_library(both, text):
    tokenizer, cache = both
    want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert cache.ids([text]) == [want]


def test_counts(docs, no_docs, texts):
    rows = count_tokens(docs, vocabulary_path(FILES[1])).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        n = len(encode(FILES[1], texts[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 2048)
    assert count_tokens(no_docs, vocabulary_path(FILES[1])).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [5] * 3000, list(range(2**17, 2**17 + 1500)), [2**32 - 1, 0] * 700])
def test_blocks_round_trip(ids):
    data = token_files.write_file([None, 7], [b"", np.array(ids, "<u4").tobytes()])
    assert token_files.read_ids(data).tolist() == ids
    assert token_files.read_ids(data, 1, 1030).tolist() == ids[1:1030]
    assert token_files.read_index(data)[0] == [None, 7]


def test_token_files(spark, docs, no_docs, texts):
    path = work_folder(spark, "tokens")
    token_files.write_token_files(docs, vocabulary_path(FILES[0]), path)
    start = 0
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*texts, 6])
    for r in rows:
        ids = np.array([*encode(FILES[0], texts[r.doc_id]), 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = work_folder(spark, "tokens")
    token_files.write_token_files(no_docs, vocabulary_path(FILES[0]), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing(spark, docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 2)  # several buckets for one length
    pieces = packing.materialize(packing.cut_documents(docs, vocabulary_path(FILES[1]), keep_ids=True), "pieces")
    placed = packing.place_pieces(pieces)
    rows, filled = placed.collect(), {}
    assert len(rows) == pieces.count()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        ids = np.array([*encode(FILES[1], texts[r.doc_id]), 2], "<u4")
        piece = ids[r.start : r.start + r.length].tobytes()
        assert (r.ids_crc32, r.doc_tokens, bytes(r.ids)) == (zlib.crc32(piece), len(ids), piece)
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.join_sequences(placed).collect()}
    assert whole == filled
    assert packing.pack_documents(no_docs, vocabulary_path(FILES[1])).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(0, 60)))
def test_plan_places_every_rank_once(histogram):
    plan = packing.plan_sequences(histogram, 16)
    cells, place = set(), {}
    for length, rank, many, first, offset in sorted(plan.tolist(), reverse=True):
        end = place.get(length, histogram[length])
        for k in range(end - rank):
            turn, at = divmod(k, many)
            new = {(first + at, offset + turn * length + j) for j in range(length)}
            assert not new & cells and max(c for _, c in new) < 16
            cells |= new
        place[length] = rank
    assert len(cells) == sum(n * count for n, count in histogram.items())
    assert all(place.get(n, 0) == 0 for n in histogram)
