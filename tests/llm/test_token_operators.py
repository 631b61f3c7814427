"""Tokenizing, token files, packing and token counts against plain encoding."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from progress_analytics.llm import packing, token_counts, token_files
from progress_analytics.llm.tokenizing import WordEncoder
from progress_analytics.plans.checkpoints import new_table_path


@pytest.fixture(scope="module")
def plain(tokenizer):
    encoder = Tokenizer.from_file(tokenizer)
    encoder.encode_special_tokens = True
    return lambda text: encoder.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return WordEncoder(tokenizer), WordEncoder(tokenizer, spans=True)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab É漢'.,s1<|endoftext|> \n\t\r 　\x1c"), max_size=30), max_size=4))
def test_word_by_word_equals_whole_texts(encoders, plain, texts):
    ids, spans = encoders
    assert [np.frombuffer(x, "<u4").tolist() for x in ids.ids(texts)] == [plain(t).ids for t in texts]
    assert [x.tolist() for x in spans.spans(texts)] == [[list(o) for o in plain(t).offsets] for t in texts]


def test_encoding_survives_a_full_memory(encoders, plain, monkeypatch):
    monkeypatch.setattr("progress_analytics.llm.tokenizing.REMEMBERED", 3)
    for text in ("one two three four", "four five one", "two two six"):
        assert np.frombuffer(encoders[0].ids([text])[0], "<u4").tolist() == plain(text).ids


@given(st.lists(st.integers(0, 5000), max_size=700))
def test_boundaries_round_trip(steps):
    values = list(accumulate(steps))
    coded = token_files.EliasFano.encode(np.array(values, np.int64))
    assert coded.all().tolist() == values
    assert [coded[k] for k in range(0, len(values), 7)] == values[::7]


def test_token_files_return_every_document(spark, odd, tokenizer, plain, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 40)
    path = new_table_path(spark)
    token_files.write_token_files(odd.docs, path, tokenizer, partitions=3)
    got = [tuple(r) for r in token_files.read_token_files(spark, path).collect()]
    start, expected = 0, []
    for doc_id, text in [(None, "no id at all"), *enumerate(odd.texts)]:
        ids = np.array([*plain(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == expected


def test_empty_table_gives_empty_results(spark, documents, tokenizer):
    empty = documents([(0, "x")]).limit(0)
    path = new_table_path(spark)
    token_files.write_token_files(empty, path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(packing.cut_into_pieces(empty, tokenizer)).count() == 0


def test_pieces_rebuild_documents_without_gaps(odd, tokenizer, plain):
    rows = packing.pack(packing.cut_into_pieces(odd.docs, tokenizer, size=16), packing.Capacity(16)).collect()
    for doc_id, text in enumerate(odd.texts):
        ids = np.array([*plain(text).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 16 for r in pieces[1:])
        assert sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = list(accumulate(length for _, length in sorted(pieces)))
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 16


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_best_fit_keeps_every_limit(choose):
    rng = random.Random(1)
    lengths = np.array(sorted((rng.randint(1, 100) for _ in range(900)), reverse=True))
    capacity = packing.Capacity(100, documents=4, attention=6000, choose=choose, weights=(1, 1, 1))
    lengths = lengths[lengths**2 <= 6000]
    sequence, offset = packing.best_fit(lengths, capacity)
    for k in set(sequence):
        own = lengths[sequence == k]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 6000
        assert sorted(offset[sequence == k]) == sorted(np.cumsum(own) - own)


def test_best_fit_is_close_to_the_least_possible():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(1, 1025, 5000))[::-1]
    sequence, _ = packing.best_fit(lengths, packing.Capacity())
    assert len(set(sequence)) <= 1.01 * max(lengths.sum() / 1024, (lengths > 512).sum())


def test_field_counts_add_up(odd, tokenizer, plain):
    fields = token_counts.render_fields(odd.docs, ["source", "text"], ["doc_id"])
    found = {(r.doc_id, r.section): r.n_tokens for r in token_counts.count_by_section(fields, tokenizer, ["doc_id"]).collect()}
    for doc_id, text in enumerate(odd.texts):
        whole = f"host{doc_id % 3}\n{text or ''}"
        assert found[doc_id, "source"] + found[doc_id, "text"] == len(plain(whole).ids)
        assert found[doc_id, "source"] >= 2


def test_tokens_across_a_boundary_follow_the_rule():
    spans, starts, ends = np.array([[0, 3], [3, 8], [8, 10], [12, 13]]), np.array([0, 5]), np.array([5, 10])
    assert token_counts.attribute(spans, starts, ends, "majority").tolist() == [1, 2]
    assert token_counts.attribute(spans, starts, ends, "first").tolist() == [2, 1]
    assert token_counts.attribute(spans, starts, ends, "split") == pytest.approx([1.4, 1.6])
