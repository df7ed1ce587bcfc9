"""Tests for BPE encoding and decoding, checked against the sentencepiece library."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from waybill.llm import piece_codec, queries
from waybill.llm.merge_agenda import MergeVocabulary
from waybill.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from waybill.llm.segments import ID, read_vocabulary_file
from waybill.llm.storage import read_table, materialize


@pytest.fixture(scope="module")
def model():
    return read_vocabulary_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.mark.parametrize("repeats", [1, 20])
def test_merges_highest_score_first_with_leftmost_tiebreak(repeats):
    ids = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "aa": 5}
    vocabulary = MergeVocabulary(
        ids, scores=[0, 0, 0, -2, -1, -3], byte_ids=range(100, 356)
    )
    merged, _ = vocabulary.encode(pa.array(["abcaaaé" * repeats]))
    assert merged.tolist() == [0, 4, 5, 0, 100 + 0xC3, 100 + 0xA9] * repeats


def test_encode_matches_sentencepiece_on_random_texts(codec):
    rng = Random(8)
    fragments = [
        *"   \n\r▁aet.=-;)1é中📦\U0010ffff",
        "in",
        "the",
        "tion",
        "====",
        "        ",
    ]
    texts = [*EDGE_CASE_TEXTS[1:], "therein" * 9000]
    texts += [
        "".join(rng.choices(rng.sample(fragments, 5), k=rng.randrange(60)))
        for _ in range(3000)
    ]
    ids, counts = codec.encode(texts)
    assert [
        sequence.tolist() for sequence in np.split(ids, np.cumsum(counts)[:-1])
    ] == codec.library.encode(texts)


def test_decode_matches_sentencepiece_on_random_ids_including_invalid_utf8(codec):
    rng = Random(9)
    byte_pieces = [
        f"<0x{byte:02X}>" for byte in b" a\xc3\xa9\xe2\x96\x81\xed\xa0\xf0\x9f\xff"
    ]
    candidate_ids = codec.library.piece_to_id(
        ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁the", "ing", *byte_pieces]
    )
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(3000)]
    decoded = codec.decode(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )
    assert list(decoded) == codec.library.decode(sequences)


def test_query_digests_match_sentencepiece(spark, sample_dir, codec):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = codec.library.encode(text or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, ID).tobytes(), codec.library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert sorted(
        collect_sorted_rows(queries.piece_round_trip(spark, sample_dir))
    ) == sorted(expected)


def test_edge_case_and_duplicate_rows_round_trip_through_storage(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "twin",
        "twin",
        "no id",
        generate_prose(Random(10), 100_000),
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 60]
    encoded_df = materialize(encode_pieces(make_corpus(spark, texts, doc_ids), model))
    assert (
        collect_sorted_rows(encoded_df.filter("doc_id < 2"), "ids")
        == [(np.array([1, 2], ID).tobytes(),)] * 2
    )
    expected = zip(
        doc_ids, [(text or "").replace("▁", " ") for text in texts], strict=True
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, model)) == sorted(
        expected, key=repr
    )
    assert (
        collect_sorted_rows(
            encode_pieces(make_corpus(spark, []), model, and_decode=True)
        )
        == []
    )


def test_encoding_mismatch_raises_error_with_doc_id(codec, monkeypatch):
    monkeypatch.setattr(
        codec, "encode", lambda texts: (np.array([5], ID), np.array([0, 1]))
    )
    with pytest.raises(ValueError, match="encoding of document 8 differs"):
        piece_codec._encode_chunk(
            codec, pa.record_batch({"doc_id": [7, 8], "text": ["", "word"]}), check=True
        )
