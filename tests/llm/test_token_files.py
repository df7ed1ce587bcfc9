"""Exact round-trip tests for Re-Pair and the token store, with the tokenizers library as the reference."""

from __future__ import annotations

from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from waybill.llm import queries
from waybill.llm.byte_level import text_encoder
from waybill.llm.pair_grammar import compress
from waybill.llm.segments import ID, read_vocabulary_file
from waybill.llm.storage import read_table
from waybill.llm.token_files import TokenStore
from waybill.sources.folder import Folder


def reference_token_ids(texts, name=queries.BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def expected_documents(doc_ids, texts):
    token_arrays = [
        np.array([*token_ids, 0], ID) for token_ids in reference_token_ids(texts)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids.tobytes())
        for doc_id, offset, token_ids in zip(
            doc_ids, offsets, token_arrays, strict=False
        )
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    *[st.integers(0, 99)] * 2,
)
def test_any_grammar_slice_expands_to_original_ids(phrase, repeats, start, stop):
    ids = np.array(phrase * repeats + phrase[::-1], ID)
    grammar = compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_nests_repeats_and_prefers_more_frequent_overlapping_pair():
    for ids in (np.zeros(100_000, ID), np.tile(np.arange(100, dtype=ID), 1000)):
        grammar = compress(ids)
        assert len(grammar.sequence) + len(grammar.rules) < 200
    grammar = compress(
        np.array(
            [
                token_id
                for n in range(10, 16)
                for token_id in (1, 2, 3, n, 2, 3, n + 10)
            ],
            ID,
        )
    )
    assert grammar.alphabet[grammar.rules[0]].tolist() == [2, 3]
    assert grammar.expansion_lengths.tolist() == [2, 3]


def test_round_trips_when_sort_key_exceeds_one_machine_word():
    ids = np.concatenate([np.arange(2**21 + 5), np.tile([7, 5, 9], 50)]).astype(ID)
    grammar = compress(ids)
    assert len(grammar.rules) and np.array_equal(grammar.expand(), ids)


@pytest.mark.parametrize("name", [queries.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = Random(6)
    fragments = [
        *"  \n\t\r'sdA1.|<é\x1c\x85\xa0\u2003\u3000中📦",
        "re",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)),
    ]
    expected = reference_token_ids(texts, name)
    for _ in ("new", "remembered"):
        ids, counts = text_encoder(read_vocabulary_file(name))(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_query_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_sorted_rows(
                read_table(spark, sample_dir, "documents"), "doc_id", "text"
            )
        ),
        strict=True,
    )
    expected = [
        (*metadata, crc32(ids)) for *metadata, ids in expected_documents(doc_ids, texts)
    ]
    assert (
        sorted(collect_sorted_rows(queries.token_files(spark, sample_dir))) == expected
    )


def test_reopened_store_supports_random_access_to_documents_and_spans(spark):
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "twin",
        "twin",
        generate_prose(rng, 400_000),
        *(generate_prose(rng, 30) for _ in range(20)),
    ]
    doc_ids = [*range(-13, 0), 5, 5, 9, *range(2**40, 2**40 + 20)]
    documents = make_corpus(spark, [*texts[::-1], "left out"], [*doc_ids[::-1], None])
    folder = Folder.scratch(spark)
    tokenizer = read_vocabulary_file(queries.BYTE_LEVEL_TOKENIZER)
    TokenStore.write(documents, folder, tokenizer, end_id=0)

    store = TokenStore(folder)
    expected = expected_documents(doc_ids, texts)
    assert store.shards().count() > 1
    assert sorted(collect_sorted_rows(store.documents())) == expected
    assert sorted(collect_sorted_rows(store.documents(-2, 8))) == expected[11:15]
    all_token_bytes = b"".join(row[3] for row in expected)
    start = expected[-20][1] - 50
    span = b"".join(
        ids for _, ids in sorted(collect_sorted_rows(store.span(start, start + 120)))
    )
    assert span == all_token_bytes[4 * start : 4 * (start + 120)]
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(documents, folder, tokenizer, end_id=0)


def test_empty_corpus_produces_empty_store(spark):
    store = TokenStore.write(
        make_corpus(spark, []),
        Folder.scratch(spark),
        read_vocabulary_file(queries.BYTE_LEVEL_TOKENIZER),
        0,
    )
    assert collect_sorted_rows(store.documents()) == []
