"""Tests for each corpus pipeline stage, using a synthetic corpus with known low-quality and duplicate documents."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from waybill.llm.queries import PIECE_MODEL
from waybill.llm.segments import read_vocabulary_file
from waybill.llm.storage import read_table, materialize
from waybill.operators.frames import create_literal_df


def write_corpus(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string, source string")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(17)
    clean = {doc_id: generate_prose(rng, rng.randint(100, 140)) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_prose(rng, 120).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[0], 201: f"{clean[1]} The end."}
    rows = [
        (doc_id, text, "b" if doc_id < 10 else "a")
        for doc_id, text in (clean | low_quality | duplicates).items()
    ]
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 5
    ]
    data_dir = write_corpus(spark, tmp_path, [*rows, rows[2]], labels)

    docs, id_counts = read_table(spark, data_dir, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )

    assert id_counts["quality_filter"] == Counter([*clean, *duplicates, 2])
    assert id_counts["exact_dedup"] == Counter([*range(1, 40), 200, 201])
    assert id_counts["near_dedup"] == Counter([*range(1, 40), 200])
    assert id_counts["source_mix"].keys() < id_counts["near_dedup"].keys()
    assert all(id_counts["source_mix"][doc_id] in (2, 3) for doc_id in range(1, 10))
    assert id_counts["sentencepiece"] == id_counts["source_mix"]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", None)
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels=[])
    )
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(encoded_df, "doc_id")
    ) == Counter([*range(4, len(EDGE_CASE_TEXTS)), None])


def test_encode_stage_digests_match_sentencepiece_round_trip(spark, tmp_path):
    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary_file(PIECE_MODEL))
    encoded_df = corpus_pipeline.encode(
        spark, make_corpus(spark, EDGE_CASE_TEXTS), str(tmp_path)
    )
    digests = [
        sha256(tokenizer.decode(tokenizer.encode(text or "")).encode()).hexdigest()
        for text in EDGE_CASE_TEXTS
    ]
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert sorted(collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256")) == list(
        enumerate(digests)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
