"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve the input schema and column values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from waybill.llm.exact_dedup import drop_exact_duplicates
from waybill.llm.jaccard_join import drop_near_duplicates
from waybill.llm.mixing import mix_documents
from waybill.llm.piece_codec import encode_pieces
from waybill.llm.quality import drop_low_quality
from waybill.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, train_quality_model
from waybill.llm.segments import read_vocabulary_file
from waybill.llm.storage import read_table, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels in ``sf_dir`` and drop documents scoring below 0.5. No-op without labels."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id per group. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Blank texts are all kept."""
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Blank texts are dropped."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row and return ``doc_id, n_tokens, ids, decoded_sha256``.

    ``ids`` holds the packed SentencePiece token ids, and ``decoded_sha256`` is the hash of the decoded text.
    """
    encoded_df = encode_pieces(docs, read_vocabulary_file(PIECE_MODEL), and_decode=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
