"""Queries that run each corpus operator with its default settings on the tables in a folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from waybill.llm.boosted_trees import Forest
from waybill.llm.exact_dedup import find_exact_duplicates
from waybill.llm.jaccard_join import similarity_classes
from waybill.llm.licence_model import fit_licence_model
from waybill.llm.licences import scan_licences
from waybill.llm.mixing import plan_mix
from waybill.llm.piece_codec import encode_pieces
from waybill.llm.pseudo_likelihood import fit_masked_model, score_documents
from waybill.llm.quality import fit_quality_model, score_quality
from waybill.llm.segments import read_vocabulary_file
from waybill.llm.storage import read_table
from waybill.llm.token_files import TokenStore
from waybill.llm.url_filter import apply_url_rules, create_rule_table
from waybill.sources.folder import Folder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0
# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that reproduces the result of query ``name`` on the same tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of all ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(documents: DataFrame, folder: str) -> Forest:
    """Train the quality classifier on the folder's labels, excluding the holdout set."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~is_held_out()),
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence, template-confirmed licence families, and number of unconfirmed findings."""
    documents = read_table(spark, folder, "documents")
    scanned = scan_licences(documents, fit_licence_model(documents))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    families = array_join(sort_array(array_distinct(confirmed["family"])), ",")
    summary = {
        "families": families,
        "n_unconfirmed": size("findings") - size(confirmed),
    }
    return scanned.withColumns(summary).drop("findings")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 80% Jaccard similarity of 5-word shingles."""
    return similarity_classes(
        read_table(spark, folder, "documents"), width=5, percent=80
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with at most three copies per document."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new token store and read back the offset, length and checksum of each document's token ids."""
    documents = read_table(spark, folder, "documents")
    tokenizer = read_vocabulary_file(BYTE_LEVEL_TOKENIZER)
    store = TokenStore.write(
        documents, Folder.scratch(spark), tokenizer, END_OF_DOCUMENT
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(documents, train_quality_model(documents, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a model trained on the whole corpus."""
    documents = read_table(spark, folder, "documents")
    return score_documents(documents, fit_masked_model(documents))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    encoded = encode_pieces(
        read_table(spark, folder, "documents"),
        read_vocabulary_file(PIECE_MODEL),
        and_decode=True,
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))
