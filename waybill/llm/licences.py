"""Paragraph-level licence detection in pure Spark SQL, with no shuffle required."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from waybill.llm import licence_templates as wording
from waybill.llm.expressions import nested_literal, let
from waybill.llm.licence_model import LicenceModel, paragraphs, word_pairs, words
from waybill.operators import sizing
from waybill.operators.frames import with_pushdown_barrier


def scan_licences(
    documents: DataFrame, model: LicenceModel, min_similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_paragraphs, licence, probability, template, similarity, findings`` for every row.

    Each paragraph is classified and produces a finding if its predicted family is more probable than the
    unknown class. A finding has the zero-based ``paragraph`` index, ``family`` and ``probability``, and is
    matched against that family's templates. ``similarity`` is the fraction of the closest ``template``'s
    bigrams present in the paragraph, and the finding is ``confirmed`` if that is at least ``min_similarity``.

    The document's ``licence`` comes from its most probable confirmed finding. Named licences take
    precedence over proprietary notices, and ties go to the earliest paragraph. With no confirmed finding,
    the licence is ``unknown`` and the probability is the minimum unknown probability across paragraphs,
    or 1 for null or blank text. Rows are processed independently: duplicates and null ids are preserved,
    empty input gives empty output, and other columns are ignored.
    """
    templates = _build_template_map(documents.sparkSession)

    def find_closest_template(family: Column, bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            size = F.size(template["pairs"])
            similarity = (
                F.size(
                    F.filter(
                        template["pairs"],
                        lambda bigram: array_contains(bigrams, bigram),
                    )
                )
                / size
            )
            return struct(
                similarity.alias("similarity"),
                size.alias("size"),
                template["text"].alias("template"),
            )

        return array_max(transform(templates[family], score_template))

    def verify_prediction(index: Column, tokens: Column, prediction: Column) -> Column:
        def build_finding(best_match: Column) -> Column:
            return struct(
                index.alias("paragraph"),
                *[
                    prediction[field].alias(field)
                    for field in ("family", "probability")
                ],
                *[
                    best_match[field].alias(field)
                    for field in ("template", "similarity")
                ],
                (best_match["similarity"] >= min_similarity).alias("confirmed"),
            )

        best_match = let(
            word_pairs(tokens),
            lambda bigrams: find_closest_template(prediction["family"], bigrams),
        )
        finding = when(
            prediction["probability"] > prediction["unknown"],
            let(best_match, build_finding),
        )
        return struct(prediction["unknown"].alias("unknown"), finding.alias("finding"))

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        return let(
            words(paragraph),
            lambda tokens: let(
                model.classify(tokens),
                lambda prediction: verify_prediction(index, tokens, prediction),
            ),
        )

    def rank_finding(finding: Column) -> Column:
        rank = struct(
            finding["family"] != wording.PROPRIETARY,
            finding["probability"],
            -finding["paragraph"],
        )
        return when(
            finding["confirmed"], struct(rank.alias("rank"), finding.alias("finding"))
        )

    texts = sizing.repartition_if_small(documents.select("doc_id", "text"))
    scanned = with_pushdown_barrier(
        texts.select(
            "doc_id", transform(paragraphs("text"), scan_paragraph).alias("judged")
        ),
        ["judged"],
    )
    findings = array_compact("judged.finding")
    best_finding = array_max(transform(findings, rank_finding))["finding"]
    return scanned.select(
        "doc_id",
        F.size("judged").cast("long").alias("n_paragraphs"),
        coalesce(best_finding["family"], lit(wording.UNKNOWN)).alias("licence"),
        coalesce(
            best_finding["probability"], array_min("judged.unknown"), lit(1.0)
        ).alias("probability"),
        *[best_finding[field].alias(field) for field in ("template", "similarity")],
        findings.alias("findings"),
    )


def _build_template_map(spark: SparkSession) -> Column:
    """Precompute template bigrams as a literal map keyed by family, using the same tokenisation as paragraphs."""

    def with_bigrams(text: Column) -> Column:
        return struct(text.alias("text"), let(words(text), word_pairs).alias("pairs"))

    texts = nested_literal(wording.templates(), "MAP<STRING, ARRAY<STRING>>")
    tokenised = transform_values(
        texts, lambda _, family_templates: transform(family_templates, with_bigrams)
    )
    (templates_json,) = (
        spark.range(1, numPartitions=1)
        .select(to_json(tokenised).alias("templates"))
        .first()
    )
    return nested_literal(
        json.loads(templates_json),
        "MAP<STRING, ARRAY<STRUCT<text STRING, pairs ARRAY<STRING>>>>",
    )
