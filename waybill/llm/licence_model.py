"""A logistic regression model that predicts a paragraph's licence family from its unigrams and bigrams.

The model is trained with Spark ML on licence templates augmented with token dropout and surrounding
corpus text. Corpus paragraphs and hard negatives form the unknown class. The weights are embedded as a
literal, so inference is a plain column expression.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from random import Random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    crc32,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm import licence_templates as wording
from waybill.llm.expressions import nested_literal, let, null_to_empty
from waybill.llm.storage import materialize, sample_by_hash

# A paragraph ends at a blank line, or at a line break after a sentence. Other line breaks are treated as wrapping.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\r?\n))"
# The corpus is unlabelled, so paragraphs that may be about licences are excluded from the negative examples.
_LICENCE_HINT_PATTERN = r"(?i)licen[cs]|copyright|rights|recht|droits|derechos|public domain|permission|redistribut|under "
_MAX_EXAMPLE_LENGTH = 2000
_EXAMPLES_PER_FAMILY = 200
_HOLDOUT_FRACTION = 0.25


def paragraphs(text: Column | str) -> Column:
    """Split text into non-blank paragraphs."""
    return F.filter(
        split(null_to_empty(text), _PARAGRAPH_BREAK),
        lambda paragraph: paragraph.rlike(r"\S"),
    )


def words(paragraph: Column) -> Column:
    """Split a paragraph into lower-case alphanumeric tokens."""
    return regexp_extract_all(lower(paragraph), lit(r"[\p{L}\p{N}]+"), 0)


def word_pairs(some_words: Column) -> Column:
    """Return the distinct bigrams, skipping any that contain a null token."""
    next_words = F.slice(some_words, 2, size(some_words))
    return array_distinct(
        array_compact(
            zip_with(some_words, next_words, lambda a, b: concat(a, lit(" "), b))
        )
    )


def _ngrams(some_words: Column) -> Column:
    return concat(array_distinct(array_compact(some_words)), word_pairs(some_words))


def _hash_lookup(table: Mapping[str, object], value_type: str, key: Column) -> Column:
    """Look up a key in a literal hash table, avoiding Spark's linear scan of a plain map."""
    buckets: list[dict[str, object]] = [{} for _ in table]
    for name, value in table.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    return nested_literal(buckets, f"ARRAY<MAP<STRING, {value_type}>>")[bucket][key]


def _add_vectors(sums: Column, row: Column) -> Column:
    return zip_with(sums, row, lambda a, b: a + b)


def _score_logits(logits: Column) -> Column:
    """Return the top ``family`` index, its softmax ``share`` among the families, and the ``margin``.

    The margin is the log-odds of all families combined versus the unknown class, whose logit comes first.
    """

    def score_families(family_logits: Column) -> Column:
        max_logit = array_max(family_logits)
        sum_exp = let(
            max_logit,
            lambda shift: aggregate(
                family_logits, lit(0.0), lambda acc, logit: acc + exp(logit - shift)
            ),
        )
        family = array_position(family_logits, max_logit).cast("int").alias("family")
        logit_gap = max_logit - logits[0]
        return let(
            sum_exp,
            lambda total: struct(
                family,
                (1 / total).alias("share"),
                (logit_gap + log(total)).alias("margin"),
            ),
        )

    return let(F.slice(logits, 2, size(logits)), score_families)


@dataclass(frozen=True)
class LicenceModel:
    """Per-class n-gram weights, with a Platt scaling ``slope`` and ``offset`` to calibrate the unknown class.

    The vocabulary is limited to template n-grams, so model size is independent of the corpus.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    slope: float
    offset: float

    def classify(self, some_words: Column) -> Column:
        """Return the predicted ``family``, its ``probability``, and the calibrated ``unknown`` probability."""
        unigrams = {ngram: ngram for ngram in self.weights if " " not in ngram}
        known_words = transform(
            some_words, lambda word: _hash_lookup(unigrams, "STRING", word)
        )
        weight_vectors = transform(
            let(known_words, _ngrams),
            lambda ngram: _hash_lookup(self.weights, "ARRAY<DOUBLE>", ngram),
        )
        intercepts = nested_literal(list(self.intercepts), "ARRAY<DOUBLE>")
        logits = aggregate(array_compact(weight_vectors), intercepts, _add_vectors)

        def calibrate(scores: Column) -> Column:
            unknown_prob = 1 / (1 + exp(self.slope * scores["margin"] + self.offset))
            family = lit(list(self.classes))[scores["family"]].alias("family")
            return struct(
                family,
                ((1 - unknown_prob) * scores["share"]).alias("probability"),
                unknown_prob.alias("unknown"),
            )

        return let(let(logits, _score_logits), calibrate)


def fit_licence_model(
    documents: DataFrame, max_corpus_examples: int = 1500, seed: int = 0
) -> LicenceModel:
    """Train on the licence templates and at most ``max_corpus_examples`` short paragraphs from ``documents``.

    A quarter of the examples is held out to calibrate the unknown class. The corpus may be empty.
    """
    spark = documents.sparkSession
    paragraph = col("col")
    corpus_sample = (
        sample_by_hash(documents, "text", max_corpus_examples)
        .select(explode(paragraphs("text")))
        .filter(octet_length(paragraph) <= _MAX_EXAMPLE_LENGTH)
        .distinct()
        .withColumn("draw", xxhash64(lit(seed), paragraph))
        .orderBy("draw")
        .limit(max_corpus_examples)
        .filter(~paragraph.rlike(_LICENCE_HINT_PATTERN))
    )
    classes = [wording.UNKNOWN, *wording.templates()]
    example_rows = list(
        _generate_examples(
            classes, sorted(row["col"] for row in corpus_sample.collect()), Random(seed)
        )
    )
    schema = "ARRAY<STRUCT<label INT, held_out BOOLEAN, core STRING, text STRING>>"
    examples = spark.range(1, numPartitions=1).select(
        inline(nested_literal(example_rows, schema))
    )
    examples = materialize(
        examples.withColumns(
            {name: let(words(col(name)), _ngrams) for name in ("core", "text")}
        )
    )

    vocabulary = sorted(
        row[0] for row in examples.select(explode("core")).distinct().collect()
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "text", "features", binary=True
    ).transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(vectors.filter("NOT held_out"))
    holdout_predictions = model.transform(vectors.filter("held_out")).withColumn(
        "logits", vector_to_array("rawPrediction")
    )
    margin = _score_logits(col("logits"))["margin"].alias("margin")
    slope, offset = _fit_platt_scaling(
        holdout_predictions.select(expr("label > 0 AS is_licence"), margin)
    )
    weights = dict(
        zip(
            vocabulary,
            model.coefficientMatrix.toArray().T.round(3).tolist(),
            strict=True,
        )
    )
    return LicenceModel(
        classes, model.interceptVector.toArray().tolist(), weights, slope, offset
    )


def _generate_examples(
    classes: Sequence[str], corpus_paragraphs: Sequence[str], rng: Random
) -> Iterator[dict]:
    """Yield labelled examples, with the template text before augmentation in ``core``."""

    def make_example(label: int, template: str, text: str) -> dict:
        return {
            "label": label,
            "held_out": rng.random() < _HOLDOUT_FRACTION,
            "core": template,
            "text": text,
        }

    def maybe_sample(choices: Sequence[str]) -> str:
        return rng.choice(choices) if choices and rng.random() < 0.3 else ""

    def augment(label: int, template: str) -> dict:
        tokens = template.split()
        retained_tokens = [
            token for token in tokens if len(tokens) < 10 or rng.random() > 0.03
        ]
        return make_example(
            label,
            template,
            " ".join(
                [
                    maybe_sample(corpus_paragraphs),
                    *retained_tokens,
                    maybe_sample(corpus_paragraphs),
                ]
            ),
        )

    for label, (family, templates) in enumerate(wording.templates().items(), start=1):
        prefixes = () if family == wording.PROPRIETARY else wording.NOTICE_PREFIXES
        for _ in range(_EXAMPLES_PER_FAMILY):
            notice = f"{maybe_sample(prefixes)} {rng.choice(templates)} {maybe_sample(wording.NOTICE_SUFFIXES)}"
            yield augment(
                label, maybe_sample(wording.STANDARD_WORDING.get(family, ())) or notice
            )

    unknown_label = classes.index(wording.UNKNOWN)
    other_notices = [
        notice
        for title in wording.OTHER_LICENCE_TITLES
        for notice in wording.generate_notices(title)
    ]
    for _ in range(_EXAMPLES_PER_FAMILY):
        yield augment(
            unknown_label,
            f"{rng.choice(other_notices)} {maybe_sample(wording.NOTICE_SUFFIXES)}",
        )
        yield augment(unknown_label, rng.choice(wording.HARD_NEGATIVES))
        yield augment(unknown_label, "")
    for paragraph in corpus_paragraphs:
        yield make_example(unknown_label, "", paragraph)


def _fit_platt_scaling(margins: DataFrame) -> tuple[float, float]:
    """Fit a sigmoid to holdout margins. Platt's smoothed targets keep the fit finite for separable classes."""
    margins = materialize(margins)
    class_counts = dict(margins.groupBy("is_licence").count().collect())
    target = when(col("is_licence"), 1 - 1 / (class_counts[True] + 2)).otherwise(
        1 / (class_counts[False] + 2)
    )
    weighted_labels = stack(lit(2), lit(1), target, lit(0), 1 - target).alias(
        "label", "weight"
    )
    training_df = margins.select(
        array_to_vector(array("margin")).alias("features"), weighted_labels
    )
    model = LogisticRegression(weightCol="weight", maxIter=15).fit(training_df)
    return float(model.coefficients[0]), model.intercept
