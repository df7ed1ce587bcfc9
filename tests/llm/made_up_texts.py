"""Builders for small test corpora. All texts, URLs and labels are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waybill.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "Tab\tand\r\nbreaks\n\n\nand   runs  ",
    "it's we'RE 'll ''s 12,345.6x",
    "no\u00a0break\u2003em\u0085next\u2028line \u00a0 é è ß",
    "naïve e\u0301 İstanbul 中文文本 📦👩‍👩‍👧 \U0010ffff",
    "nul\x00 and \x1c controls \ufffd",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|endoftext|> ▁ ▁▁x",
    "=" * 3000,
    " " * 100 + "x",
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """key slot bucket owner size count copies row identity twin twins col score digest shingle leader best host
    path rule draw place cell quality features judged ids n_tokens component_id keep_id label""".split()


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate random text from synthetic words, with a few sentences per line."""
    syllables = ["an", "er", "th", "ou", "ing", "st", "re", "ble"]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2], k=num_words - 1)
    return "".join(generate_word() + separator for separator in [*separators, "."])


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. ``ids`` defaults to a sequence starting at 0."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
