"""Text quality statistics, vectorised over a chunk of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.batches import flat_values, run_starts, run_sums, find_runs
from waybill.llm.words import split_words

_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\r",
    "full_stop": b".",
    "pause": b",;:",
    "outcry": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}
_SENTENCE_ENDS = list(b'.!?"')
_SHORT_LINE_BYTES = 30
_SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text statistics keyed by name. All values are finite, and 0 for a null or empty text."""
    texts = texts.fill_null("")
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _run_maxima(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    maxima = np.zeros(len(lengths), values.dtype)
    maxima[lengths > 0] = np.maximum.reduceat(values, run_starts(lengths)[lengths > 0])
    return maxima


def _repetition_statistics(
    name: str, codes: np.ndarray, item_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return, per text, the share of items that duplicate an earlier one and the share of the most frequent item."""
    keys = np.sort(
        np.repeat(np.arange(len(item_counts)), item_counts) << 40
        | codes.astype(np.int64) % 2**40
    )
    starts, counts = find_runs(keys)
    distinct_counts = np.bincount(keys[starts] >> 40, minlength=len(item_counts))
    return {
        f"repeated_{name}_share": _share(item_counts - distinct_counts, item_counts),
        f"top_{name}_share": _share(_run_maxima(counts, distinct_counts), item_counts),
    }


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    content, sizes = flat_values(texts)
    bin_indices = np.repeat(256 * np.arange(len(sizes)), sizes) + content
    shares = _share(
        np.bincount(bin_indices, minlength=256 * len(sizes)).reshape(-1, 256),
        sizes[:, None],
    )
    entropy = -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=1)
    kind_shares = {
        f"{kind}_share": shares[:, list(byte_values)].sum(axis=1)
        for kind, byte_values in _BYTE_KINDS.items()
    }
    return {"bytes": sizes, "byte_entropy": entropy} | kind_shares


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, word_ids, word_counts = split_words(texts)
    lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    previous_ids = np.roll(word_ids, 1).astype(np.int64) + 1
    previous_ids[run_starts(word_counts)[word_counts > 0]] = 0
    return {
        "words": word_counts,
        "mean_word_bytes": _share(run_sums(lengths, word_counts), word_counts),
        "longest_word_bytes": _run_maxima(lengths, word_counts),
        "short_word_share": _share(
            run_sums(lengths <= _SHORT_WORD_BYTES, word_counts), word_counts
        ),
        **_repetition_statistics("word", word_ids, word_counts),
        **_repetition_statistics(
            "word_pair", previous_ids * len(vocabulary) + word_ids, word_counts
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    is_nonempty = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_nonempty)
    line_counts = run_sums(is_nonempty, raw_lines.value_lengths().to_numpy())
    content, lengths = flat_values(lines)
    ends_sentence = np.isin(content[np.cumsum(lengths) - 1], _SENTENCE_ENDS)
    return {
        "lines": line_counts,
        "mean_line_bytes": _share(run_sums(lengths, line_counts), line_counts),
        "short_line_share": _share(
            run_sums(lengths <= _SHORT_LINE_BYTES, line_counts), line_counts
        ),
        "finished_line_share": _share(
            run_sums(ends_sentence, line_counts), line_counts
        ),
        **_repetition_statistics(
            "line", lines.dictionary_encode().indices.to_numpy(), line_counts
        ),
    }
