"""Text encoding with the tokenizers library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from waybill.llm.batches import (
    binary_column,
    flat_values,
    run_offsets,
    run_starts,
    find_runs,
)
from waybill.llm.segments import (
    ID,
    Encoder,
    SegmentEncoder,
    build_byte_pair_table,
    cuts_between,
)

# The tokenizer is faster on a few dozen words in one string than on each word separately, and uses about
# 100 bytes of memory per token for everything encoded in one call.
_SEGMENTS_PER_STRING = 32
_BYTES_PER_CALL = 2**16
_MEMORY_BYTES = 128 * 2**20
# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [
    *string.whitespace.encode(),
    0x1C,
    0x1D,
    0x1E,
    0x1F,
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: bytes) -> Encoder:
    """Build an encoder from the contents of a ``tokenizer.json``. The encoder adds no special tokens.

    Word boundaries are known only for the byte-level pre-tokenizer. Other tokenizers encode whole texts.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    library = Tokenizer.from_buffer(tokenizer)
    config = json.loads(tokenizer)
    library.no_padding()
    library.no_truncation()
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in added
    )
    if (
        not is_plain_byte_level
        or config["normalizer"]
        or is_context_sensitive
        or any(" " in token["content"] for token in added)
    ):
        return partial(_encode_each, library)
    word_encoder = _ByteLevelWords(
        library, {token["id"]: token["content"] for token in added}
    )
    return SegmentEncoder(word_encoder.find_cuts, word_encoder.encode, _MEMORY_BYTES)


def _encode_each(library: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_ids, token_counts = [np.zeros(0, ID)], []
    for start, count in zip(
        *find_runs(run_starts(flat_values(texts)[1]) // _BYTES_PER_CALL), strict=True
    ):
        batch = texts.slice(start, count).fill_null("").to_pylist()
        encoded = [
            encoding.ids
            for encoding in library.encode_batch_fast(batch, add_special_tokens=False)
        ]
        token_ids.append(np.fromiter(chain.from_iterable(encoded), ID))
        token_counts += map(len, encoded)
    return np.concatenate(token_ids), np.array(token_counts, np.int64)


class _ByteLevelWords:
    """Splits and encodes byte-level words: runs of letters, digits or punctuation with an optional leading space."""

    def __init__(self, library: Tokenizer, added: dict[int, str]) -> None:
        self._library = library
        self._between = np.zeros((256, 256), bool)
        char_classes = [string.ascii_letters, string.digits, string.punctuation]
        for char_class in char_classes:
            other_chars = (
                "".join(other for other in char_classes if other != char_class)
                + string.whitespace
            )
            self._between[
                np.ix_(list(char_class.encode()), list(other_chars.encode()))
            ] = True
        self._between[ord("'"), list(string.ascii_letters.encode())] = False
        self._between &= ~build_byte_pair_table(list(added.values()))
        self._opens_word = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        # The vocabulary represents each byte as one character; added tokens are plain text.
        sizes = {id_: len(token) for token, id_ in library.get_vocab().items()}
        sizes |= {id_: len(token.encode()) for id_, token in added.items()}
        self._token_bytes = np.array(
            [sizes.get(id_, 0) for id_ in range(max(sizes) + 1)]
        )

    def find_cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        is_boundary = cuts_between(self._between, text_bytes)
        ambiguous_spaces = np.flatnonzero(
            (text_bytes[:-1] == ord(" ")) & ~is_boundary[:-2]
        )
        is_boundary[ambiguous_spaces] = self._opens_word[
            text_bytes[ambiguous_spaces + 1]
        ]
        return is_boundary

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments, concatenating them where that preserves boundaries, then split the ids by byte offset."""
        text_bytes, sizes = flat_values(segments)
        offsets = run_offsets(sizes)
        is_string_boundary = ~self.find_cuts(text_bytes)[offsets]
        is_string_boundary[::_SEGMENTS_PER_STRING] = is_string_boundary[-1] = True
        strings = binary_column(text_bytes, np.diff(offsets[is_string_boundary])).cast(
            pa.string()
        )
        token_ids, _ = _encode_each(self._library, strings)
        return token_ids, np.diff(
            np.searchsorted(run_offsets(self._token_bytes.take(token_ids)), offsets)
        )
