"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

The sentencepiece library provides the vocabulary and normalisation, and :mod:`waybill.llm.merge_agenda` applies
the merges. By default, every encoded and decoded text is validated against the library's output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from waybill.llm.batches import (
    binary_column,
    flat_values,
    map_batches,
    run_offsets,
    chunk_text_batches,
)
from waybill.llm.merge_agenda import MergeVocabulary
from waybill.llm.segments import ID, SegmentEncoder, build_byte_pair_table, cuts_between
from waybill.operators import sizing

# SentencePiece's whitespace marker.
SPACE = "▁"
# Merging a segment costs little more than a cache lookup, so only the most frequent ones justify worker memory.
_CACHE_BYTES = 8 * 2**20
# Matches the surrogates that Python's surrogateescape handler produces for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """An encoder and decoder built from the contents of a ``.model`` file, which must support byte fallback."""

    def __init__(self, model: bytes) -> None:
        processor = self.library = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("the vocabulary has no byte fallback")

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            piece: id_
            for id_, piece in enumerate(pieces)
            if not any(check(id_) for check in special_checks)
        }
        vocabulary = MergeVocabulary(
            ids, processor.get_score(list(range(len(pieces)))), byte_ids
        )
        # It is safe to split between two bytes that are never adjacent in a piece, except within a UTF-8 character.
        can_split = ~build_byte_pair_table(list(ids))
        can_split[:, 0x80:0xC0] = False
        self._encode = SegmentEncoder(
            partial(cuts_between, can_split), vocabulary.encode, _CACHE_BYTES
        )

        piece_bytes = [
            piece.replace(SPACE, " ").encode() if piece in ids else b""
            for piece in pieces
        ]
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, id_ in enumerate(byte_ids):
            piece_bytes[id_] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        adds_prefix = processor.normalize("a").startswith(SPACE)
        self._opens_with_prefix = [
            adds_prefix and piece.startswith(SPACE) for piece in pieces
        ]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        return self._encode(
            pa.array(map(self.library.normalize, texts), pa.large_string())
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[str]:
        """Yield the text of each id sequence. Control tokens produce no text, and each invalid byte becomes U+FFFD."""
        content, sizes = flat_values(self._spellings.take(ids))
        content, byte_offsets, offsets = (
            content.tobytes(),
            run_offsets(sizes),
            run_offsets(counts),
        )
        control_positions = np.flatnonzero(sizes == 0)
        controls_per_text = np.split(
            control_positions, np.searchsorted(control_positions, offsets[1:-1])
        )
        for start, end, controls in zip(
            offsets, offsets[1:], controls_per_text, strict=False
        ):
            # Decode each span separately, since a multi-byte character cannot cross a control token.
            spans = [
                (a, b)
                for a, b in zip([start, *(controls + 1)], [*controls, end], strict=True)
                if a < b
            ]
            text = "".join(
                _decode_utf8(content[byte_offsets[a] : byte_offsets[b]])
                for a, b in spans
            )
            yield (
                text[1:]
                if spans and self._opens_with_prefix[ids[spans[0][0]]]
                else text
            )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode_chunk(
    codec: PieceCodec, chunk: pa.RecordBatch, check: bool
) -> pa.RecordBatch:
    texts = chunk["text"].fill_null("").to_pylist()
    ids, counts = codec.encode(texts)
    offsets = run_offsets(counts)
    if check:
        expected = codec.library.encode_as_numpy(texts, num_threads=1)
        _require_reference_match(
            "encoding",
            chunk,
            list(map(np.array_equal, np.split(ids, offsets[1:-1]), expected)),
        )
    bos_eos_ids = np.tile([codec.library.bos_id(), codec.library.eos_id()], len(texts))
    packed_ids = binary_column(
        np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids), counts + 2
    )
    return pa.record_batch(
        {"doc_id": chunk["doc_id"], "n_tokens": counts + 2, "ids": packed_ids}
    )


def _decode_chunk(codec: PieceCodec, chunk: pa.RecordBatch, check: bool) -> pa.Array:
    ids, counts = flat_values(chunk["ids"], ID)
    texts = list(codec.decode(ids, counts))
    if check:
        expected = map(
            codec.library.decode, np.split(ids.astype(np.int32), np.cumsum(counts)[:-1])
        )
        _require_reference_match(
            "decoding", chunk, list(map(str.__eq__, texts, expected))
        )
    return pa.array(texts, pa.string())


def _require_reference_match(
    operation: str, chunk: pa.RecordBatch, matches: list[bool]
) -> None:
    if not all(matches):
        doc_id = chunk["doc_id"][matches.index(False)]
        raise ValueError(
            f"{operation} of document {doc_id} differs from the sentencepiece library; is the model BPE?"
        )


def encode_pieces(
    documents: DataFrame, model: bytes, *, and_decode: bool = False, check: bool = True
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for every row, with ``ids`` packed as little-endian 32-bit integers.

    Each document is wrapped in BOS and EOS tokens, so a null or empty text has only those two.
    ``and_decode`` adds the round-tripped text as ``decoded`` in the same pass. With ``check``, the
    job fails if any document's result differs from the sentencepiece library's. Each row is encoded
    independently and in full. Duplicate rows and null document ids pass through, empty input gives
    empty output, and extra columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            codec = _get_cached_codec(model)
            encoded = _encode_chunk(codec, chunk, check)
            yield (
                encoded.append_column("decoded", _decode_chunk(codec, encoded, check))
                if and_decode
                else encoded
            )

    texts = sizing.repartition_if_small(
        documents.selectExpr("CAST(doc_id AS LONG)", "text")
    )
    return map_batches(
        texts,
        encode_batches,
        "doc_id LONG, n_tokens LONG, ids BINARY" + ", decoded STRING" * and_decode,
    )


def decode_pieces(encoded: DataFrame, model: bytes, *, check: bool = True) -> DataFrame:
    """Decode rows of ``doc_id, ids`` into ``doc_id, text``. Null ``ids`` decode to an empty string."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decode_chunk(_get_cached_codec(model), batch, check)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    return map_batches(
        encoded.selectExpr("CAST(doc_id AS LONG)", "ids"),
        decode_batches,
        "doc_id LONG, text STRING",
    )
