"""SentencePiece decoding and streaming Viterbi encoding.

All paths converge between two characters that are never adjacent within a piece. Each batch is
split at these boundaries into spans, roughly one per word, and the distinct spans are segmented
together.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.buffers import (
    BATCH_BYTES,
    split_ranges_by_size,
    unflatten_bytes,
    flatten_bytes,
    to_python_list,
    is_utf8_start_byte,
)
from tillhouse.llm.encoders import Vocabulary
from tillhouse.llm.tasks import prepare_workers, sanitize_text
from tillhouse.llm.viterbi import INSIDE, UNKNOWN, Segmenter

# SentencePiece conventions: the whitespace marker and the decoded text of the unknown token.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "


def encode_pieces(docs: DataFrame, model_path: str, into: str = "ids") -> DataFrame:
    """Encode ``text`` with the SentencePiece model at ``model_path``, adding the ids as ``into``.

    No BOS or EOS token is added. Out-of-vocabulary characters use byte fallback if available, or
    the unknown id otherwise. Null or empty texts have no ids, and long texts are not truncated.
    Ties between paths are broken in favour of the longer last piece. All rows and other columns
    are preserved, including duplicates and nulls; an existing ``into`` column is replaced.
    Does not shuffle.
    """
    vocabulary = Vocabulary.load(model_path)
    prepare_workers(docs.sparkSession)
    encode_udf = F.arrow_udf(
        lambda texts: _load_codec(vocabulary).encode(texts), "array<int>"
    )
    return docs.withColumn(into, encode_udf(sanitize_text()))


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", into: str = "text"
) -> DataFrame:
    """Decode the token id arrays in ``ids_col``, adding the text as the column ``into``.

    This inverts ``encode_pieces`` up to the model's normalization, which treats U+2581 as a space.
    Null arrays decode to the empty string, and control ids are skipped. Null or out-of-range ids
    decode to ``UNKNOWN_TEXT``, and invalid UTF-8 bytes to U+FFFD. Rows and columns are preserved
    as in ``encode_pieces``.
    """
    vocabulary = Vocabulary.load(model_path)
    prepare_workers(df.sparkSession)
    decode_udf = F.arrow_udf(
        lambda id_arrays: _load_codec(vocabulary).decode(id_arrays), "binary"
    )
    return df.withColumn(into, F.make_valid_utf8(decode_udf(ids_col).cast("string")))


class _Codec:
    """A table-based encoder and decoder. SentencePiece only loads the model and normalizes text."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self._ids: dict[str, int] = {}
        # Without byte fallback, the first byte of an unknown character maps to the unknown id.
        is_start_byte = is_utf8_start_byte(np.arange(256, dtype=np.uint8))
        self._byte_ids = np.where(is_start_byte, model.unk_id(), INSIDE)
        self._texts = pa.array(
            map(self._register, range(model.vocab_size())), pa.large_binary()
        )
        self._adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._joinable[left, right] = True
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._segmenter = Segmenter(scores, by_merging=not _is_unigram(model))
        self._piece_ids = np.array(
            [model.unk_id(), *self._ids.values(), INSIDE], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start, end in split_ranges_by_size(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            normalized = map(self._model.normalize, to_python_list(texts[start:end]))
            chunks.append(
                self._text_ids(*flatten_bytes(pa.array(normalized, pa.large_string())))
            )
        return pa.concat_arrays(chunks)

    def decode(self, id_arrays: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_arrays).fill_null(0).to_numpy()
        texts = []
        for start, end in split_ranges_by_size(lengths, BATCH_BYTES // 4):
            ids = id_arrays[start:end].flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._texts)), ids, self._model.unk_id()
            )
            data, offsets = flatten_bytes(self._texts.take(ids))
            row_offsets = np.concatenate([[0], np.cumsum(lengths[start:end])])
            for text in to_python_list(unflatten_bytes(data, offsets[row_offsets])):
                texts.append(text.removeprefix(b" ") if self._adds_space else text)
        return pa.array(texts, pa.binary())

    def _register(self, piece_id: int) -> bytes:
        """Add an id to the lookup table for its piece type and return its decoded bytes."""
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_unknown(piece_id):
            return UNKNOWN_TEXT.encode()
        if self._model.is_control(piece_id) or self._model.is_unused(piece_id):
            return b""
        if self._model.is_byte(piece_id):
            byte = int(piece.strip("<>"), 16)
            self._byte_ids[byte] = piece_id
            return bytes([byte])
        self._ids[piece] = piece_id
        return piece.replace(SPACE_MARK, " ").encode()

    def _text_ids(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_boundary = np.append(is_utf8_start_byte(data), True)
        is_boundary[1:-1] &= ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        spans = unflatten_bytes(data, span_offsets).dictionary_encode()
        encoded = self._span_ids(*flatten_bytes(spans.dictionary)).take(spans.indices)
        text_offsets = encoded.offsets.take(np.searchsorted(span_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def _span_ids(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode spans, storing each id at one byte of its piece to leave room for byte fallback."""
        is_start_byte = is_utf8_start_byte(data)
        char_offsets = np.concatenate([[0], np.cumsum(is_start_byte)])
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        pieces = self._segmenter.split(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        ids = self._piece_ids[np.where(is_start_byte, pieces, INSIDE)]
        ids[pieces == UNKNOWN] = self._byte_ids[data[pieces == UNKNOWN]]
        token_positions = np.flatnonzero(ids != INSIDE)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets), ids[token_positions]
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, as SentencePiece does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


@lru_cache(maxsize=1)
def _load_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(SentencePieceProcessor(model_proto=vocabulary.content))
