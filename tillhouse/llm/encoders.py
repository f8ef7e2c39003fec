"""Encode Arrow batches of text as token ids using a tokenizer file.

Long texts are split at safe token boundaries, and the spans are tokenized in batches of similar
byte size, which keeps the tokenizer's memory usage low regardless of the input.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.buffers import (
    split_ranges_by_size,
    between,
    value_change_mask,
    unflatten_bytes,
    flatten_bytes,
    to_python_list,
)

ID_TYPE = np.dtype("<u4")
SPAN_BYTES, CALL_BYTES = 16 << 10, 256 << 10

# The pre-tokenization regex of byte-level tokenizers, and the bytes that they map to themselves.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

EncodeFn = Callable[[list[str]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a tokenizer file, serialized with the tasks so executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file, resolving relative paths from ``$TOKENIZER_DIR``."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a tokenizers nor a SentencePiece file")
        return cls(file.suffix, file.read_bytes())


@dataclass(frozen=True)
class TextEncoder:
    """Encodes text columns. If ``may_cut`` is set, long texts are split at word boundaries."""

    encode: EncodeFn
    may_cut: bool

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, discarding the ids as soon as they are counted."""
        encoded_spans, span_offsets = self._spans(texts)
        return np.diff(np.cumsum([0, *map(len, encoded_spans)])[span_offsets])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the end offset."""
        encoded_spans, span_offsets = self._spans(texts)
        parts = [np.empty(0, ID_TYPE), *encoded_spans]
        return np.concatenate(parts), np.cumsum([*map(len, parts)])[span_offsets]

    def _spans(self, texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return the token ids of each span, and the index of each text's first span."""
        data, offsets = flatten_bytes(texts)
        boundaries = [offsets]
        for i in np.flatnonzero(np.diff(offsets) > SPAN_BYTES) if self.may_cut else ():
            word_ends = np.flatnonzero(
                _find_word_ends(data[offsets[i] : offsets[i + 1]])
            )
            boundaries.append(
                offsets[i] + word_ends[value_change_mask(word_ends // SPAN_BYTES)]
            )
        boundaries = np.unique(np.concatenate(boundaries))
        spans = unflatten_bytes(data, boundaries).cast(pa.large_string())
        encoded_spans = (
            ids
            for start, end in split_ranges_by_size(np.diff(boundaries), CALL_BYTES)
            for ids in self.encode(to_python_list(spans[start:end]))
        )
        return encoded_spans, np.searchsorted(boundaries, offsets)


@lru_cache(maxsize=1)
def library_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Build an encoder matching the file's library, adding no special tokens, truncation or padding.

    Splitting is only known to be safe for plain byte-level tokenizers; others receive whole texts.
    """
    if vocabulary.suffix == ".model":
        model = SentencePieceProcessor(model_proto=vocabulary.content)
        return TextEncoder(
            lambda spans: map(_to_id_array, model.encode(spans, num_threads=1)), False
        )

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(vocabulary.content)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(spans: list[str]) -> list[np.ndarray]:
        encodings = tokenizer.encode_batch_fast(spans, add_special_tokens=False)
        return [_to_id_array(encoding.ids) for encoding in encodings]

    if not _is_plain_byte_level(config):
        return TextEncoder(encode, False)
    return TextEncoder(
        _build_tiktoken_encoder(tokenizer, config, encode) or encode, True
    )


def _build_tiktoken_encoder(
    tokenizer: Tokenizer, config: dict, fallback: EncodeFn
) -> EncodeFn | None:
    """Return an equivalent, much faster tiktoken encoder, or None for an incompatible vocabulary.

    tiktoken ranks merges by the resulting token id rather than by a merge list. The two agree if
    ids increase in merge order and every token's text encodes to that token. Spans that contain an
    added token, or are large enough to exhaust its regex engine, use ``fallback``.
    """
    model = config["model"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if model["type"] != "BPE":
        return None
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    merged_ids = [
        vocab.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code_point): byte
        for code_point, byte in enumerate(non_printable_bytes, 256)
    }
    if (
        merged_ids != sorted(set(merged_ids))
        or len(vocab) != len(merged_ids) + len(char_to_byte)
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in vocab)
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in vocab.items()
    }
    encoding = tiktoken.Encoding(
        "", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(spans: list[str]) -> Iterator[np.ndarray]:
        for span in spans:
            if len(span) > CALL_BYTES or any(token in span for token in added_tokens):
                yield from fallback([span])
            else:
                yield encoding.encode_to_numpy(span, disallowed_special=())

    return encode


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that follow a known non-whitespace character.

    No byte-level token spans such a pair. The preceding character must be printable ASCII or in
    U+00C0 to U+07FF; all non-ASCII whitespace lies outside that range.
    """
    after_word = np.zeros(len(data), bool)
    after_word[1:] = between(data[:-1], 0x21, 0x7E)
    after_word[2:] |= between(data[:-2], 0xC3, 0xDF)
    return after_word & ((data == ord(" ")) | (data == ord("\n")))


def _to_id_array(ids: list[int]) -> np.ndarray:
    return np.array(ids, ID_TYPE)
