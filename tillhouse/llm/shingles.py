"""Word shingle sets, MinHash sketches and exact Jaccard similarity for documents.

Texts are split into words on ASCII whitespace, and A to Z are lowercased. Each shingle is stored as
a 64-bit hash, and each set is serialized as the bytes of its sorted hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.buffers import (
    ascii_lower,
    between,
    slice_batches_by_bytes,
    value_change_mask,
    unflatten_bytes,
    flatten_bytes,
    to_python_list,
    find_true_runs,
)
from tillhouse.llm.tasks import Batches, map_texts
from tillhouse.operators.skew import join_dimensions

# Two groups of 16 half-band keys, with three minhashes each, give 256 LSH tables from 96 minhashes.
# The false negative rate is 1 in 48,000 pairs at similarity 0.8, and 1 in 2 million at 0.85.
HALF_KEYS, HASHES_PER_HALF = 16, 3

_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array(
    [
        xxh3_64_intdigest(b"", seed) >> 32 | 1
        for seed in range(2 * HALF_KEYS * HASHES_PER_HALF)
    ],
    np.uint32,
)[:, None]
_BLOCK_SIZE = 2048


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size``, 128-bit ``digest`` and ``half_keys``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = list(_iter_shingle_sets(batch["text"], shingle_words))
            half_keys = _compute_half_band_keys(
                np.array([_compute_minhashes(shingles) for shingles in shingle_sets])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "half_keys": list(half_keys),
                }
            )

    return map_texts(
        docs,
        sketch_batches,
        "doc_id long, size long, digest binary, half_keys array<long>",
    )


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's id as ``node`` and its serialized shingle set as ``shingles``."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = [
                shingles.tobytes()
                for shingles in _iter_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})

    return map_texts(docs, shingle_batches, "node long, shingles binary")


def explode_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Explode the output of ``build_shingle_sets`` into one row per ``node`` and ``shingle``."""

    def explode_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, "shingles"):
            data, offsets = flatten_bytes(batch["shingles"])
            nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets) // 8)
            yield pa.record_batch(
                {"node": nodes, "shingle": data.copy().view(np.int64)}
            )

    return shingle_sets.select("node", "shingles").mapInArrow(
        explode_batches, "node long, shingle long"
    )


def filter_pairs_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Keep node pairs (``a``, ``b``) with a Jaccard similarity of at least ``threshold_percent``."""

    def meets_threshold(left: bytes, right: bytes) -> bool:
        combined = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
        union_size = np.count_nonzero(value_change_mask(combined))
        return 100 * (len(combined) - union_size) >= threshold_percent * union_size

    def filter_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, "of_a"):
            is_similar = map(
                meets_threshold,
                to_python_list(batch["of_a"]),
                to_python_list(batch["of_b"]),
            )
            yield batch.select(["a", "b"]).filter(np.fromiter(is_similar, bool))

    sets_by_join_key = {
        key: shingle_sets.selectExpr(f"node AS {key}", f"shingles AS of_{key}")
        for key in "ba"
    }
    return join_dimensions(pairs, "inner", **sets_by_join_key).mapInArrow(
        filter_batches, "a long, b long"
    )


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    data, offsets = flatten_bytes(texts)
    in_word = ~(between(data, 0x09, 0x0D) | (data == 0x20))
    word_starts, word_ends = find_true_runs(in_word, offsets)
    word_offsets = np.concatenate([[0], np.cumsum(word_ends - word_starts)])
    words = unflatten_bytes(
        ascii_lower(data)[in_word], word_offsets
    ).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(words.dictionary)), np.uint64
    )
    word_hashes = dictionary_hashes[words.indices.to_numpy()]
    for start, end in pairwise(np.searchsorted(word_starts, offsets).tolist()):
        width = max(min(shingle_words, end - start), 1)
        shingles = word_hashes[start : end - width + 1].copy()
        for step in range(1, width):
            shingles *= _HASH_MIX_CONSTANT
            shingles += word_hashes[start + step : end - width + 1 + step]
        shingles.sort()
        yield shingles[value_change_mask(shingles)]


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    minhashes = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(high_bits), _BLOCK_SIZE):
        minhashes = np.minimum(
            minhashes,
            (_MULTIPLIERS * high_bits[start : start + _BLOCK_SIZE]).min(axis=1),
        )
    return minhashes


def _compute_half_band_keys(minhashes: np.ndarray) -> np.ndarray:
    """Return the half-band keys of each MinHash signature, seeding each key with its index."""
    keys = np.arange(2 * HALF_KEYS, dtype=np.uint64)
    for block in np.split(minhashes, HASHES_PER_HALF, axis=1):
        keys = keys * _HASH_MIX_CONSTANT + block
    return keys.view(np.int64)
