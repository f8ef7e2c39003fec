"""Pack documents into full training sequences with balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.encoders import ID_TYPE, Vocabulary, library_encoder
from tillhouse.llm.tasks import Batches, map_texts

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_PARTITION = 1 << 33


class AttentionCost(NamedTuple):
    """Cost model for a piece that attends only to itself, in units of one token's dense-layer cost.

    A causal transformer of width d needs 24 d² operations per token and 2 d per pair of tokens.
    The defaults assume d = 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def of(self, length):
        """Return the cost for ``length`` tokens, given as a number or a Column."""
        return length * self.linear + length * length * self.quadratic


class Placement(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


class _Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 1,
    cost_model: AttentionCost = AttentionCost(),
    pool_tokens: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, split it into pieces and pack them into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, its token ``ids`` as
    little-endian 32-bit integers, and its ``cost``. A sequence's pieces have no gaps between them
    and are emitted consecutively, in order.

    Each task packs its documents in pools of about ``pool_tokens`` tokens, so there is no shuffle
    and each pool has less than one sequence of padding. Sequence ids are unique but not consecutive,
    and depend on partitioning: if ``docs`` comes from a shuffle, write the result before regrouping.

    Null or empty text encodes to just ``eos_id``, and long text spans several sequences. Ties go to
    the earlier row and sequence. Duplicate rows and null ids are packed like any others, other
    columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    vocabulary = Vocabulary.load(tokenizer)

    def pack_partition(batches: Batches) -> Batches:
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for pool in _group_into_pools(
            _encode_documents(batches, vocabulary, eos_id), pool_tokens
        ):
            placements = pack_balanced(
                [len(document.ids) for document in pool], capacity, cost_model
            )
            yield _pieces(pool, placements, base_sequence_id)
            base_sequence_id += placements[-1].sequence + 1

    pieces = map_texts(
        docs,
        pack_partition,
        "".join(f"{name} long, " for name in _NUMERIC_COLUMNS) + "ids binary",
    )
    return pieces.withColumn("cost", cost_model.of(F.col("length")))


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[Placement]:
    """Pack documents of the given lengths into the minimum number of sequences.

    Greedily assigns the longest pending piece to the lowest-cost sequence it fits in. If it fits in
    none, it is split to fill the sequence with the most free space and the remainder is requeued.
    """
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapify(pending)
    # Pieces are processed longest first, so a sequence that fits this one fits any later one.
    space_heap = [
        (-capacity, 0.0, seq_idx) for seq_idx in range(-(-sum(lengths) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    placements = []
    while pending:
        neg_length, doc_idx, start = heappop(pending)
        remaining = -neg_length
        while space_heap and (-space_heap[0][0] >= remaining or not cost_heap):
            neg_free_space, seq_cost, seq_idx = heappop(space_heap)
            heappush(cost_heap, (seq_cost, seq_idx, -neg_free_space))
        seq_cost, seq_idx, free_space = heappop(cost_heap)
        length = min(remaining, free_space)
        placements.append(
            Placement(seq_idx, capacity - free_space, doc_idx, start, length)
        )
        if length < free_space:
            heappush(
                space_heap,
                (length - free_space, seq_cost + cost_model.of(length), seq_idx),
            )
        if length < remaining:
            heappush(pending, (length - remaining, doc_idx, start + length))
    return sorted(placements)


def _encode_documents(
    batches: Batches, vocabulary: Vocabulary, eos_id: int
) -> Iterator[_Document]:
    eos = np.array([eos_id], ID_TYPE)
    for batch in batches:
        ids, offsets = library_encoder(vocabulary).ids(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield _Document(doc_id, np.concatenate([ids[start:end], eos]))


def _group_into_pools(
    documents: Iterator[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _pieces(
    pool: list[_Document], placements: list[Placement], base_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for seq_idx, offset, doc_idx, start, length in placements:
        doc_id, ids = pool[doc_idx]
        piece = ids[start : start + length].tobytes()
        rows.append(
            (doc_id, start, length, len(ids), base_sequence_id + seq_idx, offset, piece)
        )
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
    )
