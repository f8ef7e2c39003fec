"""Test that sequence packing places each token once, fills sequences and balances their costs."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil
from random import Random
from statistics import pstdev

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_records, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    generate_random_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tillhouse.llm.packing import (
    AttentionCost,
    Placement,
    pack_balanced,
    pack_documents,
)
from tillhouse.llm.queries import BYTE_TOKENIZER

QUADRATIC_COST = AttentionCost(linear=1, quadratic=1)


def pack_by_linear_scan(lengths, capacity, cost):
    sequences = [[] for _ in range(ceil(sum(lengths) / capacity))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    placements = []
    while pending:
        pending.remove(piece := min(pending))
        piece_length, doc_index, start = -piece[0], *piece[1:]
        fit_lengths = [
            min(piece_length, capacity - sum(pieces)) for pieces in sequences
        ]
        costs = [sum(map(cost.of, pieces)) for pieces in sequences]
        best = min(range(len(sequences)), key=lambda i: (-fit_lengths[i], costs[i]))
        placements.append(
            Placement(best, sum(sequences[best]), doc_index, start, fit_lengths[best])
        )
        sequences[best].append(fit_lengths[best])
        if fit_lengths[best] < piece_length:
            pending.append(
                (fit_lengths[best] - piece_length, doc_index, start + fit_lengths[best])
            )
    return sorted(placements)


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 25))
def test_heap_packing_matches_linear_scan(lengths, capacity):
    assert pack_balanced(lengths, capacity, QUADRATIC_COST) == pack_by_linear_scan(
        lengths, capacity, QUADRATIC_COST
    )


def test_assigns_piece_to_lowest_cost_sequence_even_if_fuller():
    sequences = defaultdict(list)
    for placement in pack_balanced([7, 4, 4, 2], 10, QUADRATIC_COST):
        sequences[placement.sequence].append(placement.length)
    assert sequences == {0: [7], 1: [4, 4, 2]}


def test_balances_costs_better_than_concatenation():
    rng = Random(1)
    packed_costs = Counter()
    concat_costs = Counter()
    position = 0
    lengths = [rng.randint(20, 900) for _ in range(2000)]
    for placement in pack_balanced(lengths, 2048, QUADRATIC_COST):
        packed_costs[placement.sequence] += QUADRATIC_COST.of(placement.length)
    for length in lengths:
        head_length = min(length, 2048 - position % 2048)
        concat_costs[position // 2048] += QUADRATIC_COST.of(head_length)
        concat_costs[position // 2048 + 1] += QUADRATIC_COST.of(length - head_length)
        position += length
    assert pstdev(packed_costs.values()) < pstdev((+concat_costs).values()) / 2


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 20_000),
        *(generate_random_text(seed, seed) for seed in range(150)),
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "start", "ids", "cost")
    packed_df = pack_documents(
        docs_df, BYTE_TOKENIZER, capacity=256, pool_tokens=10_000
    )
    pieces = collect_records(packed_df)
    token_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece["start"] == len(token_ids[piece["doc_id"]])
        token_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        assert piece["doc_tokens"] == len(token_ids[piece["doc_id"]])
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert token_ids == {
        i: [*tokenizer.encode(text or "").ids, 1] for i, text in enumerate(texts)
    }
    assert max(sequence_lengths.values()) == 256
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.98 * 256 * len(sequence_lengths)
    )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    get_tokenizer_path(BYTE_TOKENIZER)
    packed_df = pack_documents(
        create_docs_df(spark, [(1, "a"), (1, "a"), (None, None)]), BYTE_TOKENIZER
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(documents(spark, []), BYTE_TOKENIZER).isEmpty()
