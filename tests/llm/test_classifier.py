"""Tests for the byte-level quality classifier. The low-quality training examples are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows, collect_column_values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    generate_random_text,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tests.samples import create_df_from_tuples
from tillhouse.llm.buffers import flatten_bytes
from tillhouse.llm.byte_network import (
    CHUNK,
    FILTER_WIDTH,
    PADDING_ID,
    ByteNetwork,
    split_into_chunks,
    fit,
)
from tillhouse.llm.classifier import score_quality, train_classifier

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: text[:7] * 60,
)


def example(doc_id: int) -> tuple[str, int]:
    text = generate_random_text(doc_id, Random(doc_id).randint(40, 200))
    is_good = doc_id % 2
    return text if is_good else TEXT_CORRUPTIONS[doc_id % 3](text), is_good


def create_labels_df(spark, rows):
    return create_df_from_tuples(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def network(spark):
    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(200)]
    docs_df = create_docs_df(spark, [*rows, rows[0], (None, "no id"), (300, None)])
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(200)]
    labels += [labels[1], (None, 1), (2, None), (3, 7), (300, 0), (999, 1)]
    docs_df = add_conflicting_columns(docs_df, "quality", "target")
    return train_classifier(
        docs_df, create_labels_df(spark, labels), max_examples=150, steps=120
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 480, 481, 5000])
def test_chunks_cover_every_window_without_crossing_document_boundaries(length):
    text = Random(length).randbytes(length)
    chunks, counts = split_into_chunks(
        *flatten_bytes(pa.array([b"before", text, b"after"]))
    )
    text_chunks = [bytes(chunk[chunk != PADDING_ID].tolist()) for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and all(
        chunk in text for chunk in text_chunks
    )
    for start in range(length):
        assert any(text[start : start + FILTER_WIDTH] in chunk for chunk in text_chunks)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([0.0, 1.0])
    network = ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in fit([], labels, 0, 0))
    )
    chunks = rng.integers(256, size=(4, CHUNK))

    def loss(param_name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        )
        probs = perturbed.probabilities(chunks, np.array([2, 2]))
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for param_name, grad in network.gradient(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, getattr(network, param_name).shape)
        assert loss(param_name, step) - loss(param_name, -step) == pytest.approx(
            2 * (grad * step).sum(), 1e-3
        )


def test_classifies_held_out_documents_accurately(spark, network):
    texts, labels = zip(*map(example, range(1000, 1300)))
    scored_df = score_quality(documents(spark, texts), network)
    correct = [
        (score > 0.5) == labels[doc_id]
        for doc_id, score in collect_sorted_rows(scored_df)
    ]
    assert len(correct) == 300 and np.mean(correct) > 0.97
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, network):
    good_text = generate_random_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, good_text),
        (51, good_text + good_text.upper() * 4),
        (None, good_text),
    ]
    docs_df = add_conflicting_columns(create_docs_df(spark, rows * 2), "score")
    scored_rows = collect_sorted_rows(score_quality(docs_df, network))
    scores = dict(scored_rows)
    assert len(scored_rows) == 2 * len(set(scored_rows)) == 2 * len(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[None] == scores[50] > 0.5 > scores[51]


def test_handles_empty_training_and_scoring_input(spark):
    untrained = train_classifier(documents(spark, []), create_labels_df(spark, []))
    scored_df = score_quality(documents(spark, ["text", None]), untrained)
    assert collect_column_values(scored_df, "score") == [0.5] * 2
    assert score_quality(documents(spark, []), untrained).isEmpty()
