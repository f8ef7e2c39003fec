"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    documents,
    create_docs_df,
    generate_random_words,
    generate_random_text,
    add_conflicting_columns,
)
from tests.plans import written_plans
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tillhouse.llm.prefix_filter import find_candidate_pairs
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.runtime.scratch import materialize


def build_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def find_similar_pairs(shingle_sets: list[set]) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    }


def generate_corpus() -> list[str | None]:
    """Generate near-threshold clusters, a long chain, duplicates, shared boilerplate and tiny texts."""
    rng = Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "É",
        "é",
        "one two",
        "two one",
        "a b c d",
        "a b c d e",
    ]
    for size in (2, 5, 30, 120):
        original = generate_random_words(rng, rng.randint(60, 150))
        for _ in range(size):
            variant = list(original)
            for _ in range(rng.randint(0, 4)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["the", "of", generate_random_text(size, 1)]
                )
            texts.append(" ".join(variant[: len(variant) - rng.choice([0, 0, 8])]))
    chain = generate_random_words(rng, 400)
    boilerplate = generate_random_text(2, 70)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{boilerplate} {generate_random_text(seed, seed % 30)}"
        for seed in range(100, 190)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [4, 5])
def test_clusters_match_connected_components_of_similar_pairs(spark, width):
    texts = generate_corpus()
    shingle_sets, component_labels = [
        build_shingles(text, width) for text in texts
    ], list(range(len(texts)))
    for pair in find_similar_pairs(shingle_sets):
        low, high = sorted(component_labels[node] for node in pair)
        if low != high:
            component_labels = [
                low if label == high else label for label in component_labels
            ]
    with written_plans() as plans:
        clusters_df = near_duplicate_classes(documents(spark, texts), width)
    assert_rows_equal(
        clusters_df,
        [
            (i, len(shingle_sets[i]), label, label == i)
            for i, label in enumerate(component_labels)
        ],
    )
    assert not any(
        operator in plan for plan in plans for operator in ("Cartesian", "NestedLoop")
    )


def test_prefix_filter_has_no_false_negatives_and_ignores_boilerplate(spark):
    texts = [
        *generate_corpus(),
        *(
            f"{generate_random_text(3, 60)} {generate_random_text(seed, 25)}"
            for seed in range(500, 700)
        ),
    ]
    shingles_df = materialize(
        build_shingle_sets(documents(spark, texts), 5)
    ).withColumn("family", F.col("node"))
    candidates = {
        tuple(sorted(pair))
        for pair in collect_sorted_rows(find_candidate_pairs(shingles_df, 80))
    }
    assert candidates >= find_similar_pairs([build_shingles(text, 5) for text in texts])
    assert max(map(max, candidates)) < len(texts) - 200


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    long_text = generate_random_text(1, 200_000)
    retained_rows = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (None, " ".join(words)),
        (2, None),
    ]
    retained_rows += [(3, None), (4, ""), (5, " ".join(words[3:])), (6, long_text)]
    duplicate_rows = [(7, " ".join(words[:12])), (8, f"{long_text} more")]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, retained_rows + duplicate_rows), "kept", "size", "node"
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, *["extra"] * 4) for row in retained_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
