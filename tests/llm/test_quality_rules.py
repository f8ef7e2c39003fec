"""Test the quality rules against a pure Python reference. All low-quality text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from math import log2, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_records, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ENGLISH,
    GERMAN,
    documents,
    create_docs_df,
    generate_random_text,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tillhouse.llm.languages import LANGUAGE_PROFILES
from tillhouse.llm.quality_rules import assess_quality, filter_by_quality

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols, duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        duplicate_lines,
        len(repeated),
        failed,
    )


def reference_js_distance(counts, weights) -> float:
    p, q = ([value / sum(values) for value in values] for values in (counts, weights))
    pairs = [*zip(p, q), *zip(q, p)]
    return sqrt(sum(a * log2(2 * a / (a + b)) for a, b in pairs if a) / 2)


def test_base_metrics_match_python_reference(spark):
    rng = Random(2)
    fragments = ["a ", "a ", "b ", "b\n", "#é", "\n", "\t", "🙂 "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_random_text(1, 60_000) + " " + generate_random_text(1, 9000),
        *random_texts,
    ]
    metrics_df = assess_quality(documents(spark, texts))
    expected = [
        (doc_id, *compute_base_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(metrics_df.select(metrics_df.columns[:7]), expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(metrics_df))


def test_js_distances_to_nearest_language_match_reference(spark):
    texts = {"en": ENGLISH + " It costs $12.", "de": GERMAN}
    rows = collect_records(assess_quality(documents(spark, texts.values())))
    for row, (lang, text) in zip(rows, texts.items(), strict=True):
        char_freqs, word_freqs = LANGUAGE_PROFILES[lang]
        predicates = (
            str.islower,
            str.isupper,
            str.isdigit,
            str.isspace,
            ".,".count,
            "$".count,
        )
        terms = re.findall(r"[^\W\d]+", text.lower())
        counts = [terms.count(word) for word in word_freqs]
        word_distance = reference_js_distance(
            [*counts, len(terms) - sum(counts)],
            [*word_freqs.values(), 100 - sum(word_freqs.values())],
        )
        char_distance = reference_js_distance(
            [sum(map(predicate, text)) for predicate in predicates], char_freqs
        )
        assert (row["nearest_language"], row["kept"]) == (lang, True)
        assert row["word_distance"] == pytest.approx(word_distance)
        assert row["char_distance"] == pytest.approx(char_distance)


def test_divergence_check_rejects_low_quality_text_but_skips_short_text(spark):
    low_quality_texts = [
        ENGLISH.upper(),
        ENGLISH.replace(" ", " | "),
        generate_random_text(4, 400),
    ]
    low_quality_texts.append(" ".join(map(str, range(1000, 1100))))
    rows = collect_records(
        assess_quality(documents(spark, [*low_quality_texts, ENGLISH.upper()[:80]]))
    )
    assert [(row["base_failed"], row["kept"]) for row in rows[:-1]] == [
        (False, False)
    ] * 4
    assert (
        rows[-1]["kept"]
        and rows[-1]["char_distance"] is rows[-1]["word_distance"] is None
    )


def test_language_without_profile_uses_only_base_rules(spark):
    lang = F.get(F.lit(["fi", "en", None]), F.col("doc_id").cast("int"))
    docs = documents(spark, [generate_random_text(4, 400)] * 3).withColumn("lang", lang)
    assert collect_sorted_rows(assess_quality(docs), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_filter_preserves_passing_rows_and_input_columns(spark):
    rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, GERMAN),
        (2, None),
        (3, ""),
        (4, ENGLISH.upper()),
    ]
    docs = add_conflicting_columns(create_docs_df(spark, rows), "kept", "words")
    assert_rows_equal(
        filter_by_quality(docs), [(*row, *["extra"] * 3) for row in rows[:3]]
    )
    assert filter_by_quality(documents(spark, [])).isEmpty()
