"""Tests for license detection on templates that are embedded in synthetic text, edited or truncated."""

from __future__ import annotations

import re
import textwrap
from random import Random

import numpy as np
import pytest

from tests.comparison import collect_records, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ENGLISH,
    documents,
    create_docs_df,
    generate_random_text,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.licenses import (
    GAP,
    GRAM,
    MATCH,
    MISMATCH,
    WINDOW,
    align,
    find_licenses,
    winnow,
)

MIT_TEXT = TEMPLATES[0].text


def best_local_alignment_score(left: list, right: list) -> int:
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = scores[i, j] + (MATCH if left[i] == right[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def test_full_band_alignment_matches_smith_waterman():
    rng = Random(1)
    for _ in range(200):
        left, right = (rng.choices("abc", k=rng.randint(0, 15)) for _ in range(2))
        assert align(left, right, -15, 15).score == best_local_alignment_score(
            left, right
        )


def test_winnowing_guarantees_shared_fingerprint_for_long_common_substring():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(97, 123, 200, np.uint8)
        start = rng.integers(150)
        assert set(winnow(text[start : start + GRAM + WINDOW - 1])[0]) & set(
            winnow(text)[0]
        )
        assert len(winnow(text)[0]) < len(text) / 2


def test_identifies_every_template_with_exact_span(spark):
    license_texts = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    prefix = f"“Grüße” 🙂 {generate_random_text(1, 50)}\n"
    matches_df = find_licenses(
        documents(
            spark,
            (
                f"{prefix}{text}\n{generate_random_text(2, 50)}"
                for text in license_texts
            ),
        )
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "license", "start", "end", "coverage"
    ) == [
        (doc_id, template.license, len(prefix), len(prefix + text.rstrip("./")), 1)
        for doc_id, (template, text) in enumerate(zip(TEMPLATES, license_texts))
    ]
    assert "Exchange" not in get_physical_plan(matches_df)


@pytest.mark.parametrize(
    ("spdx", "opening_end", "ending"),
    [
        ("BSD-2-Clause", "with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "written permission", "POSSIBILITY OF SUCH DAMAGE"),
        ("ISC", "in all copies", "PERFORMANCE OF THIS SOFTWARE"),
        ("Unlicense", "by any means", "unlicense.org"),
    ],
)
def test_distinguishes_full_license_from_excerpt(spark, spdx, opening_end, ending):
    (template_text,) = (
        template.text
        for template in TEMPLATES
        if (template.license, template.form) == (spdx, "text")
    )
    full_text = " ".join(re.sub("[{}]", "", template_text).split()).rstrip("./")
    assert full_text.endswith(ending)
    excerpt = full_text[: full_text.index(opening_end)] + opening_end
    matches_df = find_licenses(documents(spark, [full_text, excerpt]))
    assert collect_sorted_rows(matches_df, "doc_id", "license", "form", "end") == [
        (0, spdx, "text", len(full_text)),
        (1, spdx, "excerpt", len(excerpt)),
    ]


def test_coverage_reflects_edits_and_ignores_formatting(spark):
    words = MIT_TEXT.split()
    texts = [
        textwrap.indent(textwrap.fill(MIT_TEXT.lower(), 40), " * "),
        " ".join(
            "other words" if i % 10 == 5 else word for i, word in enumerate(words)
        ),
        " ".join(words[: len(words) * 3 // 4]),
        " ".join(words[: len(words) // 3]),
        "Released under the XYZ License. All rights belong to us.",
    ]
    matches = collect_records(find_licenses(documents(spark, texts)))
    assert [(row["doc_id"], row["license"]) for row in matches] == [
        (n, "MIT") for n in range(3)
    ]
    assert [row["coverage"] for row in matches] == pytest.approx(
        [1, 0.9, 0.75], abs=0.02
    )


def test_handles_edge_case_rows_and_repeated_notices(spark):
    notice = "All rights reserved. "
    long_text = f"{generate_random_text(3, 400_000)} {notice}"
    rows = [
        *enumerate((*EDGE_CASE_TEXTS, ENGLISH)),
        (50, long_text),
        (None, notice * 3),
    ]
    rows += [(60, notice)] * 2
    matches_df = find_licenses(
        add_conflicting_columns(create_docs_df(spark, rows), "license", "start")
    )
    assert collect_sorted_rows(matches_df, "doc_id", "start") == [
        *((None, len(notice) * i) for i in range(3)),
        (50, len(long_text) - len(notice)),
        *[(60, 0)] * 2,
    ]
    assert find_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="letters"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("X", "notice", "too short")]
        )
