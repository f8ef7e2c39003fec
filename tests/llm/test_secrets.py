"""Test secret detection and redaction. All credentials, users and hosts are fake."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    generate_random_text,
    add_conflicting_columns,
)
from tests.plans import get_physical_plan
from tillhouse.llm.secrets import DETECTORS, find_secrets, scan_text, redact_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/0123456789+ForTheTestsOnly/abcdef"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *(
        "Token",
        "API_KEY",
        "ſecret",
        "user",
        "host",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "x1",
    ),
    *("abcdef0123456789", "AKIA", "ABCDEF", "password=", "pwd=abcd ", "user=ann "),
]


def detect_finding_kinds(text: str, **options) -> list[str]:
    return [finding.kind for finding in scan_text(text, **options)]


def find_strong_spans(text: str) -> list[tuple]:
    rules = (
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (FAKE_SECRET_KEY, []),
        ("user=ann host=db.example.com", []),
        ("password=tiny", []),
        (f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}", ["access", "opaque"]),
        (f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}", ["access"]),
        (f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}", ["access", "opaque"]),
        (f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}", ["access"]),
        (
            "host=db.example.com\nuser=ann\npassword=tiny",
            ["endpoint", "identifier", "short"],
        ),
        ("[one]\nuser=ann\n[two]\npwd=hunter\n", []),
        ("see https://api.example.com with token=0123456789", ["endpoint", "assign"]),
        ("postgres://ann:hunter@db.example.com:5432/shop", ["endpoint", "login"]),
    ],
)
def test_weak_matches_require_nearby_complementary_match_in_same_scope(text, kinds):
    assert detect_finding_kinds(text) == kinds


@pytest.mark.parametrize("length", [101, 300, 50_000])
def test_long_opaque_secret_is_detected_near_access_key_but_not_alone(spark, length):
    secret = (FAKE_SECRET_KEY * length)[:length]
    credentials = f"{FAKE_ACCESS_KEY} {secret}"
    assert scan_text(credentials)[1:] == [
        ("opaque", len(FAKE_ACCESS_KEY) + 1, len(credentials), True)
    ]
    redacted_df = redact_secrets(documents(spark, [credentials, secret]))
    assert_rows_equal(redacted_df, [(0, "[REDACTED] [REDACTED]"), (1, secret)])


def test_linked_findings_match_brute_force_comparison():
    rng = Random(7)
    for _ in range(300):
        text = "".join(
            rng.choices([fragment for fragment in FRAGMENTS if fragment != "\n"], k=40)
        )
        candidates = [
            (detector, match.start(), match.end())
            for detector in DETECTORS
            for match in filter(
                detector.accepts, re.finditer(detector.pattern, text, re.ASCII)
            )
        ]
        expected = {
            (detector.kind, start, end)
            for detector, start, end in candidates
            for other, other_start, other_end in candidates
            if detector.is_secret != other.is_secret
            and max(start - other_end, other_start - end) <= 9
        }
        assert {
            finding[:3] for finding in scan_text(text, reach=9) if finding.linked
        } == expected


def test_strong_findings_match_reference_patterns_on_edge_cases(spark):
    rng = Random(1)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(500)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_random_text(1, 200_000)} é {FAKE_ACCESS_KEY}",
        "token=12345678 " * 5000,
        *random_texts,
    ]
    scanned_df = find_secrets(
        add_conflicting_columns(documents(spark, texts), "findings")
    )
    for doc_id, findings in collect_sorted_rows(scanned_df, "doc_id", "findings"):
        text, spans = texts[doc_id] or "", [
            tuple(finding.values()) for finding in findings
        ]
        assert spans == scan_text(text)
        strong_spans = [
            span[:3] for span in spans if span[0] in ("assign", "access", "hex")
        ]
        assert strong_spans == find_strong_spans(text)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    secret_text = f'é token = "{"ab12" * 10}" and user=ann.'
    redacted_text = 'é [REDACTED]" and [REDACTED]'
    rows = [(1, secret_text), (1, secret_text), (None, "user=ann"), (2, None), (3, "")]
    redacted_df = redact_secrets(add_conflicting_columns(create_docs_df(spark, rows)))
    expected = [
        (doc_id, redacted_text if text == secret_text else text, "extra")
        for doc_id, text in rows
    ]
    assert_rows_equal(redacted_df, expected)
    assert find_secrets(redacted_df).filter("size(findings) > 0").isEmpty()
    assert redact_secrets(find_secrets(documents(spark, []))).isEmpty()
