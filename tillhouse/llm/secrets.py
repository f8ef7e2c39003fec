"""Detect credentials in text, including those whose components look harmless in isolation.

Strong matches are always reported. A weak match, such as a username, host or short password, is
reported only if there is a complementary match nearby in the same scope: an identifier or endpoint
requires a secret, and a secret requires an identifier or endpoint.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.tasks import prepare_workers, sanitize_text

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class Detector(NamedTuple):
    """A detection rule: leftmost non-overlapping ``pattern`` matches, filtered by ``accepts``."""

    kind: str
    is_secret: bool
    is_strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _case_insensitive_pattern(pattern: str) -> str:
    """Match ASCII letters in either case. Regex flags would also match Unicode look-alikes."""
    return re.sub("[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", pattern)


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""({_case_insensitive_pattern(key_pattern)})["']?\x20*[:=]\x20*["']?({value_pattern})"""


def _looks_random(match: re.Match) -> bool:
    return all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

DETECTORS = (
    Detector(
        "assign",
        True,
        True,
        _assignment_pattern(_SECRET_NAMES, _VALUE_PATTERN),
        lambda m: len(m[2]) >= 8,
    ),
    Detector("access", False, True, "AKIA[A-Z0-9]{12,}"),
    Detector("hex", True, True, "[0-9a-f]{32,}"),
    Detector(
        "short",
        True,
        False,
        _assignment_pattern(_SECRET_NAMES, _VALUE_PATTERN),
        lambda m: 4 <= len(m[2]) < 8,
    ),
    Detector(
        "named",
        True,
        False,
        _assignment_pattern(
            "pwd|pass|passphrase|(?:secret|access|private|account)_?key", _VALUE_PATTERN
        ),
        lambda match: len(match[2]) >= 4,
    ),
    Detector("opaque", True, False, "[A-Za-z0-9+/]{32,}={0,2}", _looks_random),
    Detector("login", True, False, r"://[A-Za-z0-9._%-]{1,64}:[^\s@/]{3,128}@"),
    Detector(
        "identifier",
        False,
        False,
        _assignment_pattern(
            "user(?:_?name)?|login|account|(?:client|app|key|user)_?id", r"[\w.@-]{2,}"
        ),
    ),
    Detector(
        "endpoint",
        False,
        False,
        rf"\b[a-z][a-z0-9+]{{1,15}}://(?:[^\s@/]{{1,200}}@)?{_HOST_PATTERN}"
        rf"|\b[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}:[0-9]+"
        rf"|{_assignment_pattern('host(?:name)?|server|endpoint', _HOST_PATTERN)}",
    ),
)

# A scope ends at a blank line or before a section header in a config file.
_SCOPE_END_PATTERN = re.compile(r"\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\]\r?\n)")
_PREFILTER_PATTERN = "|".join(
    detector.pattern
    for detector in DETECTORS
    if detector.is_secret or detector.is_strong
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
        }
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    linked: bool


class _DetectorMatch(NamedTuple):
    scope: int
    start: int
    detector: int
    end: int


def find_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, into: str = "findings"
) -> DataFrame:
    """Add the array column ``into`` with the ``kind``, ``start`` and ``end`` of each finding.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by
    ``DETECTORS`` order. A finding is ``linked`` if it is within ``reach`` characters of a
    complementary match in the same scope.

    Null or empty texts have no findings, and long texts are not truncated. All rows and other
    columns are preserved, including duplicates and nulls; an existing ``into`` column is replaced.
    Does not shuffle.
    """
    prepare_workers(docs.sparkSession)

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = {
            row: scan_text(text, reach) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [findings_by_row.get(row, ()) for row in range(len(texts))], _FINDINGS_TYPE
        )

    return docs.withColumn(
        into, F.arrow_udf(scan_batch, from_arrow_type(_FINDINGS_TYPE))(sanitize_text())
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans of ``text`` that ``find_secrets`` detects with ``placeholder``.

    Overlapping spans share one placeholder. All rows are preserved, and texts without findings,
    including nulls, are unchanged.
    """
    prepare_workers(docs.sparkSession)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact_text(text, reach, placeholder)
            for row, text in _prefilter_texts(texts)
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    return docs.withColumn(
        "text", F.coalesce(F.arrow_udf(redact_batch, "string")(sanitize_text()), "text")
    )


def scan_text(text: str, reach: int = MAX_LINK_DISTANCE) -> list[Finding]:
    """Return the credential findings for a single text."""
    scope_ends = [match.end() for match in _SCOPE_END_PATTERN.finditer(text)]
    candidates = sorted(
        _DetectorMatch(
            bisect_right(scope_ends, match.start()),
            match.start(),
            detector_idx,
            match.end(),
        )
        for detector_idx, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match)
    )
    secrets = [
        candidate for candidate in candidates if DETECTORS[candidate.detector].is_secret
    ]
    non_secrets = [
        candidate
        for candidate in candidates
        if not DETECTORS[candidate.detector].is_secret
    ]
    linked = {
        *_filter_by_proximity(secrets, non_secrets, reach),
        *_filter_by_proximity(non_secrets, secrets, reach),
    }
    return [
        Finding(
            DETECTORS[candidate.detector].kind,
            candidate.start,
            candidate.end,
            candidate in linked,
        )
        for candidate in candidates
        if candidate in linked or DETECTORS[candidate.detector].is_strong
    ]


def _filter_by_proximity(
    matches: list[_DetectorMatch], complements: list[_DetectorMatch], reach: int
) -> Iterator[_DetectorMatch]:
    """Yield the matches within ``reach`` of a complementary match in the same scope.

    This is an interval semi-join over sorted inputs that never enumerates pairs. Among the
    complements that start early enough, only the one that ends last needs to be checked.
    """
    running_max_ends = [(-1, 0)]
    for complement in complements:
        running_max_ends.append(
            max(running_max_ends[-1], (complement.scope, complement.end))
        )
    for match in matches:
        scope, end = running_max_ends[
            bisect_left(complements, (match.scope, match.end + reach + 1))
        ]
        if scope == match.scope and end + reach >= match.start:
            yield match


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the index and text of rows that may have findings, using one linear scan per batch."""
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return ((row, texts[row].as_py()) for row in np.flatnonzero(is_candidate).tolist())


def _redact_text(text: str, reach: int, placeholder: str) -> str:
    segments, position = [], 0
    for finding in scan_text(text, reach):
        if finding.start >= position:
            segments += [text[position : finding.start], placeholder]
        position = max(position, finding.end)
    return "".join(segments) + text[position:]
