"""Detect license texts and notices in documents, tolerating line wrapping, case and minor edits.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) reduces each text to a small set of fingerprints.
An inverted index of template fingerprints yields candidate templates and positions. A banded local
alignment of the words at each candidate then gives the matched span and its template coverage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.buffers import (
    ascii_lower,
    between,
    flatten_bytes,
    find_true_runs,
    is_utf8_start_byte,
)
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.tasks import Batches, map_texts

# Any run of GRAM + WINDOW - 1 letters shared with a template guarantees a common fingerprint.
GRAM, WINDOW = 10, 6
# Maximum number of words an alignment may deviate from the matching fingerprint positions.
ALIGNMENT_BAND = 8
# Maximum difference in shift, in letters, between consecutive fingerprint hits of one occurrence.
MAX_DRIFT = 120
MIN_FINGERPRINT_SHARE = 0.15
MATCH, MISMATCH, GAP = 2, -1, -1

_FILTER_BITS = 22
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "license": pa.string(),
        "form": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "matched_words": pa.int64(),
        "coverage": pa.float64(),
    }
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per template occurrence with a coverage of at least ``min_coverage``.

    The columns are ``doc_id``, the template's ``license`` and ``form``, ``start`` and exclusive
    ``end`` in code points, ``matched_words``, and ``coverage``, the fraction of template words
    matched. Overlaps are resolved by alignment score, then coverage, then template order.

    Null, empty and unmatched texts produce no rows, and long texts are not truncated. Duplicate
    rows and rows with null ids are each scanned, other columns are ignored, and empty input gives
    empty output. Every task holds the template index, so no shuffle is needed.
    """
    templates = tuple(templates)
    _get_template_index(templates)

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            matches = _get_template_index(templates).matches(
                batch["text"], min_coverage
            )
            rows = [
                {"doc_id": batch["doc_id"][row].as_py(), **match}
                for row, match in matches
            ]
            yield pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)

    return map_texts(docs, scan_batches, from_arrow_schema(_MATCH_SCHEMA))


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hashes of the sliding windows and their start positions."""
    n_grams = len(letters) - GRAM + 1
    if n_grams < WINDOW:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    hashes = np.zeros(n_grams, np.uint32)
    for offset in range(GRAM):
        hashes += letters[offset : offset + n_grams]
        hashes *= np.uint32(0x9E3779B1)
    n_windows = n_grams - WINDOW + 1
    min_hashes = reduce(
        np.minimum, (hashes[offset : offset + n_windows] for offset in range(WINDOW))
    )
    is_selected = np.zeros(n_grams, bool)
    for offset in range(WINDOW):
        is_selected[offset : offset + n_windows] |= (
            hashes[offset : offset + n_windows] == min_hashes
        )
    positions = np.flatnonzero(is_selected)
    return hashes[positions], positions


class Alignment(NamedTuple):
    score: int
    matched: int
    first_word: int
    last_word: int


def align(template: Sequence, words: Sequence, low: int, high: int) -> Alignment:
    """Return the best local alignment, pairing template word i only with words i + low to i + high."""
    best = empty = Alignment(0, 0, 0, 0)
    prev_cells: dict[int, Alignment] = {}
    for row, template_word in enumerate(template):
        cells: dict[int, Alignment] = {}
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            diagonal = prev_cells.get(column - 1, empty)
            gap_source = max(
                prev_cells.get(column, empty), cells.get(column - 1, empty)
            )
            if words[column] == template_word:
                first_word = diagonal.first_word if diagonal.score else column
                cell = Alignment(
                    diagonal.score + MATCH, diagonal.matched + 1, first_word, column
                )
            else:
                cell = Alignment(diagonal.score + MISMATCH, *diagonal[1:])
            if gap_source.score + GAP > cell.score:
                cell = Alignment(gap_source.score + GAP, *gap_source[1:])
            if cell.score > 0:
                cells[column] = cell
            if cell.score > best.score:
                best = cell
        prev_cells = cells
    return best


class _TokenizedText:
    """A text split into lowercase alphanumeric tokens."""

    def __init__(self, data: np.ndarray):
        self._data = data
        lowered = ascii_lower(data)
        word_mask = _is_word_byte(data)
        self._starts, self._ends = find_true_runs(word_mask, np.zeros(1, int))
        self._letter_ends = np.cumsum(self._ends - self._starts)
        text = lowered.tobytes()
        self.letters = lowered[word_mask]
        self.words = [
            text[start:end]
            for start, end in zip(self._starts.tolist(), self._ends.tolist())
        ]

    @classmethod
    def of(cls, text: str) -> _TokenizedText:
        return cls(np.frombuffer(text.encode(), np.uint8))

    def word_at(self, letter_positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._letter_ends, letter_positions, side="right")

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word in code points."""
        char_counts = np.cumsum(is_utf8_start_byte(self._data))
        return char_counts[self._starts] - 1, char_counts[self._ends - 1]


class _TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._templates = templates
        self._texts = [_TokenizedText.of(template.text) for template in templates]
        self._required = [
            set(
                _TokenizedText.of(
                    " ".join(re.findall(r"\{([^}]*)\}", template.text))
                ).words
            )
            for template in templates
        ]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._print_counts = []
        self._may_have = np.zeros(1 << _FILTER_BITS, bool)
        for template_id, text in enumerate(self._texts):
            fingerprints, positions = winnow(text.letters)
            if not len(fingerprints):
                raise ValueError(
                    f"{templates[template_id]} has under {GRAM + WINDOW - 1} letters"
                )
            self._print_counts.append(len(fingerprints))
            self._may_have[fingerprints % (1 << _FILTER_BITS)] = True
            for fingerprint, pos in zip(fingerprints.tolist(), positions.tolist()):
                self._postings[fingerprint].append((template_id, pos))

    def matches(
        self, texts: pa.Array, min_coverage: float
    ) -> Iterator[tuple[int, dict]]:
        """Yield (row index, match) for each match in a batch of texts."""
        data, offsets = flatten_bytes(texts)
        for row, hits in self._hits(data, offsets).items():
            candidates = [
                (idx, group)
                for idx in hits
                for group in self._occurrences(idx, hits[idx])
            ]
            if candidates:
                text = _TokenizedText(data[offsets[row] : offsets[row + 1]])
                for match in self._confirmed(text, candidates, min_coverage):
                    yield row, match

    def _hits(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, list]]:
        """Return (shift, template position) for each shared fingerprint, by row and template."""
        letter_offsets = np.flatnonzero(_is_word_byte(data))
        row_starts = np.searchsorted(letter_offsets, offsets)
        fingerprints, positions = winnow(ascii_lower(data)[letter_offsets])
        in_filter = self._may_have[fingerprints % (1 << _FILTER_BITS)]
        rows = np.searchsorted(row_starts, positions[in_filter], side="right") - 1
        positions = positions[in_filter] - row_starts[rows]
        hits = defaultdict(lambda: defaultdict(list))
        for row, fingerprint, pos in zip(
            rows.tolist(), fingerprints[in_filter].tolist(), positions.tolist()
        ):
            for template_id, template_pos in self._postings.get(fingerprint, ()):
                hits[row][template_id].append((pos - template_pos, template_pos))
        return hits

    def _occurrences(
        self, template_id: int, hits: list[tuple[int, int]]
    ) -> Iterator[dict[int, int]]:
        """Group hits with similar shifts into candidates that map template position to shift."""
        groups: list[dict[int, int]] = []
        prev_shift = 0
        for shift, template_pos in sorted(hits):
            if (
                not groups
                or shift - prev_shift > MAX_DRIFT
                or template_pos in groups[-1]
            ):
                groups.append({})
            groups[-1][template_pos] = prev_shift = shift
        min_hits = MIN_FINGERPRINT_SHARE * self._print_counts[template_id]
        return (group for group in groups if len(group) >= min_hits)

    def _confirmed(
        self,
        text: _TokenizedText,
        candidates: list[tuple[int, dict[int, int]]],
        min_coverage: float,
    ) -> Iterator[dict]:
        scored_matches = []
        for template_id, shifts in candidates:
            template = self._texts[template_id]
            positions = np.array(list(shifts))
            diagonals = text.word_at(
                positions + list(shifts.values())
            ) - template.word_at(positions)
            # A wider band could align a short notice with an adjacent occurrence instead.
            band = min(ALIGNMENT_BAND, len(template.words) // 3)
            low = int(diagonals.min()) - band
            high = int(diagonals.max()) + band
            alignment = align(template.words, text.words, low, high)
            coverage = alignment.matched / len(template.words)
            span_words = text.words[alignment.first_word : alignment.last_word + 1]
            if (
                alignment.matched
                and coverage >= min_coverage
                and self._required[template_id] <= {*span_words}
            ):
                scored_matches.append(
                    (-alignment.score, -coverage, template_id, alignment)
                )

        starts, ends = text.spans()
        is_covered = np.zeros(len(text.words), bool)
        for _, negative_coverage, template_id, alignment in sorted(scored_matches):
            if not is_covered[alignment.first_word : alignment.last_word + 1].any():
                is_covered[alignment.first_word : alignment.last_word + 1] = True
                yield {
                    "license": self._templates[template_id].license,
                    "form": self._templates[template_id].form,
                    "start": starts[alignment.first_word],
                    "end": ends[alignment.last_word],
                    "matched_words": alignment.matched,
                    "coverage": -negative_coverage,
                }


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII alphanumerics and non-ASCII bytes outside two punctuation ranges."""
    word_mask = between(data | 32, ord("a"), ord("z")) | between(
        data, ord("0"), ord("9")
    )
    word_mask |= data >= 0x80
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return word_mask


@lru_cache(maxsize=1)
def _get_template_index(templates: tuple[LicenseTemplate, ...]) -> _TemplateIndex:
    return _TemplateIndex(templates)
