"""Column expressions for fuzzy string matching by Levenshtein distance.

An edit inserts, deletes or replaces one code point.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, total

MAX_EDITS = 30

_NEARBY = 16
# Minimum bound at which a greedy alignment is cheap relative to the full banded computation.
_WIDE_BOUND = 8
# Alignment chunk size in characters, and the maximum unmatched gap in bytes before giving up.
_PIECE, _LONGEST_GAP = 16, 2048
# Minimum bound at which character counting is cheap relative to alignment, and the sample size.
_COUNTED_BOUND, _COUNTED = 48, 12


def segment_keys(
    text: Column, length: Column, max_edits: int, boundaries: Column | None = None
) -> Column:
    """Build the blocking keys that match a string to all similar strings of equal or lesser length.

    The first ``max_edits + 1`` are its index keys, one per segment. Within the edit limit, some
    segment i stays intact, with at most i edits before it and ``max_edits - i`` after it, which
    bounds its shift (Li, Deng, Wang and Feng, 2011). Segments have equal length unless
    ``boundaries`` is given, which must be ascending and the same for all strings.
    """

    def get_boundary(index: int, text_length: Column) -> Column:
        if boundaries is not None and 0 < index <= max_edits:
            return F.least(boundaries[index - 1], text_length).cast("int")
        return (text_length * index / (max_edits + 1)).cast("int")

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        start, end = (
            get_boundary(index, length - length_diff)
            for index in (segment, segment + 1)
        )
        content = text.substr(start + (shift + 1), end - start)
        return F.xxhash64(length - length_diff, F.lit(segment), content)

    return F.array(
        *(build_key(0, segment, 0) for segment in range(max_edits + 1)),
        *(
            build_key(length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
            and (length_diff or shift)
        ),
    )


def select_segment_boundaries(samples: Column, max_edits: int) -> Column:
    """Choose boundaries that spread the variation among ``samples`` evenly across segments.

    Each position in the first sample is weighted by the number of samples that lack its trigram
    nearby. The choice of boundaries does not affect results; it only keeps buckets small.
    """
    reference = samples[0]

    def repeat_by_weight(position: Column) -> Column:
        trigram = reference.substr(position, F.lit(3))
        window = (F.greatest(position - _NEARBY, F.lit(1)), F.lit(2 * _NEARBY + 3))
        mismatches = F.filter(
            samples, lambda sample: ~sample.substr(*window).contains(trigram)
        )
        return F.array_repeat(position, F.size(mismatches))

    def compute_quantiles(positions: Column) -> Column:
        ranks = (
            (F.size(positions) * i / (max_edits + 1)).cast("int")
            for i in range(1, max_edits + 1)
        )
        return F.array(
            *(F.coalesce(F.get(positions, rank), F.lit(0)) for rank in ranks)
        )

    positions = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(reference)), repeat_by_weight)
    )
    return let(positions, compute_quantiles).cast("array<int>")


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit signature where each bigram flips one bit. An edit flips at most four."""

    def compute_parity(chars: Column) -> Column:
        bigram_hashes = F.transform(
            chars, lambda char, i: F.hash(char, F.get(chars, i + 1))
        )
        return F.aggregate(
            bigram_hashes,
            _long_literal(0),
            lambda acc, x: acc.bitwiseXOR(
                F.call_function("shiftleft", _long_literal(1), x)
            ),
        )

    return let(F.split(text, ""), compute_parity)


def may_be_within_edits(parity: Column, other_parity: Column, max_edits: int) -> Column:
    """Prefilter on ``bigram_parity`` values: false only if the distance exceeds ``max_edits``."""
    return F.bit_count(parity.bitwiseXOR(other_parity)) <= 4 * max_edits


def is_within_edits(text: Column, other: Column, max_edits: int) -> Column:
    """Check whether two non-empty strings are at most ``max_edits`` apart.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). Only ``2 * max_edits + 1``
    cells in each column of the distance matrix matter, so their deltas fit in one integer.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band holds from 0 to {MAX_EDITS} edits")
    char_arrays = F.array(F.split(text, ""), F.split(other, ""))
    return let(
        char_arrays,
        lambda pair: _banded_distance(pair[0], pair[1], max_edits) <= max_edits,
    )


def is_within_edit_bound(text: Column, other: Column, bound: Column) -> Column:
    """Like ``is_within_edits``, but with a per-row ``bound`` of any size."""
    should_align = (
        (bound >= _WIDE_BOUND) & F.is_valid_utf8(text) & F.is_valid_utf8(other)
    )

    def is_within_bound(left: Column, right: Column) -> Column:
        return F.call_function("levenshtein", left, right, bound) >= 0

    return (
        F.when(~should_align, is_within_bound(text, other))
        .when(
            (bound >= _COUNTED_BOUND)
            & (edit_distance_lower_bound(text, other) > bound),
            False,
        )
        .when(edit_distance_upper_bound(text, other, bound) <= bound, True)
        .otherwise(
            let(
                strip_common_affixes(text, other),
                lambda pair: is_within_bound(pair[0], pair[1]),
            )
        )
    )


def edit_distance_lower_bound(text: Column, other: Column) -> Column:
    """Compute a lower bound on the edit distance from character counts, in linear time.

    An edit removes at most one character from ``text``, so each occurrence missing from ``other``
    costs an edit. Any character set works; sampling ``text`` at even intervals favours common ones.
    """

    def count_excess(char: Column) -> Column:
        text_bytes, other_bytes = (
            F.octet_length(string) - F.octet_length(F.replace(string, char))
            for string in (text, other)
        )
        return F.when(
            text_bytes > other_bytes, (text_bytes - other_bytes) / F.octet_length(char)
        ).otherwise(0)

    def sample_chars(stride: Column) -> Column:
        return F.array(
            *(text.substr(stride * i + 1, F.lit(1)) for i in range(_COUNTED))
        )

    chars = F.array_distinct(let((F.length(text) / _COUNTED).cast("int"), sample_chars))
    return total(F.transform(chars, lambda char: count_excess(char).cast("long")))


def strip_common_affixes(text: Column, other: Column) -> Column:
    """Return an array of both strings minus their common prefix and suffix, preserving distance."""

    def strip_prefix_and_reverse(pair: Column) -> Column:
        def extend_prefix(prefix_length: Column, bit: Column) -> Column:
            candidate_length = prefix_length + F.call_function(
                "shiftleft", F.lit(1), bit
            )
            is_common = F.left(pair[0], candidate_length) == F.left(
                pair[1], candidate_length
            )
            return F.when(is_common, candidate_length).otherwise(prefix_length)

        def reverse_remainders(prefix_length: Column) -> Column:
            return F.transform(
                pair, lambda string: F.reverse(F.substr(string, prefix_length + 1))
            )

        bits = F.sequence(F.log2(F.octet_length(pair[0]) + 1).cast("int"), F.lit(0))
        return F.aggregate(bits, F.lit(0), extend_prefix, reverse_remainders)

    return let(
        let(F.array(text, other), strip_prefix_and_reverse), strip_prefix_and_reverse
    )


def edit_distance_upper_bound(text: Column, other: Column, bound: Column) -> Column:
    """Return the cost of greedily aligning ``text`` to ``other``, or null if it exceeds ``bound``.

    Chunks of ``text`` are matched in ``other`` in order, and only the gaps between matches are
    compared, which takes linear time. The result is an upper bound and is usually exact.
    """

    def make_state(offset: Column, gap: Column, edits: Column) -> Column:
        return F.struct(offset.alias("used"), gap.alias("gap"), edits.alias("edits"))

    def add_gap_cost(state: Column, skipped: Column) -> Column:
        gap_cost = F.call_function(
            "levenshtein", state["gap"], skipped, bound - state["edits"]
        )
        return let(gap_cost, lambda edits: F.when(edits >= 0, state["edits"] + edits))

    def align(other_bytes: Column) -> Column:
        def peek(state: Column, size: Column) -> Column:
            return F.substring(other_bytes, state["used"] + 1, size).cast("string")

        def advance(state: Column, chunk: Column) -> Column:
            offset = state["used"]
            gap = state["gap"]
            edits = state["edits"]
            size = F.octet_length(chunk)
            gap_size = F.octet_length(gap)
            window = peek(state, 2 * gap_size + size + _NEARBY)

            def consume_match(skipped: Column) -> Column:
                end = offset + F.octet_length(skipped) + size
                return make_state(end, F.lit(""), add_gap_cost(state, skipped))

            skipped = F.call_function("substring_index", window, chunk, F.lit(1))
            return (
                F.when(edits.isNull() | (gap_size > _LONGEST_GAP), F.lit(None))
                .when(
                    (gap_size == 0) & window.startswith(chunk),
                    make_state(offset + size, gap, edits),
                )
                .when(window.contains(chunk), let(skipped, consume_match))
                .otherwise(make_state(offset, F.concat(gap, chunk), edits))
            )

        def finish(state: Column) -> Column:
            return F.when(
                state["edits"].isNotNull(),
                add_gap_cost(state, peek(state, F.length(other_bytes))),
            )

        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), 0)
        return F.aggregate(
            chunks, make_state(F.lit(0), F.lit(""), F.lit(0)), advance, finish
        )

    return let(other.cast("binary"), align)


def _banded_distance(source: Column, target: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays if within ``max_edits``, else some larger value."""
    band_width = 2 * max_edits + 1
    band_mask = _long_literal((1 << band_width) - 1)
    length_diff = F.size(source) - F.size(target)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return F.struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance(state: Column, col_idx: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        distance = state["distance"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return (
                carry.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horiz_pos = vertical_neg.bitwiseOR(bitwise_nor(diagonal_zero, vertical_pos))
            horiz_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted, horiz_pos)),
                shifted.bitwiseAND(horiz_pos),
                distance + 1 - F.getbit(diagonal_zero, length_diff + max_edits),
            )

        match_bits = (
            F.when(
                F.get(source, col_idx + (bit - max_edits)) == target[col_idx], 1 << bit
            ).otherwise(0)
            for bit in range(band_width)
        )
        next_state = let(
            let(reduce(add, match_bits, _long_literal(0)), compute_diagonal_zero),
            compute_next_state,
        )
        # The distance is tracked along the diagonal ending in the last cell, so it never decreases.
        return F.when(distance > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        _long_literal((1 << band_width) - (1 << max_edits)),
        _long_literal(0),
        F.greatest(length_diff, F.lit(0)),
    )
    col_indices = F.sequence(F.lit(0), F.size(target) - 1)
    distance = F.aggregate(
        col_indices, initial_state, advance, lambda state: state["distance"]
    )
    return F.when(F.abs(length_diff) > max_edits, F.abs(length_diff)).otherwise(
        distance
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
