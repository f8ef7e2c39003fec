"""Test line deduplication against a brute-force comparison, using synthetic typos."""

from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    documents,
    create_docs_df,
    generate_random_text,
    add_conflicting_columns,
)
from tests.plans import count_generated_rows, get_physical_plan, written_plans
from tests.samples import create_df_from_tuples
from tillhouse.llm import length_classes, line_dedup
from tillhouse.llm.edit_distance import (
    edit_distance_upper_bound,
    edit_distance_lower_bound,
    may_be_within_edits,
    bigram_parity,
    segment_keys,
    select_segment_boundaries,
    is_within_edit_bound,
    is_within_edits,
    strip_common_affixes,
)
from tillhouse.llm.length_classes import batch_length_classes, segment_buckets
from tillhouse.llm.line_dedup import dedup_lines, drop_duplicate_lines

LINE = "Subscribe to our newsletter for more stories"


def apply_random_edits(
    rng: Random, text: str, edits: int, alphabet: str = "abé🙂"
) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        replacement = rng.choice(["", rng.choice(alphabet)])
        text = (
            text[:pos]
            + replacement
            + text[pos + (rng.randint(0, 1) if replacement else 1) :]
        )
    return text


def levenshtein_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_banded_distance_matches_levenshtein_and_filters_have_no_false_negatives(
    spark, edits
):
    rng, pairs = Random(edits), []
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(["ab", "abé🙂"]), k=rng.randint(14, 90)))
        pairs.append(
            sorted(
                (text, apply_random_edits(rng, text, rng.randint(0, edits + 3))),
                key=len,
            )
        )
    short, long = F.col("short"), F.col("long")

    def shares_segment_key(boundaries):
        index_keys = F.slice(
            segment_keys(short, F.length(short), edits, boundaries), 1, edits + 1
        )
        return F.arrays_overlap(
            index_keys, segment_keys(long, F.length(long), edits, boundaries)
        )

    random_boundaries = F.sort_array(
        F.array(*(F.pmod(F.hash(short, F.lit(n)), 60) for n in range(edits)))
    )
    result_df = create_df_from_tuples(spark, "short string, long string", pairs).select(
        F.levenshtein(short, long) <= edits,
        is_within_edits(short, long, edits).alias("forward"),
        is_within_edits(long, short, edits).alias("backward"),
        (shares_segment_key(None) & shares_segment_key(random_boundaries)).alias(
            "found"
        ),
        may_be_within_edits(bigram_parity(short), bigram_parity(long), edits).alias(
            "possible"
        ),
    )
    outcomes = set(collect_sorted_rows(result_df))
    assert {outcome[:3] for outcome in outcomes} == {(True,) * 3, (False,) * 3}
    assert all(all(outcome) for outcome in outcomes if outcome[0])


@pytest.mark.parametrize(("edits", "tile_rows"), [(2, 8), (3, 1000)])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(spark, edits, tile_rows):
    rng = Random(5)
    base_lines = [generate_random_text(seed, 8)[: 16 + seed] for seed in range(10)] + [
        "",
        " \t",
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(300)
    ]

    def is_duplicate(line: str, earlier: str) -> bool:
        comparable = (
            min(len(line), len(earlier)) >= 20
            and abs(len(line) - len(earlier)) <= edits
        )
        return (
            line == earlier
            or comparable
            and levenshtein_distance(line, earlier) <= edits
        )

    keep_mask = [
        not line.strip()
        or not any(is_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    texts, expected = [], []
    for doc_id, start in enumerate(range(0, len(lines), 5)):
        retained_lines = [lines[i] for i in range(start, start + 5) if keep_mask[i]]
        texts.append("\n".join(lines[start : start + 5]))
        expected.append((doc_id, "\n".join(retained_lines), 5, 5 - len(retained_lines)))
    with written_plans() as plans:
        assert_rows_equal(
            dedup_lines(documents(spark, texts), edits, tile_rows=tile_rows), expected
        )
    forbidden = ("Python", "InArrow", "Cartesian", "NestedLoop")
    assert plans and not any(
        operator in plan for plan in plans for operator in forbidden
    )


@pytest.mark.parametrize(("tile_rows", "filter_words"), [(8, 1 << 20), (1000, 1 << 11)])
def test_edit_threshold_scales_with_longer_line(
    spark, monkeypatch, tile_rows, filter_words
):
    monkeypatch.setattr("tillhouse.llm.length_classes._FILTER_WORDS", filter_words)
    rng, pairs = Random(3), []
    for length in [*range(52, 130), *range(130, 1500, 37)]:
        for edits in (length // 20, length // 19, length // 19 + 1):
            line = apply_random_edits(rng, generate_random_text(len(pairs), length), 9)[
                :length
            ]
            positions = {length * (2 * n + 1) // (2 * edits) for n in range(edits)}
            replacement = rng.choice(["", "é", "🙂{}"])
            evenly_edited = "".join(
                replacement.format(c) if i in positions else c
                for i, c in enumerate(line)
            )
            affix_variants = ["#" * edits + line, line + "#" * edits, line[edits:]]
            variant = rng.choice(
                [
                    *[evenly_edited] * 3,
                    *affix_variants,
                    apply_random_edits(rng, line, edits),
                ]
            )
            pairs.append(rng.sample([line, variant], 2))
    pairs_df = create_df_from_tuples(spark, "one string, other string", pairs)
    distances = dict(pairs_df.select("one", F.levenshtein("one", "other")).collect())
    expected = [
        (doc_id, int(distances[left] <= max(2, len(left) // 20, len(right) // 20)))
        for doc_id, (left, right) in enumerate(pairs)
    ]
    assert {removed for _, removed in expected} == {0, 1}
    result_df = dedup_lines(
        documents(spark, map("\n".join, pairs)), tile_rows=tile_rows
    )
    assert_rows_equal(result_df.select("doc_id", "n_removed"), expected)


@pytest.mark.parametrize("filter_words", [1 << 20, 64])
def test_index_emits_only_shared_segments_regardless_of_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("tillhouse.llm.length_classes._FILTER_WORDS", filter_words)
    rng = Random(2)
    texts = ["".join(rng.choices("abcdefgé🙂", k=100)) for _ in range(150)]
    texts += [f"#{text}" for text in texts[:20]]
    lines_df = create_df_from_tuples(
        spark, "line_id long, line string", enumerate(texts)
    )
    lines_df = lines_df.withColumn("length", F.length("line"))
    (classes,) = batch_length_classes(lines_df, 100, 5)
    buckets_df = segment_buckets(lines_df, classes, 5)
    assert "Broadcast" not in get_physical_plan(buckets_df)
    assert {line_id for (line_id,) in collect_sorted_rows(buckets_df, "line_id")} == {
        *range(20),
        *range(150, 170),
    }


@pytest.fixture
def like_lines(spark):
    """Sixty lines in one length class, with 1- to 4-byte characters and ten near-duplicates."""
    rng = Random(6)
    texts = ["".join(rng.choices("abcé\x85語…🙂", k=100)) for _ in range(45)]
    texts += ["".join(rng.choices("abcdefgh", k=100)) for _ in range(5)]
    texts += [f"🙂語{text}é" for text in texts[40:]]
    lines_df = create_df_from_tuples(
        spark, "line_id long, line string", enumerate(texts)
    )
    return lines_df.withColumn("length", F.length("line"))


def test_line_replication_is_constant_when_length_class_exceeds_task_capacity(
    like_lines, monkeypatch
):
    def count_pieces(filter_words: int) -> int:
        monkeypatch.setattr(length_classes, "_FILTER_WORDS", filter_words)
        (classes,) = batch_length_classes(like_lines, 100, 5)
        return length_classes._pieces(like_lines, classes, 5).count()

    assert [count_pieces(filter_words) for filter_words in (1 << 20, 512, 8)] == [
        60 * 6
    ] * 3


@pytest.mark.parametrize("count", [2, 6])
def test_lines_explode_only_to_length_classes_within_edit_threshold(spark, count):
    texts = [generate_random_text(seed, 15 << seed) for seed in range(count)]
    lines_df = create_df_from_tuples(
        spark, "line_id long, line string", enumerate(texts)
    )
    lines_df = lines_df.withColumn("length", F.length("line"))
    (classes,) = batch_length_classes(lines_df, 40, 5)
    assert len(classes) == count
    segments_df, _ = length_classes._build_segment_keys(
        length_classes._pieces(lines_df, classes, 5), classes, 5
    )
    assert count <= count_generated_rows(segments_df)["inline"] <= 2 * count


def test_batched_key_shuffle_matches_text_shuffle(like_lines, monkeypatch):
    (classes,) = batch_length_classes(like_lines, 100, 5)
    expected = segment_buckets(like_lines, classes, 5).collect()
    assert {row.line_id for row in expected} == set(range(40, 60))

    monkeypatch.setattr(length_classes, "_FILTER_WORDS", 59)
    monkeypatch.setattr(length_classes, "_LEAST_BATCH_SEGMENTS", 120)
    batches = list(batch_length_classes(like_lines, 100, 5))
    assert [
        [list(length_class.zones) for length_class in batch] for batch in batches
    ] == [[[zone, zone + 1]] for zone in (0, 2, 4)]
    actual = [
        row
        for batch in batches
        for row in segment_buckets(like_lines, batch, 5).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_pair_verification_runs_after_index_cleanup_on_candidate_lines_only(
    spark, monkeypatch
):
    original_named_buckets = line_dedup._named_buckets
    original_paired_repeats = line_dedup._paired_repeats
    index_files, calls = [], []

    def spy_named_buckets(buckets_df):
        index_files.extend(
            Path(urlparse(file).path) for file in buckets_df.inputFiles()
        )
        assert index_files and all(map(Path.exists, index_files))
        return original_named_buckets(buckets_df)

    def spy_paired_repeats(pairs_df, lines_df, is_match):
        calls.append((any(map(Path.exists, index_files)), lines_df.count()))
        return original_paired_repeats(pairs_df, lines_df, is_match)

    monkeypatch.setattr(line_dedup, "_named_buckets", spy_named_buckets)
    monkeypatch.setattr(line_dedup, "_paired_repeats", spy_paired_repeats)
    texts = [
        generate_random_text(1, 40),
        generate_random_text(2, 40),
        f"{generate_random_text(1, 40)} so",
    ]
    result_df = dedup_lines(documents(spark, texts))
    assert_rows_equal(result_df.select("doc_id", "n_removed"), [(0, 0), (1, 0), (2, 1)])
    assert calls == [(False, 2)]


def test_lookup_join_includes_only_hot_buckets(like_lines, monkeypatch):
    original_join = line_dedup.join_dimensions
    lookup_counts = []

    def spy_join_dimensions(df, how, bucket):
        lookup_counts.append(bucket.count())
        return original_join(df, how, bucket=bucket)

    monkeypatch.setattr(line_dedup, "join_dimensions", spy_join_dimensions)
    batches = list(batch_length_classes(like_lines, 100, 5))
    candidates_df = line_dedup._generate_candidates(like_lines, batches, 5, 2)
    assert_rows_equal(
        candidates_df.select("short_id", "long_id"),
        [(n, n + 10) for n in range(40, 50)],
    )
    assert set(lookup_counts) == {0}


def test_upper_bound_accepts_most_matches_without_false_positives(spark):
    rng, pairs = Random(4), []
    for seed in range(600):
        text = rng.choice(
            [
                generate_random_text(seed, 90),
                "ab🙂" * 150,
                apply_random_edits(rng, generate_random_text(seed, 60), 40),
            ]
        )
        pairs.append((text, apply_random_edits(rng, text, rng.randint(0, 40))))
    left = F.col("one")
    right = F.col("other")
    max_edits = F.lit(20)
    result_df = create_df_from_tuples(spark, "one string, other string", pairs).select(
        F.levenshtein(left, right),
        edit_distance_upper_bound(left, right, max_edits).alias("aligned"),
        is_within_edit_bound(left, right, max_edits).alias("close"),
    )
    rows = result_df.collect()
    assert all(is_match == (distance <= 20) for distance, _, is_match in rows)
    accepted = [
        (distance, upper_bound)
        for distance, upper_bound, _ in rows
        if upper_bound is not None
    ]
    assert all(distance <= upper_bound <= 20 for distance, upper_bound in accepted)
    assert len(accepted) > sum(row.close for row in rows) / 2


def test_lower_bound_and_affix_stripping_preserve_match_results(spark):
    rng = Random(7)
    pairs = [("a" * 60, "a" * 11), ("a" * 12, "a" * 60), ("é🙂" * 9, "é🙂" * 9)]
    for seed in range(300):
        text = rng.choice(
            [generate_random_text(seed, 60), "ab🙂" * 100, "語 " * 70 + "so " * 50]
        )
        pairs.append(
            rng.sample([text, apply_random_edits(rng, text, rng.randint(0, 120))], 2)
        )
    left, right = F.col("one"), F.col("other")
    stripped = strip_common_affixes(left, right)
    result_df = create_df_from_tuples(spark, "one string, other string", pairs).select(
        F.levenshtein(left, right),
        edit_distance_lower_bound(left, right).alias("least"),
        F.levenshtein(stripped[0], stripped[1]).alias("trimmed"),
        is_within_edit_bound(left, right, F.lit(48)).alias("close"),
    )
    rows = result_df.collect()
    assert {row.close for row in rows} == {True, False}
    for distance, lower_bound, stripped_distance, is_match in rows:
        assert lower_bound <= distance == stripped_distance and is_match == (
            distance <= 48
        )


def test_computes_lower_bound_and_strips_affixes_for_long_lines(spark):
    left, right = (
        F.lit(f"{LINE}{middle}{LINE}") for middle in ("語" * 300 + "é", "🙂" * 290)
    )
    result = (
        spark.range(1)
        .select(
            edit_distance_lower_bound(left, right), strip_common_affixes(left, right)
        )
        .first()
    )
    assert tuple(result) == (300, ["語" * 300 + "é", "🙂" * 290])


def test_pairs_are_compared_in_exactly_one_shared_hot_bucket(spark):
    rng = Random(8)
    rows = [(n, n, rng.sample(range(12), rng.randint(1, 8))) for n in range(80)]
    hot_lines_df = create_df_from_tuples(
        spark, "line_id long, place long, names array<long>", rows
    )
    is_successor = F.col("one.line_id") == F.col("other.line_id") + 1
    duplicates_df = line_dedup._find_hot_bucket_duplicates(
        hot_lines_df, create_df_from_tuples(spark, "line_id long", []), is_successor, 16
    )
    assert "array_intersect" not in get_physical_plan(duplicates_df)
    assert_rows_equal(
        duplicates_df,
        [(n,) for n, _, bucket_ids in rows[1:] if {*bucket_ids} & {*rows[n - 1][2]}],
    )


def test_index_skips_shared_segment_at_distant_offset(spark):
    phrase = LINE[:17]
    texts = ["a" * 48 + phrase + "b" * 35, "c" * 51 + phrase + "d" * 32]
    texts += ["e" * 49 + phrase + "f" * 34]
    lines_df = create_df_from_tuples(
        spark, "line_id long, line string", enumerate(texts)
    )
    lines_df = lines_df.withColumn("length", F.length("line"))
    (classes,) = batch_length_classes(lines_df, 95, 5)
    assert_rows_equal(
        segment_buckets(lines_df, classes, 5).select("line_id", "start"),
        [(0, 48), (2, 49)],
    )


def test_index_matches_are_stored_without_shuffle(like_lines, monkeypatch):
    monkeypatch.setattr(length_classes, "_FILTER_WORDS", 512)
    (classes,) = batch_length_classes(like_lines, 100, 5)
    assert "hashpartitioning" not in get_physical_plan(
        segment_buckets(like_lines, classes, 5)
    )


def test_histogram_filter_prunes_pairs_without_false_negatives(spark):
    rng = Random(9)
    base_lines = [
        generate_random_text(1, 40)[:100],
        "ab🙂" * 33,
        "語 " * 25 + "so " * 17,
        "a" * 100,
    ]
    texts = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 7))
        for _ in range(80)
    ]
    texts += ["a" * 100, "a" * 95 + "é" * 5, "a" * 105]
    lines_df = create_df_from_tuples(
        spark, "line_id long, line string", enumerate(texts)
    )
    lines_df = lines_df.join(line_dedup._character_histograms(lines_df), "line_id")
    lines_df = lines_df.withColumn("length", F.length("line"))
    pairs_df = lines_df.alias("one").crossJoin(lines_df.alias("other"))
    is_match = F.expr(
        "levenshtein(one.line, other.line) <= greatest(one.length, other.length) div 20"
    )
    result_df = pairs_df.select(
        is_match.alias("close"), line_dedup._passes_histogram_filter(5).alias("like")
    )
    assert set(collect_sorted_rows(result_df)) == {
        (True, True),
        (False, True),
        (False, False),
    }


def test_splits_small_bucket_of_long_lines_and_joins_each_pair_once(spark):
    rows = [(n, n // 40, 10_000 if n < 40 else 100) for n in range(60)]
    lines_df = create_df_from_tuples(
        spark, "line_id long, bucket long, length int", rows
    )
    left_df, right_df = line_dedup._split_expensive_buckets(
        lines_df, lines_df, F.col("length"), 2048
    )
    assert_rows_equal(
        left_df.groupBy("length").agg(F.count_distinct("bucket")),
        [(10_000, 8), (100, 1)],
    )
    joined_df = left_df.join(
        right_df.selectExpr("bucket", "line_id AS other_id"), "bucket"
    )
    expected = [
        (left[0], right[0]) for left in rows for right in rows if left[1] == right[1]
    ]
    assert_rows_equal(joined_df.select("line_id", "other_id"), expected)


def test_segment_boundaries_fall_in_variable_part_of_templated_lines(spark):
    rng = Random(1)
    codes = ("".join(rng.choices("0123456789ABCDEF", k=12)) for _ in range(12))
    examples = F.lit([f"{LINE}, code {code}, while stocks last" for code in codes])
    ((boundaries,),) = (
        spark.range(1).select(select_segment_boundaries(examples, 2)).collect()
    )
    assert [
        boundary - len(f"{LINE}, code ") for boundary in boundaries
    ] == pytest.approx([4, 8], abs=1)


def test_preserves_columns_of_edge_case_rows_and_drops_emptied_documents(spark):
    long_line = generate_random_text(1, 20_000)
    rows = [
        (None, "first of all\nown"),
        (1, f"{LINE}\n\nown\n{LINE}!\n"),
        (1, f"{LINE}\n\nown\n{LINE}!\n"),
        (2, None),
        (3, ""),
        (4, f"{LINE.lower()}\n \nfirst of all"),
        (5, long_line),
        (6, f"x{long_line}x\nowl"),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, rows), "outcome", "document", "line_numbers", "line"
    )
    expected = [
        rows[0],
        *[(1, f"{LINE}\n\n")] * 2,
        (2, None),
        (3, ""),
        rows[6],
        (6, "owl"),
    ]
    assert_rows_equal(
        drop_duplicate_lines(docs_df), [(*row, *["extra"] * 5) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
