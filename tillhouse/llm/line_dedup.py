"""Remove lines that repeat an earlier line of the corpus, exactly or with a few edits.

Only DataFrame functions are used. Copies of a line are merged before anything else, the index and
its probes hold hashes rather than text, and no step lists the pairs of a crowd: there, a line stops
looking at the first earlier line that is close enough. Short lines from one template, which all
share a segment, are cut anew where they differ. Longer lines allow more edits and are indexed by
classes of length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.buckets import TILE_ROWS, join_in_tiles
from tillhouse.llm.edit_distance import (
    may_be_within_edits,
    bigram_parity,
    segment_keys,
    select_segment_boundaries,
    is_within_edit_bound,
    is_within_edits,
)
from tillhouse.llm.expressions import WORD_PATTERN, let
from tillhouse.llm.length_classes import (
    MAX_PERCENT,
    LengthClass,
    allowed_edits,
    batch_length_classes,
    passes_position_filter,
    segment_buckets,
)
from tillhouse.llm.tasks import settled, make_unique_column_name
from tillhouse.operators.keyed import union_all
from tillhouse.operators.skew import estimate_hot_keys, join_dimensions, salted_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import get_shuffle_partitions

# So many lines of a crowded bucket show where its lines differ.
_SAMPLE_SIZE = 12
# A bucket of long lines with more rows is searched without listing its pairs.
_PAIRED_ROWS = 128
# The characters of a line in such a bucket are counted once, in so many kinds.
_CHAR_HISTOGRAM_BINS = 32
# The lines that search one crowd are dealt to up to so many tasks, at so many characters each.
_SEARCH_PARTS, _PART_LENGTH = 8, 1 << 14


def dedup_lines(
    docs: DataFrame,
    edits: int = 2,
    min_length: int = 20,
    tile_rows: int = TILE_ROWS,
    percent: int = 5,
) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` without repeated lines, ``n_lines`` and ``n_removed``.

    Lines end at a line feed and are ordered by ``doc_id``, null first, and then by position. A line
    goes if an earlier one equals it, or if both have ``min_length`` characters and are at most
    ``edits`` or ``percent`` of the longer one's length apart, whether or not the earlier one stays.
    Lines of white space alone always stay.

    A null text stays null and has no lines, and long texts and lines are compared whole. Rows
    equal in id and text are one document and get the same result. Different texts under one id,
    or under none, are ordered by their hash. Other columns are ignored, and no rows give no rows.
    """
    texts = docs.select("doc_id", "text")
    outcomes = _with_dedup_result(
        texts, "outcome", edits, percent, min_length, tile_rows
    )
    return outcomes.select("doc_id", "outcome.*")


def drop_duplicate_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20, percent: int = 5
) -> DataFrame:
    """``docs`` with the texts of ``dedup_lines``, less the rows that thereby lose all words."""
    name = make_unique_column_name(docs, "outcome")
    outcome = F.col(name)
    return (
        _with_dedup_result(docs, name, edits, percent, min_length, TILE_ROWS)
        .filter((outcome["n_removed"] == 0) | outcome["text"].rlike(WORD_PATTERN))
        .withColumn("text", outcome["text"])
        .drop(name)
    )


def _with_dedup_result(
    docs: DataFrame,
    name: str,
    edits: int,
    percent: int,
    min_length: int,
    tile_rows: int,
) -> DataFrame:
    if not 0 <= edits < min_length:
        raise ValueError("min_length must exceed edits, so that no segment is empty")
    if not 0 <= percent <= MAX_PERCENT:
        raise ValueError(
            f"percent must be from 0 to {MAX_PERCENT}, so that no segment is empty"
        )
    staying = _find_retained_lines(
        docs.select("doc_id", "text"), edits, percent, min_length, tile_rows
    )
    key = make_unique_column_name(docs, "document")
    numbers = make_unique_column_name(docs, "line_numbers")
    joined = docs.join(
        staying.toDF(key, numbers), _document_key() == F.col(key), "left"
    )
    outcome = let(
        _split_lines(), lambda lines: _build_dedup_result(lines, F.col(numbers))
    )
    # As the result of a generator, the outcome is not computed again for each filter on it.
    return joined.withColumn(name, F.explode(F.array(outcome))).drop(key, numbers)


@settled
def _find_retained_lines(
    docs: DataFrame, edits: int, percent: int, min_length: int, tile_rows: int
) -> DataFrame:
    """For each ``document`` that keeps a line with a word, the ``line_numbers`` of those."""
    lines = materialize(_distinct_lines(docs))
    length = F.col("length")
    short = lines.filter(
        (length >= min_length) & (allowed_edits(length, percent) <= edits)
    )
    repeats = materialize(_find_short_duplicates(short, edits, tile_rows))
    if percent:
        # No shorter line is close to one whose share exceeds ``edits``.
        shortest = max(min_length, (edits + 1) * (100 - percent) // percent)
        if batches := list(batch_length_classes(lines, shortest, percent)):
            repeats = repeats.union(
                _find_long_duplicates(lines, batches, percent, tile_rows)
            )
    return (
        lines.join(repeats, "line_id", "left_anti")
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.collect_list("place.number").alias("line_numbers"))
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Each distinct ``line`` and its first ``place``, sorted so that scans can skip by length."""
    # With the hash below the length in one number, the sorts seldom have to read the lines.
    order = F.expr("shiftleft(bigint(length(line)), 32) + (xxhash64(line) >>> 32)")
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document", F.posexplode(_split_lines()).alias("number", "line"))
        .filter(F.col("line").rlike(WORD_PATTERN))
        .groupBy(order.alias("order"), "line")
        .agg(F.min(F.struct("document", "number")).alias("place"))
        .sortWithinPartitions("order")
        .select(F.shiftright("order", 32).cast("int").alias("length"), "line", "place")
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _find_short_duplicates(lines: DataFrame, edits: int, tile_rows: int) -> DataFrame:
    """The ``line_id`` of the lines within ``edits`` of an earlier one."""
    keys = segment_keys(F.col("line"), F.col("length").cast("long"), edits)
    shared = _find_shared_buckets(
        materialize(lines.select("line_id", keys.alias("keys"))), edits
    )
    suspects = shared.join(lines, "line_id").withColumn(
        "parity", bigram_parity(F.col("line"))
    )
    return _find_near_duplicates(materialize(suspects), edits, tile_rows)


@settled
def _find_long_duplicates(
    lines: DataFrame, batches: list[list[LengthClass]], percent: int, tile_rows: int
) -> DataFrame:
    """The later ``line_id`` of the pairs within ``percent`` whose shorter line is in a class.

    Such a pair either meets in a crowd, or in as many small buckets as it has spare segments. Only
    a line that is close neither to such a partner nor to its crowds' first line searches those.
    """
    candidates = _generate_candidates(
        lines, batches, percent, min(_PAIRED_ROWS, tile_rows)
    )
    pairs = candidates.filter("names IS NULL").select("short_id", "long_id")
    names = candidates.filter("names IS NOT NULL").select("line_id", "names")
    ids = candidates.selectExpr(
        "explode(array(short_id, long_id, line_id)) AS line_id"
    ).dropna()
    lines = materialize(
        lines.join(ids.distinct().hint("shuffle_hash"), "line_id", "left_semi")
    )
    close = _is_duplicate_of_earlier(percent)
    if names.isEmpty():
        return _paired_repeats(pairs, lines, close)
    crowded = materialize(join_dimensions(lines, "inner", line_id=materialize(names)))
    crowded = materialize(crowded.join(_character_histograms(crowded), "line_id"))
    repeats = materialize(
        _paired_repeats(pairs.union(_pair_with_earliest_line(crowded)), lines, close)
    )
    close = F.when(_passes_histogram_filter(percent), close)
    return repeats.union(
        _find_hot_bucket_duplicates(crowded, repeats, close, tile_rows, F.col("length"))
    )


@settled
def _generate_candidates(
    lines: DataFrame, batches: list[list[LengthClass]], percent: int, crowd: int
) -> DataFrame:
    """Pairs of ``short_id`` and ``long_id``, and rows of a ``line_id`` and its crowds' ``names``.

    That is all that is kept of the index, so its disk is free before texts are shuffled again.
    """
    members = _bucket_members(lines, batches, percent, crowd)
    is_crowd = F.col("name").isNotNull()
    names = (
        members.filter(is_crowd)
        .groupBy("line_id")
        .agg(F.collect_set("name").alias("names"))
    )
    pairs = _find_pairs_by_shared_segments(members.filter(~is_crowd), percent)
    return pairs.unionByName(names, allowMissingColumns=True)


@settled
def _bucket_members(
    lines: DataFrame, batches: list[list[LengthClass]], percent: int, crowd: int
) -> DataFrame:
    """The ``segment_buckets``, with the ``name`` of those that have more rows than ``crowd``.

    Only those are looked up, so the index is not shuffled for it while they are few. A crowd that
    one line fills by repeating itself holds no pair and is left out.
    """
    keyed = union_all(
        settled(segment_buckets)(lines, classes, percent) for classes in batches
    )
    crowds = materialize(_named_buckets(keyed).filter(F.col("rows") > crowd))
    members = join_dimensions(keyed, "left", bucket=crowds)
    return members.filter("rows IS NULL OR name IS NOT NULL").drop("rows")


def _paired_repeats(pairs: DataFrame, lines: DataFrame, close: Column) -> DataFrame:
    """The later ``line_id`` of those ``pairs`` of ids that are ``close``, each confirmed once."""
    pairs = materialize(pairs.toDF("a_id", "b_id"))
    # Comparing takes long per byte, so these partitions must not be merged for being small.
    tasks = get_shuffle_partitions(lines.sparkSession)
    earlier = (
        pairs.join(lines.selectExpr("line_id AS a_id", "place AS a_place"), "a_id")
        .join(lines.selectExpr("line_id AS b_id", "place AS b_place"), "b_id")
        .selectExpr(
            "if(a_place > b_place, a_id, b_id) AS later_id",
            "if(a_place > b_place, b_id, a_id) AS line_id",
        )
    )
    others = join_dimensions(materialize(earlier), "inner", line_id=lines)
    others = others.repartition(tasks, "later_id").hint("merge").alias("other")
    is_partner = F.col("one.line_id") == F.col("other.later_id")
    ones = lines.repartition(tasks, "line_id").alias("one")
    return ones.join(others, [is_partner, close], "left_semi").select("line_id")


def _pair_with_earliest_line(crowded: DataFrame) -> DataFrame:
    """Each ``line_id`` with the id of the earliest line in its crowds, if that is another."""
    members = crowded.select("line_id", "place", F.explode("names").alias("name"))
    firsts = members.groupBy("name").agg(
        F.min(F.struct("place", "line_id")).alias("first")
    )
    return (
        join_dimensions(members, "inner", name=materialize(firsts))
        .groupBy("line_id")
        .agg(F.min("first")["line_id"].alias("first_id"))
        .filter("line_id <> first_id")
    )


def _find_hot_bucket_duplicates(
    crowded: DataFrame,
    known: DataFrame,
    close: Column,
    tile_rows: int,
    length: Column | int = 1,
) -> DataFrame:
    """Lines that meet in many crowds are compared only in the first that the later one visits.

    Each line visits its crowds in an order of its own, which spreads the work over all of them.
    """
    tasks = get_shuffle_partitions(crowded.sparkSession)
    ranked = "transform(names, name -> struct(xxhash64(line_id, name) AS rank, name AS name))"
    ones = (
        crowded.join(known, "line_id", "left_anti")
        .withColumn("names", F.expr(f"sort_array({ranked}).name"))
        .select("*", F.posexplode("names").alias("visits", "bucket"))
        .withColumn("visited", F.slice("names", 1, F.col("visits")))
    )
    others = crowded.withColumn("bucket", F.explode("names"))
    sides = _split_expensive_buckets(ones, others, length / F.size("names"), tile_rows)
    ones, others = (side.repartition(tasks, "bucket") for side in sides)
    have_met = F.exists(
        "one.visited", lambda name: F.array_contains("other.names", name)
    )
    is_due = (F.col("other.place") < F.col("one.place")) & ~have_met
    found = join_in_tiles(
        ones, others, "line_id", F.when(is_due, close), "left_semi", tile_rows
    )
    return found.select("line_id")


def _split_expensive_buckets(
    ones: DataFrame, others: DataFrame, work: Column, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Divide each ``bucket`` that has too few lines for tiles, but too much ``work`` for a task.

    Each part is a bucket of its own, with some of the ``ones`` and all of the ``others``.
    """
    searches = ones.select("bucket", work.alias("work"))
    needed = F.least(
        F.ceil(F.sum("work") / _PART_LENGTH), F.count("work"), F.lit(_SEARCH_PARTS)
    )
    divided = materialize(
        searches.unionByName(others.select("bucket"), allowMissingColumns=True)
        .groupBy("bucket")
        .agg(F.when(F.count_if(F.isnull("work")) <= tile_rows, needed).alias("parts"))
        .filter("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))

    def dealt(side: DataFrame, part: Column) -> DataFrame:
        rows = join_dimensions(side, bucket=divided).withColumn("part", part)
        return rows.withColumn("bucket", F.xxhash64("bucket", "part")).drop(
            "parts", "part"
        )

    return (
        dealt(ones, F.pmod(F.xxhash64("line_id"), parts)),
        dealt(others, F.explode(F.sequence(F.lit(0), parts - 1))),
    )


def _named_buckets(keyed: DataFrame) -> DataFrame:
    """Each bucket's ``rows``. One of several lines has a ``name``, the same for the same lines."""
    first, last = F.min("line_id"), F.max("line_id")
    sketch = F.expr("bit_or(shiftleft(1L, hash(line_id)))")
    name = F.when(
        (first < last) & (F.count("spare") > 0), F.xxhash64(first, last, sketch)
    )
    return keyed.groupBy("bucket").agg(F.count("*").alias("rows"), name.alias("name"))


def _find_pairs_by_shared_segments(members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose longer line holds enough segments of the shorter, each near its place."""
    own, found = (
        F.struct(f"{side}.line_id", f"{side}.length", f"{side}.start") for side in "ab"
    )
    return (
        members.filter("spare IS NOT NULL")
        .alias("a")
        .join(members.alias("b"), "bucket")
        .filter(passes_position_filter(own, found, percent))
        .groupBy(
            F.col("a.line_id").alias("short_id"), F.col("b.line_id").alias("long_id")
        )
        .agg(F.expr("count(*) >= min(a.spare) AS enough"))
        .filter("enough")
        .drop("enough")
    )


def _is_duplicate_of_earlier(percent: int) -> Column:
    """Whether the line ``other`` is earlier than ``one`` and within ``percent`` of it."""
    bound = allowed_edits(F.greatest("one.length", "other.length"), percent)
    worth_comparing = (F.abs(F.col("one.length") - F.col("other.length")) <= bound) & (
        F.col("other.place") < F.col("one.place")
    )
    return F.when(
        worth_comparing,
        is_within_edit_bound(F.col("one.line"), F.col("other.line"), bound),
    )


def _character_histograms(lines: DataFrame) -> DataFrame:
    """For each ``line_id``, the ``counts`` of its characters by the remainder of their code."""
    kind = F.ascii("character") % _CHAR_HISTOGRAM_BINS
    counts = (
        F.count_if(F.col("kind") == number).cast("int")
        for number in range(_CHAR_HISTOGRAM_BINS)
    )
    return (
        lines.select("line_id", F.explode(F.split("line", "")).alias("character"))
        .select("line_id", kind.alias("kind"))
        .groupBy("line_id")
        .agg(F.array(*counts).alias("counts"))
    )


def _passes_histogram_filter(percent: int) -> Column:
    """False only if the lines ``one`` and ``other`` are more than ``percent`` apart.

    An edit changes two of their ``counts`` by one, or one count and the length. No text is read.
    """
    measures = [
        "length",
        *(f"counts[{number}]" for number in range(_CHAR_HISTOGRAM_BINS)),
    ]
    changes = F.expr(" + ".join(f"abs(one.{name} - other.{name})" for name in measures))
    return changes <= 2 * allowed_edits(
        F.greatest("one.length", "other.length"), percent
    )


def _find_shared_buckets(lines: DataFrame, edits: int) -> DataFrame:
    """For each line, the keys by which it finds another line or is found, as its ``buckets``.

    The index names only one line per key. If the key has more, each of those finds it by itself.
    """
    entries = lines.select(
        "line_id", F.explode(F.slice("keys", 1, edits + 1)).alias("bucket")
    )
    index = entries.groupBy("bucket").agg(F.min("line_id").alias("indexed"))
    probes = lines.select("line_id", F.explode("keys").alias("bucket"))
    hot = estimate_hot_keys(probes, ["bucket"])
    if hot.isEmpty():
        hits = probes.join(index, "bucket")
    else:
        hits = salted_join(probes, index, hot, F.xxhash64("line_id"))
    return (
        hits.filter("line_id <> indexed")
        .select("bucket", F.explode(F.array("line_id", "indexed")).alias("line_id"))
        .groupBy("line_id")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _explode_and_split_buckets(
    suspects: DataFrame, edits: int, crowd: int
) -> DataFrame:
    """A row per line and ``bucket``. A bucket with more than ``crowd`` lines is divided again."""
    members = suspects.withColumn("bucket", F.explode("buckets")).drop("buckets")
    crowded = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > crowd)
    )
    if crowded.isEmpty():
        return members
    examples = (
        F.min_by("line", F.xxhash64(F.lit(seed), "line_id"))
        for seed in range(_SAMPLE_SIZE)
    )
    drawn = materialize(
        join_dimensions(members, "left_semi", bucket=crowded)
        .groupBy("bucket")
        .agg(F.array(*examples).alias("examples"))
    )
    cuts = materialize(
        drawn.select(
            "bucket", select_segment_boundaries(drawn.examples, edits).alias("cuts")
        )
    )
    keys = segment_keys(
        F.col("line"), F.length("line").cast("long"), edits, F.col("cuts")
    )
    recut = join_dimensions(members, "inner", bucket=cuts).select(
        "line_id",
        F.transform(keys, lambda key: F.xxhash64("bucket", key)).alias("keys"),
    )
    divided = _find_shared_buckets(materialize(recut), edits).join(
        suspects.drop("buckets"), "line_id"
    )
    return materialize(
        join_dimensions(members, "left_anti", bucket=crowded).unionByName(
            divided.withColumn("bucket", F.explode("buckets")).drop("buckets")
        )
    )


def _find_near_duplicates(suspects: DataFrame, edits: int, tile_rows: int) -> DataFrame:
    members = _explode_and_split_buckets(suspects, edits, tile_rows)
    worth_comparing = may_be_within_edits(
        F.col("one.parity"), F.col("other.parity"), edits
    ) & (F.col("other.place") < F.col("one.place"))
    close = F.when(
        worth_comparing, is_within_edits(F.col("one.line"), F.col("other.line"), edits)
    )
    repeats = join_in_tiles(members, members, "line_id", close, "left_semi", tile_rows)
    return repeats.select("line_id")


def _build_dedup_result(lines: Column, staying: Column) -> Column:
    blank = F.array_compact(
        F.transform(lines, lambda line, at: F.when(~line.rlike(WORD_PATTERN), at))
    )
    kept = F.sort_array(F.concat(F.coalesce(staying, F.array()), blank))

    def size(values: Column) -> Column:
        return F.coalesce(F.array_size(values), F.lit(0)).cast("long")

    return let(
        kept,
        lambda numbers: F.struct(
            F.array_join(F.transform(numbers, lambda at: lines[at]), "\n").alias(
                "text"
            ),
            size(lines).alias("n_lines"),
            (size(lines) - size(numbers)).alias("n_removed"),
        ),
    )


def _document_key() -> Column:
    """What tells documents apart even where ids are null or repeated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _split_lines() -> Column:
    return F.split(F.col("text"), "\n")
