"""A segment index for lines whose allowed edits are a share of the longer line's length.

All lines of a class of like lengths are cut at the same places, each into more segments than it can
have edits. A close line therefore holds as many as are spare whole, not far from their places. The
number of keys grows only in proportion to a line's length, and no close pair is lost.

Keys take far more room than the text that they come from, and few of them meet another line's. So
the text is shuffled instead: each zone of a line goes to the one task that joins that zone's keys.
Only a zone with too many segments for a task has its keys shuffled. Either way, what a line sends
does not multiply as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this share, no segment is empty.
MAX_PERCENT = 25

# The most segments that one task indexes. A zone with more is spread over many by its keys.
_FILTER_WORDS = 1 << 21
# Tasks are filled up to this part of that, which still suits the processor's cache.
_SHARED_FILL = 1 / 8
# A large corpus is indexed in about so many batches, so that only one is on disk at a time.
_BATCHES, _LEAST_BATCH_SEGMENTS = 4, 1 << 21
# A zone's keys take about so many times the room of its text, so they go in smaller batches.
_KEY_ROOM = 8
# Keys tell so many parts of a line apart. Neighbouring segments of a longer line share a zone.
_ZONES = 16
# Longer lines share more by chance: a second segment is spare from here on, and then ever more.
_SECOND_SPARE, _LENGTH_PER_SPARE = 150, 700

_SEGMENTATION_FIELDS = ("shortest", "longest", "width", "spare", "per_zone")
_MEMBER_COLUMNS = ("line_id", "length", "start", "spare")
_LEADING_BYTES = r"(?s)[\xC0-\xF7](?:(?<=[\xF0-\xF7])..|(?<=[\xE0-\xEF]).)?"


class LengthClass(NamedTuple):
    """Lines from ``shortest`` to ``longest``, cut into segments of ``width`` characters.

    Each of the ``zones`` holds ``per_zone`` segments of a line, and up to ``zone_keys`` in all.
    """

    shortest: int
    longest: int
    width: int
    spare: int
    per_zone: int
    zones: range
    zone_keys: int

    @property
    def segments(self) -> int:
        return len(self.zones) * self.zone_keys

    @property
    def zone_fits_task(self) -> bool:
        return self.zone_keys <= _FILTER_WORDS


def batch_length_classes(
    lines: DataFrame, shortest: int, percent: int
) -> Iterator[list[LengthClass]]:
    """The classes from ``shortest`` on that have lines, in batches that take like room on disk."""
    classes = list(_build_length_classes(lines, shortest, percent))
    share = _count_segments(classes) / _BATCHES
    yield from _batch_by_segment_count(
        [one for one in classes if one.zone_fits_task], share
    )
    yield from _batch_by_segment_count(
        [one for one in classes if not one.zone_fits_task], share / _KEY_ROOM
    )


def allowed_edits(longer: Column, percent: int) -> Column:
    """``percent`` of the length of the ``longer`` of two lines, rounded down."""
    return (longer.cast("long") * percent / 100).cast("int")


def passes_position_filter(own: Column, found: Column, percent: int) -> Column:
    """Whether a segment, as its line's ``own``, can be the one ``found`` in a close, longer line.

    Both have a ``line_id``, ``length`` and ``start``. The ids order lines of equal length.
    """
    shift = found["start"] - own["start"]
    surplus = found["length"] - own["length"]
    is_longer = (surplus > 0) | (surplus == 0) & (found["line_id"] > own["line_id"])
    edits = F.abs(shift) + F.abs(surplus - shift)
    return is_longer & (edits <= allowed_edits(found["length"], percent))


def filter_candidate_lengths(
    lines: DataFrame, classes: list[LengthClass], percent: int
) -> DataFrame:
    """The lines of the ``classes``, and the longer ones that may be close to those."""
    longest = classes[-1].longest * 100 // (100 - percent)
    return lines.filter(F.col("length").between(classes[0].shortest, longest))


def segment_buckets(
    lines: DataFrame, classes: list[LengthClass], percent: int
) -> DataFrame:
    """Each ``line_id`` with the ``bucket`` of every segment of the ``classes`` that it may share.

    Of a close line that is no longer, ``spare`` segments stay whole. Each row has the line's
    ``length`` and the ``start`` in it, and the rows of its own segments have ``spare``. The filter
    names only one owner per segment. If the segment has more, each of those finds it by itself.
    A sole owner's segment counts only where it is found near its place.
    """
    pieces = _pieces(
        filter_candidate_lengths(lines, classes, percent), classes, percent
    )
    task_keys = ceil(_FILTER_WORDS * _SHARED_FILL)
    tasks = _count_segments(classes) // task_keys + 1

    def dealt(rows: DataFrame, task: str) -> DataFrame:
        return rows.withColumn("task", F.expr(f"int({task})")).repartitionById(
            tasks, "task"
        )

    if all(one.zone_fits_task for one in classes):
        segments, probes = _build_segment_keys(
            dealt(pieces, f"keys_before div {task_keys}"), classes, percent
        )
    else:
        sides = _build_segment_keys(pieces, classes, percent)
        segments, probes = (dealt(side, f"pmod(bucket, {tasks})") for side in sides)
    owners = segments.groupBy("task", F.col("bucket").alias("owned")).agg(
        F.count("*").alias("owners"),
        F.max("line_id").alias("last_id"),
        *(F.min(name).alias(f"owner_{name}") for name in _MEMBER_COLUMNS),
    )
    finder = F.struct(*_MEMBER_COLUMNS)
    owner = F.struct(*(F.col(f"owner_{name}").alias(name) for name in _MEMBER_COLUMNS))
    members = F.when(F.col("owners") > 1, F.array(finder)).otherwise(
        F.array(finder, owner)
    )
    # Two integers make a much faster key than an integer and a long, so the rest is checked later.
    owners = owners.withColumn("half", F.expr("int(owned >> 32)")).hint("shuffle_hash")
    return (
        probes.withColumn("half", F.expr("int(bucket >> 32)"))
        .join(owners, ["task", "half"])
        .filter("bucket ^ owned = 0")
        .filter(
            "line_id <> owner_line_id OR line_id <> last_id OR owners > 1 AND spare IS NOT NULL"
        )
        .filter((F.col("owners") > 1) | passes_position_filter(owner, finder, percent))
        # A bucket lies in one task. Naming that task spares the rows a shuffle.
        .select("task", "bucket", F.inline(members))
        .distinct()
        .drop("task")
    )


def _pieces(lines: DataFrame, classes: list[LengthClass], percent: int) -> DataFrame:
    """A row per line, class and ``zone``, with the ``piece`` of text that its keys come from."""
    numbered, keys = [], 0
    for number, one in enumerate(classes):
        zones = {"first_zone": one.zones[0], "last_zone": one.zones[-1]}
        sizes = {"zone_keys": f"{one.zone_keys}L", "keys_before": f"{keys}L"}
        numbered.append(_segmentation_struct_sql(one, number=number, **zones, **sizes))
        keys += one.segments
    # As the result of a generator, a line is converted once rather than for each of its pieces.
    narrow = F.explode(F.array(_byte_per_character(F.col("line"), F.col("length"))))
    is_near = "one -> length BETWEEN one.shortest AND one.longest + edits"
    zoned = (
        lines.withColumn("edits", allowed_edits(F.col("length"), percent))
        .withColumn("near", F.expr(f"filter(array({', '.join(numbered)}), {is_near})"))
        .select("line_id", "length", "near", narrow.alias("line"))
        .select("line_id", "length", "line", F.inline("near"))
        .withColumn("final", _last_segment_index(percent))
        .withColumn("last_zone", F.expr("least(last_zone, int(final div per_zone))"))
        .filter("first_zone <= last_zone")
        .withColumn("zone", F.expr("explode(sequence(first_zone, last_zone))"))
    )
    return (
        _with_start_bounds(zoned)
        .filter("earliest <= latest")
        .withColumn(
            "piece", F.expr("substring(line, earliest + 1, latest - earliest + width)")
        )
        .withColumn(
            "keys_before", F.expr("keys_before + (zone - first_zone) * zone_keys")
        )
        .select("line_id", "length", "number", "zone", "piece", "keys_before")
    )


def _byte_per_character(line: Column, length: Column) -> Column:
    """The last byte of each character in UTF-8. Equal segments stay equal and are cut at once."""
    data = F.make_valid_utf8(line).cast("binary")
    last_bytes = F.regexp_replace(F.decode(data, "ISO-8859-1"), _LEADING_BYTES, "")
    is_ascii = F.octet_length(data) == length
    return F.when(is_ascii, data).otherwise(F.encode(last_bytes, "ISO-8859-1"))


def _build_segment_keys(
    pieces: DataFrame, classes: list[LengthClass], percent: int
) -> tuple[DataFrame, DataFrame]:
    """The ``bucket`` of the pieces' own segments, and of each ``start`` that another's may have.

    Both read the same rows and columns of the pieces, so that one shuffle can serve them.
    """
    cut = {
        name: F.lit([getattr(one, name) for one in classes])[F.col("number")]
        for name in _SEGMENTATION_FIELDS
    }
    pieces = pieces.withColumns(cut).withColumn("final", _last_segment_index(percent))
    pieces = _with_start_bounds(pieces)
    content = "substring(piece, start - earliest + 1, width)"

    def keyed(starts: str) -> DataFrame:
        rows = pieces.withColumn("start", F.expr(f"explode({starts})"))
        return rows.withColumn("bucket", F.expr(f"xxhash64(shortest, zone, {content})"))

    is_own = "length <= longest AND start % width = 0 AND start div (width * per_zone) = zone"
    own_starts = (
        "if(length <= longest, sequence(opening * width, closing * width, width), NULL)"
    )
    probes = keyed("sequence(earliest, latest)")
    return keyed(own_starts), probes.withColumn(
        "spare", F.expr(f"if({is_own}, spare, NULL)")
    )


def _with_start_bounds(rows: DataFrame) -> DataFrame:
    """Add the ``earliest`` and ``latest`` start of a segment of the row's ``zone``.

    The zone goes from segment ``opening`` to ``closing``. A segment i that stays whole has at most
    i edits before it and ``final - i`` after it, which bounds its shift.
    """
    lowest = "greatest(-opening, greatest(length - longest, 0) - final + opening)"
    highest = "least(closing, length - shortest + final - closing)"
    return (
        rows.withColumn("opening", F.expr("zone * per_zone"))
        .withColumn("closing", F.expr("least(opening + per_zone - 1, final)"))
        .withColumn("earliest", F.expr(f"opening * width + {lowest}"))
        .withColumn(
            "latest", F.expr(f"least(closing * width + {highest}, length - width)")
        )
    )


def _segmentation_struct_sql(one: LengthClass, **more: int | str) -> str:
    """How the lines of a class are cut, as a struct in SQL."""
    fields = {**{name: getattr(one, name) for name in _SEGMENTATION_FIELDS}, **more}
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _build_length_classes(
    lines: DataFrame, shortest: int, percent: int
) -> Iterator[LengthClass]:
    long = lines.filter(F.col("length") >= shortest).withColumn(
        "edits", _max_edits(percent)
    )
    lengths = long.groupBy("length", "edits").count().collect()
    end = max((row.length for row in lengths), default=0)
    while shortest <= end:
        longest = shortest + shortest // 8
        if own := [row for row in lengths if shortest <= row.length <= longest]:
            spare = 1 + (shortest >= _SECOND_SPARE) + shortest // _LENGTH_PER_SPARE
            width = min(row.length // (row.edits + spare) for row in own)
            edits = max(row.edits for row in own)
            per_zone = edits // _ZONES + 1
            zones = range(ceil((edits + spare) / per_zone))
            zone_keys = per_zone * sum(row["count"] for row in own)
            yield LengthClass(
                shortest, longest, width, spare, per_zone, zones, zone_keys
            )
        shortest = longest + 1


def _batch_by_segment_count(
    classes: list[LengthClass], share: float
) -> Iterator[list[LengthClass]]:
    """Batches of about ``share`` segments. A class may be divided between its zones."""
    enough = max(share, _LEAST_BATCH_SEGMENTS)
    batch = []
    for one in classes:
        zones = one.zones
        while zones:
            taken = ceil((enough - _count_segments(batch)) / one.zone_keys)
            batch.append(one._replace(zones=zones[:taken]))
            zones = zones[taken:]
            if _count_segments(batch) >= enough:
                yield batch
                batch = []
    if batch:
        yield batch


def _max_edits(percent: int) -> Column:
    """The most edits between a line and a close one, which may be longer by as many."""
    return (F.col("length").cast("long") * percent / (100 - percent)).cast("int")


def _last_segment_index(percent: int) -> Column:
    return _max_edits(percent) + F.col("spare") - 1


def _count_segments(classes: list[LengthClass]) -> int:
    return sum(one.segments for one in classes)
