"""Retail calendar helpers. All days are in UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
FRIDAY = WEEKDAYS.index("Friday")
SECONDS_PER_DAY = 86_400

# Long OR chains slow down query planning, so above this limit the closest ranges are merged.
_MAX_PUSHDOWN_RANGES = 32
_PUSHDOWN_YEARS = range(2012, 2042)


def utc_day(timestamp: str = "purchase_date") -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
    )


def utc_month(timestamp: str = "purchase_date") -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def weekday_name(weekday_no: Column) -> Column:
    """Return the full English name for a ``weekday`` number, where Monday is 0."""
    return F.get(F.lit(list(WEEKDAYS)), weekday_no)


def is_weekend(day: Column) -> Column:
    return F.weekday(day) > FRIDAY


def campaign_day(day: Column) -> Column:
    """Return the date of Black Friday (between 23 and 29 November) in the year of ``day``."""
    return F.next_day(F.make_date(F.year(day), F.lit(11), F.lit(22)), "Friday")


def select_dated_sales(sales: DataFrame) -> DataFrame:
    """Drop sales with a null purchase date and add the UTC day as ``sale_date``."""
    return sales.filter("purchase_date IS NOT NULL").withColumn("sale_date", utc_day())


def collect_distinct_days(
    df: DataFrame, timestamp: str = "purchase_date"
) -> set[date | None]:
    """Collect the distinct UTC days. The result is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(utc_day(timestamp)).distinct().collect()}


def is_in_days(day: Column, days: Collection[date | None]) -> Column:
    """Return whether a date is in ``days``, where ``None`` matches a null date."""
    is_listed = day.isin([day for day in days if day is not None])
    return F.when(day.isNull(), None in days).otherwise(is_listed)


def filter_by_days(
    df: DataFrame, days: Collection[date | None], timestamp: str = "purchase_date"
) -> DataFrame:
    """Filter rows to the given UTC days.

    The days are also expressed as range predicates on the raw timestamp. These are pushed down to
    the Parquet reader, which then skips the files and row groups of other days.
    """
    non_null_days = sorted(day for day in days if day is not None)
    predicates = [
        _date_range_predicate(timestamp, start, end)
        for start, end in _covering_ranges(non_null_days)
    ]
    if None in days:
        predicates.append(f"{timestamp} IS NULL")
    return df.filter(" OR ".join(predicates) or "false").filter(
        is_in_days(utc_day(timestamp), days)
    )


def prefilter_campaign_windows(
    df: DataFrame, lookback_days: int, timestamp: str = "purchase_date"
) -> DataFrame:
    """Prefilter to each campaign day and the preceding ``lookback_days`` using predicate pushdown.

    The result is a superset: rows outside ``_PUSHDOWN_YEARS`` are too rare to justify their own
    ranges, so they are all kept.
    """
    predicates = [
        _date_range_predicate(
            timestamp, date(year, 11, 23) - timedelta(lookback_days), date(year, 11, 29)
        )
        for year in _PUSHDOWN_YEARS
    ]
    in_pushdown_years = _date_range_predicate(
        timestamp, date(_PUSHDOWN_YEARS[0], 1, 1), date(_PUSHDOWN_YEARS[-1], 12, 31)
    )
    return df.filter(" OR ".join([*predicates, f"NOT {in_pushdown_years}"]))


def _date_range_predicate(timestamp: str, start: date, end: date) -> str:
    return (
        f"{timestamp} BETWEEN TIMESTAMP_LTZ '{start} 00:00:00Z'"
        f" AND TIMESTAMP_LTZ '{end} 23:59:59.999999Z'"
    )


def _covering_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Return inclusive ranges that cover the sorted ``days``, split at the widest gaps."""
    if not days:
        return []
    gaps = [gap for gap in zip(days, days[1:]) if gap[1] - gap[0] > timedelta(days=1)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PUSHDOWN_RANGES - 1]
    )
    starts = [days[0], *(gap_end for _, gap_end in widest_gaps)]
    ends = [*(gap_start for gap_start, _ in widest_gaps), days[-1]]
    return list(zip(starts, ends))
