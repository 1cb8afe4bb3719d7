"""Time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone and the system clock."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

# Sentinel end timestamp for an open-ended validity period.
OPEN_END_TIMESTAMP = "TIMESTAMP_NTZ '5999-12-31 23:59:59'"
# Precedes any real timestamp, so offsets from it are non-negative and integer division always floors.
ORIGIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def date_array(dates: Iterable[date]) -> str:
    return f"CAST(array({', '.join(map(date_literal, dates))}) AS ARRAY<DATE>)"


def time_literal(instant: datetime) -> str:
    return f"TIMESTAMP_NTZ '{instant}'"


def timestamp_in(column: str, timestamps: Iterable[datetime]) -> str:
    """Build an IN predicate for a timestamp column."""
    literals = ", ".join(map(time_literal, timestamps))
    return f"{column} IN ({literals})" if literals else "false"


def date_in(column: str, dates: Iterable[date]) -> str:
    """Build an IN predicate for a date column, in a form that supports Parquet predicate pushdown."""
    literals = ", ".join(map(date_literal, dates))
    return f"{column} IN ({literals})" if literals else "false"


def interval(duration: timedelta) -> str:
    seconds, micros = divmod(duration // MICROSECOND, 1_000_000)
    return f"INTERVAL '{seconds}.{micros:06d}' SECOND"


def load_time(file_date: str = "file_date") -> str:
    """Return the load and report timestamp of a business date: midnight at the start of the next day."""
    return f"CAST(date_add({file_date}, 1) AS TIMESTAMP_NTZ)"


def time_bucket_index(timestamp: str, duration: timedelta) -> str:
    """Return the index of a timestamp's fixed-width bucket. Buckets align with midnight if `duration` divides a day."""
    return f"(({timestamp} - {ORIGIN_TIMESTAMP}) div {interval(duration)})"


def period_start(bucket_index: str, duration: timedelta) -> str:
    """Return the start timestamp of a bucket numbered by `time_bucket_index`."""
    return f"({ORIGIN_TIMESTAMP} + ({bucket_index}) * {interval(duration)})"


def latest_on_or_before(dates: Iterable[date], day: str) -> str:
    """Return the latest of `dates` on or before `day`, or null. Consecutive dates share one CASE branch."""
    date_ranges: list[list[date]] = []
    for candidate in sorted(dates):
        if date_ranges and candidate - date_ranges[-1][1] <= DAY:
            date_ranges[-1][1] = candidate
        else:
            date_ranges.append([candidate, candidate])
    cases = (
        f"WHEN {day} >= {date_literal(first)} THEN least({day}, {date_literal(last)})"
        for first, last in date_ranges[::-1]
    )
    return f"CASE {' '.join(cases)} END" if date_ranges else "CAST(NULL AS DATE)"
