"""Column expressions for timestamps. All use UTC and microsecond precision, regardless of the session time zone."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# An inclusive (start, end) time range in epoch microseconds. Unbounded ends are infinite.
Span = tuple[float, float]

# Maximum number of ranges pushed down to a scan. Above this limit, ranges are merged across the smallest gaps.
_MAX_RANGES = 24

_ISO_LOCAL_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_US_TIME_PATTERN = (
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def format_interval(span: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, windows and watermarks."""
    return f"{micros(span)} microseconds"


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing a timestamp. Periods are start-inclusive."""
    return floor_div(unix_micros(timestamp), micros(period))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index.cast("bigint") * micros(period))


def truncate_to_period(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return period_start(period_index(timestamp, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: Column | str, span: timedelta) -> Column:
    """Shift a timestamp by an exact duration, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros(span))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from `start` to `end`."""
    return micros_between(start, end) / micros(SECOND)


def is_valid_timestamp(time_col: str) -> Column:
    """Check whether a timestamp is non-null and within UTC years 1 to 9999, the range that all sinks support."""
    min_micros, max_micros = (
        micros(bound.replace(tzinfo=UTC) - EPOCH)
        for bound in (datetime.min, datetime.max)
    )
    return col(time_col).isNotNull() & unix_micros(time_col).between(
        min_micros, max_micros
    )


def is_within_retention(time_col: str, cutoff: datetime) -> Column:
    """Check whether a row should be retained: its timestamp is null, or at or after the cutoff."""
    return col(time_col).isNull() | (col(time_col) >= lit(cutoff))


def time_range_filter(time_col: str, spans: Sequence[Span]) -> Column:
    """Build a predicate covering at least the given time ranges, suitable for pushdown and data skipping."""
    spans = list(
        accumulate(sorted(spans), lambda prev, span: (span[0], max(prev[1], span[1])))
    )
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )[: _MAX_RANGES - 1]
    starts = (
        sorted([0, *(i for i in widest_gaps if spans[i - 1][1] < spans[i][0])])
        if spans
        else []
    )
    range_predicates = []
    for start, end in zip(starts, [*starts[1:], len(spans)], strict=False):
        bounds = ((">=", spans[start][0]), ("<=", spans[end - 1][1]))
        conditions = [
            f"`{time_col}` {op} timestamp_micros({bound}L)"
            for op, bound in bounds
            if math.isfinite(bound)
        ]
        range_predicates.append(" AND ".join(conditions) or "true")
    return expr(" OR ".join(range_predicates) or "false")


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp like '2025-03-15T08:30:05.25+02:00', assuming UTC if it has no offset; null if malformed."""
    with_offset = when(
        text.rlike(rf"{_ISO_LOCAL_PATTERN}{_ISO_OFFSET_PATTERN}\z"), text
    )
    return with_offset.when(
        text.rlike(rf"{_ISO_LOCAL_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def parse_us_time(text: Column) -> Column:
    """Parse a UTC timestamp like '2/27/2025 3:05:09 PM'; null if malformed."""
    parsed = try_to_timestamp(concat(text, lit(" Z")), lit("M/d/yyyy h:mm:ss a X"))
    return when(text.rlike(_US_TIME_PATTERN), parsed)
