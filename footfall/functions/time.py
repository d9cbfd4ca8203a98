"""Time arithmetic in UTC.

Everything is computed from microseconds since the Unix epoch, so results don't depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    month,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from footfall.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A date from year 1 on, 'T' or a space, a time, optional fractional seconds and an optional UTC offset.
_ISO_LOCAL = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - EPOCH)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def shift_for_watermark(timestamp: Column | str, step: timedelta = DAY) -> Column:
    """Shift a timestamp forward by a multiple of ``step`` so even year 1 is after Spark's initial watermark (1970)."""
    min_offset = EPOCH - datetime.min.replace(tzinfo=UTC) + 2 * DAY
    return shift_timestamp(timestamp, -(-min_offset // step) * step)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(length))


def period_start_from_index(index: Column, length: timedelta) -> Column:
    """Return the start of the period with the given index; the inverse of :func:`period_index`."""
    return timestamp_micros(index * to_micros(length))


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(length))))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def month_start(timestamp: Column | str) -> Column:
    return period_start_from_index(unix_date(trunc(utc_day(timestamp), "month")), DAY)


def month_key(timestamp: Column | str) -> Column:
    """Return a timestamp's month as a YYYYMM integer."""
    day = utc_day(timestamp)
    return year(day) * 100 + month(day)


def month_key_from_datetime(dt: datetime) -> int:
    """Return the :func:`month_key` of a Python datetime."""
    dt = to_utc(dt)
    return dt.year * 100 + dt.month


def in_range(
    time_col: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Return whether a timestamp is in the half-open range ``[start, end)``. Both bounds are optional."""
    condition = lit(True)
    if start is not None:
        condition &= col(time_col) >= timestamp_literal(start)
    if end is not None:
        condition &= col(time_col) < timestamp_literal(end)
    return condition


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC without an offset. The six-digit fraction is omitted when zero."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(
            concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
        ),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast also accepts strings such as ``2025`` or ``10:15``.
    """
    with_offset = when(text.rlike(rf"{_ISO_LOCAL}\z"), concat(text, lit("Z"))).when(
        text.rlike(rf"{_ISO_LOCAL}{_ISO_ZONE}\z"), text
    )
    return with_offset.try_cast("timestamp")
