"""Arithmetic on TIMESTAMP_NTZ values in UTC. All functions are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName, column

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

FIRST_MONDAY = datetime(1970, 1, 5)
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A timezone-aware ``timestamp`` is converted to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return F.weekday(time) + 1


def week_number(time: ColumnOrName) -> Column:
    """Return the number of whole weeks since ``FIRST_MONDAY``."""
    return F.floor((F.unix_date(F.to_date(time)) - (FIRST_MONDAY - _EPOCH).days) / 7)


def period_number(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``time``. ``duration`` must be a whole number of seconds."""
    return F.floor(
        whole_seconds_between(timestamp_ntz_literal(datetime.min), time)
        / duration.total_seconds()
    )


def minute_of_day(time: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(time) * 60 + F.minute(time)


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (column(end) - column(start)).cast("bigint")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return (whole_seconds_between(start, end) / 86_400).cast("int")


def minutes_to_hours(minutes: ColumnOrName) -> Column:
    """Convert minutes to hours, rounded to two decimal places."""
    return (column(minutes) / 60).cast("decimal(10,2)")


def to_local(time: ColumnOrName, time_zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone, which may vary by row."""
    return F.convert_timezone(F.lit("UTC"), column(time_zone), time)


def with_utc_zone(time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP_LTZ. A plain cast would use the session time zone."""
    return F.timestamp_seconds(
        exact_seconds_between(timestamp_ntz_literal(_EPOCH), time)
    )


def to_utc_ntz(time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.expr("INTERVAL '1' SECOND") * (
        F.unix_micros(time).cast("decimal(19,0)") / 1_000_000
    )


def iso_utc_text(time: ColumnOrName) -> Column:
    """ISO 8601 text with seven decimals, such as ``2024-01-08T09:00:00.1230000+00:00``."""
    text = column(time).cast("string")
    date_part = F.substring(text, 1, 10)
    time_part = F.substring(text, 12, 8)
    fraction = F.substring(text, 21, 6)
    return F.concat(
        date_part,
        F.lit("T"),
        time_part,
        F.lit("."),
        F.rpad(fraction, 7, "0"),
        F.lit("+00:00"),
    )
