"""The reporting date and the periods derived from it. All times are UTC.

Jobs take ``as_of`` instead of reading the system clock, so reports are reproducible.
"""

from calendar import monthrange
from datetime import date, datetime, timedelta

DEFAULT_AS_OF = datetime(2024, 10, 1)
LOOK_BACK_MONTHS = 36

# Business time is only counted within this date range.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2099, 12, 31)


def months_before(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months from ``timestamp``, clamping the day to the end of the resulting month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    return timestamp.replace(
        year=year,
        month=month + 1,
        day=min(timestamp.day, monthrange(year, month + 1)[1]),
    )


def look_back_start(as_of: datetime) -> datetime:
    """Return the earliest timestamp covered by reports for ``as_of``."""
    return months_before(as_of, LOOK_BACK_MONTHS)


def reporting_date_range(as_of: datetime) -> tuple[date, date]:
    """Return the first day of the look-back period and the last complete day before ``as_of``."""
    return look_back_start(as_of).date(), as_of.date() - timedelta(days=1)
