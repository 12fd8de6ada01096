"""Service-time arithmetic on weekly schedules. The cost is independent of the number of weeks spanned.

A *schedule* is a struct of ``weekly`` (service minutes per week) and ``spans``. Spans are sorted, disjoint
``[start, end)`` intervals in minutes since Monday 00:00; ``before`` is the cumulative service minutes of earlier spans.
A *wall-clock minute* is a struct of a ``week`` and a ``minute`` within it. Every local day has 1,440 of them,
even across DST transitions. Both are passed by column name because they are read inside higher-order functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName, column
from deskmetrics.functions.times import (
    FIRST_MONDAY,
    MINUTES_PER_DAY,
    MINUTES_PER_WEEK,
    timestamp_ntz_literal,
    minute_of_day,
    week_number,
)


def to_wall_clock_minute(local_time: ColumnOrName) -> Column:
    """Convert a local timestamp to a wall-clock minute."""
    minute = F.weekday(local_time) * MINUTES_PER_DAY + minute_of_day(local_time)
    return F.struct(week_number(local_time).alias("week"), minute.alias("minute"))


def is_in_service(schedule_col: str, minute_col: str) -> Column:
    """Return whether a wall-clock minute falls within the schedule."""
    minute = F.col(minute_col)["minute"]
    return F.exists(
        F.col(schedule_col)["spans"],
        lambda span: (span["start"] <= minute) & (minute < span["end"]),
    )


def service_minutes(schedule_col: str, start_col: str, end_col: str) -> Column:
    """Count service minutes between two wall-clock minutes, end exclusive. Return 0 if the range is reversed."""
    start, end = F.col(start_col), F.col(end_col)
    return F.aggregate(
        F.col(schedule_col)["spans"],
        (end["week"] - start["week"]) * F.col(schedule_col)["weekly"],
        lambda total, span: total
        + (_clamp(end["minute"], span) - _clamp(start["minute"], span)),
        lambda total: F.when(total < 0, 0).otherwise(total),
    )


def service_minutes_on(
    day: Column, schedule_col: str, start_col: str, end_col: str
) -> Column:
    """Count the :func:`service_minutes` from ``start_col`` to ``end_col`` that fall on the local date ``day``."""

    def to_week_offset(minute_col: str) -> Column:
        return (
            F.col(minute_col)["week"] - week_number(day)
        ) * MINUTES_PER_WEEK + F.col(minute_col)["minute"]

    midnight = F.weekday(day) * MINUTES_PER_DAY
    start = F.greatest(midnight, to_week_offset(start_col))
    end = F.least(midnight + MINUTES_PER_DAY, to_week_offset(end_col))
    return F.aggregate(
        F.col(schedule_col)["spans"],
        F.lit(0).cast("bigint"),
        lambda total, span: total
        + F.greatest(_clamp(end, span) - _clamp(start, span), F.lit(0)),
    )


def time_after_service(
    schedule_col: str, start_col: str, minutes: ColumnOrName
) -> Column:
    """Return the earliest local time at which ``minutes`` service minutes have elapsed since ``start_col``.

    ``minutes`` must be positive. The result is null for an empty schedule.
    """
    spans = F.col(schedule_col)["spans"]
    weekly_minutes = F.col(schedule_col)["weekly"]
    start = F.col(start_col)

    def get_service_minute_end(index: Column) -> Column:
        index_in_week = index % weekly_minutes
        span = F.element_at(
            F.filter(spans, lambda span: span["before"] <= index_in_week), -1
        )
        week = start["week"] + F.floor(index / weekly_minutes)
        return (
            week * MINUTES_PER_WEEK
            + span["start"]
            + (index_in_week - span["before"])
            + 1
        )

    due_minute = F.aggregate(
        spans,
        column(minutes) - 1,
        lambda index, span: index + (_clamp(start["minute"], span) - span["start"]),
        get_service_minute_end,
    )
    return F.when(
        weekly_minutes > 0,
        timestamp_ntz_literal(FIRST_MONDAY)
        + F.expr("INTERVAL '1' MINUTE") * due_minute,
    )


def _clamp(minute: Column, span: Column) -> Column:
    return F.least(F.greatest(minute, span["start"]), span["end"])
