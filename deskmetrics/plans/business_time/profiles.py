"""Lookups that map a ticket's SLA and priority to a weekly schedule and time zone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.times import MINUTES_PER_DAY, MINUTES_PER_WEEK
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.sources.desk import Desk

LEVEL_KEYS = ["sla_id", "priority"]


def sla_profiles(desk: Desk) -> DataFrame:
    """Return one row per service level with a matching time profile and time zone, keeping duplicate levels."""
    profiles = desk["time_profiles"].withColumnRenamed("object_id", "profile_object_id")
    return (
        desk["sla_levels"]
        .join(desk["slas"], "object_id")
        .join(profiles, "profile_id")
        .join(desk["time_zones"], "zone_key")
        .select(
            *LEVEL_KEYS,
            "profile_id",
            "profile_object_id",
            F.col("iana_id").alias("zone"),
        )
    )


def working_hours(desk: Desk, midnight_is_end_of_day: bool = False) -> DataFrame:
    """Return each profile's earliest start and latest end per weekday, as the arrays ``opens`` and ``closes``.

    The arrays run from Monday to Sunday and hold minutes after midnight, or null on non-working days. Breaks
    between shifts count as working time. An end at 24:00 wraps to 00:00 unless ``midnight_is_end_of_day``.
    """

    def aggregate_by_weekday(agg_func: str, minute_column: str, modulus: int) -> Column:
        weekday_exprs = (
            f"{agg_func}({minute_column}) FILTER (WHERE weekday = {weekday}) % {modulus}"
            for weekday in range(1, 8)
        )
        return F.expr(f"array({', '.join(weekday_exprs)})")

    return (
        _get_complete_shifts(desk)
        .groupBy("profile_object_id")
        .agg(
            aggregate_by_weekday("min", "start_minute", MINUTES_PER_DAY).alias("opens"),
            aggregate_by_weekday(
                "max",
                "end_minute",
                MINUTES_PER_DAY + (1 if midnight_is_end_of_day else 0),
            ).alias("closes"),
        )
    )


def working_hours_by_level(
    desk: Desk, midnight_is_end_of_day: bool = False
) -> DataFrame:
    """Build a lookup of time zone and working hours, with one row per SLA, priority and profile.

    ``levels`` is the number of service levels grouped into the row, and ``profiles`` is the number of rows
    with the same SLA and priority. ``minutes_before`` and ``days_before`` are prefix sums of working minutes
    and days over the first 0 to 7 days of the week.
    """
    levels = (
        sla_profiles(desk)
        .groupBy(*LEVEL_KEYS, "profile_id", "profile_object_id", "zone")
        .agg(F.count("*").cast("int").alias("levels"))
        .withColumn("profiles", F.count("*").over(Window.partitionBy(*LEVEL_KEYS)))
    )
    levels_with_hours = levels.join(
        working_hours(desk, midnight_is_end_of_day), "profile_object_id", "left"
    )
    daily_minutes = F.zip_with("closes", "opens", lambda closes, opens: closes - opens)
    prefix_sums = {
        "minutes_before": _cumulative_weekday_totals(
            daily_minutes, lambda minutes: F.coalesce(minutes, F.lit(0))
        ),
        "days_before": _cumulative_weekday_totals(
            daily_minutes, lambda minutes: minutes.isNotNull().cast("int")
        ),
    }
    return broadcast_if_small(
        levels_with_hours.withColumns(prefix_sums).drop("profile_object_id")
    )


def service_schedules(desk: Desk) -> DataFrame:
    """Return each profile's total ``weekly`` service minutes and its exact shift intervals (``spans``).

    Overlaps between shifts count once. Overnight shifts extend into the next day, wrapping from Sunday to Monday.
    """
    day_start = (F.col("weekday") - 1) * MINUTES_PER_DAY
    overnight_offset = F.when(
        F.col("end_minute") < F.col("start_minute"), MINUTES_PER_DAY
    ).otherwise(0)
    start = day_start + F.col("start_minute")
    end = day_start + F.col("end_minute") + overnight_offset
    this_week = F.struct(
        start.alias("start"), F.least(end, F.lit(MINUTES_PER_WEEK)).alias("end")
    )
    next_week = F.struct(F.lit(0).alias("start"), (end - MINUTES_PER_WEEK).alias("end"))
    profile_window = Window.partitionBy("profile_object_id").orderBy("start", "end")
    preceding_window = profile_window.rowsBetween(Window.unboundedPreceding, -1)
    duration = F.col("end") - F.col("start")
    return (
        _get_complete_shifts(desk)
        .select("profile_object_id", F.inline(F.array(this_week, next_week)))
        .withColumn("start", F.greatest("start", F.max("end").over(preceding_window)))
        .where(F.col("start") < F.col("end"))
        .withColumn(
            "span",
            F.struct(
                "start",
                "end",
                (F.sum(duration).over(profile_window) - duration).alias("before"),
            ),
        )
        .groupBy("profile_object_id")
        .agg(
            F.sum(duration).alias("weekly"),
            F.sort_array(F.collect_list("span")).alias("spans"),
        )
    )


def build_schedule_lookup(desk: Desk) -> DataFrame:
    """Build a lookup of ``profile_id``, ``zone`` and ``schedule``, with one row per SLA and priority.

    If several service levels match, the one with the smallest profile ID is used.
    """
    selected_profiles = (
        sla_profiles(desk)
        .groupBy(*LEVEL_KEYS)
        .agg(
            F.min(F.struct("profile_id", "profile_object_id", "zone")).alias("profile")
        )
        .select(*LEVEL_KEYS, "profile.*")
    )
    profile_schedules = selected_profiles.join(
        service_schedules(desk), "profile_object_id", "left"
    )
    schedule = F.struct(
        F.zeroifnull("weekly").alias("weekly"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    return broadcast_if_small(
        profile_schedules.select(
            *LEVEL_KEYS, "profile_id", "zone", schedule.alias("schedule")
        )
    )


def _cumulative_weekday_totals(
    daily_values: Column, value_func: Callable[[Column], Column]
) -> Column:
    def prefix_sum(num_days: Column) -> Column:
        total = F.aggregate(
            F.slice(daily_values, F.lit(1), num_days),
            F.lit(0),
            lambda acc, x: acc + value_func(x),
        )
        return F.coalesce(total, F.lit(0))

    return F.transform(F.sequence(F.lit(0), F.lit(7)), prefix_sum)


def _get_complete_shifts(desk: Desk) -> DataFrame:
    shifts = (
        desk["shifts"]
        .where(F.col("weekday").between(1, 7))
        .dropna(subset=["start_minute", "end_minute"])
    )
    return shifts.withColumnRenamed("object_id", "profile_object_id")
