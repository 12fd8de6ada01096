"""Turnaround metrics: business hours and working days from ticket creation to closure.

A working day runs from the earliest start to the latest end of that weekday's shifts. This matches the
existing report, including its quirks: breaks count as working time, overnight shifts have negative durations,
and a ticket is counted once per matching service level. See ``service_time`` for exact shift intervals.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import evaluate_all_once
from deskmetrics.functions.times import (
    minute_of_day,
    minutes_to_hours,
    truncate_to_month,
    to_local,
    week_number,
    whole_seconds_between,
)
from deskmetrics.operators.ranking import exact_percentiles
from deskmetrics.operators.skew import one_partition_per_core
from deskmetrics.periods import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF
from deskmetrics.plans.business_time.profiles import LEVEL_KEYS, working_hours_by_level
from deskmetrics.plans.tickets import in_lookback_window
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source

_LOCAL_TIME_COLUMNS = ("start_local", "end_local", "start_offset_min", "end_offset_min")


def tickets_local_time(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return local creation and closure times for each recent closed ticket and matching time profile."""
    return _localize_tickets(Desk.open(spark, source), as_of).select(
        "ticket_id", "profile_id", *_LOCAL_TIME_COLUMNS
    )


def ticket_day_windows(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Explode each closed ticket into one row per profile and local day, as a breakdown of its turnaround.

    ``effective_start`` and ``effective_end`` bound the day's counted interval in minutes after midnight.
    Both are null on non-working days.
    """
    day = F.col("date")
    opens = F.col("opens")[F.weekday(day)]
    closes = F.col("closes")[F.weekday(day)]
    return (
        _with_calendar_bounds(
            _localize_tickets(Desk.open(spark, source), as_of, midnight_is_end_of_day)
        )
        .withColumn("date", F.explode(F.sequence("first_day", "last_day")))
        .select(
            "ticket_id",
            "profile_id",
            "date",
            "levels",
            F.when(day == F.col("first_day"), F.col("first_start"))
            .otherwise(opens)
            .alias("effective_start"),
            F.when(day == F.col("last_day"), F.col("last_end"))
            .otherwise(closes)
            .alias("effective_end"),
        )
    )


def ticket_turnaround(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Compute business hours and working days per recent closed ticket, in its service level's time zone."""
    return with_turnaround(
        Desk.open(spark, source), as_of, ["ticket_id"], midnight_is_end_of_day
    )


def with_turnaround(
    desk: Desk,
    as_of: datetime,
    ticket_columns: Sequence[str],
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Return the turnaround columns along with ``ticket_columns``, which must uniquely identify a ticket.

    The cost per ticket is independent of its duration: full days are computed from weekly prefix sums,
    then the excluded parts of the first and last day are subtracted. Only the few tickets with multiple
    profiles are shuffled, to sum across their profiles.
    """

    def sum_full_days(prefix_sums: Column) -> Column:
        weeks = week_number("last_day") - week_number("first_day")
        return (
            weeks * prefix_sums[7]
            + prefix_sums[F.col("last_weekday") + 1]
            - prefix_sums[F.col("first_weekday")]
        )

    minutes_before_start = F.zeroifnull(F.col("first_start") - F.col("first_opens"))
    minutes_after_end = F.zeroifnull(F.col("last_closes") - F.col("last_end"))
    per_profile = _with_calendar_bounds(
        _localize_tickets(desk, as_of, midnight_is_end_of_day)
    ).select(
        *ticket_columns,
        *_LOCAL_TIME_COLUMNS,
        "profiles",
        (
            (
                sum_full_days(F.col("minutes_before"))
                - minutes_before_start
                - minutes_after_end
            )
            * F.col("levels")
        ).alias("minutes"),
        (sum_full_days(F.col("days_before")) * F.col("levels")).alias("days"),
    )
    multi_profile_totals = (
        per_profile.where(F.col("profiles") > 1)
        .groupBy(*ticket_columns)
        .agg(
            *(F.min(name).alias(name) for name in _LOCAL_TIME_COLUMNS),
            *(F.sum(name).alias(name) for name in ("minutes", "days")),
        )
    )
    per_ticket = (
        per_profile.where(F.col("profiles") == 1)
        .drop("profiles")
        .unionByName(multi_profile_totals)
    )
    return per_ticket.select(
        *ticket_columns,
        *_LOCAL_TIME_COLUMNS,
        minutes_to_hours("minutes").alias("net_turnaround_hours"),
        F.col("days").alias("net_turnaround_days"),
    )


def turnaround_percentiles(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean and exact p50, p90 and p99 turnaround per SLA and priority."""
    tickets = with_turnaround(
        Desk.open(spark, source), as_of, ["ticket_id", *LEVEL_KEYS]
    )
    histogram = checkpoint(tickets.groupBy(*LEVEL_KEYS, "net_turnaround_hours").count())
    total_hours = F.sum(F.col("net_turnaround_hours") * F.col("count")).cast("double")
    return exact_percentiles(
        histogram,
        LEVEL_KEYS,
        value="net_turnaround_hours",
        count="count",
        percents={"p50_hours": 50, "p90_hours": 90, "p99_hours": 99},
        bin_width=100,
        aggregates=[
            F.sum("count").alias("tickets"),
            (total_hours / F.sum("count")).alias("mean_hours"),
        ],
    )


def approx_turnaround_quantiles(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    percents: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate turnaround quantiles per creation month and overall (null month), using mergeable sketches.

    Each quantile is an observed value from its group, with a rank error of at most 0.02 % of the group size.
    """
    tickets = with_turnaround(
        Desk.open(spark, source), as_of, ["ticket_id", "created_at"]
    )
    quantiles = F.percentile_approx(
        "net_turnaround_hours", [percent / 100 for percent in percents], accuracy=5_000
    )
    return (
        one_partition_per_core(tickets)
        .withColumn("month", truncate_to_month("created_at"))
        .rollup("month")
        .agg(
            F.count("*").alias("tickets"),
            F.lit(list(percents)).alias("percent"),
            quantiles.alias("hours"),
        )
        .select("month", "tickets", F.inline(F.arrays_zip("percent", "hours")))
        .select("month", "percent", "tickets", "hours")
    )


def _localize_tickets(
    desk: Desk, as_of: datetime, midnight_is_end_of_day: bool = False
) -> DataFrame:
    """Return one row per recent closed ticket and profile, with local times and the profile's working hours."""
    tickets = desk["tickets"].where(
        in_lookback_window(as_of) & F.isnotnull("closed_at")
    )
    start = to_local("created_at", "zone")
    end = to_local("closed_at", "zone")
    return (
        tickets.join(working_hours_by_level(desk, midnight_is_end_of_day), LEVEL_KEYS)
        .select(
            "*", evaluate_all_once(start.alias("start_local"), end.alias("end_local"))
        )
        .withColumns(
            {
                "start_offset_min": (
                    whole_seconds_between("created_at", "start_local") / 60
                ).cast("int"),
                "end_offset_min": (
                    whole_seconds_between("closed_at", "end_local") / 60
                ).cast("int"),
            }
        )
    )


def _with_calendar_bounds(localized_tickets: DataFrame) -> DataFrame:
    """Add the first and last day within the calendar, their working hours, and the effective start and end minutes."""
    start_day = F.to_date("start_local")
    end_day = F.to_date("end_local")
    date_bounds = {
        "first_day": F.greatest(start_day, F.lit(CALENDAR_START)),
        "last_day": F.least(end_day, F.lit(CALENDAR_END)),
    }
    time_parts = {
        "first_weekday": F.weekday("first_day"),
        "last_weekday": F.weekday("last_day"),
        "start_minute": minute_of_day("start_local"),
        "end_minute": minute_of_day("end_local"),
    }
    opening_hours = {
        "first_opens": F.get("opens", "first_weekday"),
        "first_closes": F.get("closes", "first_weekday"),
        "last_opens": F.get("opens", "last_weekday"),
        "last_closes": F.get("closes", "last_weekday"),
    }
    first_opens, first_closes, last_opens, last_closes = map(F.col, opening_hours)
    start = F.col("start_minute")
    end = F.col("end_minute")
    end_ceiling = end + (F.extract(F.lit("SECOND"), "end_local") > 0).cast("int")
    starts_before_opening = (F.col("first_day") > start_day) | (first_opens > start)
    ends_after_closing = (F.col("last_day") < end_day) | (last_closes < end_ceiling)
    effective_bounds = {
        "first_start": F.when(starts_before_opening, first_opens).when(
            first_closes.isNotNull(), F.least(first_closes, start)
        ),
        "last_end": F.when(ends_after_closing, last_closes).when(
            last_opens.isNotNull(), F.greatest(last_opens, end)
        ),
    }
    tickets_in_range = localized_tickets.withColumns(date_bounds).where(
        F.col("first_day") <= F.col("last_day")
    )
    return (
        tickets_in_range.withColumns(time_parts)
        .withColumns(opening_hours)
        .withColumns(effective_bounds)
    )
