"""Service time metrics: minutes within exact shift intervals, excluding breaks and including overnight shifts."""

from collections.abc import Mapping
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import PAUSES
from deskmetrics.functions.columns import ColumnOrName, evaluate_all_once, evaluate_once
from deskmetrics.functions.schedules import (
    is_in_service,
    service_minutes,
    service_minutes_on,
    time_after_service,
    to_wall_clock_minute,
)
from deskmetrics.functions.times import (
    timestamp_ntz_literal,
    truncate_to_month,
    to_local,
    whole_seconds_between,
)
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ordered import NextNonNull
from deskmetrics.periods import DEFAULT_AS_OF, look_back_start
from deskmetrics.plans.business_time.profiles import LEVEL_KEYS, build_schedule_lookup
from deskmetrics.plans.history.entries import action_in
from deskmetrics.plans.history.interactions import get_ticket_interactions
from deskmetrics.plans.history.roles import build_role_intervals
from deskmetrics.plans.tickets import in_lookback_window, recent_typed_tickets
from deskmetrics.sources.desk import Desk, Source

# Resolution targets in service minutes by priority, and the default for unlisted priorities.
TARGET_MINUTES = MappingProxyType({1: 240, 2: 480, 3: 1_440})
DEFAULT_TARGET_MINUTES = 2_400


def with_wall_clock_minutes(df: DataFrame, **timestamps: ColumnOrName) -> DataFrame:
    """Add each UTC timestamp's wall-clock minute in the row's ``zone``, as a column named after its keyword."""
    local_columns = {
        f"_local_{name}": to_local(timestamp, "zone")
        for name, timestamp in timestamps.items()
    }
    minute_columns = (
        to_wall_clock_minute(timestamp).alias(name)
        for name, timestamp in zip(timestamps, local_columns)
    )
    return (
        df.withColumns(local_columns)
        .select("*", evaluate_all_once(*minute_columns))
        .drop(*local_columns)
    )


def with_service_minutes(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Add the ``service_minutes`` between two UTC timestamps. Requires ``zone`` and ``schedule`` columns."""
    intervals = with_wall_clock_minutes(df, first_minute=start, end_minute=end)
    return intervals.withColumn(
        "service_minutes", service_minutes("schedule", "first_minute", "end_minute")
    )


def service_turnaround(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute service minutes from creation to closure for each recent closed ticket with a time profile."""
    desk = Desk.open(spark, source)
    tickets_with_schedules = _get_recent_closed_tickets(desk, as_of).join(
        build_schedule_lookup(desk), LEVEL_KEYS
    )
    turnaround = with_service_minutes(tickets_with_schedules, "created_at", "closed_at")
    return turnaround.select("ticket_id", "profile_id", "service_minutes")


def holiday_turnaround(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute service turnaround excluding the public holidays of the ticket's time profile.

    A holiday runs from local midnight to midnight, so only the part of an overnight shift on that day is excluded.
    """
    desk = Desk.open(spark, source)
    calendars = broadcast_if_small(
        desk["holidays"]
        .groupBy("profile_id")
        .agg(F.collect_set("date").alias("holidays"))
    )
    tickets_with_schedules = _get_recent_closed_tickets(desk, as_of).join(
        build_schedule_lookup(desk), LEVEL_KEYS
    )
    local_dates = (
        F.to_date(to_local(column, "zone")).alias(f"{column}_day")
        for column in ("created_at", "closed_at")
    )
    holidays_in_range = F.filter(
        "holidays",
        lambda day: day.between(F.col("created_at_day"), F.col("closed_at_day")),
    )
    minutes_per_holiday = F.transform(
        holidays_in_range,
        lambda day: service_minutes_on(day, "schedule", "first_minute", "end_minute"),
    )
    holiday_minutes = F.aggregate(
        "lost", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        with_service_minutes(tickets_with_schedules, "created_at", "closed_at")
        .select("*", evaluate_all_once(*local_dates))
        .join(calendars, "profile_id", "left")
        .withColumn(
            "lost", F.coalesce(F.array_remove(minutes_per_holiday, 0), F.array())
        )
        .select(
            "ticket_id",
            "profile_id",
            "service_minutes",
            F.size("lost").cast("bigint").alias("holiday_days"),
            holiday_minutes.alias("holiday_minutes"),
            (F.col("service_minutes") - holiday_minutes).alias("net_minutes"),
        )
    )


def turnaround_net_of_pauses(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute service turnaround excluding the service minutes during which the ticket was paused.

    A pause lasts until the ticket's next non-pause journal entry and is clipped to the period between
    creation and closure. Consecutive pause entries count as a single pause.
    """
    desk = Desk.open(spark, source)
    tickets = _get_recent_closed_tickets(desk, as_of)
    schedules = build_schedule_lookup(desk)
    entries = desk["ticket_journal"].withColumns(
        {"at": F.col("created_at"), "pausing": action_in(*PAUSES)}
    )
    pause_intervals = (
        desk.by_ticket(entries, "at", "pausing")
        .scan(resumed_at=NextNonNull(F.when(~F.col("pausing"), F.col("at"))))
        .where("pausing")
        .join(tickets)
        .rows.groupBy(
            "object_id",
            *LEVEL_KEYS,
            F.least("resumed_at", "closed_at").alias("ended_at"),
        )
        .agg(F.min(F.greatest("at", "created_at")).alias("began_at"))
        .where(F.col("began_at") < F.col("ended_at"))
    )
    pause_totals = (
        with_service_minutes(
            pause_intervals.join(schedules, LEVEL_KEYS), "began_at", "ended_at"
        )
        .groupBy("object_id")
        .agg(
            F.count("*").alias("pauses"),
            F.sum("service_minutes").alias("paused_minutes"),
        )
    )
    return (
        with_service_minutes(
            tickets.join(schedules, LEVEL_KEYS), "created_at", "closed_at"
        )
        .join(pause_totals, "object_id", "left")
        .fillna({"pauses": 0, "paused_minutes": 0})
        .select("ticket_id", "service_minutes", "pauses", "paused_minutes")
        .withColumn("net_minutes", F.col("service_minutes") - F.col("paused_minutes"))
    )


def first_response_time(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each recent ticket's time to first agent response, in elapsed seconds and service minutes.

    All metrics are null if there is no response. Service minutes are also null if there is no time profile.
    """
    desk = Desk.open(spark, source)
    tickets = recent_typed_tickets(desk, as_of).withColumnRenamed(
        "created_at", "opened_at"
    )
    first_responses = (
        get_ticket_interactions(desk, tickets, as_of)
        .rows.where(F.col("created_at") >= F.col("opened_at"))
        .groupBy("object_id")
        .agg(F.min(F.struct("created_at", "creator_id")).alias("first"))
        .select("object_id", "first.*")
        .toDF("object_id", "responded_at", "user_id")
    )
    tickets_with_schedules = tickets.join(first_responses, "object_id", "left").join(
        build_schedule_lookup(desk), LEVEL_KEYS, "left"
    )
    return with_service_minutes(
        tickets_with_schedules, "opened_at", "responded_at"
    ).select(
        "ticket_id",
        "responded_at",
        "user_id",
        whole_seconds_between("opened_at", "responded_at").alias("wait_seconds"),
        "service_minutes",
    )


def role_service_time(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sum the service minutes that tickets were assigned to each role, per month of the lookback window."""
    desk = Desk.open(spark, source)
    one_month = F.expr("INTERVAL 1 MONTH")
    month_start = F.col("month").cast("timestamp_ntz")
    is_non_empty = F.col("valid_from") < F.col("valid_to")

    def clip_interval(start, end):
        return {
            "valid_from": F.greatest("valid_from", start),
            "valid_to": F.least("valid_to", end),
        }

    monthly_intervals = (
        build_role_intervals(desk, desk["tickets"])
        .withColumns(
            clip_interval(
                timestamp_ntz_literal(look_back_start(as_of)),
                timestamp_ntz_literal(as_of),
            )
        )
        .where(is_non_empty)
        .withColumn(
            "month",
            F.explode(
                F.sequence(
                    truncate_to_month("valid_from"),
                    truncate_to_month("valid_to"),
                    one_month,
                )
            ),
        )
        .withColumns(clip_interval(month_start, month_start + one_month))
        .where(is_non_empty)
    )
    return (
        with_service_minutes(
            monthly_intervals.join(build_schedule_lookup(desk), LEVEL_KEYS),
            "valid_from",
            "valid_to",
        )
        .groupBy("role_id", "month")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("object_id").alias("tickets"),
            F.sum("service_minutes").alias("service_minutes"),
        )
    )


def sla_due_times(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    target_minutes: Mapping[int, int] = TARGET_MINUTES,
    default_target_minutes: int = DEFAULT_TARGET_MINUTES,
) -> DataFrame:
    """Compute each recent ticket's local due time and whether it breached the target for its priority.

    Open tickets are measured up to ``as_of``. Tickets whose profile has no shifts have no due time.
    """
    if min((default_target_minutes, *target_minutes.values())) < 1:
        raise ValueError("Targets must be at least one minute.")
    priority_targets = (
        F.when(F.col("priority") == priority, minutes)
        for priority, minutes in target_minutes.items()
    )
    tickets = _get_recent_tickets_with_schedules(Desk.open(spark, source), as_of)
    return (
        with_service_minutes(
            tickets, "created_at", F.coalesce("closed_at", timestamp_ntz_literal(as_of))
        )
        .withColumn(
            "target_minutes",
            F.coalesce(*priority_targets, F.lit(default_target_minutes)),
        )
        .select(
            "ticket_id",
            "target_minutes",
            time_after_service("schedule", "first_minute", "target_minutes").alias(
                "due_local"
            ),
            (F.col("service_minutes") > F.col("target_minutes")).alias("breached"),
        )
    )


def arrival_heatmap(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count ticket arrivals per time profile, local weekday and hour, in total and outside service hours."""
    hour_of_week = (F.col("arrival.minute") / 60).cast("int")
    weekday = (hour_of_week / 24).cast("int") + 1
    hour = hour_of_week % 24
    return (
        with_wall_clock_minutes(
            _get_recent_tickets_with_schedules(Desk.open(spark, source), as_of),
            arrival="created_at",
        )
        .withColumn("outside", evaluate_once(~is_in_service("schedule", "arrival")))
        .groupBy("profile_id", weekday.alias("weekday"), hour.alias("hour"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if("outside").alias("outside_service"),
        )
    )


def _get_recent_closed_tickets(desk: Desk, as_of: datetime) -> DataFrame:
    return desk["tickets"].where(in_lookback_window(as_of) & F.isnotnull("closed_at"))


def _get_recent_tickets_with_schedules(desk: Desk, as_of: datetime) -> DataFrame:
    return (
        desk["tickets"]
        .where(in_lookback_window(as_of))
        .join(build_schedule_lookup(desk), LEVEL_KEYS)
    )
