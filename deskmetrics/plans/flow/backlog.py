"""Backlog size and aging metrics by priority and role."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.columns import flag
from deskmetrics.functions.times import timestamp_ntz_literal, whole_days_between
from deskmetrics.operators.daily import fill_missing_dates, running_total
from deskmetrics.operators.ordered import RunningSum, build_ordered_groups
from deskmetrics.periods import DEFAULT_AS_OF, months_before, reporting_date_range
from deskmetrics.plans.history.interactions import filter_manual_entries
from deskmetrics.plans.history.roles import build_role_intervals
from deskmetrics.plans.tickets import is_typed, recent_typed_tickets
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source

# Inclusive lower bounds, in days, of the age bands for open tickets.
AGE_BANDS = (0, 7, 30, 90, 365)


def ticket_flow_daily(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count typed tickets opened, closed and open at end of day, per priority and day of the lookback window.

    A close time that precedes the ticket's creation is clamped to the creation time.
    """
    start_date, end_date = reporting_date_range(as_of)
    ended_at = F.when(F.isnotnull("closed_at"), F.greatest("closed_at", "created_at"))
    daily = (
        Desk.open(spark, source)["tickets"]
        .where(is_typed())
        .select(
            "priority",
            F.posexplode(F.array(F.to_date("created_at"), F.to_date(ended_at))).alias(
                "end", "date"
            ),
        )
        .dropna(subset="date")
        .groupBy("priority", "date")
        .agg(F.sum(1 - F.col("end")).alias("opened"), F.sum("end").alias("closed"))
    )
    backlog = running_total(F.col("opened") - F.col("closed"), ["priority"])
    return (
        fill_missing_dates(daily, ["priority"], start_date, end_date)
        .withColumn("backlog", backlog)
        .where(F.col("date") >= start_date)
    )


def role_backlog_daily(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each role's start-of-day and peak backlog for every day of the lookback window.

    To avoid exploding role intervals by day, each emits +1 at its start and -1 at its end. Running totals
    are computed over these deltas within each day, then over the daily net changes.
    """
    desk = Desk.open(spark, source)
    start_date, end_date = reporting_date_range(as_of)
    boundaries = F.array(
        _backlog_delta("valid_from", 1), _backlog_delta("valid_to", -1)
    )
    event_date = F.to_date("at")
    deltas = checkpoint(
        build_role_intervals(desk, desk["tickets"])
        .select("role_id", F.inline(boundaries))
        .dropna(subset="at")
        .withColumn(
            "date",
            F.least(
                F.greatest(event_date, F.lit(start_date)),
                F.lit(end_date + timedelta(days=1)),
            ),
        )
        .withColumn(
            "at",
            F.when(event_date.between(start_date, end_date), F.col("at")).otherwise(
                _start_of_day()
            ),
        )
        .groupBy("role_id", "date", "at")
        .agg(F.sum("change").alias("change"))
    )
    daily = (
        build_ordered_groups(deltas, ["role_id", "date"], ["at"])
        .scan(so_far=RunningSum("change"))
        .rows.groupBy("role_id", "date")
        .agg(
            F.sum("change").alias("net"),
            F.sum(
                F.when(F.col("at") == _start_of_day(), F.col("change")).otherwise(0)
            ).alias("at_midnight"),
            F.max("so_far").alias("highest"),
        )
    )
    prior_backlog = running_total("net", ["role_id"]) - F.col("net")
    return fill_missing_dates(daily, ["role_id"], start_date, end_date).select(
        "role_id",
        "date",
        (prior_backlog + F.col("at_midnight")).alias("held_at_start"),
        (prior_backlog + F.greatest("at_midnight", "highest")).alias("peak_held"),
    )


def backlog_aging(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count typed tickets open at ``as_of`` per role and age band, and those with no agent activity for a month."""
    desk = Desk.open(spark, source)
    as_of_ts = timestamp_ntz_literal(as_of)
    created_at = F.col("created_at")
    recently_active = (
        filter_manual_entries(desk["ticket_journal"], as_of)
        .where(
            (created_at >= timestamp_ntz_literal(months_before(as_of, 1)))
            & (created_at < as_of_ts)
        )
        .select("object_id", F.lit(True).alias("touched"))
        .distinct()
    )
    age_band = F.coalesce(
        *(F.when(F.col("age") >= days, days) for days in reversed(AGE_BANDS))
    )
    return (
        desk["tickets"]
        .where(
            is_typed()
            & (created_at < as_of_ts)
            & (F.coalesce("closed_at", as_of_ts) >= as_of_ts)
        )
        .withColumn("age", whole_days_between(created_at, as_of_ts))
        .join(recently_active, "object_id", "left")
        .groupBy(
            F.col("recipient_role_id").alias("role_id"), age_band.alias("age_from_days")
        )
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.isnull("touched")).alias("untouched"),
            F.min(created_at).alias("oldest_created_at"),
        )
    )


def closure_survival(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the share of recent tickets still open by age in days, per priority (Kaplan-Meier).

    Tickets open at ``as_of`` are right-censored at their observed age. Excluding them would
    underestimate the time to close.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    ended_at = F.least("closed_at", as_of_ts)
    is_closed = flag(F.col("closed_at") < as_of_ts)
    age_asc_window = Window.partitionBy("priority").orderBy("age_days")
    age_desc_window = Window.partitionBy("priority").orderBy(F.desc("age_days"))
    return (
        recent_typed_tickets(Desk.open(spark, source), as_of)
        .where((F.col("created_at") < as_of_ts) & (ended_at >= F.col("created_at")))
        .groupBy(
            "priority", whole_days_between("created_at", ended_at).alias("age_days")
        )
        .agg(F.sum(is_closed).alias("closed"), F.sum(1 - is_closed).alias("censored"))
        .withColumn(
            "at_risk", F.sum(F.col("closed") + F.col("censored")).over(age_desc_window)
        )
        .withColumn(
            "still_open",
            F.product(1 - F.col("closed") / F.col("at_risk")).over(age_asc_window),
        )
        .select("priority", "age_days", "at_risk", "closed", "censored", "still_open")
    )


def _backlog_delta(timestamp_column: str, delta: int) -> Column:
    return F.struct(F.col(timestamp_column).alias("at"), F.lit(delta).alias("change"))


def _start_of_day() -> Column:
    return F.col("date").cast("timestamp_ntz")
