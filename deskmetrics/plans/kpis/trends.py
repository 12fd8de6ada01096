"""First-level KPI trends: monthly team scorecards and point-in-time backfills."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.codes import ROLE_ACTIONS
from deskmetrics.functions.times import truncate_to_month
from deskmetrics.periods import DEFAULT_AS_OF, LOOK_BACK_MONTHS
from deskmetrics.plans.agents.activity import interactions_with_role
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.plans.history.roles import get_role_assignments
from deskmetrics.plans.kpis.first_level import (
    first_level_flags,
    flag_first_level_tickets,
    with_first_level_flag,
    role_summary_aggs,
)
from deskmetrics.plans.tickets import get_closed_flags, is_typed
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source


def first_level_scorecard(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly KPIs per first-level team, attributing each ticket to its initial team.

    Includes the monthly resolution rate, the rolling rate over three calendar months, the team's rank
    for the month and its number of active agents.
    """
    desk = Desk.open(spark, source)
    assignments = checkpoint(get_role_assignments(desk["ticket_journal"]))
    monthly_totals = (
        flag_first_level_tickets(
            desk, with_first_level_flag(assignments, desk).dropna(), as_of
        )
        .where(F.col("is_created_for_fls") == 1)
        .groupBy(
            F.col("first_role.role_id").alias("role_id"),
            truncate_to_month("created_at").alias("month"),
        )
        .agg(
            F.count("*").alias("started"),
            F.sum("is_closed").alias("closed"),
            F.sum("is_fls_resolution").alias("resolved"),
            F.sum("is_escalated").alias("escalated"),
        )
    )
    agent_counts = (
        interactions_with_role(desk, assignments, as_of)
        .groupBy("role_id", truncate_to_month("created_at").alias("month"))
        .agg(F.count_distinct("creator_id").alias("agents"))
    )
    rate = F.try_divide("resolved", "closed")
    window_3m = (
        Window.partitionBy("role_id")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-2, 0)
    )
    metrics = {
        "resolution_rate": rate,
        "resolution_rate_3m": F.try_divide(
            F.sum("resolved").over(window_3m), F.sum("closed").over(window_3m)
        ),
        "place": F.when(
            rate.isNotNull(),
            F.rank().over(Window.partitionBy("month").orderBy(rate.desc())),
        ),
    }
    return (
        monthly_totals.withColumns(metrics)
        .join(agent_counts, ["role_id", "month"], "left")
        .fillna({"agents": 0})
    )


def escalation_rate_backfill(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Backfill the point-in-time escalation rate for the first day of each of the last ``months`` months.

    Each report covers tickets from the preceding three years and uses only journal rows that were both
    created and exported before the report date. The journal is scanned once: rows are aggregated by the
    first report date on which they are available, then accumulated across report dates.
    """
    desk = Desk.open(spark, source)
    last_report_date = F.lit(as_of.date().replace(day=1))
    first_report_date = F.add_months(last_report_date, 1 - months)
    one_month = F.expr("INTERVAL 1 MONTH")

    known_from = F.greatest(
        F.add_months(truncate_to_month(F.greatest("created_at", "exported_at")), 1),
        first_report_date,
    )
    entries = with_role_and_user(
        desk["ticket_journal"].where(
            action_in(*ROLE_ACTIONS) & (known_from <= last_report_date)
        )
    )
    cumulative_window = Window.partitionBy("object_id").orderBy("known_from")
    role_summary_history = (
        with_first_level_flag(entries, desk)
        .where(F.isnotnull("is_fls"))
        .groupBy("object_id", known_from.alias("known_from"))
        .agg(*role_summary_aggs("created_at"))
        .withColumns(
            {
                "first_role": F.min("first_role").over(cumulative_window),
                "has_non_fls_history": F.max("has_non_fls_history").over(
                    cumulative_window
                ),
                "known_until": F.coalesce(
                    F.add_months(F.lead("known_from").over(cumulative_window), -1),
                    last_report_date,
                ),
            }
        )
    )

    created_date = F.to_date("created_at")
    totals = (
        role_summary_history.join(
            desk["tickets"].where(is_typed()).join(get_closed_flags(desk), "object_id"),
            "object_id",
        )
        .withColumns(first_level_flags())
        .withColumn(
            "report_date", F.explode(F.sequence("known_from", "known_until", one_month))
        )
        .where(
            (created_date >= F.add_months("report_date", -LOOK_BACK_MONTHS))
            & (created_date < F.col("report_date"))
        )
        .groupBy("report_date")
        .agg(
            F.count("*").alias("tickets"),
            F.sum("is_created_for_fls").alias("fls_started"),
            F.sum("is_escalated").alias("escalated"),
        )
    )
    report_dates = spark.range(months).select(
        F.add_months(first_report_date, F.col("id").cast("int")).alias("report_date")
    )
    backfilled = report_dates.join(totals, "report_date", "left").fillna(0)
    return backfilled.withColumn(
        "escalation_rate", F.try_divide("escalated", "fls_started")
    )
