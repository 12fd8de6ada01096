"""Reports on data available only in the extract: SLA deadlines, companies and callers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import (
    exact_seconds_between,
    timestamp_ntz_literal,
    whole_seconds_between,
    with_utc_zone,
    to_utc_ntz,
)
from deskmetrics.operators.ordered import LastNonNull, Lag, build_ordered_groups
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.extract.snapshots import current_tickets
from deskmetrics.plans.history.roles import build_role_intervals
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source


def sla_breach_rates(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute reaction and solution breach counts and rates, and open overdue ticket counts, per company and SLA."""
    breach_flags = {
        "reaction": "reaction_time_escalated",
        "solution": "solution_time_escalated",
    }
    tickets = current_tickets(
        Desk.open(spark, source),
        "initiator_company",
        "sla_value",
        "closed_date",
        "solution_point",
        *breach_flags.values(),
    )
    company = F.nullif(F.lower(F.trim("initiator_company")), F.lit(""))
    is_overdue = F.isnull("closed_date") & (
        F.col("solution_point") < with_utc_zone(timestamp_ntz_literal(as_of))
    )
    return (
        tickets.dropna(subset="sla_value")
        .select("*", company.alias("company"), F.lower("sla_value").alias("sla_id"))
        .groupBy("company", "sla_id")
        .agg(
            F.count("*").alias("tickets"),
            *(
                F.count_if(flag).alias(f"{deadline}_breaches")
                for deadline, flag in breach_flags.items()
            ),
            *(
                F.avg(F.col(flag).cast("int")).alias(f"{deadline}_breach_rate")
                for deadline, flag in breach_flags.items()
            ),
            F.count_if(is_overdue).alias("open_overdue"),
        )
    )


def breach_role_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each solution breach's recorded role, the role at the deadline, and the role assigned longest before it."""
    desk = Desk.open(spark, source)
    recorded_role_column = "ud_solution_time_escalated_in_role_value"
    breaches = checkpoint(
        current_tickets(
            desk, "solution_time_escalated", "solution_point", recorded_role_column
        )
        .where(F.col("solution_time_escalated") & F.isnotnull("solution_point"))
        .select(
            "id",
            F.lower(recorded_role_column).alias("noted_role_id"),
            to_utc_ntz("solution_point").alias("deadline"),
        )
    )
    is_assigned_at_deadline = F.isnull("valid_to") | (
        F.col("valid_to") > F.col("deadline")
    )
    seconds = F.col("seconds")
    attributions = (
        build_role_intervals(
            desk, desk["tickets"].join(breaches, F.col("ticket_id") == F.col("id"))
        )
        .where(F.col("valid_from") <= F.col("deadline"))
        .groupBy("object_id", "id", "role_id")
        .agg(
            F.sum(
                exact_seconds_between("valid_from", F.least("valid_to", "deadline"))
            ).alias("seconds"),
            F.bool_or(is_assigned_at_deadline).alias("holding"),
        )
        .groupBy("object_id", "id")
        .agg(
            F.max(F.when(F.col("holding"), F.col("role_id"))).alias("holding_role_id"),
            F.min(F.when(seconds > 0, F.struct(-seconds, "role_id")))["role_id"].alias(
                "longest_role_id"
            ),
            F.max(F.when(seconds > 0, seconds)).cast("bigint").alias("longest_seconds"),
        )
    )
    return breaches.join(attributions, "id", "left").drop("deadline", "object_id")


def repeat_contacts(
    spark: SparkSession, source: Source, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find tickets created within ``max_gap`` of the caller's previous ticket in the same category.

    ``first_id`` identifies the ticket that started the series.
    """
    group_keys = ["initiator_value", "category_value"]
    contacts = checkpoint(
        current_tickets(Desk.open(spark, source), *group_keys, "created_date")
        .dropna(subset=[*group_keys, "created_date"])
        .select(
            *(F.lower(key).alias(key) for key in group_keys),
            to_utc_ntz("created_date").alias("created_at"),
            "id",
        )
    )
    is_repeat = F.isnotnull("previous_at") & (
        F.col("created_at") - F.col("previous_at") <= F.lit(max_gap)
    )
    return (
        build_ordered_groups(contacts, group_keys, ["created_at", "id"])
        .scan(previous_id=Lag("id"), previous_at=Lag("created_at"))
        .scan(first_id=LastNonNull(F.when(~is_repeat, F.col("id"))))
        .rows.where(is_repeat)
        .select(
            "id",
            "previous_id",
            whole_seconds_between("previous_at", "created_at").alias("gap_seconds"),
            "first_id",
        )
    )
