"""Audits to run before KPIs are published."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import minutes_to_hours, truncate_to_month
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.agents.activity import last_assignments
from deskmetrics.plans.business_time.profiles import LEVEL_KEYS, sla_profiles
from deskmetrics.plans.business_time.service_time import service_turnaround
from deskmetrics.plans.business_time.turnaround import with_turnaround
from deskmetrics.plans.history.interactions import get_ticket_interactions
from deskmetrics.plans.kpis.facts import summarize_journal
from deskmetrics.plans.tickets import get_closed_flags, in_lookback_window, is_typed
from deskmetrics.sources.desk import Desk, Source


def source_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates, broken references and inconsistencies in the source tables, one row per check."""
    desk = Desk.open(spark, source)
    metrics = (
        _compute_journal_quality_metrics(desk),
        _compute_ticket_quality_metrics(desk),
    )
    journal_checks, ticket_checks = (
        df.unpivot([], df.columns, "check_name", "violations") for df in metrics
    )
    return journal_checks.unionByName(ticket_checks)


def kpi_coverage(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """For each ticket-level KPI, count included tickets, and excluded tickets by first exclusion reason."""
    desk = Desk.open(spark, source)
    levels = broadcast_if_small(
        sla_profiles(desk)
        .select(*LEVEL_KEYS, F.lit(True).alias("has_level"))
        .distinct()
    )

    too_old = F.when(~in_lookback_window(as_of), "too_old")
    ineligible = too_old.when(~is_typed(), "untyped").when(
        F.isnull("is_closed"), "no_state"
    )
    exclusions = {
        "first_level_resolution": ineligible.when(
            F.isnull("has_non_fls_history"), "no_relevant_role"
        ),
        "single_contact_resolution": ineligible.when(
            F.isnull("has_sole_participant"), "no_participant"
        ),
        "ticket_turnaround": too_old.when(F.isnull("closed_at"), "not_closed")
        .when(F.isnull("sla_id"), "no_sla")
        .when(F.isnull("has_level"), "no_level")
        .when(F.isnull("has_days"), "no_days"),
    }
    turnaround_flags = with_turnaround(desk, as_of, ["object_id"]).select(
        "object_id", F.lit(True).alias("has_days")
    )
    return (
        desk["tickets"]
        .join(levels, LEVEL_KEYS, "left")
        .join(get_closed_flags(desk), "object_id", "left")
        .join(summarize_journal(desk, desk["ticket_journal"]), "object_id", "left")
        .join(turnaround_flags, "object_id", "left")
        .select(
            *(
                reason.otherwise("included").alias(kpi)
                for kpi, reason in exclusions.items()
            )
        )
        .unpivot([], list(exclusions), "kpi", "outcome")
        .groupBy("kpi", "outcome")
        .agg(F.count("*").alias("tickets"))
    )


def active_agents_coverage(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per month, count interactions included in the daily agent counts, and excluded ones by reason."""
    desk = Desk.open(spark, source)
    tickets = desk["tickets"].where(is_typed()).select("object_id", "recipient_role_id")
    outcome = (
        F.when(F.isnull("recipient_role_id"), "no_current_role")
        .when(F.isnull("since"), "never_assigned")
        .when(F.col("created_at") < F.col("since"), "before_last_assignment")
        .otherwise("included")
    )
    return (
        get_ticket_interactions(
            desk, tickets.join(last_assignments(desk), "object_id", "left"), as_of
        )
        .rows.groupBy(
            truncate_to_month("created_at").alias("month"), outcome.alias("outcome")
        )
        .agg(F.count("*").alias("interactions"))
    )


def turnaround_method_gap(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare reported turnaround with service time based on actual shifts, per time profile.

    Breaks, night shifts, shifts that end at midnight and duplicate service levels all distort the reported
    figure. The result shows which profiles a switch to service time would affect, and by how much.
    """
    desk = Desk.open(spark, source)
    reported_hours = F.col("net_turnaround_hours")
    service_hours = minutes_to_hours("service_minutes")
    return (
        service_turnaround(spark, desk, as_of)
        .join(with_turnaround(desk, as_of, ["ticket_id"]), "ticket_id")
        .groupBy("profile_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(reported_hours > service_hours).alias("overstated"),
            F.count_if(reported_hours < service_hours).alias("understated"),
            F.sum(reported_hours).cast("double").alias("reported_hours"),
            F.sum(service_hours).cast("double").alias("service_hours"),
        )
    )


def _compute_journal_quality_metrics(desk: Desk) -> DataFrame:
    journal = desk["ticket_journal"]
    tickets = desk["tickets"].select(
        "object_id", F.col("created_at").alias("opened_at")
    )
    entries = (
        desk.by_ticket(journal, "created_at", "entry_id").join(tickets, "left").rows
    )
    return entries.agg(
        (F.lit(journal.count()) - F.count("*")).alias("repeated_journal_rows"),
        F.count_if(F.isnull("opened_at")).alias("entries_without_ticket"),
        F.count_if(F.col("created_at") < F.col("opened_at")).alias(
            "entries_before_ticket"
        ),
    )


def _compute_ticket_quality_metrics(desk: Desk) -> DataFrame:
    journal_flags = (
        desk["ticket_journal"]
        .select("object_id", F.lit(True).alias("has_journal"))
        .distinct()
    )
    roles = desk["support_roles"].select(
        F.col("role_id").alias("recipient_role_id"), F.lit(True).alias("has_role")
    )
    slas = desk["slas"].select("sla_id", F.lit(True).alias("has_sla"))
    level_counts = (
        desk["sla_levels"]
        .join(desk["slas"], "object_id")
        .groupBy(*LEVEL_KEYS)
        .agg(F.count("*").alias("levels"))
    )
    checks = {
        "without_journal": F.isnull("has_journal"),
        "without_state": F.isnull("is_closed"),
        "closed_before_created": F.col("closed_at") < F.col("created_at"),
        "state_disagrees": (F.col("is_closed") == 1) != F.isnotnull("closed_at"),
        "unknown_role": F.isnotnull("recipient_role_id") & F.isnull("has_role"),
        "unknown_sla": F.isnotnull("sla_id") & F.isnull("has_sla"),
        "several_levels": F.col("levels") > 1,
    }
    return (
        desk["tickets"]
        .join(broadcast_if_small(roles), "recipient_role_id", "left")
        .join(broadcast_if_small(slas), "sla_id", "left")
        .join(broadcast_if_small(level_counts), LEVEL_KEYS, "left")
        .join(journal_flags, "object_id", "left")
        .join(get_closed_flags(desk), "object_id", "left")
        .agg(
            *(
                F.count_if(is_violation).alias(name)
                for name, is_violation in checks.items()
            )
        )
    )
