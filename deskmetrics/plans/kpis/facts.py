"""The per-ticket KPI fact table, computed in one pass over the journal, and the aggregate KPI rates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import CHANNELS, PARTICIPANT_ACTIONS, ROLE_ACTIONS
from deskmetrics.functions.times import truncate_to_month
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.business_time.turnaround import with_turnaround
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.plans.kpis.first_level import (
    FIRST_LEVEL_FLAGS,
    first_level_flags,
    with_first_level_flag,
    role_summary_aggs,
)
from deskmetrics.plans.kpis.single_contact import (
    single_contact_flag,
    sole_participant_agg,
)
from deskmetrics.plans.tickets import (
    get_closed_flags,
    get_kpi_eligible_tickets,
    in_lookback_window,
    is_typed,
    ticket_type,
)
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import replace_table

KPI_FLAGS = (*FIRST_LEVEL_FLAGS, "is_single_contact_resolution")
CUBE_DIMENSIONS = ("month", "ticket_type", "channel", "priority")

# Maps each count column to the SQL predicate that a ticket must satisfy to be counted.
_COUNT_CONDITIONS = {
    "fls_started": "is_created_for_fls = 1",
    "fls_closed": "is_created_for_fls = 1 AND is_closed = 1",
    "fls_resolved": "is_fls_resolution = 1",
    "escalated": "is_escalated = 1",
    "contact_closed": "is_single_contact_resolution IS NOT NULL AND is_closed = 1",
    "single_contact": "is_single_contact_resolution = 1",
}

# Maps each rate column to its (numerator, denominator) count columns.
_RATE_DEFINITIONS = {
    "resolution_rate": ("fls_resolved", "fls_closed"),
    "escalation_rate": ("escalated", "fls_started"),
    "single_contact_rate": ("single_contact", "contact_closed"),
}


def summarize_journal(
    desk: Desk,
    journal: DataFrame,
    *extra_aggs: Column,
    ignore_null_defaults: bool = False
) -> DataFrame:
    """Aggregate ``journal`` to one row per ticket with the KPI flag inputs and any ``extra_aggs``."""
    entries = with_role_and_user(
        journal.where(action_in(*ROLE_ACTIONS, *PARTICIPANT_ACTIONS, *CHANNELS))
    )
    by_ticket = with_first_level_flag(entries, desk, ignore_null_defaults).groupBy(
        "object_id"
    )
    return by_ticket.agg(
        *role_summary_aggs("created_at"), sole_participant_agg(), *extra_aggs
    )


def kpi_flag_columns() -> dict[str, Column]:
    """Derive the four KPI flags from a journal summary and ``is_closed``. Each is null where its KPI does not apply."""
    return first_level_flags() | {"is_single_contact_resolution": single_contact_flag()}


def flag_tickets(desk: Desk, summaries: DataFrame, as_of: datetime) -> DataFrame:
    """Return the tickets covered by at least one of the two resolution KPIs, with their flags."""
    tickets = get_kpi_eligible_tickets(desk, as_of).join(summaries, "object_id")
    return tickets.withColumns(kpi_flag_columns()).dropna(
        how="all", subset=list(KPI_FLAGS)
    )


def aggregate_rates(flagged_tickets: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Group flagged tickets by ``dimensions`` and compute the counts and the three rates."""
    return (
        flagged_tickets.groupBy(*dimensions)
        .agg(*_counts())
        .select("*", *_rate_columns())
    )


def kpi_rates(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    ignore_null_defaults: bool = False,
) -> DataFrame:
    """Compute first-level resolution, escalation and single-contact rates by ticket creation month.

    The denominators are closed tickets that started in first level (resolution), all tickets that
    started in first level (escalation), and closed tickets with a participant (single contact).
    """
    desk = Desk.open(spark, source)
    summaries = summarize_journal(
        desk, desk["ticket_journal"], ignore_null_defaults=ignore_null_defaults
    )
    flagged_tickets = flag_tickets(desk, summaries, as_of)
    return aggregate_rates(
        flagged_tickets, truncate_to_month("created_at").alias("month")
    )


def build_ticket_facts(
    desk: Desk,
    as_of: datetime,
    ignore_null_defaults: bool = False,
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Build the :func:`ticket_kpi_fact` rows without writing them."""
    creation_entry = F.min(
        F.when(action_in(*CHANNELS), F.struct("created_at", "entry_id", "action_code"))
    )
    channel_map = F.create_map(
        *(F.lit(item) for pair in CHANNELS.items() for item in pair)
    )
    channel = F.try_element_at(channel_map, creation_entry["action_code"]).alias(
        "channel"
    )
    is_kpi_eligible = is_typed() & F.isnotnull("is_closed")
    tickets = desk["tickets"].where(in_lookback_window(as_of))
    summaries = summarize_journal(
        desk, desk["ticket_journal"], channel, ignore_null_defaults=ignore_null_defaults
    )
    return (
        tickets.join(get_closed_flags(desk), "object_id", "left")
        .join(summaries, "object_id", "left")
        .join(
            with_turnaround(desk, as_of, ["object_id"], midnight_is_end_of_day),
            "object_id",
            "left",
        )
        .select(
            "ticket_id",
            truncate_to_month("created_at").alias("month"),
            ticket_type().alias("ticket_type"),
            F.coalesce("channel", F.lit("unknown")).alias("channel"),
            "priority",
            "sla_id",
            "recipient_role_id",
            F.coalesce("is_closed", F.lit(0)).alias("is_closed"),
            *(
                F.when(is_kpi_eligible, value).alias(name)
                for name, value in kpi_flag_columns().items()
            ),
            "net_turnaround_hours",
            "net_turnaround_days",
        )
    )


def ticket_kpi_fact(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    ignore_null_defaults: bool = False,
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Write a wide fact table with one row per recent ticket, holding its KPIs and reporting dimensions.

    Overwrites ``<output>/ticket_kpi_fact``, partitioned by month. A KPI is null for tickets to which
    it does not apply.
    """
    facts = build_ticket_facts(
        Desk.open(spark, source), as_of, ignore_null_defaults, midnight_is_end_of_day
    )
    return replace_table(
        facts, resolve_output_folder(spark, output), "ticket_kpi_fact", ["month"]
    )


def kpi_cube(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    ignore_null_defaults: bool = False,
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Compute the KPI cube over month, ticket type, channel and priority, including all subtotals.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up dimension and month as the highest bit.
    Tickets are pre-aggregated to the finest grain, so only those rows are expanded into the 16 grouping sets.
    """
    base_aggregates = (
        build_ticket_facts(
            Desk.open(spark, source),
            as_of,
            ignore_null_defaults,
            midnight_is_end_of_day,
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("tickets"),
            F.count("net_turnaround_hours").alias("timed"),
            F.sum("net_turnaround_hours").alias("hours"),
            *_counts(),
        )
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("tickets", "timed", "hours", *_COUNT_CONDITIONS)
    ]
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_aggs
    )
    mean_hours = F.try_divide(F.col("hours").cast("double"), "timed").alias(
        "mean_hours"
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "tickets", *_rate_columns(), mean_hours
    )


def _counts() -> list[Column]:
    return [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    ]


def _rate_columns() -> list[Column]:
    return [
        F.try_divide(numerator, denominator).alias(name)
        for name, (numerator, denominator) in _RATE_DEFINITIONS.items()
    ]
