"""First-level support (FLS) KPIs: tickets created for, resolved in and escalated from first level."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import FIRST_LEVEL_ROLE_TYPE
from deskmetrics.functions.times import whole_seconds_between
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ordered import RowNumber, Lag
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.roles import get_role_assignments
from deskmetrics.plans.tickets import get_kpi_eligible_tickets
from deskmetrics.sources.desk import Desk, Source

FIRST_LEVEL_FLAGS = ("is_created_for_fls", "is_fls_resolution", "is_escalated")
FIRST_ROLE_TYPE = "struct<valid_from: timestamp_ntz, role_id: string, is_fls: int>"

_DEFAULT_ROLE_COLUMNS = (
    "default_role_tickets",
    "default_role_incidents",
    "default_role_service_requests",
)


def get_first_level_roles(desk: Desk) -> DataFrame:
    """Return the ``role_id`` of every first-level support role."""
    return (
        desk["support_roles"]
        .where(F.col("support_role_type") == FIRST_LEVEL_ROLE_TYPE)
        .select("role_id")
    )


def get_default_roles(desk: Desk) -> DataFrame:
    """Return the ``role_id`` of every default (dispatcher) role for new tickets. Unset defaults are null."""
    return desk["desk_config"].select(
        F.explode(F.array(*_DEFAULT_ROLE_COLUMNS)).alias("role_id")
    )


def with_first_level_flag(
    df: DataFrame, desk: Desk, ignore_null_defaults: bool = False
) -> DataFrame:
    """Add ``is_fls`` for each row's ``role_id``: 1 for first level, 0 for other support, null if irrelevant.

    Unparseable (null) roles are irrelevant, as are default roles that are not first-level. If any default
    role is null, ``NOT IN`` semantics apply: no role can be ruled out as a default, so only first-level roles
    count and no ticket is flagged as escalated. Set ``ignore_null_defaults`` to skip null defaults instead.
    """
    role_lookup = broadcast_if_small(
        get_first_level_roles(desk)
        .withColumn("_first_level", F.lit(True))
        .unionByName(get_default_roles(desk).withColumn("_first_level", F.lit(False)))
        .groupBy("role_id")
        .agg(F.max("_first_level").alias("_first_level"))
    )
    include_other_roles = (
        ignore_null_defaults or role_lookup.where(F.isnull("role_id")).isEmpty()
    )
    is_fls = F.when(F.col("_first_level"), 1).when(
        F.isnull("_first_level") & F.isnotnull("role_id") & include_other_roles, 0
    )
    return (
        df.join(role_lookup, "role_id", "left")
        .withColumn("is_fls", is_fls)
        .drop("_first_level")
    )


def get_relevant_assignments(
    desk: Desk, journal: DataFrame, ignore_null_defaults: bool = False
) -> DataFrame:
    """Return the role assignments in ``journal`` that count toward the first-level KPIs, with ``is_fls``."""
    return with_first_level_flag(
        get_role_assignments(journal), desk, ignore_null_defaults
    ).where(F.isnotnull("is_fls"))


def role_summary_aggs(timestamp_col: str = "valid_from") -> list[Column]:
    """Return the ``first_role`` and ``has_non_fls_history`` aggregates over a ticket's flagged assignments.

    Both use min or max, so they are insensitive to duplicates and arrival order. Partial aggregation also
    reduces each ticket's journal, however long, to one row per partition before the shuffle.
    """
    assignment = F.struct(F.col(timestamp_col).alias("valid_from"), "role_id", "is_fls")
    return [
        F.min(F.when(F.isnotnull("is_fls"), assignment)).alias("first_role"),
        F.max(1 - F.col("is_fls")).alias("has_non_fls_history"),
    ]


def first_level_flags() -> dict[str, Column]:
    """Derive the three first-level flags from a role summary and ``is_closed``. Null without a relevant role."""
    started_in_fls = F.col("first_role.is_fls")
    has_non_fls = F.col("has_non_fls_history")
    return dict(
        zip(
            FIRST_LEVEL_FLAGS,
            (
                started_in_fls,
                started_in_fls * (1 - has_non_fls) * F.col("is_closed"),
                started_in_fls * has_non_fls,
            ),
        )
    )


def flag_first_level_tickets(
    desk: Desk, assignments: DataFrame, as_of: datetime
) -> DataFrame:
    """Join eligible tickets to the role summary of their relevant ``assignments`` and add the first-level flags."""
    role_summaries = assignments.groupBy("object_id").agg(*role_summary_aggs())
    return (
        get_kpi_eligible_tickets(desk, as_of)
        .join(role_summaries, "object_id")
        .withColumns(first_level_flags())
    )


def first_level_resolution(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    ignore_null_defaults: bool = False,
) -> DataFrame:
    """Flag each recent ticket as created for, resolved in or escalated from first-level support.

    A ticket is created for first level if its first relevant role is a first-level role. Such a ticket is
    resolved in first level if it is closed and never had another kind of role, and escalated if it ever had one.
    Tickets without a relevant role are excluded.
    """
    desk = Desk.open(spark, source)
    assignments = get_relevant_assignments(
        desk, desk["ticket_journal"], ignore_null_defaults
    )
    return flag_first_level_tickets(desk, assignments, as_of).select(
        "ticket_id", "is_closed", *FIRST_LEVEL_FLAGS
    )


def ticket_role_stats(
    spark: SparkSession, source: Source, ignore_null_defaults: bool = False
) -> DataFrame:
    """Return ``started_in_fls`` and ``has_non_fls_history`` per journal object, regardless of age or type."""
    desk = Desk.open(spark, source)
    return (
        get_relevant_assignments(desk, desk["ticket_journal"], ignore_null_defaults)
        .groupBy("object_id")
        .agg(*role_summary_aggs())
        .select(
            "object_id",
            F.col("first_role.is_fls").alias("started_in_fls"),
            "has_non_fls_history",
        )
    )


def ranked_relevant_roles(
    spark: SparkSession, source: Source, ignore_null_defaults: bool = False
) -> DataFrame:
    """Rank each ticket's relevant role assignments by time and then by role, starting at 1."""
    desk = Desk.open(spark, source)
    assignments = get_relevant_assignments(
        desk, desk["ticket_journal"], ignore_null_defaults
    )
    ranked = (
        desk.by_ticket(assignments, "valid_from", "role_id", "is_fls")
        .scan(assignment_rank=RowNumber())
        .rows
    )
    return ranked.select(
        "object_id",
        F.col("assignment_rank").cast("int"),
        "valid_from",
        "role_id",
        "is_fls",
    )


def time_to_escalation(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the time and roles of each ticket's first escalation, and whether it returned to first level."""
    desk = Desk.open(spark, source)
    assignments = get_relevant_assignments(desk, desk["ticket_journal"])
    tickets = get_kpi_eligible_tickets(desk, as_of).select("object_id", "ticket_id")
    transitions = (
        desk.by_ticket(assignments, "valid_from", "role_id", "is_fls")
        .scan(from_role_id=Lag("role_id"))
        .rows
    )

    transition = F.struct("valid_from", "role_id", "from_role_id")
    in_first_level = F.col("is_fls") == 1
    milestones = transitions.groupBy("object_id").agg(
        F.min(F.when(in_first_level, transition)).alias("arrival"),
        F.min(F.when(~in_first_level, transition)).alias("escalation"),
        F.max(F.when(in_first_level, transition)).alias("last_arrival"),
    )
    escalated = milestones.where(F.col("arrival") < F.col("escalation"))
    return escalated.join(tickets, "object_id").select(
        "ticket_id",
        F.col("escalation.valid_from").alias("escalated_at"),
        "escalation.from_role_id",
        F.col("escalation.role_id").alias("to_role_id"),
        whole_seconds_between("arrival.valid_from", "escalation.valid_from").alias(
            "seconds_in_first_level"
        ),
        (F.col("last_arrival") > F.col("escalation")).alias("came_back"),
    )
