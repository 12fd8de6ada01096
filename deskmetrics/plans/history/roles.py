"""Role assignment history for each ticket."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import ROLE_ACTIONS
from deskmetrics.functions.columns import differs
from deskmetrics.functions.times import timestamp_ntz_literal
from deskmetrics.operators.ordered import NextNonNull, OrderedGroups, RowNumber, Lag
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.sources.desk import Desk, Source


def get_role_assignments(journal: DataFrame) -> DataFrame:
    """Return ``object_id``, ``valid_from`` and ``role_id`` for every role assignment, including duplicates."""
    entries = with_role_and_user(journal.where(action_in(*ROLE_ACTIONS)))
    return entries.select(
        "object_id", F.col("created_at").alias("valid_from"), "role_id"
    )


def role_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct role assignments of all tickets. The role is null if the payload cannot be parsed."""
    return get_role_assignments(Desk.open(spark, source)["ticket_journal"]).distinct()


def participating_roles(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each ticket's role timeline, ordered by ticket and timestamp.

    The ticket's current role is appended to the journal's assignments, with ``closed_at`` as its
    timestamp, or ``as_of`` if the ticket is still open.
    """
    desk = Desk.open(spark, source)
    current_roles = (
        desk["tickets"]
        .where(F.isnotnull("recipient_role_id"))
        .select(
            "object_id",
            F.coalesce("closed_at", timestamp_ntz_literal(as_of)).alias("valid_from"),
            F.col("recipient_role_id").alias("role_id"),
        )
    )
    timeline = (
        get_role_assignments(desk["ticket_journal"])
        .unionByName(current_roles)
        .distinct()
    )
    return timeline.orderBy("object_id", "valid_from", "role_id")


def current_role_since(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's current role, its latest assignment timestamp and its latest role in the journal.

    ``agrees`` is false if the two roles differ, which indicates an unrecorded role change.
    """
    desk = Desk.open(spark, source)
    valid_assignment = F.when(F.isnotnull("role_id"), F.struct("valid_from", "role_id"))
    latest_assignments = (
        get_role_assignments(desk["ticket_journal"])
        .groupBy("object_id")
        .agg(
            F.max("valid_from").alias("valid_from"),
            F.max(valid_assignment)["role_id"].alias("journal_role_id"),
        )
    )
    current_roles = (
        desk["tickets"]
        .select("object_id", F.col("recipient_role_id").alias("role_id"))
        .dropna()
    )
    return current_roles.join(latest_assignments, "object_id").select(
        "object_id",
        "valid_from",
        "role_id",
        "journal_role_id",
        F.equal_null("role_id", "journal_role_id").alias("agrees"),
    )


def role_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's role history as numbered intervals with no gaps or overlaps.

    Each interval ends when the next begins. The last ends at the later of ``closed_at`` and its own
    start, and has a null ``valid_to`` while the ticket is open.
    """
    desk = Desk.open(spark, source)
    return build_role_intervals(desk, desk["tickets"]).select(
        "object_id", "stay_no", "role_id", "valid_from", "valid_to"
    )


def build_role_intervals(desk: Desk, tickets: DataFrame) -> DataFrame:
    """Build the :func:`role_intervals` rows for ``tickets``, including the ticket columns and ``next_role_id``."""
    final_valid_to = F.when(
        F.isnotnull("closed_at"), F.greatest("closed_at", "valid_from")
    )
    return build_role_change_sequences(desk, tickets).rows.withColumns(
        {
            "stay_no": F.col("stay_no").cast("int"),
            "valid_to": F.coalesce("next_from", final_valid_to),
        }
    )


def build_role_change_sequences(desk: Desk, tickets: DataFrame) -> OrderedGroups:
    """Return each ticket's role changes in order, with a sequence number and the previous and next roles."""
    assignments = get_role_assignments(desk["ticket_journal"]).where(
        F.isnotnull("role_id")
    )
    return (
        desk.by_ticket(assignments, "valid_from", "role_id")
        .join(tickets)
        .scan(previous_role_id=Lag("role_id"))
        .where(differs("role_id", "previous_role_id"))
        .scan(
            stay_no=RowNumber(),
            next_from=NextNonNull("valid_from"),
            next_role_id=NextNonNull("role_id"),
        )
    )
