"""Single-contact resolution: closed tickets that one person handled from start to end."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import CLOSED, PARTICIPANT_ACTIONS
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ordered import build_ordered_groups
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.plans.history.interactions import get_ticket_interactions
from deskmetrics.plans.tickets import (
    get_closed_flags,
    get_kpi_eligible_tickets,
    recent_typed_tickets,
)
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source


def sole_participant_agg() -> Column:
    """Return an aggregate that is 1 if a ticket has one distinct ``user_id``, 0 if several and null if none.

    Comparing min and max takes one shuffle, whereas a distinct count takes two.
    """
    return (
        (F.min("user_id") == F.max("user_id")).cast("int").alias("has_sole_participant")
    )


def single_contact_flag() -> Column:
    """Derive the single-contact resolution flag from ``has_sole_participant`` and ``is_closed``."""
    return (F.col("has_sole_participant") * F.col("is_closed")).alias(
        "is_single_contact_resolution"
    )


def single_contact_resolution(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flag each recent ticket that is closed and had exactly one participant.

    Participants are users who accepted, emailed about, resolved or closed the ticket, or had it
    forwarded to them. Tickets without a known participant are excluded.
    """
    desk = Desk.open(spark, source)
    tickets = get_kpi_eligible_tickets(desk, as_of).join(
        _summarize_participation(desk["ticket_journal"]), "object_id"
    )
    return tickets.select("ticket_id", "is_closed", single_contact_flag())


def reopened_tickets(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return recent tickets closed more than once, with the number of interactions after the first closure.

    The single-contact flag is included for comparison, because that KPI does not account for reopening.
    """
    desk = Desk.open(spark, source)
    reopened = checkpoint(
        desk["ticket_journal"]
        .where(action_in(CLOSED))
        .select("object_id", "created_at")
        .distinct()
        .groupBy("object_id")
        .agg(
            F.count("*").alias("closings"),
            F.min("created_at").alias("first_closed_at"),
            F.max("created_at").alias("last_closed_at"),
        )
        .where(F.col("closings") > 1)
        .join(
            recent_typed_tickets(desk, as_of).select("object_id", "ticket_id"),
            "object_id",
        )
    )
    reopened_lookup = broadcast_if_small(reopened, reopened.count())
    reopened_entries = (
        build_ordered_groups(
            desk["ticket_journal"], ["object_id"], ["created_at"], desk.busy_tickets
        )
        .join(reopened_lookup)
        .rows
    )
    rework_counts = (
        get_ticket_interactions(desk, reopened_lookup, as_of)
        .rows.where(F.col("created_at") > F.col("first_closed_at"))
        .groupBy("object_id")
        .agg(F.count("*").alias("interactions_after"))
    )
    return (
        reopened.join(rework_counts, "object_id", "left")
        .join(_summarize_participation(reopened_entries), "object_id", "left")
        .join(get_closed_flags(desk), "object_id", "left")
        .fillna({"interactions_after": 0})
        .select(
            "ticket_id",
            "closings",
            "first_closed_at",
            "last_closed_at",
            "interactions_after",
            single_contact_flag(),
        )
    )


def _summarize_participation(journal: DataFrame) -> DataFrame:
    entries = with_role_and_user(journal.where(action_in(*PARTICIPANT_ACTIONS)))
    return entries.groupBy("object_id").agg(sole_participant_agg()).dropna()
