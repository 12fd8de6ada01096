"""Agent interactions: manual actions on typed tickets, keyed by ticket, timestamp and user."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import MANUAL_ACTIONS
from deskmetrics.operators.ordered import OrderedGroups
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.entries import action_in
from deskmetrics.plans.tickets import in_lookback_window, is_typed
from deskmetrics.sources.desk import Desk, Source

INTERACTION_KEYS = ("object_id", "created_at", "creator_id")


def filter_manual_entries(journal: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the journal to manual actions by known users within the lookback window."""
    return journal.where(
        action_in(*MANUAL_ACTIONS)
        & F.isnotnull("creator_id")
        & in_lookback_window(as_of)
    )


def get_typed_ticket_ids(desk: Desk) -> DataFrame:
    """Return the ``object_id`` of every typed ticket, regardless of age."""
    return desk["tickets"].where(is_typed()).select("object_id")


def get_ticket_interactions(
    desk: Desk, tickets: DataFrame, as_of: datetime
) -> OrderedGroups:
    """Return the distinct interactions joined to ``tickets``, ordered within each ticket."""
    return desk.by_ticket(
        filter_manual_entries(desk["ticket_journal"], as_of), "created_at", "creator_id"
    ).join(tickets)


def agent_entries(desk: Desk, as_of: datetime) -> DataFrame:
    """Return the distinct manual journal entries on typed tickets, including ``entry_id`` and ``action_code``."""
    entries = filter_manual_entries(desk["ticket_journal"], as_of)
    return (
        desk.by_ticket(entries, "created_at", "entry_id", "creator_id", "action_code")
        .join(get_typed_ticket_ids(desk))
        .rows
    )


def agent_interactions(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per ticket, timestamp and user with a manual action, along with its entry count.

    All activity reports count at this grain, so that duplicate submissions are not double-counted.
    """
    entries = agent_entries(Desk.open(spark, source), as_of)
    return entries.groupBy(*INTERACTION_KEYS).agg(F.count("*").alias("entries"))
