"""Ticket filters and derived attributes shared by the reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.codes import CLOSED_STATE
from deskmetrics.functions.columns import flag
from deskmetrics.functions.times import timestamp_ntz_literal
from deskmetrics.periods import look_back_start
from deskmetrics.sources.desk import Desk


def is_typed() -> Column:
    """Check whether the row is marked as a ticket, an incident or a service request."""
    return (
        F.isnotnull("type_ticket")
        | F.isnotnull("type_incident")
        | F.isnotnull("type_service_request")
    )


def ticket_type() -> Column:
    """Return the most specific ticket type set on the row."""
    return (
        F.when(F.isnotnull("type_incident"), "incident")
        .when(F.isnotnull("type_service_request"), "service_request")
        .when(F.isnotnull("type_ticket"), "ticket")
        .otherwise("untyped")
    )


def in_lookback_window(as_of: datetime, timestamp_col: str = "created_at") -> Column:
    """Check whether ``timestamp_col`` is at most three years before ``as_of``. There is no upper bound."""
    return F.col(timestamp_col) >= timestamp_ntz_literal(look_back_start(as_of))


def recent_typed_tickets(desk: Desk, as_of: datetime) -> DataFrame:
    """Return the typed tickets created within the lookback window."""
    return desk["tickets"].where(is_typed() & in_lookback_window(as_of))


def get_closed_flags(desk: Desk) -> DataFrame:
    """Return ``object_id`` and ``is_closed`` (1 or 0) for every object that has a state."""
    return desk["ticket_state"].select(
        "object_id", flag(F.col("state_code") == CLOSED_STATE).alias("is_closed")
    )


def get_kpi_eligible_tickets(desk: Desk, as_of: datetime) -> DataFrame:
    """Return tickets eligible for the resolution KPIs (recent, typed and with a state), adding ``is_closed``."""
    return recent_typed_tickets(desk, as_of).join(get_closed_flags(desk), "object_id")
