"""Parse pages into records and convert them to the typed columns of the ticket snapshot."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.columns import evaluate_all_once
from deskmetrics.functions.conversions import convert_to_type
from deskmetrics.functions.json_pages import page_records
from deskmetrics.functions.times import with_utc_zone

# Data types of the ticket record fields, keyed by the field names that the server sends.
FIELD_TYPES = {
    "Sys-Entity": "string",
    "TicketNumber": "string",
    "LastChangeDate": "timestamp",
    "ClosedDate": "timestamp",
    "CreatedDate": "timestamp",
    "EscalatedDate": "timestamp",
    "SolutionTimeEscalated": "boolean",
    "ReactionTimeEscalated": "boolean",
    "Ud_SolutionTimeEscalatedInRole": "string",
    "Ud_SolutionTimeEscalatedInRole_Value": "string",
    "SLA": "string",
    "SLA_Value": "string",
    "SolutionPoint": "timestamp",
    "Category": "string",
    "Category_Value": "string",
    "RecipientRole": "string",
    "RecipientRole_Value": "string",
    "Creator": "string",
    "Creator_Value": "string",
    "Initiator": "string",
    "Initiator_Value": "string",
    "Recipient": "string",
    "Recipient_Value": "string",
    "InitiatorCompany": "string",
    "Id": "string",
    "Sys-ObjectId": "string",
    "Sys-DisplayName": "string",
    "Sys-Name": "string",
    "Sys-TimeStamp": "string",
    "State": "string",
    "State_Value": "bigint",
    "Sys-EntityState": "bigint",
}

# Column names are the field names in snake case, e.g. sys_object_id maps to Sys-ObjectId.
COLUMN_TO_FIELD = {
    re.sub(r"-|(?<=[a-z])(?=[A-Z])", "_", field).lower(): field for field in FIELD_TYPES
}

ELEMENT_KEYS = ["run_id", "page_no", "position"]

SNAPSHOT_SCHEMA = ", ".join(
    [
        "run_id bigint, page_no int, position int",
        *(f"{name} {FIELD_TYPES[field]}" for name, field in COLUMN_TO_FIELD.items()),
        "refresh_timestamp_utc timestamp, other_fields map<string, string>",
    ]
)


def explode_page_elements(
    pages: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Explode each ``body`` into one row per array element, with its ``position`` and ``record``.

    The record is a map by default, or a much cheaper struct if specific ``fields`` are requested. Pages that
    already have a ``records`` column are not parsed again.
    """
    records = "records" if "records" in pages.columns else page_records("body", fields)
    return pages.select("*", F.posexplode(records).alias("position", "record")).drop(
        "body", "records"
    )


def typed_column(name: str) -> Column:
    """Extract a typed column from ``record``, returning null if its field is missing or cannot be converted."""
    field = COLUMN_TO_FIELD[name]
    return convert_to_type(F.col("record")[field], FIELD_TYPES[field]).alias(name)


def build_snapshot_rows(
    pages: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build typed rows for the tickets that are open or were changed within their run's window.

    ``pages`` must include the run columns; those listed in ``keep`` are passed through. If ``columns`` is
    omitted, the result has all typed columns, plus any extra fields in the ``other_fields`` map.
    """
    filter_columns = ("closed_date", "last_change_date")
    fields = (
        [COLUMN_TO_FIELD[name] for name in dict.fromkeys([*filter_columns, *columns])]
        if columns
        else None
    )
    utc_columns = {
        "window_start": "range_start",
        "window_end": "range_end",
        "refresh_timestamp_utc": "refreshed_at",
    }
    other_fields = F.map_filter(
        "record", lambda field, _: ~field.isin(*FIELD_TYPES)
    ).alias("other_fields")
    return (
        explode_page_elements(
            pages.withColumns(
                {name: with_utc_zone(column) for name, column in utc_columns.items()}
            ),
            fields,
        )
        .select("*", evaluate_all_once(*map(typed_column, filter_columns)))
        .where(
            "closed_date IS NULL OR (last_change_date >= window_start AND last_change_date < window_end)"
        )
        .select(
            *keep,
            *ELEMENT_KEYS,
            *(
                name if name in filter_columns else typed_column(name)
                for name in columns or COLUMN_TO_FIELD
            ),
            "refresh_timestamp_utc",
            *([] if columns else [other_fields]),
        )
    )
