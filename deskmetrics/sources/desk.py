"""The service desk's source tables, read with declared schemas."""

from __future__ import annotations

import os
from collections.abc import Collection
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmetrics.operators.ordered import OrderedGroups, build_ordered_groups
from deskmetrics.operators.skew import HotGroups, find_hot_groups

# IDs are lowercase GUIDs and timestamps are in UTC.
SCHEMAS = {
    "tickets": """
        ticket_id string, object_id string, created_at timestamp_ntz, closed_at timestamp_ntz,
        recipient_role_id string, sla_id string, priority int,
        type_ticket string, type_incident string, type_service_request string""",
    "ticket_journal": """
        entry_id bigint, object_id string, created_at timestamp_ntz, creator_id string,
        action_code int, payload string, exported_at timestamp_ntz""",
    "ticket_state": "object_id string, state_code int",
    "support_roles": "role_id string, support_role_type int",
    "desk_config": "default_role_tickets string, default_role_incidents string, default_role_service_requests string",
    "slas": "sla_id string, object_id string",
    "sla_levels": "object_id string, priority int, profile_id string",
    "time_profiles": "profile_id string, object_id string, zone_key bigint",
    "time_zones": "zone_key bigint, zone_id string, iana_id string",
    "shifts": "object_id string, weekday int, start_minute int, end_minute int",
    "extract_runs": """
        run_id bigint, data_query_id string, range_start timestamp_ntz, range_end timestamp_ntz,
        refreshed_at timestamp_ntz""",
    "extract_pages": "run_id bigint, page_no int, landed_at timestamp_ntz, body string",
    "holidays": "profile_id string, date date",
}

# String columns that do not contain GUIDs.
_FREE_TEXT_COLUMNS = {"payload", "body", "zone_id", "iana_id"}


class SchemaError(ValueError):
    """A source table is missing or does not match its declared schema."""


class Desk:
    """The source tables of one service desk, accessed by name: ``desk["tickets"]``.

    Each table is read from ``<folder>/<name>.parquet`` by default. To use a table from a catalog or database,
    pass a DataFrame under the table's name. GUIDs in these DataFrames are normalized to lowercase.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        **tables: DataFrame,
    ):
        if unknown_tables := set(tables) - set(SCHEMAS):
            raise SchemaError(
                f"Not tables of the desk: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._folder = folder
        self._given = tables

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Desk:
        """Resolve a job's ``source`` argument to a ``Desk``."""
        return source if isinstance(source, Desk) else cls(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return normalize_guids(self._given[name], name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def check(self, *names: str, optional: Collection[str] = ()) -> None:
        """Raise :class:`SchemaError` if a declared column not in ``optional`` is missing or has the wrong type."""
        errors = [error for name in names for error in self._problems(name, optional)]
        if errors:
            raise SchemaError("; ".join(errors))

    @cached_property
    def busy_tickets(self) -> HotGroups:
        """The journal's hot keys: tickets with too many entries for one task, such as those that collect alerts."""
        return find_hot_groups(self["ticket_journal"], ["object_id"], ["created_at"])

    def by_ticket(
        self, df: DataFrame, time_col: str, *tiebreakers: str
    ) -> OrderedGroups:
        """Return the distinct ``time_col`` and ``tiebreakers`` values of journal rows, ordered within each ticket.

        Hot tickets are split by timestamp, which requires no parsed columns. If too many entries share a timestamp,
        skew is detected on ``df`` itself and the split uses all ordering columns.
        """
        order_by = [time_col, *tiebreakers]
        hot_groups = None if self.busy_tickets.has_large_ties else self.busy_tickets
        return build_ordered_groups(
            df.select("object_id", *order_by), ["object_id"], order_by, hot_groups
        ).distinct()

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise SchemaError(
                f"{name} was not given, and there is no folder to read it from"
            )
        return f"{os.fspath(self._folder).rstrip('/')}/{name}.parquet"

    def _problems(self, name: str, optional: Collection[str]) -> list[str]:
        try:
            df = (
                self._given[name]
                if name in self._given
                else self.spark.read.parquet(self._path(name))
            )
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type and column not in optional
        ]


def normalize_guids(df: DataFrame, name: str) -> DataFrame:
    """Lowercase the GUID columns of source table ``name`` so that jobs can compare them consistently."""
    candidate_cols = set(StructType.fromDDL(SCHEMAS[name]).names) - _FREE_TEXT_COLUMNS
    guid_cols = [
        column
        for column, dtype in df.dtypes
        if dtype == "string" and column in candidate_cols
    ]
    return df.withColumns({column: F.lower(column) for column in guid_cols})


Source = str | os.PathLike | Desk
