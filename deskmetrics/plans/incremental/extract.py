"""Tables loaded incrementally from extract runs."""

from collections.abc import Sequence
from datetime import datetime
from itertools import count, filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import differs
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ordered import (
    NextNonNull,
    RowNumber,
    Lag,
    build_ordered_groups,
)
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.periods import DEFAULT_AS_OF, months_before
from deskmetrics.plans.extract.paging import Extract
from deskmetrics.plans.extract.records import (
    ELEMENT_KEYS,
    SNAPSHOT_SCHEMA,
    build_snapshot_rows,
)
from deskmetrics.plans.extract.snapshots import (
    RECENCY_ORDER,
    RUN_ORDER,
    WINDOW_KEYS,
    get_snapshot_rows_with_id,
)
from deskmetrics.session import checkpoint, resolve_output_folder
from deskmetrics.sources.deliveries import split_by_cutoffs
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import BatchTable, KeyedTable

LAST_MONTH_CUTOFFS = (months_before(DEFAULT_AS_OF, 1),)

TRACKED_COLUMNS = ("state_value", "recipient_role_value", "recipient_value")


class WindowedSnapshot:
    """The typed ticket snapshot, partitioned by date range and holding the latest run of each window.

    A refresh writes new partitions for the refetched windows, then atomically points the ``windows`` table
    at them. Readers never see a partial refresh, and an empty run clears its window.
    """

    def __init__(self, spark: SparkSession, folder: str):
        base_path = f"{folder}/windowed_snapshot"
        window_schema = (
            "data_query_id string, range_start timestamp_ntz, range_end timestamp_ntz"
        )
        partition_cols = ["range_start", "range_end"]
        self._rows = BatchTable(
            spark,
            f"{base_path}/rows",
            f"{SNAPSHOT_SCHEMA}, {window_schema}",
            partition_cols,
            ["data_query_id"],
        )
        schema = (
            f"{window_schema}, refreshed_at timestamp_ntz, run_id bigint, loaded_in int"
        )
        self.windows = KeyedTable(spark, f"{base_path}/windows", schema, WINDOW_KEYS)

    def refresh(self, runs: DataFrame, pages: DataFrame) -> None:
        """Replace the windows that have a newer run in ``runs``, leaving the files of other windows untouched."""
        batch_id = next(
            filterfalse(self._rows.has, count((self.windows.last_batch() or 0) + 1))
        )
        is_newer = F.struct(*RUN_ORDER) > F.struct(
            *(f"stored.{name}" for name in RUN_ORDER)
        )
        runs_with_stored = self.windows.with_stored(
            latest_per_key(runs, WINDOW_KEYS, RUN_ORDER), batch_id
        )
        newer_runs = checkpoint(runs_with_stored.where(is_newer).drop("stored"))
        if not newer_runs.isEmpty():
            self._rows.append(
                build_snapshot_rows(
                    Extract(newer_runs, pages).kept_pages(), keep=WINDOW_KEYS
                ),
                batch_id,
            )
            self.windows.upsert(
                newer_runs.withColumn("loaded_in", F.lit(batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the current rows of all windows."""
        current_windows = checkpoint(
            self.windows.read().select(*WINDOW_KEYS, F.col("loaded_in").alias("batch"))
        )
        windows_per_batch = dict(current_windows.groupBy("batch").count().collect())
        snapshot_rows = self._rows.read(windows_per_batch)
        current_windows = broadcast_if_small(
            current_windows, sum(windows_per_batch.values())
        )
        return snapshot_rows.join(
            current_windows, current_windows.columns, "left_semi"
        ).drop("batch")


class TicketHistory:
    """SCD Type 2 history of each ticket's state, role and agent, with validity bounded by refresh timestamps."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """id string, version_no int, state_value bigint, recipient_role_value string, recipient_value string,
            valid_from timestamp, valid_to timestamp"""
        self.table = KeyedTable(
            spark, f"{folder}/ticket_history", schema, ["id", "version_no"]
        )

    def merge(self, runs: DataFrame, pages: DataFrame, batch_id: int) -> None:
        """Extend the history with runs newer than those already merged, closing superseded versions.

        Observations that predate a ticket's current version are ignored, so the merge is idempotent.
        """
        snapshot_rows = get_snapshot_rows_with_id(
            Extract(runs, pages).kept_pages(with_copies=True), TRACKED_COLUMNS
        )
        updates = checkpoint(
            latest_per_key(
                snapshot_rows, ["id", "refresh_timestamp_utc"], RECENCY_ORDER
            )
            .withColumns(
                {
                    name: F.lower(name)
                    for name in ("recipient_role_value", "recipient_value")
                }
            )
            .select(
                "id",
                *TRACKED_COLUMNS,
                F.col("refresh_timestamp_utc").alias("valid_from"),
            )
        )
        current_versions = self.table.read(
            last=batch_id - 1, among=updates.select("id").distinct()
        ).where(F.isnull("valid_to"))
        tracked_values = F.struct(*TRACKED_COLUMNS)
        stored = F.col("stored")
        new_versions = (
            build_ordered_groups(updates, ["id"], ["valid_from"])
            .join(
                current_versions.select(
                    "id",
                    F.struct("*").alias("stored"),
                    tracked_values.alias("stored_values"),
                ),
                "left",
            )
            .where(stored.isNull() | (F.col("valid_from") > stored["valid_from"]))
            .scan(previous_values=Lag(tracked_values))
            .where(
                differs(tracked_values, F.coalesce("previous_values", "stored_values"))
            )
            .scan(number=RowNumber(), valid_to=NextNonNull("valid_from"))
            .rows.withColumn(
                "version_no",
                (F.zeroifnull(stored["version_no"]) + F.col("number")).cast("int"),
            )
        )
        superseded_version = F.when(
            F.col("number") == 1, stored.withField("valid_to", F.col("valid_from"))
        )
        versions = new_versions.select(
            F.inline(F.array(superseded_version, F.struct(*self.table.columns)))
        )
        self.table.upsert(versions.dropna(subset="id"), batch_id)


def refresh_window(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LAST_MONTH_CUTOFFS,
) -> DataFrame:
    """Incrementally update ``<output>/windowed_snapshot``, replacing only the refetched date windows.

    Runs are split into batches by refresh timestamp at ``cutoffs`` and applied in order.
    """
    desk = Desk.open(spark, source)
    snapshot = WindowedSnapshot(spark, resolve_output_folder(spark, output))
    for runs in split_by_cutoffs(desk["extract_runs"], "refreshed_at", cutoffs):
        snapshot.refresh(runs, desk["extract_pages"])
    output_cols = (
        "id",
        "last_change_date",
        "closed_date",
        "state_value",
        "refresh_timestamp_utc",
    )
    return snapshot.read().select(*WINDOW_KEYS, *ELEMENT_KEYS, *output_cols)


def ticket_snapshot_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[datetime] = LAST_MONTH_CUTOFFS,
) -> DataFrame:
    """Build ``<output>/ticket_history``, adding a version for each observed change of state, role or agent.

    Runs are split into batches at ``cutoffs`` and merged in order. The result matches a full rebuild.
    """
    desk = Desk.open(spark, source)
    history = TicketHistory(spark, resolve_output_folder(spark, output))
    for batch_id, runs in enumerate(
        split_by_cutoffs(desk["extract_runs"], "refreshed_at", cutoffs), start=1
    ):
        history.merge(runs, desk["extract_pages"], batch_id)
    return history.table.read()
