"""Build the extract's latest ticket snapshot, detect changes between runs and reconcile against the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import differs
from deskmetrics.functions.times import with_utc_zone
from deskmetrics.operators.ordered import NextNonNull, Lag, build_ordered_groups
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.plans.extract.paging import Extract
from deskmetrics.plans.extract.records import (
    COLUMN_TO_FIELD,
    ELEMENT_KEYS,
    build_snapshot_rows,
)
from deskmetrics.sources.desk import Desk, Source

WINDOW_KEYS = ["data_query_id", "range_start", "range_end"]
RUN_ORDER = ["refreshed_at", "run_id"]

# Sort key that orders a ticket's rows from oldest to most recent.
RECENCY_ORDER = ["last_change_date", "refresh_timestamp_utc", *ELEMENT_KEYS]


def get_snapshot_rows_with_id(
    pages: DataFrame, columns: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the snapshot rows with a non-null ``id`` (lowercased), including ``last_change_date`` and ``columns``."""
    snapshot = build_snapshot_rows(
        pages, list(dict.fromkeys([*columns, "id", "last_change_date"])), keep
    )
    return snapshot.dropna(subset="id").withColumn("id", F.lower("id"))


def current_tickets(desk: Desk, *columns: str) -> DataFrame:
    """Return the rows of :func:`latest_ticket_snapshot`, converting only the required typed ``columns``."""
    pages = Extract.open(desk.spark, desk).kept_pages(with_copies=True)
    return latest_per_key(
        get_snapshot_rows_with_id(pages, columns), ["id"], RECENCY_ORDER
    )


def latest_ticket_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently changed row per ticket. Open tickets are duplicated across all windows and runs."""
    return current_tickets(Desk.open(spark, source), *COLUMN_TO_FIELD)


def refresh_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tickets that each run added, removed or changed relative to the previous run of the same window.

    Each row is read once and used in two comparisons: against the previous run and against the next.
    """
    desk = Desk.open(spark, source)
    comparable_runs = (
        build_ordered_groups(desk["extract_runs"], WINDOW_KEYS, RUN_ORDER)
        .scan(before=Lag("run_id"), after=NextNonNull("run_id"))
        .rows.dropna(how="all", subset=["before", "after"])
    )
    comparisons = F.expr(
        "stack(2, run_id, before, true, after, run_id, false) AS (run_id, previous_run_id, is_new)"
    )
    is_new = F.col("is_new")
    changed_at = F.col("last_change_date")
    change_type = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(
            differs(
                F.max(F.when(is_new, changed_at)), F.max(F.when(~is_new, changed_at))
            ),
            "changed",
        )
    )
    return (
        get_snapshot_rows_with_id(
            Extract(comparable_runs, desk["extract_pages"]).kept_pages(
                with_copies=True
            ),
            keep=["before", "after"],
        )
        .select("id", changed_at, comparisons)
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("run_id", "id", "previous_run_id")
        .agg(change_type.alias("change"))
        .dropna(subset="change")
    )


def extract_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the extract with the ticket tables, reporting unknown tickets, missing open tickets and mismatches."""
    desk = Desk.open(spark, source)
    extracted = current_tickets(
        desk, "closed_date", "recipient_role_value", "state_value"
    )
    tickets = (
        desk["tickets"]
        .join(desk["ticket_state"], "object_id", "left")
        .withColumnRenamed("ticket_id", "id")
    )
    mismatch_checks = {
        "closed_differs": differs("closed_date", with_utc_zone("closed_at")),
        "role_differs": differs(F.lower("recipient_role_value"), "recipient_role_id"),
        "state_differs": differs("state_value", "state_code"),
    }
    finding = (
        F.when(F.isnull("object_id"), "unknown_ticket")
        .when(F.isnull("run_id"), F.when(F.isnull("closed_at"), "not_extracted"))
        .when(F.greatest(*mismatch_checks.values()), "differs")
    )
    flags = (
        F.when(F.col("finding") == "differs", check).alias(name)
        for name, check in mismatch_checks.items()
    )
    return (
        extracted.join(tickets, "id", "full")
        .withColumn("finding", finding)
        .dropna(subset="finding")
        .select("id", "finding", *flags)
    )
