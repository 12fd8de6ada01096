"""Streaming ingestion of extract pages. Pages are processed independently, so a malformed one does not fail its run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.json_pages import element_count, classify_page_error
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.plans.extract.paging import PAGE_KEYS, Extract, format_error_message
from deskmetrics.plans.extract.records import SNAPSHOT_SCHEMA, build_snapshot_rows
from deskmetrics.plans.extract.snapshots import RECENCY_ORDER, get_snapshot_rows_with_id
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import BatchTable, KeyedTable
from deskmetrics.streaming.live import LiveTable


class LivePages(LiveTable):
    """Base class for live tables that consume extract pages."""

    source_table = "extract_pages"
    arrival = "landed_at"
    log_schema = "run_id bigint, page_no int, body string"

    def transform(self, stream):
        return stream

    def with_runs(self, pages: DataFrame) -> DataFrame:
        """Join pages with their run metadata, dropping pages from unknown runs."""
        runs = self.desk["extract_runs"]
        return Extract(runs, pages).join_runs(pages, runs)


class TicketActivities(LivePages):
    """The typed ticket snapshot. Each page is appended exactly once, and malformed pages are written to ``errors``."""

    name = "ticket_activities"

    def __init__(self, desk: Desk, output: str | None = None):
        super().__init__(desk, output)
        self.snapshot = BatchTable(
            self.spark, f"{self.folder}/snapshot", SNAPSHOT_SCHEMA
        )
        error_schema = f"{self.log_schema}, error string, message string"
        self.errors = BatchTable(self.spark, f"{self.folder}/errors", error_schema)
        self._loaded = KeyedTable(
            self.spark,
            f"{self.folder}/loaded_pages",
            "run_id bigint, page_no int",
            PAGE_KEYS,
        )

    def apply(self, df, batch):
        self._loaded.upsert_changed(df.select(*PAGE_KEYS).distinct(), batch)

        def get_new_pages(pages: DataFrame) -> DataFrame:
            return self.with_runs(
                pages.dropDuplicates(PAGE_KEYS).join(
                    self._loaded.changes(batch), PAGE_KEYS, "left_semi"
                )
            )

        failed_pages = get_new_pages(
            df.where(element_count("body").isNull())
        ).withColumn("error", classify_page_error("body"))
        self.errors.append(failed_pages.select("*", format_error_message()), batch)
        self.snapshot.append(build_snapshot_rows(get_new_pages(df)), batch)

    def read(self):
        return self.snapshot.read().drop("other_fields", "batch")


class CurrentTickets(LivePages):
    """The latest record for each ticket. A late-arriving page never overwrites a newer record."""

    name = "current_tickets"

    def __init__(self, desk: Desk, output: str | None = None):
        super().__init__(desk, output)
        schema = """id string, run_id bigint, last_change_date timestamp, closed_date timestamp, state_value bigint,
            recipient_role_value string, recipient_value string, refresh_timestamp_utc timestamp,
            page_no int, position int"""
        self.tickets = KeyedTable(self.spark, f"{self.folder}/tickets", schema, ["id"])

    def apply(self, df, batch):
        columns = [
            "closed_date",
            "state_value",
            "recipient_role_value",
            "recipient_value",
        ]
        updates = latest_per_key(
            get_snapshot_rows_with_id(self.with_runs(df), columns),
            ["id"],
            RECENCY_ORDER,
        )
        stored_recency = F.struct(*(f"stored.{name}" for name in RECENCY_ORDER))
        self.tickets.upsert(
            self.tickets.with_stored(updates, batch).where(
                F.struct(*RECENCY_ORDER) > stored_recency
            ),
            batch,
        )

    def read(self):
        return self.tickets.read().drop("page_no", "position")


def stream_ticket_activities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay extract pages as a stream, appending each page's typed rows exactly once."""
    return TicketActivities(Desk.open(spark, source), output).replay().read()


def stream_ticket_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay extract pages as a stream, upserting the latest record for each ticket."""
    return CurrentTickets(Desk.open(spark, source), output).replay().read()
