"""Ticket-level streaming tables: resolution flags, forward acceptance and idle alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.codes import ACCEPTED, CLOSED, FORWARDS
from deskmetrics.functions.times import timestamp_ntz_literal, period_number
from deskmetrics.operators.asof import asof_join
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.operators.skew import find_hot_groups
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.entries import action_in
from deskmetrics.plans.kpis.facts import KPI_FLAGS, flag_tickets, summarize_journal
from deskmetrics.plans.kpis.first_level import FIRST_ROLE_TYPE
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import BatchTable, KeyedTable
from deskmetrics.streaming.live import LiveTable


class TicketFlags(LiveTable):
    """Resolution flags per ticket, upserted whenever an entry changes them, no matter how late it arrives.

    The streaming state is one small summary per ticket, regardless of its number of journal entries.
    """

    name = "ticket_flags"
    log_schema = f"object_id string, first_role {FIRST_ROLE_TYPE}, has_non_fls_history int, has_sole_participant int"

    def __init__(
        self, desk: Desk, output: str | None = None, as_of: datetime = DEFAULT_AS_OF
    ):
        super().__init__(desk, output)
        self.as_of = as_of
        schema = ", ".join(
            ["ticket_id string", *(f"{flag} int" for flag in ("is_closed", *KPI_FLAGS))]
        )
        self.flags = KeyedTable(
            self.spark, f"{self.folder}/flags", schema, ["ticket_id"]
        )

    def transform(self, stream_df):
        return summarize_journal(self.desk, stream_df)

    def apply(self, batch_df, batch_id):
        self.flags.upsert_changed(
            flag_tickets(self.desk, batch_df, self.as_of), batch_id
        )

    def read(self):
        return self.flags.read()


class ForwardAcceptance(LiveTable):
    """Forwards, each matched to the first subsequent acceptance inside the ``within`` tolerance, if one has arrived.

    A stream-stream join would need a watermark, and would pair every forward of a hot ticket with all
    its acceptances. Instead, each batch runs an as-of join over only the tickets and dates it can affect.
    """

    name = "forward_acceptance"
    unused_columns = ("payload",)
    log_schema = """entry_id bigint, object_id string, created_at timestamp_ntz, creator_id string, action_code int,
        date date"""

    def __init__(
        self,
        desk: Desk,
        output: str | None = None,
        within: timedelta = timedelta(hours=4),
    ):
        super().__init__(desk, output)
        self.within = within
        schema = """entry_id bigint, object_id string, forwarded_at timestamp_ntz,
            accepted_at timestamp_ntz, accepted_by string"""
        self.forwards = KeyedTable(
            self.spark, f"{self.folder}/forwards", schema, ["forwarded_at", "entry_id"]
        )
        keys = ["date", "object_id", "entry_id"]
        self._entries = KeyedTable(
            self.spark, f"{self.folder}/entries", self.log_schema, keys
        )

    def transform(self, stream_df):
        return stream_df.where(action_in(ACCEPTED, *FORWARDS)).withColumn(
            "date", F.to_date("created_at")
        )

    def apply(self, batch_df, batch_id):
        event_time = F.col("created_at")
        tolerance = F.lit(self.within)

        def build_date_keys(end_date: Column) -> DataFrame:
            dates = F.sequence(F.to_date(event_time - tolerance), end_date)
            return batch_df.select(
                F.explode(dates).alias("date"), "object_id"
            ).distinct()

        self._entries.upsert(batch_df.distinct(), batch_id)
        lookup_keys_df = build_date_keys(F.date_add("date", self.within.days + 1))
        candidates_df = checkpoint(self._entries.read(batch_id, among=lookup_keys_df))
        hot_groups = find_hot_groups(candidates_df, ["object_id"], ["created_at"])

        affected_df = candidates_df.join(
            build_date_keys(F.col("date")), ["date", "object_id"], "left_semi"
        )
        forwards_df = affected_df.where(action_in(*FORWARDS)).select(
            "entry_id", "object_id", event_time
        )
        acceptances_df = candidates_df.where(action_in(ACCEPTED)).select(
            "object_id", event_time, "entry_id", "creator_id"
        )
        acceptance = F.when(
            F.col("match.created_at") <= event_time + tolerance, F.col("match")
        )
        matched_df = asof_join(
            forwards_df,
            acceptances_df,
            ["object_id"],
            "created_at",
            forward=True,
            hot=hot_groups,
        ).rows
        columns = {
            "forwarded_at": event_time,
            "accepted_at": acceptance["created_at"],
            "accepted_by": acceptance["creator_id"],
        }
        self.forwards.upsert(matched_df.withColumns(columns), batch_id)

    def read(self):
        return self.forwards.read()


class IdleTickets(LiveTable):
    """Alerts for tickets with no journal entry for longer than ``idle_timeout``, unless the last entry closed them.

    Event time is bucketed into periods of that length. A gap inside one period cannot exceed the timeout, so
    the state holds only each ticket's first and last entry per period, and only the gap after a period's last
    entry is checked. An alert is raised once the next entry or the stream clock (the maximum event time seen)
    is past the timeout, and retracted if a late entry fills the gap. ``until`` caps the clock. Pending alerts
    are keyed by due date, so a batch reads only its own tickets and those due on the dates the clock advances over.
    """

    name = "idle_tickets"
    unused_columns = ("payload",)
    log_schema = "object_id string, period bigint, first_at timestamp_ntz, idle_since timestamp_ntz, is_closed boolean"

    def __init__(
        self,
        desk: Desk,
        output: str | None = None,
        until: datetime | None = None,
        idle_timeout: timedelta = timedelta(days=7),
    ):
        super().__init__(desk, output)
        self.until = until
        self.patience = idle_timeout
        schema = f"{self.log_schema}, resumed_at timestamp_ntz, raised boolean"
        self.silences = KeyedTable(
            self.spark, f"{self.folder}/silences", schema, ["object_id", "period"]
        )
        schema = "due_day date, object_id string"
        self._pending = KeyedTable(
            self.spark, f"{self.folder}/pending", schema, ["due_day", "object_id"]
        )
        self._clock = BatchTable(
            self.spark, f"{self.folder}/clock", "latest timestamp_ntz"
        )

    def transform(self, stream_df):
        event_time = F.col("created_at")
        return stream_df.groupBy(
            "object_id", period_number(event_time, self.patience).alias("period")
        ).agg(
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("idle_since"),
            F.max(event_time)
            .eqNullSafe(F.max(F.when(action_in(CLOSED), event_time)))
            .alias("is_closed"),
        )

    def apply(self, batch_df, batch_id):
        event_times_df = (
            self._clock.read([batch_id - 1])
            .select("latest")
            .union(batch_df.select("idle_since"))
        )
        self._clock.append(
            event_times_df.agg(F.max("latest").alias("latest")), batch_id
        )
        if (stream_time := self._time_after(batch_id)) is None:
            return
        due_dates = F.sequence(
            F.lit((self._time_after(batch_id - 1) or stream_time).date()),
            F.lit(stream_time.date()),
        )
        due_df = self._pending.read(
            batch_id - 1,
            among=self.spark.range(1).select(F.explode(due_dates).alias("due_day")),
        )

        ticket_keys_df = checkpoint(
            batch_df.select("object_id").union(due_df.select("object_id")).distinct()
        )
        stored_df = self.silences.read(batch_id - 1, among=ticket_keys_df).select(
            *batch_df.columns
        )
        periods_df = batch_df.withColumn("is_new", F.lit(True)).union(
            stored_df.withColumn("is_new", F.lit(False))
        )
        self.silences.upsert_changed(
            latest_per_key(periods_df, self.silences.keys, ["is_new"])
            .withColumn(
                "resumed_at",
                F.lead("first_at").over(
                    Window.partitionBy("object_id").orderBy("period")
                ),
            )
            .withColumn(
                "raised",
                self._is_idle_at(
                    F.coalesce("resumed_at", timestamp_ntz_literal(stream_time))
                ),
            ),
            batch_id,
        )
        pending_df = self.silences.changes(batch_id).where(
            "resumed_at IS NULL AND NOT raised AND NOT is_closed"
        )
        due_day = F.to_date(F.col("idle_since") + F.lit(self.patience))
        self._pending.upsert(pending_df.withColumn("due_day", due_day), batch_id)

    def read(self):
        """Return the raised alerts, plus pending alerts that are due by ``until``."""
        is_due = F.isnull("resumed_at") & self._is_idle_at(
            timestamp_ntz_literal(self.until or datetime.min)
        )
        return (
            self.silences.read()
            .where(F.col("raised") | is_due)
            .select("object_id", "idle_since", "resumed_at")
        )

    def _time_after(self, batch_id: int) -> datetime | None:
        clock_row = self._clock.read([batch_id]).dropna().first()
        return clock_row and min(clock_row["latest"], self.until or datetime.max)

    def _is_idle_at(self, timestamp: Column) -> Column:
        return ~F.col("is_closed") & (
            F.col("idle_since") + F.lit(self.patience) < timestamp
        )


def stream_ticket_flags(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay the journal as a stream, keeping each ticket's first-level and single-contact flags up to date."""
    return TicketFlags(Desk.open(spark, source), output, as_of).replay().read()


def stream_forward_acceptance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the journal as a stream, matching each forward with its acceptance within four hours, if any."""
    return ForwardAcceptance(Desk.open(spark, source), output).replay().read()


def stream_idle_tickets(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay the journal as a stream, alerting on every inactivity gap of over seven days up to ``as_of``."""
    return IdleTickets(Desk.open(spark, source), output, until=as_of).replay().read()
