"""Live tables of agent activity and work sessions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.times import period_number
from deskmetrics.operators.joins import broadcast_if_small, skew_aware_join
from deskmetrics.operators.ordered import build_ordered_groups
from deskmetrics.operators.skew import (
    HotGroups,
    hot_groups_from_counts,
    hot_groups_from_files,
)
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.interactions import (
    filter_manual_entries,
    get_typed_ticket_ids,
)
from deskmetrics.session import checkpoint, checkpoint_and_count
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import KeyedTable
from deskmetrics.streaming.live import LiveTable, first_seen


class AgentActivity(LiveTable):
    """Interaction and distinct ticket counts per day and agent. Late entries update the row for their event date.

    Each entry yields two facts: a timestamped row for the interaction, and a row with a null timestamp recording
    that the agent worked on the ticket that day. Facts are deduplicated across batches, so both counts are additive.
    """

    name = "agent_activity"
    unused_columns = ("payload",)
    log_schema = "date date, user_id string, object_id string, at timestamp_ntz"

    def __init__(
        self, desk: Desk, output: str | None = None, as_of: datetime = DEFAULT_AS_OF
    ):
        super().__init__(desk, output)
        self.as_of = as_of
        schema = """date date, user_id string, interactions bigint, tickets bigint,
            first_at timestamp_ntz, last_at timestamp_ntz"""
        self.days = KeyedTable(
            self.spark, f"{self.folder}/days", schema, ["date", "user_id"]
        )

    def transform(self, stream):
        facts = filter_manual_entries(stream, self.as_of).select(
            F.to_date("created_at"),
            "creator_id",
            "object_id",
            F.explode(F.array("created_at", F.lit(None))),
        )
        return first_seen(facts.toDF(*self.log.columns))

    def apply(self, df, batch):
        keys = self.days.keys
        facts = df.withColumn(
            "time", F.coalesce("at", F.col("date").cast("timestamp_ntz"))
        )
        hot_tickets = hot_groups_from_files(facts, ["object_id"], ["time"])
        typed_ticket_facts = (
            build_ordered_groups(facts, ["object_id"], ["time"], hot_tickets)
            .join(get_typed_ticket_ids(self.desk))
            .rows
        )
        increments = typed_ticket_facts.groupBy(*keys).agg(
            F.count("at").alias("interactions"),
            F.count_if(F.isnull("at")).alias("tickets"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        totals = {
            "interactions": F.col("interactions") + F.zeroifnull("stored.interactions"),
            "tickets": F.col("tickets") + F.zeroifnull("stored.tickets"),
            "first_at": F.least("first_at", "stored.first_at"),
            "last_at": F.greatest("last_at", "stored.last_at"),
        }
        self.days.upsert(
            self.days.with_stored(increments, batch).withColumns(totals), batch
        )

    def read(self):
        return self.days.read()


class AgentSessions(LiveTable):
    """Each agent's interactions, grouped into sessions that end after a ``gap`` of inactivity.

    Spark's session windows only emit a session once a watermark has ruled out late data. Late entries must not
    be dropped here, so each batch recomputes the sessions it could affect and retracts those that were merged into
    an earlier one. Interactions are pre-aggregated into *visits* per ticket and *cell*, a time bucket as wide as
    the gap. A cell never spans two sessions, so for a hot agent (one with too many rows for a single task) only
    the cells need sorting, and their number is bounded by the time range.
    """

    name = "agent_sessions"
    unused_columns = ("payload",)
    log_schema = "user_id string, at timestamp_ntz, object_id string"

    def __init__(
        self,
        desk: Desk,
        output: str | None = None,
        as_of: datetime = DEFAULT_AS_OF,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(desk, output)
        self.as_of = as_of
        self.gap = gap
        schema = """user_id string, session_start timestamp_ntz, session_end timestamp_ntz,
            interactions bigint, tickets bigint"""
        self.sessions = KeyedTable(
            self.spark, f"{self.folder}/sessions", schema, ["user_id", "session_start"]
        )
        schema = """date date, user_id string, cell bigint, object_id string, first_at timestamp_ntz,
            last_at timestamp_ntz, interactions bigint"""
        keys = ["date", "user_id", "object_id", "first_at"]
        self._visits = KeyedTable(self.spark, f"{self.folder}/visits", schema, keys)

    def transform(self, stream):
        entries = filter_manual_entries(stream, self.as_of).select(
            "creator_id", "created_at", "object_id"
        )
        return first_seen(entries.toDF(*self.log.columns))

    def apply(self, df, batch):
        hot_tickets = hot_groups_from_files(df, ["object_id"], ["at"])
        self._visits.upsert(
            build_ordered_groups(df, ["object_id"], ["at"], hot_tickets)
            .join(get_typed_ticket_ids(self.desk))
            .group_within_slices("user_id", period_number("at", self.gap).alias("cell"))
            .agg(
                F.min("at").alias("first_at"),
                F.max("at").alias("last_at"),
                F.count("*").alias("interactions"),
            )
            .withColumn("date", F.to_date("first_at")),
            batch,
        )
        visits = self._visits.changes(batch).drop("deleted")
        time_ranges, n_agents = checkpoint_and_count(
            visits.groupBy("user_id").agg(
                F.min("first_at").alias("since"),
                F.max("last_at").alias("until"),
                F.count("*").alias("visits"),
            )
        )
        visit_counts = time_ranges.select("user_id", "visits")
        if self.sessions.last_batch(batch - 1) is not None:
            affected_sessions, n_affected = checkpoint_and_count(
                self._sessions_in_reach(time_ranges, n_agents, batch)
            )
            stored_visits = checkpoint(self._visits_near(affected_sessions, batch))
            visits = visits.unionByName(
                self._reopened(affected_sessions, n_affected, stored_visits)
            )
            visit_counts = visit_counts.union(stored_visits.select("user_id", F.lit(1)))
        hot_agents = hot_groups_from_counts(visit_counts, ["user_id"], "visits")
        self.sessions.upsert(
            self._sessions_of(visits, hot_agents),
            batch,
            deleted=F.isnull("session_end"),
        )

    def read(self):
        return self.sessions.read()

    def _sessions_in_reach(
        self, time_ranges: DataFrame, n_agents: int, batch: int
    ) -> DataFrame:
        """Return the stored sessions within ``gap`` of the time range of each agent's new visits."""
        gap = F.lit(self.gap)
        since = F.col("since")
        until = F.col("until")
        return (
            self.sessions.read(batch - 1, among=time_ranges.select("user_id"))
            .join(broadcast_if_small(time_ranges, n_agents), "user_id")
            .where(
                (F.col("session_end") + gap >= since)
                & (F.col("session_start") - gap <= until)
            )
            .select(*self.sessions.keys, "session_end")
        )

    def _visits_near(self, sessions: DataFrame, batch: int) -> DataFrame:
        """Return each agent's stored visits on the dates covered by their ``sessions``."""
        dates = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
        return self._visits.read(
            batch - 1, among=sessions.select(F.explode(dates).alias("date"), "user_id")
        )

    def _reopened(
        self, sessions: DataFrame, n_sessions: int, stored_visits: DataFrame
    ) -> DataFrame:
        """Return the stored visits in each agent's consecutive ``sessions``, plus a placeholder per session start."""
        start = F.col("session_start")
        end = F.col("session_end")
        time_ranges = sessions.groupBy("user_id").agg(
            F.min(start).alias("since"), F.max(end).alias("until")
        )
        placeholders = sessions.select(
            "user_id",
            period_number(start, self.gap).alias("cell"),
            start.alias("first_at"),
        )
        return (
            skew_aware_join(
                stored_visits,
                time_ranges,
                ["user_id"],
                ["cell", "object_id"],
                n_sessions,
            )
            .where(F.col("first_at").between(F.col("since"), F.col("until")))
            .select(*stored_visits.columns)
            .unionByName(placeholders, allowMissingColumns=True)
        )

    def _sessions_of(self, visits: DataFrame, hot_agents: HotGroups) -> DataFrame:
        """Aggregate visits into sessions.

        Visits of non-skewed agents are shuffled once. For hot agents, sessions are assigned per cell
        and joined back to the visits.
        """
        if not hot_agents:
            return self._totals(self._with_session_start(visits))
        is_hot = hot_agents.is_hot(["user_id"])
        cell_keys = ["user_id", "cell"]
        hot_visits = visits.where(is_hot)
        cells = hot_visits.groupBy(*cell_keys).agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        sessionized = hot_visits.join(
            self._with_session_start(cells).select(*cell_keys, "session_start"),
            cell_keys,
        )
        return self._totals(
            self._with_session_start(visits.where(~is_hot))
        ).unionByName(self._totals(sessionized))

    def _with_session_start(self, intervals: DataFrame) -> DataFrame:
        first_at = F.col("first_at")
        window = Window.partitionBy("user_id").orderBy("first_at")
        prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        marked = intervals.withColumn(
            "start",
            F.when(first_at - prev_end <= F.lit(self.gap), None).otherwise(first_at),
        )
        return marked.withColumn("session_start", F.max("start").over(window))

    @staticmethod
    def _totals(visits: DataFrame) -> DataFrame:
        """Compute each session's end time, interaction count and distinct ticket count.

        A placeholder visit keeps its original start. If no session starts there any more, it yields a tombstone:
        a row with a null ``session_end``.
        """
        start = F.when(F.isnull("last_at"), F.col("first_at")).otherwise(
            F.col("session_start")
        )
        totals = visits.groupBy("user_id", start.alias("session_start")).agg(
            F.max("last_at").alias("session_end"),
            F.sum("interactions").alias("interactions"),
            F.count_distinct("object_id").alias("tickets"),
        )
        return totals.withColumn("tickets", F.nullifzero("tickets"))


def stream_agent_activity(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay the journal as a stream, updating each agent's daily interaction and ticket counts."""
    return AgentActivity(Desk.open(spark, source), output, as_of).replay().read()


def stream_agent_sessions(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Replay the journal as a stream, grouping each agent's interactions into work sessions."""
    return AgentSessions(Desk.open(spark, source), output, as_of).replay().read()
