"""Streaming tables for role assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import CLOSED, ROLE_ACTIONS
from deskmetrics.functions.columns import differs
from deskmetrics.operators.ranking import top_n_per_group
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.plans.history.roles import get_role_assignments
from deskmetrics.sources.desk import SCHEMAS, Desk, Source
from deskmetrics.sources.stored import BatchTable, KeyedTable
from deskmetrics.streaming.live import LiveTable, first_seen


class RoleEvents(LiveTable):
    """Deduplicated role assignments. No watermark is used, because late entries must never be dropped."""

    name = "role_events"
    log_schema = "object_id string, valid_from timestamp_ntz, role_id string"

    def transform(self, stream_df):
        return first_seen(get_role_assignments(stream_df))

    def read(self):
        return self.log.read().drop("batch")


class RoleInflow(LiveTable):
    """Assignment counts per role in one-hour windows that slide every 30 minutes.

    Entries exported more than 24 hours after their event time are routed to ``late_entries`` instead.
    No watermark is used, so entries may arrive in any order. Duplicates have the same ``exported_at``, so
    each batch only needs to be deduplicated against a small subset of the stored entry ids.
    """

    name = "role_inflow"
    log_schema = f"""exported_at timestamp_ntz, entry_id bigint, created_at timestamp_ntz, role_id string,
        late_entry struct<{SCHEMAS['ticket_journal']}>"""

    def __init__(self, desk: Desk, output: str | None = None):
        super().__init__(desk, output)
        self.late_entries = BatchTable(
            self.spark, f"{self.folder}/late_entries", SCHEMAS["ticket_journal"]
        )
        schema = "window_start timestamp_ntz, role_id string, assignments bigint"
        self.windows = KeyedTable(
            self.spark, f"{self.folder}/windows", schema, ["window_start", "role_id"]
        )
        schema = "exported_at timestamp_ntz, entry_id bigint"
        self._seen = KeyedTable(
            self.spark,
            f"{self.folder}/seen_entries",
            schema,
            ["exported_at", "entry_id"],
        )

    def transform(self, stream_df):
        is_late = F.col("exported_at") - F.col("created_at") > F.expr(
            "INTERVAL 24 HOURS"
        )
        entries_df = stream_df.where(is_late | action_in(*ROLE_ACTIONS))
        late_entry = F.when(is_late, F.struct(*self.late_entries.columns))
        return with_role_and_user(entries_df.withColumn("late_entry", late_entry))

    def apply(self, batch_df, batch_id):
        dedup_keys = self._seen.keys
        self._seen.upsert_changed(batch_df.select(*dedup_keys).distinct(), batch_id)
        batch_df = batch_df.distinct().join(
            self._seen.changes(batch_id), dedup_keys, "left_semi"
        )
        self.late_entries.append(
            batch_df.dropna(subset="late_entry").select("late_entry.*"), batch_id
        )
        new_counts_df = (
            batch_df.where(F.isnull("late_entry") & F.isnotnull("role_id"))
            .select(
                F.window("created_at", "1 hour", "30 minutes")["start"].alias(
                    "window_start"
                ),
                "role_id",
            )
            .groupBy(*self.windows.keys)
            .count()
        )
        total = F.col("count") + F.zeroifnull("stored.assignments")
        self.windows.upsert(
            self.windows.with_stored(new_counts_df, batch_id).withColumn(
                "assignments", total
            ),
            batch_id,
        )

    def read(self):
        return self.windows.read()


class CurrentRoles(LiveTable):
    """The current and previous role of each ticket, independent of the order in which entries arrive.

    The state holds three events per ticket: the latest assignment of each of its two most recent roles,
    and its latest close event, which has a null role. Older entries never overwrite them.
    """

    name = "current_roles"
    log_schema = "object_id string, role_id string, at timestamp_ntz"

    def __init__(self, desk: Desk, output: str | None = None):
        super().__init__(desk, output)
        assignment_type = "struct<at: timestamp_ntz, role_id: string>"
        schema = f"object_id string, current {assignment_type}, previous {assignment_type}, closed_at timestamp_ntz"
        self.tickets = KeyedTable(
            self.spark, f"{self.folder}/tickets", schema, ["object_id"]
        )

    def transform(self, stream_df):
        entries_df = with_role_and_user(
            stream_df.where(action_in(CLOSED, *ROLE_ACTIONS))
        )
        return entries_df.where(
            action_in(CLOSED) | F.isnotnull("role_id")
        ).withColumnRenamed("created_at", "at")

    def apply(self, batch_df, batch_id):
        has_role = F.isnotnull("role_id")
        latest_events_df = batch_df.groupBy("object_id", "role_id").agg(
            F.max("at").alias("at")
        )
        updates_df = (
            top_n_per_group(
                latest_events_df,
                ["object_id"],
                [has_role, F.desc("at"), F.desc("role_id")],
                3,
            )
            .groupBy("object_id")
            .agg(
                F.collect_list(F.when(has_role, F.struct("at", "role_id"))).alias(
                    "roles"
                ),
                F.max(F.when(~has_role, F.col("at"))).alias("closed_at"),
            )
        )
        self.tickets.upsert(
            self.tickets.with_stored(updates_df, batch_id)
            .withColumn(
                "roles", F.concat("roles", F.array("stored.current", "stored.previous"))
            )
            .withColumn("current", F.array_max("roles"))
            .withColumn(
                "previous",
                F.array_max(
                    F.filter(
                        "roles", lambda r: r["role_id"] != F.col("current.role_id")
                    )
                ),
            )
            .withColumn("closed_at", F.greatest("closed_at", "stored.closed_at"))
            .where(differs(F.struct(*self.tickets.columns), "stored")),
            batch_id,
        )

    def read(self):
        assigned_df = self.tickets.read().dropna(subset="current")
        return assigned_df.select(
            "object_id",
            "current.role_id",
            F.col("current.at").alias("assigned_at"),
            F.col("previous.role_id").alias("previous_role_id"),
            F.coalesce(F.col("closed_at") >= F.col("current.at"), F.lit(False)).alias(
                "is_closed"
            ),
        )


def stream_role_events(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the journal as a stream, emitting each role assignment exactly once."""
    return RoleEvents(Desk.open(spark, source), output).replay().read()


def stream_role_inflow(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the journal as a stream, counting on-time assignments per role in sliding one-hour windows."""
    return RoleInflow(Desk.open(spark, source), output).replay().read()


def stream_current_role(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the journal as a stream, tracking each ticket's current role and whether it closed since assignment."""
    return CurrentRoles(Desk.open(spark, source), output).replay().read()
