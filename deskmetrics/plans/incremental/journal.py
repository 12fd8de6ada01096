"""Tables loaded incrementally from numbered journal batches (deliveries)."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.codes import ROLE_ACTIONS
from deskmetrics.functions.columns import differs, flag
from deskmetrics.functions.times import truncate_to_month
from deskmetrics.operators.ordered import build_ordered_groups
from deskmetrics.operators.skew import find_hot_groups
from deskmetrics.periods import DEFAULT_AS_OF, months_before
from deskmetrics.plans.agents.activity import current_roles
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.plans.history.interactions import (
    INTERACTION_KEYS,
    filter_manual_entries,
)
from deskmetrics.plans.kpis.first_level import (
    FIRST_LEVEL_FLAGS,
    FIRST_ROLE_TYPE,
    first_level_flags,
    get_relevant_assignments,
    role_summary_aggs,
)
from deskmetrics.plans.tickets import get_kpi_eligible_tickets
from deskmetrics.session import checkpoint, resolve_output_folder
from deskmetrics.sources.deliveries import split_by_cutoffs
from deskmetrics.sources.desk import SCHEMAS, Desk, Source
from deskmetrics.sources.stored import BatchTable, KeyedTable

START_OF_YEAR = DEFAULT_AS_OF.replace(month=1, day=1)
LAST_QUARTER = months_before(DEFAULT_AS_OF, 3)

# About 100 MB of decoded entries, small enough for a task to sort in memory.
ENTRIES_PER_TASK = 500_000


class DecodedJournal:
    """The deduplicated journal with role and user IDs extracted, partitioned by entry month."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """entry_id bigint, object_id string, created_at timestamp_ntz, creator_id string, action_code int,
            role_id string, user_id string, month date"""
        self.table = BatchTable(
            spark, f"{folder}/decoded_journal", schema, partition_by=["month"]
        )
        schema = "created_at timestamp_ntz, entry_id bigint"
        self._seen = KeyedTable(
            spark, f"{folder}/decoded_entries", schema, ["created_at", "entry_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append entries not yet stored. Duplicates share a timestamp, so only the batch's months are scanned."""
        self._seen.check_order(batch_id)
        if not self.table.has(batch_id):
            self.table.append(
                self._new_entries(batch_df, batch_id), batch_id, arranged=True
            )
        self._seen.upsert(
            self.table.read([batch_id]).select(*self._seen.keys), batch_id
        )

    def read(self) -> DataFrame:
        """Return all entries, with ``delivery`` set to the ID of the batch that first loaded each one."""
        return self.table.read().drop("month").withColumnRenamed("batch", "delivery")

    def _new_entries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within the batch and against stored keys, and cluster by month, in one shuffle and sort.

        Map-side deduplication runs first only if a hot key has enough duplicates to overload a task.
        """
        keys = self._seen.keys
        columns = self.table.columns
        partition_cols = {"month": truncate_to_month("created_at")}
        batch_df = batch_df.dropna(subset=keys).withColumns(partition_cols)
        entries = with_role_and_user(batch_df).select(
            *columns, F.lit(False).alias("is_stored")
        )
        if find_hot_groups(batch_df, ["entry_id"], []):
            entries = entries.distinct()
        stored_keys = self._seen.read(
            batch_id - 1, among=batch_df.select(*keys).distinct()
        )
        combined = entries.unionByName(
            stored_keys.withColumns(partition_cols | {"is_stored": F.lit(True)}),
            allowMissingColumns=True,
        )

        value_cols = [name for name in columns if name not in ("month", *keys)]
        dedup_window = Window.partitionBy("month", "task", *keys).orderBy(
            F.desc("is_stored"), *value_cols
        )
        is_first = differs(
            F.struct(*value_cols), F.lag(F.struct(*value_cols)).over(dedup_window)
        )
        is_new = is_first & ~F.first("is_stored").over(dedup_window)
        return (
            _repartition_by_month(combined, batch_df)
            .withColumn("is_new", is_new)
            .where("is_new")
        )


class FirstLevelFlags:
    """Per-ticket first-level flags, stored with the two state columns needed to update them incrementally."""

    def __init__(self, desk: Desk, folder: str, as_of: datetime):
        self.desk = desk
        self.as_of = as_of
        schema = f"""ticket_id string, is_closed int, is_created_for_fls int, is_fls_resolution int, is_escalated int,
            changed_in int, first_role {FIRST_ROLE_TYPE}, has_non_fls_history int"""
        self.table = KeyedTable(
            desk.spark, f"{folder}/first_level_flags", schema, ["ticket_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the tickets affected by the batch, without rereading earlier journal batches."""
        if self.table.has(batch_id):
            return
        summaries = (
            get_relevant_assignments(self.desk, batch_df)
            .groupBy("object_id")
            .agg(*role_summary_aggs())
        )
        tickets = get_kpi_eligible_tickets(self.desk, self.as_of).select(
            "object_id", "ticket_id", "is_closed"
        )
        flag_cols = ("is_closed", *FIRST_LEVEL_FLAGS)
        has_changed = differs(
            F.array(*flag_cols), F.array(*(f"stored.{name}" for name in flag_cols))
        )
        self.table.upsert(
            self.table.with_stored(tickets.join(summaries, "object_id"), batch_id)
            .withColumn("first_role", F.least("first_role", "stored.first_role"))
            .withColumn(
                "has_non_fls_history",
                F.greatest("has_non_fls_history", "stored.has_non_fls_history"),
            )
            .withColumns(first_level_flags())
            .withColumn(
                "changed_in",
                F.when(has_changed, batch_id).otherwise(F.col("stored.changed_in")),
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current flags and the ID of the last batch that changed them."""
        return self.table.read().drop("first_role", "has_non_fls_history")


class DailyAgentCounts:
    """The daily interaction counts of ``active_agents``, maintained incrementally with additions and retractions.

    State tables hold each ticket's latest assignment timestamp and the interactions that are counted or
    pending their ticket's first assignment. The timestamp never decreases, so interactions that predate it
    are evicted. Each batch reads stored interactions only for the tickets it contains.
    """

    KEYS = ("date", "user_id", "role_id")

    def __init__(self, desk: Desk, folder: str, as_of: datetime):
        self.desk = desk
        self.as_of = as_of
        self.counts = KeyedTable(
            desk.spark,
            f"{folder}/daily_agent_counts",
            "date date, user_id string, role_id string, journal_interactions bigint, previous_count bigint",
            self.KEYS,
        )
        self._assigned = KeyedTable(
            desk.spark,
            f"{folder}/last_assignments",
            "object_id string, role_id string, since timestamp_ntz, previously_since timestamp_ntz",
            ["object_id"],
        )
        self._interactions = KeyedTable(
            desk.spark,
            f"{folder}/interactions",
            "object_id string, created_at timestamp_ntz, creator_id string, role_id string, change int",
            INTERACTION_KEYS,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count the batch's new interactions and retract those invalidated by its role assignments."""
        if self.counts.has(batch_id):
            return
        affected_tickets = self._advance_assignments(batch_df, batch_id)
        is_counted = flag(F.col("created_at") >= F.col("since"))
        was_counted = flag(F.col("created_at") >= F.col("previously_since"))
        columns = (*INTERACTION_KEYS, "role_id", "since")

        entries = filter_manual_entries(batch_df, self.as_of).select(*INTERACTION_KEYS)
        incoming = (
            build_ordered_groups(entries, ["object_id"], ["created_at", "creator_id"])
            .distinct()
            .join(affected_tickets)
            .rows
        )
        incoming_with_stored = self._interactions.with_stored(
            incoming.where(F.isnull("since") | (is_counted == 1)), batch_id
        )
        inserts = incoming_with_stored.where(F.isnull("stored")).select(
            *columns, is_counted.alias("change")
        )

        reassigned_tickets = affected_tickets.where(
            differs("since", "previously_since")
        ).drop("role_id")
        existing = checkpoint(
            self._interactions.read(
                batch_id - 1, among=reassigned_tickets.select("object_id")
            )
        )
        updates = (
            build_ordered_groups(existing, ["object_id"], ["created_at", "creator_id"])
            .join(reassigned_tickets)
            .rows
        )
        changes = inserts.union(updates.select(*columns, is_counted - was_counted))
        self._interactions.upsert(
            changes, batch_id, deleted=F.col("created_at") < F.col("since")
        )

        key_cols = (
            F.to_date("created_at").alias("date"),
            F.col("creator_id").alias("user_id"),
            "role_id",
        )
        self._add_to_counts(
            self._interactions.changes(batch_id).select(*key_cols, "change"), batch_id
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows that a batch inserted, updated or deleted, with their old and new counts."""
        change_type = (
            F.when(F.isnull("previous_count"), "insert")
            .when(F.col("deleted"), "delete")
            .otherwise("update")
        )
        return self.counts.changes(batch_id).select(
            *self.KEYS,
            change_type.alias("change"),
            F.col("previous_count").alias("old_count"),
            F.col("journal_interactions").alias("new_count"),
        )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.counts.read().drop("previous_count")

    def _advance_assignments(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        last_assigned_at = F.max(F.when(action_in(*ROLE_ACTIONS), F.col("created_at")))
        tickets = batch_df.groupBy("object_id").agg(last_assigned_at.alias("since"))
        timestamp_cols = {
            "since": F.greatest("since", "stored.since"),
            "previously_since": F.col("stored.since"),
        }
        tickets_with_stored = self._assigned.with_stored(
            tickets.join(current_roles(self.desk), "object_id"), batch_id
        )
        self._assigned.upsert(tickets_with_stored.withColumns(timestamp_cols), batch_id)
        return self._assigned.changes(batch_id)

    def _add_to_counts(self, changes: DataFrame, batch_id: int) -> None:
        deltas = (
            changes.groupBy(*self.KEYS)
            .agg(F.sum("change").alias("change"))
            .where(F.col("change") != 0)
        )
        old_count = F.col("stored.journal_interactions")
        new_count = F.nullifzero(F.zeroifnull(old_count) + F.col("change"))
        count_cols = {"previous_count": old_count, "journal_interactions": new_count}
        self.counts.upsert(
            self.counts.with_stored(deltas, batch_id).withColumns(count_cols),
            batch_id,
            deleted=new_count.isNull(),
        )


def journal_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[datetime] = (LAST_QUARTER,),
    overlap: timedelta = timedelta(days=7),
) -> DataFrame:
    """Deduplicate overlapping journal batches and load them into ``<output>/decoded_journal``.

    The journal is split into batches by export timestamp at ``cutoffs``, each overlapping the previous
    one by ``overlap``. Downstream jobs can read the table without parsing any XML.
    """
    folder = resolve_output_folder(spark, output)
    journal = DecodedJournal(spark, folder)
    staging_table = BatchTable(
        spark, f"{folder}/journal_deliveries", SCHEMAS["ticket_journal"]
    )
    batches = split_by_cutoffs(
        Desk.open(spark, source)["ticket_journal"], "exported_at", cutoffs, overlap
    )
    for batch_id, batch_df in enumerate(batches, start=1):
        staging_table.append(batch_df, batch_id)
        journal.apply(staging_table.read([batch_id]), batch_id)
    return journal.read()


def incremental_ticket_flags(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    cutoffs: Sequence[datetime] = (START_OF_YEAR, LAST_QUARTER),
) -> DataFrame:
    """Incrementally update ``<output>/first_level_flags`` from journal batches split at ``cutoffs``."""
    desk = Desk.open(spark, source)
    flags = FirstLevelFlags(desk, resolve_output_folder(spark, output), as_of)
    for batch_id, batch_df in enumerate(
        split_by_cutoffs(desk["ticket_journal"], "exported_at", cutoffs), start=1
    ):
        flags.apply(batch_df, batch_id)
    return flags.read()


def incremental_active_agents(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    cutoff: datetime = LAST_QUARTER,
) -> DataFrame:
    """Store the daily agent counts as of ``cutoff``, apply the rows exported since, and return the changes."""
    desk = Desk.open(spark, source)
    counts = DailyAgentCounts(desk, resolve_output_folder(spark, output), as_of)
    initial_batch, incremental_batch = split_by_cutoffs(
        desk["ticket_journal"], "exported_at", [cutoff]
    )
    counts.apply(initial_batch, 1)
    counts.apply(incremental_batch, 2)
    return counts.changes(2)


def _repartition_by_month(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Repartition ``df`` by a new ``task`` column, allocating tasks by each month's share of ``batch_df``.

    Small months share a task and large months span several, regardless of the shuffle partition count. Blocks of
    1,024 IDs are colocated, since adjacent entries often reference the same tickets and compress better together.
    """
    total_rows = max(batch_df.count(), 1)
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        total_rows // ENTRIES_PER_TASK + 1,
    )
    month_offset = F.sum("count").over(Window.orderBy("month")) - F.col("count")
    month_counts = batch_df.groupBy("month").count().withColumn("earlier", month_offset)
    row_offset = F.col("earlier") + F.pmod(
        F.xxhash64(F.shiftright("entry_id", 10)), F.col("count")
    )
    task_id = (row_offset * num_tasks / total_rows).cast("int").alias("task")
    return (
        df.join(F.broadcast(month_counts), "month")
        .select(*df.columns, task_id)
        .repartitionById(num_tasks, "task")
    )
