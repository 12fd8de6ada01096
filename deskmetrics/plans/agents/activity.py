"""Agent interaction metrics by day and role."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.codes import ROLE_ACTIONS
from deskmetrics.functions.times import truncate_to_month
from deskmetrics.operators.asof import asof_join
from deskmetrics.operators.daily import fill_missing_dates, running_total
from deskmetrics.operators.ranking import top_n_per_group
from deskmetrics.periods import DEFAULT_AS_OF, reporting_date_range
from deskmetrics.plans.history.entries import action_in
from deskmetrics.plans.history.interactions import (
    INTERACTION_KEYS,
    get_ticket_interactions,
    filter_manual_entries,
    get_typed_ticket_ids,
)
from deskmetrics.plans.history.roles import get_role_assignments
from deskmetrics.plans.tickets import is_typed
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import replace_table

HEADCOUNT_WINDOW_DAYS = (1, 7, 28)

# Sketches of 2**14 registers take about 16 kB and have a standard error of 0.8 %.
SKETCH_PRECISION = 14


def active_agents(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count interactions by day, user and the ticket's current role, sorted by date descending.

    Only interactions since the ticket's last role assignment count, as earlier ones may have happened
    under another role. :func:`active_agents_full_history` attributes those as well.
    """
    return _count_daily_by_current_role(Desk.open(spark, source), as_of).orderBy(
        F.desc("date"), "user_id", "role_id"
    )


def active_agents_full_history(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count interactions by day, user and the role assigned to the ticket at the time of the interaction."""
    desk = Desk.open(spark, source)
    return _count_daily(
        interactions_with_role(
            desk, get_role_assignments(desk["ticket_journal"]), as_of
        )
    )


def interactions_with_role(
    desk: Desk, assignments: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the ``role_id`` in effect at each interaction with an as-of join, dropping rows without a role.

    A ticket with no role in its journal falls back to its current role, effective from its creation.
    """
    valid_assignments = assignments.dropna().withColumnRenamed(
        "valid_from", "created_at"
    )
    interactions = filter_manual_entries(desk["ticket_journal"], as_of).select(
        *INTERACTION_KEYS
    )
    tickets = (
        desk["tickets"].where(is_typed()).withColumnRenamed("created_at", "opened_at")
    )
    joined = (
        asof_join(
            interactions,
            valid_assignments,
            ["object_id"],
            "created_at",
            hot=desk.busy_tickets,
        )
        .join(tickets)
        .rows
    )
    fallback_role = F.when(
        F.isnull("opposite") & (F.col("created_at") >= F.col("opened_at")),
        F.col("recipient_role_id"),
    )
    return joined.select(
        *INTERACTION_KEYS, F.coalesce("match.role_id", fallback_role).alias("role_id")
    ).dropna(subset="role_id")


def current_roles(desk: Desk) -> DataFrame:
    """Return the ``object_id`` and current ``role_id`` of each typed ticket that has a role."""
    return (
        desk["tickets"]
        .where(is_typed())
        .select("object_id", F.col("recipient_role_id").alias("role_id"))
        .dropna()
    )


def last_assignments(desk: Desk) -> DataFrame:
    """Return each ticket's latest role assignment timestamp as ``since``, without reading journal payloads."""
    assignments = desk["ticket_journal"].where(action_in(*ROLE_ACTIONS))
    return assignments.groupBy("object_id").agg(F.max("created_at").alias("since"))


def rolling_active_agents(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute exact distinct agent counts per role and day over trailing 1-, 7- and 28-day windows.

    Each active day emits a +1 delta, then a -1 when it leaves the window or the agent is next active,
    whichever is first. Headcounts are the running sum of the deltas, which avoids exploding each row 28 times.
    """
    count_columns = {
        window_days: f"agents_{window_days}d" for window_days in HEADCOUNT_WINDOW_DAYS
    }

    def build_delta(day, delta_by_window: dict[int, int], interactions):
        counts = (
            F.lit(delta_by_window.get(window_days, 0)).alias(name)
            for window_days, name in count_columns.items()
        )
        return F.struct(
            day.alias("date"),
            *counts,
            interactions.cast("bigint").alias("interactions"),
        )

    increment = build_delta(
        F.col("date"), dict.fromkeys(count_columns, 1), F.col("journal_interactions")
    )
    decrements = [
        build_delta(
            F.least(F.date_add("date", window_days), "next_date"),
            {window_days: -1},
            F.lit(0),
        )
        for window_days in count_columns
    ]
    daily_deltas = (
        _count_daily_by_current_role(Desk.open(spark, source), as_of)
        .withColumn(
            "next_date",
            F.lead("date").over(
                Window.partitionBy("role_id", "user_id").orderBy("date")
            ),
        )
        .select("role_id", F.inline(F.array(increment, *decrements)))
        .groupBy("role_id", "date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*count_columns.values(), "interactions")
            )
        )
    )
    return fill_missing_dates(
        daily_deltas, ["role_id"], *reporting_date_range(as_of)
    ).select(
        "role_id",
        "date",
        *(
            running_total(name, ["role_id"]).alias(name)
            for name in count_columns.values()
        ),
        running_total("interactions", ["role_id"], days=28).alias("interactions_28d"),
    )


def top_agents_per_role(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` agents by interaction count per role and month, with their share of the role's total."""
    desk = Desk.open(spark, source)
    group_keys = ["month", "role_id"]
    monthly_counts = (
        interactions_with_role(
            desk, get_role_assignments(desk["ticket_journal"]), as_of
        )
        .groupBy(
            truncate_to_month("created_at").alias("month"),
            "role_id",
            F.col("creator_id").alias("user_id"),
        )
        .agg(F.count("*").alias("interactions"))
    )
    totals = monthly_counts.groupBy(*group_keys).agg(
        F.sum("interactions").alias("total")
    )
    return (
        top_n_per_group(
            monthly_counts, group_keys, [F.desc("interactions"), "user_id"], top_n
        )
        .join(totals, group_keys)
        .select(
            *group_keys,
            "place",
            "user_id",
            "interactions",
            (F.col("interactions") / F.col("total")).alias("share"),
        )
    )


def approx_active_agents(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct agent and ticket counts per day, month and year.

    Daily HyperLogLog sketches are written to ``<output>/daily_activity_sketches``. All periods are
    derived from that table alone, so adding a period does not require rescanning the journal.
    """
    desk = Desk.open(spark, source)
    daily_sketches = (
        get_ticket_interactions(desk, get_typed_ticket_ids(desk), as_of)
        .rows.groupBy(F.to_date("created_at").alias("date"))
        .agg(
            F.count("*").alias("interactions"),
            F.hll_sketch_agg("creator_id", SKETCH_PRECISION).alias("agents"),
            F.hll_sketch_agg("object_id", SKETCH_PRECISION).alias("tickets"),
        )
    )
    return activity_by_period(
        replace_table(
            daily_sketches,
            resolve_output_folder(spark, output),
            "daily_activity_sketches",
        )
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Merge stored daily sketches into estimates for every day, month and year."""
    period_starts = {
        "day": F.col("date"),
        "month": F.trunc("date", "month"),
        "year": F.trunc("date", "year"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("interactions").alias("interactions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("agents", "tickets")
            ),
        )
    )


def _count_daily_by_current_role(desk: Desk, as_of: datetime) -> DataFrame:
    interactions = get_ticket_interactions(
        desk, current_roles(desk).join(last_assignments(desk), "object_id"), as_of
    ).rows
    return _count_daily(interactions.where(F.col("created_at") >= F.col("since")))


def _count_daily(interactions: DataFrame) -> DataFrame:
    day = F.to_date("created_at").alias("date")
    user = F.col("creator_id").alias("user_id")
    return interactions.groupBy(day, user, "role_id").agg(
        F.count("*").alias("journal_interactions")
    )
