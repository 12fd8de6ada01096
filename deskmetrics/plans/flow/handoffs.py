"""Metrics for ticket handoffs between roles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.times import (
    exact_seconds_between,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from deskmetrics.operators.markov import compute_expected_rewards
from deskmetrics.operators.ordered import LastNonNull
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.roles import (
    build_role_intervals,
    build_role_change_sequences,
)
from deskmetrics.plans.tickets import in_lookback_window, recent_typed_tickets
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source


def role_handoff_matrix(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate handoff counts and time held before handoff by source and target role over the lookback window."""
    desk = Desk.open(spark, source)
    return (
        build_role_intervals(desk, desk["tickets"])
        .where(in_lookback_window(as_of, "next_from"))
        .groupBy(
            F.col("role_id").alias("from_role_id"),
            F.col("next_role_id").alias("to_role_id"),
        )
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("object_id").alias("tickets"),
            F.sum(whole_seconds_between("valid_from", "next_from")).alias(
                "held_seconds"
            ),
        )
        .withColumn(
            "share",
            F.col("handoffs")
            / F.sum("handoffs").over(Window.partitionBy("from_role_id")),
        )
    )


def ticket_bounces(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return recent tickets that were reassigned to a role that previously held them.

    ``ping_pongs`` counts A -> B -> A reassignments, and ``longest_rally`` is the longest consecutive streak of them.
    """
    desk = Desk.open(spark, source)
    is_ping_pong = F.coalesce(
        F.col("previous_role_id") == F.col("next_role_id"), F.lit(False)
    )
    return (
        build_role_change_sequences(desk, recent_typed_tickets(desk, as_of))
        .scan(rally_start=LastNonNull(F.when(~is_ping_pong, F.col("stay_no"))))
        .rows.groupBy("object_id", "ticket_id")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("role_id").alias("distinct_roles"),
            (F.count("*") - F.count_distinct("role_id")).alias("returns"),
            F.count_if(is_ping_pong).alias("ping_pongs"),
            F.max(F.col("stay_no") - F.col("rally_start")).alias("longest_rally"),
        )
        .where(F.col("returns") > 0)
        .drop("object_id")
    )


def expected_handoffs(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the remaining handoffs and hours for a ticket newly assigned to each role.

    Models the histories of recent closed tickets as a Markov chain over roles, with closure as the absorbing state.
    """
    desk = Desk.open(spark, source)
    closed_tickets = recent_typed_tickets(desk, as_of).where(
        F.col("closed_at") < timestamp_ntz_literal(as_of)
    )
    transition_stats = checkpoint(
        build_role_intervals(desk, closed_tickets)
        .groupBy(
            F.col("role_id").alias("state"), F.col("next_role_id").alias("next_state")
        )
        .agg(
            F.count("*").alias("moves"),
            F.sum(exact_seconds_between("valid_from", "valid_to")).alias("seconds"),
        )
    )
    visit_count = F.sum("moves")
    role_stats = transition_stats.groupBy("state").agg(
        visit_count.alias("stays"),
        (
            F.sum(F.when(F.isnull("next_state"), 0).otherwise(F.col("moves")))
            / visit_count
        ).alias("expected_handoffs"),
        (F.sum("seconds").cast("double") / 3_600 / visit_count).alias("expected_hours"),
    )
    probability = (F.col("moves") / F.col("stays")).alias("probability")
    transitions = (
        transition_stats.dropna()
        .join(role_stats, "state")
        .select("state", "next_state", probability)
    )
    expected_rewards = compute_expected_rewards(
        role_stats, transitions, ["expected_handoffs", "expected_hours"]
    )
    return (
        role_stats.select("state", "stays")
        .join(expected_rewards, "state")
        .withColumnRenamed("state", "role_id")
    )
