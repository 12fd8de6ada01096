"""Graph analysis of ticket handovers and collaboration between agents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.graphs import page_rank, propagate_labels
from deskmetrics.operators.ordered import Lag, build_ordered_groups
from deskmetrics.operators.overlap import find_overlapping_members
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.entries import participating_users
from deskmetrics.plans.history.interactions import (
    get_ticket_interactions,
    get_typed_ticket_ids,
)
from deskmetrics.sources.desk import Desk, Source


def agent_handovers(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count handovers (consecutive interactions on a ticket by different users) per ordered user pair."""
    desk = Desk.open(spark, source)
    return (
        get_ticket_interactions(desk, get_typed_ticket_ids(desk), as_of)
        .scan(from_user_id=Lag("creator_id"))
        .rows.where(F.col("from_user_id") != F.col("creator_id"))
        .groupBy("from_user_id", F.col("creator_id").alias("to_user_id"))
        .agg(
            F.count("*").alias("handovers"),
            F.count_distinct("object_id").alias("tickets"),
            F.max("created_at").alias("last_at"),
        )
    )


def agent_handover_rank(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    iterations: int = 20,
) -> DataFrame:
    """Score agents by direct and indirect incoming handovers, using weighted PageRank."""
    return page_rank(
        _build_handover_edges(spark, source, as_of), iterations
    ).withColumnRenamed("node", "user_id")


def agent_communities(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    iterations: int = 10,
) -> DataFrame:
    """Detect agent communities using label propagation on the handover graph."""
    labels = propagate_labels(
        _build_handover_edges(spark, source, as_of), iterations
    ).toDF("user_id", "community_id")
    community_sizes = labels.groupBy("community_id").agg(
        F.count("*").alias("community_size")
    )
    labels_with_size = (
        build_ordered_groups(labels, ["community_id"], ["user_id"])
        .join(community_sizes)
        .rows
    )
    return labels_with_size.select("user_id", "community_id", "community_size")


def agent_shared_tickets(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Return user pairs with at least ``min_shared`` tickets in common, and their Jaccard similarity."""
    participants = participating_users(spark, source).dropna().toDF("group", "member")
    shared_count = F.col("shared")
    return find_overlapping_members(participants, min_shared).select(
        F.col("member_a").alias("user_a"),
        F.col("member_b").alias("user_b"),
        shared_count.alias("shared_tickets"),
        (shared_count / (F.col("groups_a") + F.col("groups_b") - shared_count)).alias(
            "overlap"
        ),
    )


def _build_handover_edges(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    handovers = agent_handovers(spark, source, as_of)
    return handovers.select("from_user_id", "to_user_id", "handovers").toDF(
        "src", "dst", "weight"
    )
