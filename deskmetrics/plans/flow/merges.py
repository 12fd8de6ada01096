"""Group tickets that were merged together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import MERGES
from deskmetrics.functions.columns import evaluate_once
from deskmetrics.functions.payloads import extract_fragment_guid, extract_fragment_texts
from deskmetrics.operators.graphs import connected_components
from deskmetrics.operators.ordered import build_ordered_groups
from deskmetrics.operators.skew import find_hot_groups
from deskmetrics.plans.history.entries import action_in
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source


def merged_ticket_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve merges transitively and return each merged ticket with its group's oldest ticket and size."""
    desk = Desk.open(spark, source)
    components = connected_components(_get_merge_edges(desk)).withColumnRenamed(
        "node", "ticket_id"
    )
    members = checkpoint(
        components.join(desk["tickets"].select("ticket_id", "created_at"), "ticket_id")
    )
    group_stats = members.groupBy("component").agg(
        F.min(F.struct("created_at", "ticket_id"))["ticket_id"].alias(
            "master_ticket_id"
        ),
        F.count("*").alias("group_size"),
    )
    joined = (
        build_ordered_groups(members, ["component"], ["ticket_id"])
        .join(group_stats)
        .rows
    )
    return joined.select("ticket_id", "master_ticket_id", "group_size")


def _get_merge_edges(desk: Desk) -> DataFrame:
    """Return the ``src`` and ``dst`` ticket ids of every merge where both tickets still exist."""
    merges = checkpoint(
        desk["ticket_journal"]
        .where(action_in(*MERGES))
        .select(
            "object_id",
            evaluate_once(extract_fragment_texts("payload")).alias("fragments"),
        )
        .select("object_id", extract_fragment_guid("fragments", 1).alias("dst"))
        .dropna()
        .distinct()
    )
    tickets = desk["tickets"]
    sources = tickets.select("object_id", F.col("ticket_id").alias("src"))
    edges = build_ordered_groups(merges, ["object_id"], ["dst"]).join(sources).rows
    skewed_targets = find_hot_groups(merges, ["dst"], ["object_id"])
    targets = tickets.select(F.col("ticket_id").alias("dst"))
    return (
        build_ordered_groups(edges, ["dst"], ["object_id"], skewed_targets)
        .join(targets)
        .rows.select("src", "dst")
    )
