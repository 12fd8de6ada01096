"""Process mining on the journal: ticket action sequences and transitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import whole_seconds_between
from deskmetrics.operators.ordered import Lag, build_ordered_groups
from deskmetrics.operators.ranking import exact_percentiles
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.tickets import recent_typed_tickets
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source

_ENTRY_ORDER = ["created_at", "entry_id"]


def process_variants(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group recent tickets by process variant: action codes ordered by first occurrence, e.g. ``1>7>11>8``."""
    desk = Desk.open(spark, source)
    first_occurrences = F.sort_array(F.collect_list(F.struct("first", "action_code")))
    ticket_variants = (
        _entries(desk)
        .distinct()
        .groupBy("object_id", "action_code")
        .agg(
            F.min(F.struct(*_ENTRY_ORDER)).alias("first"), F.count("*").alias("entries")
        )
        .groupBy("object_id")
        .agg(
            F.array_join(
                first_occurrences["action_code"].cast("array<string>"), ">"
            ).alias("variant"),
            F.sum("entries").alias("entries"),
        )
    )
    variant_counts = checkpoint(
        ticket_variants.join(recent_typed_tickets(desk, as_of), "object_id")
        .groupBy("variant")
        .agg(
            F.count("*").alias("tickets"),
            F.sum("entries").alias("entries"),
            F.count("closed_at").alias("closed"),
        )
    )
    (total_tickets,) = variant_counts.agg(F.sum("tickets")).first()
    return variant_counts.withColumn("share", F.col("tickets") / F.lit(total_tickets))


def action_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return transition and ticket counts, and the total and median wait, for each pair of consecutive actions."""
    transition_keys = ["from_action", "to_action"]
    counts = checkpoint(
        build_ordered_groups(
            _entries(Desk.open(spark, source)), ["object_id"], _ENTRY_ORDER
        )
        .distinct()
        .scan(from_action=Lag("action_code"), previous_at=Lag("created_at"))
        .rows.dropna(subset="from_action")
        .withColumns(
            {
                "to_action": F.col("action_code"),
                "wait": whole_seconds_between("previous_at", "created_at"),
            }
        )
        .groupingSets(
            [[*transition_keys, "object_id"], [*transition_keys, "wait"]],
            *transition_keys,
            "object_id",
            "wait",
        )
        .count()
    )
    ticket_counts = (
        counts.dropna(subset="object_id")
        .groupBy(*transition_keys)
        .agg(F.count("*").alias("tickets"))
    )
    wait_stats = exact_percentiles(
        counts.dropna(subset="wait").drop("object_id"),
        transition_keys,
        value="wait",
        count="count",
        percents={"median_wait_seconds": 50},
        bin_width=86_400,
        aggregates=[
            F.expr("sum(count) AS transitions"),
            F.expr("sum(count * wait) AS total_wait_seconds"),
        ],
    )
    summary = wait_stats.join(ticket_counts, transition_keys)
    return summary.select(
        *transition_keys,
        "transitions",
        "tickets",
        "total_wait_seconds",
        "median_wait_seconds",
    )


def _entries(desk: Desk) -> DataFrame:
    return desk["ticket_journal"].select("object_id", *_ENTRY_ORDER, "action_code")
