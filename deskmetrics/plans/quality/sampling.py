"""Ticket sampling for manual quality review."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import timestamp_ntz_literal, truncate_to_month
from deskmetrics.operators.ranking import top_n_per_group
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.tickets import in_lookback_window, is_typed
from deskmetrics.sources.desk import Desk, Source


def ticket_review_sample(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    per_stratum: int = 5,
) -> DataFrame:
    """Return a deterministic sample of tickets closed in the lookback window, stratified by role and month.

    Tickets are ranked by the SHA-256 hash of their id, so every run selects the same ones. ``weight`` is the
    number of tickets that each sampled ticket represents.
    """
    stratum = F.struct(
        F.col("recipient_role_id").alias("role_id"),
        truncate_to_month("closed_at").alias("month"),
    )
    closed_tickets = (
        Desk.open(spark, source)["tickets"]
        .where(
            is_typed()
            & in_lookback_window(as_of, "closed_at")
            & (F.col("closed_at") < timestamp_ntz_literal(as_of))
        )
        .select("ticket_id", stratum.alias("stratum"))
    )
    stratum_sizes = closed_tickets.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    sample = top_n_per_group(
        closed_tickets, ["stratum"], [F.sha2("ticket_id", 256)], per_stratum
    )
    return sample.join(stratum_sizes, "stratum").select(
        "ticket_id", "stratum.*", "stratum_size", weight.alias("weight")
    )
