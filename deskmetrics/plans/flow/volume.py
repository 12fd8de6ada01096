"""Spike detection for daily ticket volume."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.periods import DEFAULT_AS_OF, reporting_date_range
from deskmetrics.sources.desk import Desk, Source


def volume_spikes(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    weeks: int = 8,
    deviations: float = 3,
    min_tickets: int = 5,
) -> DataFrame:
    """Return the days on which an SLA's ticket volume spiked relative to that weekday in the previous ``weeks``.

    Days with no tickets need no gap filling: they add nothing to the sums used to compute the baseline
    mean and standard deviation.
    """
    start_date, end_date = reporting_date_range(as_of)
    created_date = F.to_date("created_at")
    ticket_count = F.col("tickets")
    window = (
        Window.partitionBy("sla_id", F.weekday("date"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7 * weeks, -7)
    )
    decimal_count = ticket_count.cast("decimal(12,0)")
    total, sum_squares = (
        F.coalesce(F.sum(col).over(window), F.lit(0))
        for col in (decimal_count, decimal_count * decimal_count)
    )
    return (
        Desk.open(spark, source)["tickets"]
        .where(created_date.between(start_date - timedelta(weeks=weeks), end_date))
        .groupBy("sla_id", created_date.alias("date"))
        .agg(F.count("*").alias("tickets"))
        .withColumns(
            {
                "baseline_mean": total.cast("double") / weeks,
                "baseline_sd": F.sqrt(sum_squares * weeks - total * total) / weeks,
            }
        )
        .where((F.col("date") >= start_date) & (ticket_count >= min_tickets))
        .where(
            ticket_count > F.col("baseline_mean") + deviations * F.col("baseline_sd")
        )
    )
