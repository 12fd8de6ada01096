"""Find the time ranges that must be refetched because no complete run covers them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import flag
from deskmetrics.functions.times import timestamp_ntz_literal, truncate_to_month
from deskmetrics.operators.ordered import NextNonNull, RunningSum, build_ordered_groups
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.extract.paging import Extract
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Source


def extract_refetch_plan(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the gaps that no complete run covers between each saved query's earliest window and ``as_of``.

    A run's window is capped at its fetch time. The run is complete if pagination ended at an empty page with no
    records after it. Each gap includes the number of overlapping incomplete runs and the id of the latest one.
    """
    extract = Extract.open(spark, source)
    runs = checkpoint(
        extract.runs.join(extract.metrics(), "run_id")
        .withColumn(
            "range_end", F.greatest("range_start", F.least("range_end", "refreshed_at"))
        )
        .withColumn(
            "covers",
            flag((F.col("stop_reason") == "empty") & (F.col("rows_unread") == 0)),
        )
    )
    gaps = _find_coverage_gaps(runs, as_of).withColumn(
        "month", _explode_months("gap_start", "gap_end")
    )

    # Bin the range join by month so that no join key holds all runs of a query.
    # Each run and gap pair is counted only in the first month of its overlap.
    incomplete_runs = runs.where("covers = 0 AND range_start < range_end")
    incomplete_runs = incomplete_runs.withColumn(
        "month", _explode_months("range_start", "range_end")
    )
    overlap_start = F.greatest("gap_start", "range_start")
    is_first_overlap = (overlap_start < F.least("gap_end", "range_end")) & (
        truncate_to_month(overlap_start) == F.col("month")
    )
    overlapping_run = F.when(
        is_first_overlap & F.isnotnull("run_id"), F.struct("refreshed_at", "run_id")
    )
    return (
        gaps.join(incomplete_runs, ["data_query_id", "month"], "left")
        .groupBy("data_query_id", "gap_start", "gap_end")
        .agg(
            F.count(overlapping_run).alias("incomplete_runs"),
            F.max(overlapping_run)["run_id"].alias("last_run_id"),
        )
    )


def _find_coverage_gaps(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Find the intervals in which a query's running count of covering runs is zero, using a sweep line."""
    boundaries = runs.where("covers = 1 AND range_start < range_end").selectExpr(
        "data_query_id",
        "stack(2, range_start, 1, range_end, -1) AS (gap_start, change)",
    )
    earliest_starts = runs.groupBy("data_query_id").agg(F.min("range_start"), F.lit(0))
    deltas = (
        boundaries.union(earliest_starts)
        .groupBy("data_query_id", "gap_start")
        .agg(F.sum("change").alias("change"))
    )
    return (
        build_ordered_groups(checkpoint(deltas), ["data_query_id"], ["gap_start"])
        .scan(covering=RunningSum("change"), next_change=NextNonNull("gap_start"))
        .rows.withColumn(
            "gap_end", F.least("next_change", timestamp_ntz_literal(as_of))
        )
        .where("covering = 0 AND gap_start < gap_end")
        .select("data_query_id", "gap_start", "gap_end")
    )


def _explode_months(start: str, end: str) -> Column:
    return F.explode(
        F.sequence(
            truncate_to_month(start), truncate_to_month(end), F.expr("INTERVAL 1 MONTH")
        )
    )
