"""Operators for daily time series with at most one row per group and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName


def fill_missing_dates(
    df: DataFrame, keys: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Add zero-filled rows so each group has every ``date`` from ``start_date`` through ``end_date``.

    Rows before the range are kept so that running totals include them. Rows after the range or with a
    null date are dropped, but their group still appears in the output.
    """
    measures = [name for name in df.columns if name not in (*keys, "date")]
    range_start = F.lit(start_date)
    range_end = F.lit(end_date)
    date_col = F.col("date")
    window = Window.partitionBy(*keys).orderBy("date")
    gap_start = F.greatest(F.date_add(F.lag(date_col).over(window), 1), range_start)
    gap_end = F.when(F.lead(date_col).over(window).isNull(), range_end).otherwise(
        F.least(date_col, range_end)
    )
    dates = F.when(
        F.col("_from") <= F.col("_to"), F.sequence("_from", "_to")
    ).otherwise(F.array())
    return (
        df.withColumn("date", F.coalesce(date_col, F.date_add(range_end, 1)))
        .withColumns({"_from": gap_start, "_to": gap_end})
        .withColumn(
            "_day",
            F.explode(
                F.when(
                    date_col < range_start, F.array_prepend(dates, date_col)
                ).otherwise(dates)
            ),
        )
        .select(
            *keys,
            F.col("_day").alias("date"),
            *(
                F.when(F.col("_day") == date_col, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def running_total(
    measure: ColumnOrName, keys: Sequence[str], days: int | None = None
) -> Column:
    """Return the cumulative sum of ``measure`` by date within each group, or a rolling sum over the last ``days``."""
    frame_start = Window.unboundedPreceding if days is None else 1 - days
    return F.sum(measure).over(
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("date"))
        .rangeBetween(frame_start, 0)
    )
