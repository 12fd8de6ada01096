"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import iso_weekday
from deskmetrics.periods import CALENDAR_END, CALENDAR_START
from deskmetrics.sources.stored import replace_table


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day in ``[start, end]``: zero-based ``day_index``, ``date`` and ``weekday`` (Monday = 1)."""
    days = spark.range((end - start).days + 1).select(
        F.col("id").cast("int").alias("day_index")
    )
    return days.withColumn("date", F.date_add(F.lit(start), "day_index")).withColumn(
        "weekday", iso_weekday("date")
    )


def install_calendar(
    spark: SparkSession,
    output: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Write the calendar to ``<output>/calendar`` for reporting tools. The jobs do not depend on this table."""
    return replace_table(build_calendar(spark, start, end), output, "calendar")
