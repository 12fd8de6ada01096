"""Forecast ticket volume for the coming weeks."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.operators.daily import fill_missing_dates
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.sources.desk import Desk, Source

YEAR_DAYS = 364
RECENT_DAYS = 56
HORIZON_DAYS = 28
SEASON_YEARS = 3

# The seasonal factor is smoothed towards 1 by adding this many tickets per day, then clamped to these bounds.
SEASON_DAMPING = 5.0
SEASON_BOUNDS = (0.75, 1.33)


def ticket_volume_forecast(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return forecast and actual daily arrivals per priority for the four weeks before ``as_of``.

    The forecast uses only data from before that period, so the result is a backtest.
    """
    start = as_of.date() - timedelta(days=HORIZON_DAYS)
    tickets = Desk.open(spark, source)["tickets"]
    daily_counts = tickets.groupBy(
        "priority", F.to_date("created_at").alias("date")
    ).agg(F.count("*").alias("actual"))
    forecast = forecast_arrivals(daily_counts, start).alias("forecast")
    actual = daily_counts.alias("actual")
    join_condition = F.equal_null("forecast.priority", "actual.priority") & (
        F.col("forecast.date") == F.col("actual.date")
    )
    return forecast.join(actual, join_condition, "left").select(
        "forecast.priority",
        "forecast.date",
        F.zeroifnull("actual.actual").alias("actual"),
        "forecast.forecast",
    )


def forecast_arrivals(daily_counts: DataFrame, start: date) -> DataFrame:
    """Compute a daily ``forecast`` per priority for the four weeks from ``start``, given daily ``actual`` counts.

    The expected count is the desk's average volume over the last eight weeks, times a seasonal factor from
    the same period in previous years, times the weekday and priority shares over the last year. Spikes from
    outages are clipped first. The forecast is the median of a Poisson distribution with that mean, which
    minimises the expected absolute error.
    """
    history_start = start - timedelta(days=SEASON_YEARS * YEAR_DAYS + RECENT_DAYS)
    history = fill_missing_dates(
        daily_counts.where(F.col("date") < start),
        ["priority"],
        history_start,
        start - timedelta(days=1),
    )
    age_days = F.datediff(F.lit(start), "date")
    days_after_anniversary = F.pmod(-age_days, YEAR_DAYS)
    periods = {
        "year": age_days <= YEAR_DAYS,
        "recent": age_days <= RECENT_DAYS,
        "before": (age_days > YEAR_DAYS)
        & (days_after_anniversary >= YEAR_DAYS - RECENT_DAYS),
        "after": days_after_anniversary < HORIZON_DAYS,
    }
    median_count = F.median("actual").over(
        Window.partitionBy("priority", "weekday", F.ceil(age_days / RECENT_DAYS))
    )
    totals = (
        history.where(F.col("date") >= history_start)
        .withColumn("weekday", F.pmod(-age_days, 7))
        .withColumn("clipped", F.least("actual", 2 * median_count + 4))
        .groupBy("priority", "weekday")
        .agg(
            *(
                F.sum(F.when(in_period, F.col("clipped"))).alias(name)
                for name, in_period in periods.items()
            )
        )
    )

    by_weekday = Window.partitionBy("weekday")
    by_priority = Window.partitionBy("priority")
    totals = totals.withColumns(
        {f"weekday_{name}": F.sum(name).over(by_weekday) for name in periods}
    )
    desk_totals = {name: F.sum(f"weekday_{name}").over(by_priority) for name in periods}
    seasonal_factor = (desk_totals["after"] / HORIZON_DAYS + SEASON_DAMPING) / (
        desk_totals["before"] / RECENT_DAYS + SEASON_DAMPING
    )
    min_factor, max_factor = map(F.lit, SEASON_BOUNDS)
    weekly_volume = (
        7
        * desk_totals["recent"]
        / RECENT_DAYS
        * F.greatest(min_factor, F.least(seasonal_factor, max_factor))
    )
    share = F.try_divide(
        F.col("weekday_year") * F.sum("year").over(by_priority),
        desk_totals["year"] * desk_totals["year"],
    )
    return (
        totals.withColumn("mean", F.zeroifnull(weekly_volume * share))
        .withColumn(
            "day", F.explode(F.sequence("weekday", F.lit(HORIZON_DAYS - 1), F.lit(7)))
        )
        .select(
            "priority",
            F.date_add(F.lit(start), "day").alias("date"),
            _poisson_median("mean").alias("forecast"),
        )
    )


def _poisson_median(mean_column: str) -> Column:
    """Approximate the Poisson median with the standard closed form, which is only valid away from zero."""
    rate = F.col(mean_column)
    return (
        F.when(rate > 0.5, F.floor(rate + 1 / 3 - 0.02 / rate))
        .otherwise(0)
        .cast("double")
    )
