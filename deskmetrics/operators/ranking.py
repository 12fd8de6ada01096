"""Top-N rows and exact percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order``, with a 1-based row number in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so regardless of a group's size, its task
    receives at most ``count`` of its rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by the ``order`` columns descending with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in order], 1, "_place"
    ).drop("_place")


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    percents: Mapping[str, int],
    bin_width: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles per group from a histogram with one row per group and distinct value.

    ``percents`` maps each output column to its percentile, and ``aggregates`` are additional aggregations
    over the histogram. Values are ranked within bins of ``bin_width`` and offset by the counts of preceding
    bins, so no task sorts more than one bin of a group. Keys must not be null.
    """
    binned = histogram.withColumn("_bin", F.floor(F.col(value) / bin_width))
    group_window = Window.partitionBy(*keys)
    bin_offsets = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(count).alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(group_window.orderBy("_bin")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    last_rank = F.col("_below") + F.sum(count).over(
        Window.partitionBy(*keys, "_bin").orderBy(value)
    )
    percentiles = [
        F.min(
            F.when(F.col("_last_rank") * 100 >= F.col("_total") * percent, F.col(value))
        ).alias(name)
        for name, percent in percents.items()
    ]
    ranked = binned.join(bin_offsets, [*keys, "_bin"]).withColumn(
        "_last_rank", last_rank
    )
    return ranked.groupBy(*keys).agg(*aggregates, *percentiles)
