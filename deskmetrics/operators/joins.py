"""Join helpers that broadcast tables within a row count threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.ordered import build_ordered_groups

BROADCAST_ROWS_SETTING = "spark.deskmetrics.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a derived lookup table if it is within the limit; otherwise return it unchanged.

    Spark often greatly overestimates the size of a derived table and shuffles the large side before the
    actual size is known. ``max_rows`` is an upper bound on the row count, precomputed by the caller.
    Without it, the table is collected up to the limit and those rows are reused to avoid recomputation.
    """
    limit = broadcast_limit(df.sparkSession)
    if max_rows is not None:
        return F.broadcast(df) if max_rows <= limit else df
    head = df.limit(limit + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(head, df.schema))
        if head.num_rows <= limit
        else df
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_lookup_rows: int,
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup``, broadcasting it if small or else splitting hot keys by ``order``."""
    if num_lookup_rows <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys))
    return build_ordered_groups(df, keys, order).join(lookup).rows
