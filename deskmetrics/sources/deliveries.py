"""Split a table into batches by arrival time."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.times import timestamp_ntz_literal


def split_by_cutoffs(
    df: DataFrame,
    arrival_col: str,
    cutoffs: Sequence[datetime],
    overlap: timedelta = timedelta(),
) -> list[DataFrame]:
    """Split ``df`` into batches at ``cutoffs``. Each batch after the first starts ``overlap`` before its cutoff."""
    batches = []
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch = (
            df.where(F.col(arrival_col) >= timestamp_ntz_literal(start - overlap))
            if start
            else df
        )
        batches.append(
            batch.where(F.col(arrival_col) < timestamp_ntz_literal(end))
            if end
            else batch
        )
    return batches


def compute_balanced_cutoffs(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[datetime]:
    """Return midnight cutoffs that split ``df`` into batches of roughly equal size, based on daily row counts."""
    daily_counts = sorted(df.groupBy(F.to_date(arrival_col)).count().collect())
    cumulative_counts = list(
        accumulate((count for _, count in daily_counts), initial=0)
    )
    cutoffs = set()
    for batch_index in range(1, min(num_batches, len(daily_counts))):
        cutoff_index = min(
            range(1, len(daily_counts)),
            key=lambda i: abs(
                cumulative_counts[i] * num_batches - cumulative_counts[-1] * batch_index
            ),
        )
        cutoffs.add(datetime.combine(daily_counts[cutoff_index][0], time()))
    return sorted(cutoffs)
