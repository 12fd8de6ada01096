"""As-of joins that sort the union of both sides once, without generating intermediate row pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.ordered import (
    NextNonNull,
    LastNonNull,
    OrderedGroups,
    build_ordered_groups,
)
from deskmetrics.operators.skew import HotGroups, find_hot_groups


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
    hot: HotGroups | None = None,
) -> OrderedGroups:
    """Join each distinct left row to the nearest right rows with the same ``keys``, as nullable structs.

    ``match`` is the latest right row at or before the left row's ``time_col`` or, with ``forward``, the earliest
    at or after it. ``opposite`` is the nearest row strictly in the other direction. Ties between right rows
    with the same timestamp are broken by their remaining columns.
    """
    candidate = F.struct(
        time_col, *(name for name in right.columns if name not in (*keys, time_col))
    )
    probes = left.withColumn("_side", F.lit(0))
    candidates = right.select(
        *keys,
        time_col,
        F.lit(1 if forward else -1).alias("_side"),
        candidate.alias("_candidate")
    )
    order = [
        time_col,
        "_side",
        "_candidate",
        *(name for name in left.columns if name not in (*keys, time_col)),
    ]
    unioned = probes.unionByName(candidates, allowMissingColumns=True)
    preceding = LastNonNull("_candidate")
    following = NextNonNull("_candidate")
    return (
        build_ordered_groups(
            unioned,
            keys,
            order,
            find_hot_groups(unioned, keys, [time_col]) if hot is None else hot,
        )
        .distinct()
        .scan(
            match=following if forward else preceding,
            opposite=preceding if forward else following,
        )
        .where(F.col("_side") == 0)
    )
