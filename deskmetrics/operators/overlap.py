"""An exact set overlap join that finds pairs of members with several groups in common.

Enumerating all pairs is quadratic in the largest group's size, so groups are handled by size (following Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018). Pairs in small groups are enumerated
directly. Members that overlap only in large groups (``crowds``) must share at least two of them, so they are
joined on signatures built from pairs of large groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.joins import skew_aware_join
from deskmetrics.operators.ranking import top_n_per_group
from deskmetrics.session import checkpoint

# A member of more large groups than this would have too many signatures, so its pairs are enumerated directly.
_MAX_SIGNATURE_GROUPS = 64
_PAIR_COLUMNS = ["member_a", "member_b"]


def find_overlapping_members(
    memberships: DataFrame,
    min_overlap: int,
    crowd_size: int = 32,
    tile_size: int = 1_000,
) -> DataFrame:
    """Find pairs of members that share at least ``min_overlap`` groups, given distinct (``member``, ``group``) rows.

    Returns ``member_a`` < ``member_b``, their group counts ``groups_a`` and ``groups_b``, and the overlap ``shared``.
    ``crowd_size`` (the minimum size of a large group) and ``tile_size`` affect only performance.
    """
    with_sizes = checkpoint(_with_group_sizes(memberships.select("member", "group")))
    num_rows = with_sizes.count()
    is_large = F.col("size") >= crowd_size
    count_cols = F.count("*").alias("groups"), F.count_if(is_large).alias("crowds")
    member_counts = checkpoint(with_sizes.groupBy("member").agg(*count_cols))
    small_groups = with_sizes.where(~is_large)
    large_groups = with_sizes.where(is_large)

    small_group_pairs = _generate_member_pairs(
        small_groups, small_groups, tile_size
    ).withColumn("met", F.lit(1))
    large_group_pairs = find_large_group_candidates(
        large_groups, min_overlap, tile_size
    ).withColumn("met", F.lit(0))
    candidates = (
        small_group_pairs.union(large_group_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("met").alias("met"))
    )
    for side, other in ("ab", "ba"):
        side_counts = member_counts.toDF(
            *(f"{name}_{side}" for name in member_counts.columns)
        )
        candidates = skew_aware_join(
            checkpoint(candidates),
            side_counts,
            [f"member_{side}"],
            [f"member_{other}"],
            num_rows,
        )

    # Probe from the member with fewer large groups, checking whether the other member belongs to each one.
    probe_order = F.when(
        F.col("crowds_a") <= F.col("crowds_b"), F.array(*_PAIR_COLUMNS)
    ).otherwise(F.array(*_PAIR_COLUMNS[::-1]))
    viable_pairs = candidates.where(
        F.col("met") + F.least("crowds_a", "crowds_b") >= min_overlap
    )
    viable_pairs = checkpoint(
        viable_pairs.withColumns({"member": probe_order[0], "partner": probe_order[1]})
    )
    probes = checkpoint(
        skew_aware_join(
            viable_pairs, large_groups.drop("size"), ["member"], ["partner"], num_rows
        )
    )
    partners = large_groups.select(F.col("member").alias("partner"), "group")
    matches = skew_aware_join(
        probes, partners, ["partner", "group"], ["member"], num_rows
    ).withColumn("met", F.lit(1))
    return (
        viable_pairs.unionByName(matches.drop("group"))
        .groupBy(*_PAIR_COLUMNS, "groups_a", "groups_b")
        .agg(F.sum("met").alias("shared"))
        .where(F.col("shared") >= min_overlap)
    )


def find_large_group_candidates(
    large_groups: DataFrame, min_overlap: int, tile_size: int = 1_000
) -> DataFrame:
    """Return a superset of the member pairs that share at least ``min_overlap`` large groups.

    ``large_groups`` has the columns ``member``, ``group`` and ``size``. Uses prefix filtering: with groups sorted
    by size, a qualifying pair's first shared groups must be followed by enough others to reach ``min_overlap``,
    so each member's largest groups can be skipped.
    """
    signature_width = min(min_overlap, 2)
    counts = (
        large_groups.groupBy("member")
        .agg(F.count("*").alias("crowds"))
        .where(F.col("crowds") >= min_overlap)
    )
    large_groups = checkpoint(
        skew_aware_join(
            large_groups, counts, ["member"], ["group"], large_groups.count()
        )
    )
    uses_signatures = F.col("crowds") <= _MAX_SIGNATURE_GROUPS

    sorted_groups = F.sort_array(F.collect_list(F.struct("size", "group")))["group"]
    signatures = (
        large_groups.where(uses_signatures)
        .groupBy("member")
        .agg(
            F.slice(
                sorted_groups, 1, F.count("*") - min_overlap + signature_width
            ).alias("prefix")
        )
        .select("*", F.explode("prefix").alias("first"))
        .select("*", F.explode("prefix").alias("second"))
        .where(
            F.col("first") < F.col("second")
            if signature_width == 2
            else F.col("first") == F.col("second")
        )
        .select("member", F.xxhash64("first", "second").alias("group"))
    )
    signature_groups = _with_group_sizes(signatures)

    suffixes = top_n_per_group(
        large_groups, ["member"], [F.desc("size"), F.desc("group")], min_overlap - 1
    )
    prefixes = large_groups.join(suffixes, ["member", "group"], "left_anti")
    return (
        _generate_member_pairs(signature_groups, signature_groups, tile_size)
        .union(
            _generate_member_pairs(
                prefixes.where(~uses_signatures), prefixes, tile_size
            )
        )
        .union(
            _generate_member_pairs(
                prefixes.where(uses_signatures),
                prefixes.where(~uses_signatures),
                tile_size,
            )
        )
    )


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    memberships = checkpoint(memberships)
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    return skew_aware_join(
        memberships, sizes, ["group"], ["member"], memberships.count()
    )


def _generate_member_pairs(
    members_a: DataFrame, members_b: DataFrame, tile_size: int
) -> DataFrame:
    """Return one row per group and member pair. Large groups are split into tiles that join independently."""
    tiles_per_side = F.ceil(F.col("size") / tile_size)
    own_tile = F.pmod(F.xxhash64("member"), tiles_per_side)
    all_tiles = F.explode(F.sequence(F.lit(0), tiles_per_side - 1))
    left = members_a.select(
        "group",
        F.col("member").alias("member_a"),
        own_tile.alias("tile_a"),
        all_tiles.alias("tile_b"),
    )
    right = members_b.select(
        "group",
        F.col("member").alias("member_b"),
        all_tiles.alias("tile_a"),
        own_tile.alias("tile_b"),
    )
    return (
        left.join(right, ["group", "tile_a", "tile_b"])
        .where(F.col("member_a") < F.col("member_b"))
        .select(*_PAIR_COLUMNS)
    )
