"""Tests for the generic operators against brute-force results, with and without data skew."""

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmetrics.operators.asof import asof_join
from deskmetrics.operators.daily import fill_missing_dates
from deskmetrics.operators.graphs import connected_components, page_rank
from deskmetrics.operators.joins import BROADCAST_ROWS_SETTING, broadcast_if_small
from deskmetrics.operators.markov import compute_expected_rewards
from deskmetrics.operators.ordered import (
    NextNonNull,
    LastNonNull,
    RowNumber,
    Lag,
    RunningSum,
    build_ordered_groups,
)
from deskmetrics.operators.overlap import (
    find_large_group_candidates,
    find_overlapping_members,
)
from deskmetrics.operators.ranking import exact_percentiles
from deskmetrics.operators.skew import (
    find_hot_groups,
    hot_groups_from_counts,
    hot_groups_from_files,
)
from deskmetrics.sources.desk import Desk
from tests.helpers import (
    get_parquet_mtimes,
    make_dataframe,
    get_query_plan,
    collect_sorted_rows,
    settings,
    corrupt_files,
)


def test_hot_group_is_split_evenly_when_all_timestamps_are_equal(spark, as_if_huge):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 10) AS key", "0 AS time", "id"
    )
    sliced_df = find_hot_groups(df, ["key"], ["time", "id"]).with_slice(
        df, ["key"], ["time", "id"], "slice"
    )
    sizes = collect_sorted_rows(
        sliced_df.where("slice > 0").groupBy("key", "slice").count()
    )
    assert {key for key, _, _ in sizes} == {-1}
    assert sum(size for _, _, size in sizes) == 30_000
    assert max(size for _, _, size in sizes) < 90_000 / 16


def test_each_hot_group_is_split_by_its_own_size_and_range(spark, as_if_huge):
    df = spark.range(80_000).selectExpr("id DIV 10000 AS key", "id")
    hot_groups = find_hot_groups(df, ["key"], ["id"])
    assigned_slices = collect_sorted_rows(
        hot_groups.with_slice(df, ["key"], ["id"], "slice")
        .groupBy("key", "slice")
        .count()
    )
    available_slices = collect_sorted_rows(
        spark.range(8)
        .toDF("key")
        .select("key", F.explode(hot_groups.slices_of(["key"])))
    )
    assert [(key, slice_id) for key, slice_id, _ in assigned_slices] == available_slices
    assert len(available_slices) <= 32 + 8
    assert max(size for _, _, size in assigned_slices) < 80_000 / 16


def test_distinct_deduplicates_before_shuffle_only_for_heavy_duplication(
    spark, as_if_huge
):
    df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id DIV 6 AS time"
    )
    few_duplicates_df, many_duplicates_df = (
        build_ordered_groups(input_df, ["key"], ["time"]).distinct().rows
        for input_df in (df, df.withColumn("time", df.key))
    )
    assert (few_duplicates_df.count(), many_duplicates_df.count()) == (7_500, 6_001)
    assert "HashAggregate" not in get_query_plan(few_duplicates_df)
    assert "HashAggregate" in get_query_plan(many_duplicates_df)


def test_small_groups_are_not_flagged_as_hot(spark):
    assert not find_hot_groups(
        spark.range(40_000).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    assert not find_hot_groups(
        spark.range(400_000).withColumn("key", F.col("id") % 1_000), ["key"], ["id"]
    )


def test_sampling_one_hash_partitioned_file_splits_hot_group_evenly(spark, tmp_path):
    df = spark.range(1_000_000).withColumn(
        "key", F.when(F.col("id") >= 800_000, -1).otherwise(F.col("id") % 1_000)
    )
    df.repartition(8, *df.columns).write.parquet(str(tmp_path / "rows"))
    corrupt_files(sorted(get_parquet_mtimes(tmp_path))[1:])
    hot_groups = hot_groups_from_files(
        spark.read.schema(df.schema).parquet(str(tmp_path / "rows")), ["key"], ["id"]
    )
    slices = (
        hot_groups.with_slice(df, ["key"], ["id"], "slice")
        .where("slice > 0")
        .groupBy("key", "slice")
        .count()
        .collect()
    )
    assert {row.key for row in slices} == {-1}
    assert max(row["count"] for row in slices) < 100_000


def test_hot_groups_are_detected_from_total_or_partial_counts(spark):
    unskewed_df = spark.range(10_000).select(
        F.col("id").alias("key"), F.lit(50).alias("size")
    )
    total_count_df = spark.range(1).select(F.lit(-1), F.lit(200_000))
    partial_counts_df = spark.range(200_000).select(F.lit(-2), F.lit(1))
    counts_df = unskewed_df.union(total_count_df).union(partial_counts_df)
    hot_groups = hot_groups_from_counts(counts_df, ["key"], "size")
    assert collect_sorted_rows(
        counts_df.where(hot_groups.is_hot(["key"])).select("key").distinct()
    ) == [(-2,), (-1,)]
    assert not hot_groups_from_counts(unskewed_df, ["key"], "size")


def test_sliced_scans_match_whole_group_scans(spark, as_if_huge):
    rng = Random(1)
    rows = [
        (rng.choice("aaaabbcdefgh"), time, rng.choice([time] + [None] * 60))
        for time in range(600)
    ]
    rows += [("only", 0, None)]
    groups = build_ordered_groups(
        make_dataframe(spark, rows, "key string, time int, rare int"), ["key"], ["time"]
    )
    scanned = groups.scan(
        n=RowNumber(),
        s=RunningSum("time"),
        p=Lag("time"),
        l=LastNonNull("rare"),
        f=NextNonNull("rare"),
    )

    expected = []
    for key in sorted({key for key, _, _ in rows}):
        times, sparse_values = zip(
            *((time, value) for row_key, time, value in rows if row_key == key)
        )
        for i, running_sum in enumerate(accumulate(times)):
            last_non_null = next(
                (value for value in sparse_values[i::-1] if value is not None), None
            )
            next_non_null = next(
                (value for value in sparse_values[i + 1 :] if value is not None), None
            )
            expected.append(
                (
                    key,
                    times[i],
                    i + 1,
                    running_sum,
                    times[i - 1] if i else None,
                    last_non_null,
                    next_non_null,
                )
            )
    assert groups.hot.cut_count > 10
    assert (
        collect_sorted_rows(scanned.rows, "key", "time", "n", "s", "p", "l", "f")
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, as_if_huge, forward):
    rng = Random(2)
    left = [(rng.choice("aaabcd"), rng.randrange(60)) for _ in range(300)]
    right = {(rng.choice("aaabce"), rng.randrange(60)) for _ in range(25)}
    input_dfs = (
        make_dataframe(spark, list(rows), "key string, time int")
        for rows in (left, right)
    )

    def find_nearest_time(key, time):
        times = [
            ts
            for right_key, ts in right
            if right_key == key and (ts >= time if forward else ts <= time)
        ]
        return (min if forward else max)(times, default=None)

    joined_df = asof_join(*input_dfs, ["key"], "time", forward).rows
    assert collect_sorted_rows(joined_df, "key", "time", "match.time") == [
        (*row, find_nearest_time(*row)) for row in sorted(set(left))
    ]


def test_table_is_broadcast_only_within_row_limit(spark):
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        for size, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
            for lookup_df in (
                broadcast_if_small(spark.range(size)),
                broadcast_if_small(spark.range(size), size),
            ):
                joined_df = spark.range(100).join(lookup_df, "id")
                assert strategy in get_query_plan(joined_df)
                assert joined_df.count() == size


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = Random(3)
    values = {
        key: sorted(rng.randint(-40, 90) for _ in range(size))
        for key, size in enumerate([1, 2, 10, 100, 333])
    }
    counts = [
        (key, value, count)
        for key in values
        for value, count in Counter(values[key]).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_dataframe(spark, counts, "key int, value int, n bigint"),
        ["key"],
        "value",
        "n",
        percentiles,
        7,
    )
    assert collect_sorted_rows(result_df) == [
        (
            key,
            *(
                sorted_values[-(-len(sorted_values) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, sorted_values in values.items()
    ]


def test_fill_missing_dates_keeps_rows_before_range_and_groups_first_seen_after_it(
    spark,
):
    rows = [
        (None, date(2024, 1, 1), 5),
        (None, date(2024, 1, 4), 6),
        (1, date(2024, 2, 1), 7),
    ]
    daily_df = make_dataframe(spark, rows, "k int, date date, n int")
    filled_df = fill_missing_dates(
        daily_df, ["k"], date(2024, 1, 3), date(2024, 1, 5)
    ).select("k", F.day("date"), "n")
    assert collect_sorted_rows(filled_df) == [
        (None, 1, 5),
        (None, 3, 0),
        (None, 4, 6),
        (None, 5, 0),
        (1, 3, 0),
        (1, 4, 0),
        (1, 5, 0),
    ]


def test_connected_components_handles_long_chain_star_and_cycle(spark, as_if_huge):
    nodes = Random(4).sample(range(1_000), 400)
    chain = nodes[:300]
    star = nodes[300:395]
    cycle = nodes[395:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle * 2),
        (2_000, 2_000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        components_df = connected_components(
            make_dataframe(spark, edges, "src int, dst int")
        )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_page_rank_redistributes_dangling_node_scores_evenly(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (3, 0, 1), (1, 4, 1)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[[2, 4]] = 1
    scores = np.full(5, 0.2)
    for _ in range(4):
        scores = 0.03 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranked = collect_sorted_rows(
        page_rank(
            make_dataframe(spark, edges, "src int, dst int, weight bigint"),
            iterations=4,
        )
    )
    assert [score for _, score in ranked] == pytest.approx(scores)


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_overlap_join_matches_brute_force(spark, at_least):
    rng, groups = Random(5), defaultdict(set)
    for group, size in enumerate([40, 39, 25, 12, *[3] * 40, 1]):
        for member in rng.sample(range(40), size):
            groups[member].add(group)
    memberships_df = make_dataframe(
        spark,
        [(member, group) for member in groups for group in groups[member]],
        "member int, group int",
    )
    pairs = [
        (a, b, len(groups[a]), len(groups[b]), len(groups[a] & groups[b]))
        for a, b in combinations(range(40), 2)
    ]
    assert collect_sorted_rows(
        find_overlapping_members(memberships_df, at_least, crowd_size=10, tile_size=4)
    ) == [row for row in pairs if row[-1] >= at_least]


def test_overlap_join_avoids_pair_explosion_for_two_very_large_groups(spark):
    memberships_df = spark.range(100_000).selectExpr(
        "id AS member", "explode(array(-1, -2, id DIV 2)) AS group"
    )
    assert find_overlapping_members(memberships_df, 3).count() == 50_000


def test_overlap_join_is_exact_for_members_of_many_large_groups(spark, as_if_huge):
    groups = {
        0: range(100),
        1: range(97, 200),
        2: [0, 1, 2],
        -1: [5, 6, 98, 99],
        3: [7, 150, 151],
        4: range(0, 200, 2),
    }
    rows = [(member, group) for member in groups for group in groups[member]]
    overlap_counts = [
        (a, b, len(set(groups[a]) & set(groups[b])))
        for a, b in combinations(sorted(groups), 2)
    ]
    result_df = find_overlapping_members(
        make_dataframe(spark, rows, "member int, group int"), 3, crowd_size=2
    )
    assert collect_sorted_rows(result_df, "member_a", "member_b", "shared") == [
        row for row in overlap_counts if row[-1] >= 3
    ]


def test_candidate_pairs_are_pruned_when_all_members_belong_to_two_larger_groups(spark):
    large_groups_df = spark.range(2_000).selectExpr(
        "id AS member",
        "stack(3, -1L, 2000, id % 45, 3000, 100 + id DIV 45, 3000) AS (group, size)",
    )
    assert find_large_group_candidates(large_groups_df, 3).count() < 1_999_000 / 40


def test_hot_ticket_with_identical_timestamps_is_split_across_slices(spark):
    journal_df = spark.range(300_000).selectExpr(
        "id AS entry_id", "'t' AS object_id", "TIMESTAMP_NTZ '2024-01-08' AS created_at"
    )
    sliced_df = (
        Desk(spark, ticket_journal=journal_df)
        .by_ticket(journal_df, "created_at", "entry_id")
        .sliced
    )
    sizes = [size for _, size in sliced_df.groupBy("_slice").count().collect()]
    assert sum(sizes) == 300_000 and max(sizes) < 100_000


def solve_markov_chain(spark, transitions):
    states_df = make_dataframe(
        spark, [("a", 1.0), ("b", 2.0), ("c", 0.0)], "state string, hours double"
    )
    transitions_df = make_dataframe(
        spark, transitions, "state string, next_state string, probability double"
    )
    return compute_expected_rewards(states_df, transitions_df, ["hours"])


def test_expected_rewards_for_markov_chain_with_cycle(spark, as_if_huge):
    rewards_df = solve_markov_chain(spark, [("a", "b", 0.1), ("b", "a", 0.01)])
    assert dict(collect_sorted_rows(rewards_df)) == pytest.approx(
        {"a": 1.2 / 0.999, "b": 2.01 / 0.999, "c": 0.0}, rel=1e-10
    )


def test_expected_rewards_for_markov_chain_with_many_states(spark):
    states_df = spark.range(3_000).selectExpr("id AS state", "1D AS steps")
    transitions_df = spark.range(1, 3_000).selectExpr(
        "id AS state", "id - 1 AS next_state", "1D AS probability"
    )
    assert collect_sorted_rows(
        compute_expected_rewards(states_df, transitions_df, ["steps"])
    ) == [(state, state + 1) for state in range(3_000)]


def test_non_absorbing_markov_chain_raises(spark):
    with pytest.raises(ArithmeticError):
        solve_markov_chain(spark, [("a", "b", 1.0), ("b", "a", 1.0)])
