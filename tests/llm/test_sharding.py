from collections import Counter

import pytest

from deskmetrics.llm.sharding import assign_shards, assign_slots, write_shards
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(assign_slots(64)).values()) == {1024, 1025}


def test_removing_a_shard_reassigns_few_slots_from_other_shards():
    before = assign_slots(20)
    after = assign_slots([shard for shard in range(20) if shard != 7])
    assert 7 not in after
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (3, 9), (11, 7), (3, 2_147_483_647)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        assign_slots(shards, slots)


def test_assigns_shards_by_broadcast_join_without_shuffle_or_python_udf(spark):
    sharded_df = assign_shards(spark.range(5_000).toDF("doc_id"), 5, slots=503)
    shard_by_slot = assign_slots(5, 503)
    rows = sharded_df.collect()
    assert len(rows) == 5_000 and all(
        shard_by_slot[row.slot] == row.shard for row in rows
    )
    assert all(
        900 < count < 1_100 for count in Counter(row.shard for row in rows).values()
    )
    plan = get_query_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (None, "a"),
            (None, "b"),
            (1, None),
            (2, ""),
            (3, "long " * 500_000),
            (4, "x"),
            (4, "x"),
        ],
    )
    sharded_df = assign_shards(assign_shards(docs_df, 9), 3)
    manifest_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *docs_df.columns
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(manifest_df, "shard", "n_rows") == collect_sorted_rows(
        sharded_df.groupBy("shard").count()
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == 5


def test_handles_empty_input_and_clashing_columns(spark, tmp_path):
    assert write_shards(
        assign_shards(documents(spark, []), 3), str(tmp_path / "shards")
    ).isEmpty()
    assert_clashing_columns_kept(
        assign_shards(with_clashing_columns(documents(spark, [(1, "a")])), 3)
    )
