"""Tests for batch and keyed tables, Desk schema validation and shared folder configuration."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskmetrics.session import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_shared_folder,
)
from deskmetrics.sources.desk import Desk, SchemaError
from deskmetrics.sources.stored import (
    BUCKETS_SETTING,
    BatchTable,
    KeyedTable,
    read_table,
    replace_table,
)
from tests.helpers import (
    get_parquet_mtimes,
    make_dataframe,
    collect_sorted_rows,
    settings,
    corrupt_files,
    stop,
)

SCHEMA = "key int, value string"


def test_table_is_replaced_only_on_successful_write(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder, "table")
    replace_table(spark.range(2), folder, "table")
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(1).selectExpr("CAST(raise_error('stopped') AS int) AS id"),
            folder,
            "table",
        )
    assert read_table(spark, folder, "table").count() == 2
    replace_table(spark.range(3), folder, "table")
    assert (
        read_table(spark, folder, "table").count()
        == spark.read.parquet(f"{folder}/table").count()
        == 3
    )


def test_uncommitted_batch_is_ignored_and_committed_batch_is_not_overwritten(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    make_dataframe(spark, [(1, "cut short")], SCHEMA).write.parquet(
        str(tmp_path / "batch=0" / "version=1")
    )
    assert collect_sorted_rows(table.read()) == []
    table.append(make_dataframe(spark, [(1, "whole")], SCHEMA), 0)
    table.append(make_dataframe(spark, [(1, "replayed")], SCHEMA), 0)
    assert collect_sorted_rows(table.read()) == [(1, "whole", 0)]


def test_keyed_table_matches_dict_model_after_each_batch_across_compactions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    batches = [
        [(1, "a"), (2, "b")],
        [(1, None), (3, "c")],
        [(1, "d"), (2, None)],
        [],
        [(3, "e")],
    ]
    expected_states, current_state = [], {}
    for batch_id, rows in enumerate(batches):
        table.upsert(
            make_dataframe(spark, rows, SCHEMA), batch_id, deleted=F.isnull("value")
        )
        current_state |= dict(rows)
        expected_states.append(
            sorted((key, value) for key, value in current_state.items() if value)
        )
    assert [
        collect_sorted_rows(table.read(last=batch_id))
        for batch_id in range(len(batches))
    ] == expected_states
    assert not [path for path in table.read().inputFiles() if "batch=0" in path]


def test_key_lookup_prunes_partitions_after_bucket_setting_changes(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        make_dataframe(spark, [(n, "old") for n in range(200)], SCHEMA), 0
    )
    other_bucket_files = [
        path
        for path in get_parquet_mtimes(tmp_path)
        if 7 not in pq.read_table(path)["key"].to_pylist()
    ]
    corrupt_files(other_bucket_files)
    with settings(spark, {BUCKETS_SETTING: 5}):
        joined_df = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).with_stored(
            make_dataframe(spark, [(7, "new")], SCHEMA), 1
        )
    assert len(other_bucket_files) == 15 and collect_sorted_rows(
        joined_df, "stored.value"
    ) == [("old",)]


def test_upserts_avoid_full_table_listing_and_compaction_limits_active_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("deskmetrics.sources.stored.current_batches", stop)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    for i in range(13):
        table.upsert(make_dataframe(spark, [(1, str(i))], SCHEMA), 2 * i)
    assert (
        collect_sorted_rows(table.read()) == [(1, "12")]
        and len(table.read().inputFiles()) == 3
    )
    assert table.has(4) and not table.has(5)


def test_desk_lowercases_guids_in_supplied_dataframes(spark):
    journal_df = make_dataframe(
        spark,
        [(1, "AB", "<Keep/>")],
        "entry_id bigint, object_id string, payload string",
    )
    assert collect_sorted_rows(
        Desk(spark, ticket_journal=journal_df)["ticket_journal"]
    ) == [(1, "ab", "<Keep/>")]


def test_only_changed_rows_are_published(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert_changed(make_dataframe(spark, [(1, None), (2, "b")], SCHEMA), 1)
    table.upsert_changed(
        make_dataframe(spark, [(1, None), (2, None), (3, "c")], SCHEMA), 2
    )
    assert collect_sorted_rows(table.changes(2)) == [(2, None, False), (3, "c", False)]
    with pytest.raises(ValueError, match="must rise"):
        table.upsert(make_dataframe(spark, [], SCHEMA), 0)


def test_schema_validation_reports_all_errors(spark, tmp_path):
    desk = Desk(
        spark, tmp_path, ticket_state=make_dataframe(spark, [], "state_code string")
    )
    with pytest.raises(
        SchemaError,
        match="object_id .* missing; .*state_code should be int but is string; slas cannot",
    ):
        desk.check("ticket_state", "slas")


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    assert resolve_output_folder(
        make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    ).startswith("hdfs:///shared/")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_cluster_session({}))
