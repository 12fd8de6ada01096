"""Tests that incremental jobs update only affected data and are idempotent and resumable."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from deskmetrics import Desk
from deskmetrics.codes import EDITED, FORWARDED_TO_ROLE
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.incremental.extract import TicketHistory, WindowedSnapshot
from deskmetrics.plans.incremental.journal import (
    DailyAgentCounts,
    DecodedJournal,
    FirstLevelFlags,
)
from deskmetrics.plans.quality.journal import payload_quarantine
from deskmetrics.plans.report.refresh import REPORTS, report_refresh
from deskmetrics.sources.deliveries import compute_balanced_cutoffs, split_by_cutoffs
from deskmetrics.sources.desk import SCHEMAS, SchemaError
from deskmetrics.sources.stored import read_table
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    make_entry,
    get_parquet_mtimes,
    make_dataframe,
    guid,
    pages,
    payload,
    collect_sorted_rows,
    run,
    shuffles_into,
    stop,
    ticket,
)

FIRST, SECOND = guid(1), guid(2)


def delivery(spark, *entries):
    return make_dataframe(spark, list(entries), SCHEMAS["ticket_journal"])


def extract(spark, runs, landed_pages):
    return make_dataframe(spark, runs, SCHEMAS["extract_runs"]), make_dataframe(
        spark, landed_pages, SCHEMAS["extract_pages"]
    )


def test_refresh_replaces_or_clears_only_refetched_windows(
    spark, tmp_path, monkeypatch
):
    snapshot = WindowedSnapshot(spark, str(tmp_path))
    landed_pages = [
        page
        for run_id in (1, 2, 3, 4)
        for page in pages(run_id, [{"Id": f"from run {run_id}"}])
    ]
    first_load = extract(
        spark,
        [run(1, query="kept"), run(2, query="replaced"), run(3, query="cleared")],
        landed_pages,
    )
    second_load = extract(
        spark,
        [run(4, "2024-09-01", "replaced"), run(5, "2024-09-01", "cleared")],
        landed_pages,
    )
    snapshot.refresh(*first_load)
    initial_mtimes = get_parquet_mtimes(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshot.windows, "upsert", stop)
        snapshot.refresh(*second_load)
    assert collect_sorted_rows(snapshot.read(), "run_id") == [(1,), (2,), (3,)]

    snapshot.refresh(*second_load)
    refreshed_mtimes = get_parquet_mtimes(tmp_path)
    assert collect_sorted_rows(snapshot.read(), "data_query_id", "id") == [
        ("kept", "from run 1"),
        ("replaced", "from run 4"),
    ]
    assert initial_mtimes.items() <= refreshed_mtimes.items()
    written_df = spark.read.parquet(
        *(
            str(path)
            for path in refreshed_mtimes.keys() - initial_mtimes
            if "rows" in path.parts
        )
    )
    assert set(collect_sorted_rows(written_df, "data_query_id")) == {("replaced",)}

    snapshot.refresh(*first_load)
    snapshot.refresh(*second_load)
    assert get_parquet_mtimes(tmp_path) == refreshed_mtimes


def test_history_merge_is_idempotent(spark, tmp_path):
    states = {1: 201, 2: 202, 3: 202, 4: 201}
    landed_pages = [
        page
        for run_id, state in states.items()
        for page in pages(run_id, [{"Id": "T", "State_Value": state}])
    ]
    runs = [run(run_id, f"2024-08-0{run_id}") for run_id in states]
    history = TicketHistory(spark, str(tmp_path))
    for batch_id, batch_runs in enumerate([runs[:2], runs[2:], runs]):
        history.merge(*extract(spark, batch_runs, landed_pages), batch_id)
    versions_df = history.table.read().selectExpr(
        "version_no", "state_value", "valid_to IS NULL"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 201, False),
        (2, 202, False),
        (3, 201, True),
    ]
    assert history.table.changes(2).isEmpty()


def test_late_entries_are_partitioned_by_event_month_and_deduplicated(spark, tmp_path):
    january_entry = make_entry("t", "09:00", EDITED)
    late_entry = make_entry("t", "2023-05-05", FORWARDED_TO_ROLE, FIRST)
    journal = DecodedJournal(spark, str(tmp_path))
    for delivery_no, entries in [
        (1, [january_entry]),
        (2, [january_entry, late_entry, late_entry]),
        (2, [late_entry]),
        (3, [late_entry]),
    ]:
        journal.apply(delivery(spark, *entries), delivery_no)
    assert collect_sorted_rows(journal.read(), "delivery", "role_id") == [
        (1, None),
        (2, FIRST),
    ]
    mtimes = get_parquet_mtimes(tmp_path / "decoded_journal")
    assert {path.parent.name for path in mtimes} == {
        "month=2024-01-01",
        "month=2023-05-01",
    }


def test_journal_write_shuffles_each_delivery_once(spark, tmp_path):
    first = make_entry("t", "09:00", EDITED)
    second = make_entry("t", "2023-05-05", EDITED)
    journal = DecodedJournal(spark, str(tmp_path))
    with shuffles_into("decoded_journal", "object_id") as shuffle_counts:
        journal.apply(delivery(spark, first, first), 1)
        journal.apply(delivery(spark, first, first, second, second), 2)
    assert shuffle_counts == [1, 1]
    assert collect_sorted_rows(journal.read(), "entry_id", "delivery") == [
        (first["entry_id"], 1),
        (second["entry_id"], 2),
    ]


def test_sort_parallelism_scales_with_month_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "deskmetrics.plans.incremental.journal.ENTRIES_PER_TASK", 10_000
    )
    ids_df = spark.range(300_000).selectExpr("id % 200000 AS entry_id")
    entries_df = ids_df.crossJoin(
        delivery(spark, make_entry("t", "09:00", EDITED)).drop("entry_id")
    )
    DecodedJournal(spark, str(tmp_path)).apply(entries_df, 1)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in get_parquet_mtimes(tmp_path / "decoded_journal")
    ]
    assert sum(row_counts) == 200_000 and max(row_counts) < 20_000


def test_heavily_duplicated_entry_is_deduplicated_early_to_avoid_skew(
    spark, tmp_path, as_if_huge
):
    duplicated_entry = make_entry("t", "09:00", EDITED)
    unique_entry = make_entry("t", "09:00", EDITED)
    journal = DecodedJournal(spark, str(tmp_path))
    with shuffles_into("decoded_journal", "object_id") as shuffle_counts:
        journal.apply(delivery(spark, unique_entry, *[duplicated_entry] * 100), 1)
    assert shuffle_counts == [2]
    assert collect_sorted_rows(journal.read(), "entry_id") == [
        (duplicated_entry["entry_id"],),
        (unique_entry["entry_id"],),
    ]


def test_interrupted_delivery_resumes_and_out_of_order_delivery_raises(
    spark, tmp_path, monkeypatch
):
    first = make_entry("t", "09:00", EDITED)
    second = make_entry("t", "10:00", EDITED)
    journal = DecodedJournal(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("deskmetrics.sources.stored.KeyedTable.upsert", stop)
        journal.apply(delivery(spark, first), 2)
    journal.apply(delivery(spark, first), 2)
    with pytest.raises(ValueError, match="must rise"):
        journal.apply(delivery(spark, second), 1)
    journal.apply(delivery(spark, first, second), 3)
    assert collect_sorted_rows(journal.read(), "entry_id", "delivery") == [
        (first["entry_id"], 2),
        (second["entry_id"], 3),
    ]


def test_delivery_writes_flags_only_for_affected_tickets(spark, make_desk, tmp_path):
    ticket_ids = ["revised", "touched", "untouched"]
    states = [(ticket_id, 204) for ticket_id in ticket_ids]
    desk = make_desk(
        tickets=[ticket(ticket_id) for ticket_id in ticket_ids],
        ticket_state=states,
        support_roles=[(FIRST, 10)],
    )
    flags = FirstLevelFlags(Desk(spark, desk), str(tmp_path), DEFAULT_AS_OF)
    flags.apply(
        delivery(
            spark,
            *(
                make_entry(ticket_id, "10:00", FORWARDED_TO_ROLE, FIRST)
                for ticket_id in ticket_ids
            ),
        ),
        1,
    )
    late_entries = [
        make_entry("revised", "09:00", FORWARDED_TO_ROLE, SECOND),
        make_entry("touched", "09:00", FORWARDED_TO_ROLE, FIRST),
    ]
    flags.apply(delivery(spark, *late_entries), 2)
    flags.apply(delivery(spark, *late_entries), 3)
    assert collect_sorted_rows(flags.table.changes(2), "ticket_id") == [
        ("REVISED",),
        ("TOUCHED",),
    ]
    assert collect_sorted_rows(flags.read()) == [
        ("REVISED", 1, 0, 0, 0, 2),
        ("TOUCHED", 1, 1, 1, 0, 1),
        ("UNTOUCHED", 1, 1, 1, 0, 1),
    ]


def test_interaction_is_counted_once_assigned_and_retracted_on_reassignment(
    spark, make_desk, tmp_path
):
    desk = Desk(spark, make_desk(tickets=[ticket("t", recipient_role_id=FIRST)]))
    counts = DailyAgentCounts(desk, str(tmp_path), DEFAULT_AS_OF)
    counts.apply(delivery(spark, make_entry("t", "10:00", EDITED, by="ann")), 1)
    counts.apply(delivery(spark, make_entry("t", "09:00", FORWARDED_TO_ROLE)), 2)
    counts.apply(delivery(spark, make_entry("t", "11:00", FORWARDED_TO_ROLE)), 3)
    key = (date(2024, 1, 8), "ann", FIRST)
    changes = [
        collect_sorted_rows(counts.changes(delivery_no)) for delivery_no in (1, 2, 3)
    ]
    assert changes == [[], [(*key, "insert", None, 1)], [(*key, "delete", 1, None)]]


def test_agent_counts_match_full_rebuild_after_interruption_and_replay(
    spark, awkward_desk, tmp_path, monkeypatch
):
    desk = Desk(spark, awkward_desk)
    earlier_df, later_df = split_by_cutoffs(
        desk["ticket_journal"],
        "exported_at",
        compute_balanced_cutoffs(desk["ticket_journal"], "exported_at", 2),
    )
    counts = DailyAgentCounts(desk, str(tmp_path), DEFAULT_AS_OF)
    counts.apply(earlier_df, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(counts.counts, "upsert", stop)
        counts.apply(later_df, 2)
    counts.apply(later_df, 2)
    counts.apply(desk["ticket_journal"], 3)
    assert counts.changes(3).isEmpty()
    assert_same_rows(counts.read(), run_reference_sql("active_agents", awkward_desk))


def test_quarantined_entries_keep_their_payload(spark, make_desk, tmp_path):
    payload_quarantine(
        spark,
        make_desk(ticket_journal=[make_entry("t", "09:00", FORWARDED_TO_ROLE, "?")]),
        str(tmp_path),
    )
    quarantine_df = read_table(spark, str(tmp_path), "payload_quarantine")
    assert collect_sorted_rows(quarantine_df, "reason", "payload") == [
        ("not_guid", payload("?"))
    ]


def test_interrupted_report_resumes_without_rewriting_completed_tables(
    spark, awkward_desk, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            REPORTS, "active_agents", REPORTS["active_agents"]._replace(compute=stop)
        )
        report_refresh(spark, awkward_desk, output=str(tmp_path))
    completed_mtimes = get_parquet_mtimes(tmp_path)
    assert {path.parents[1].name for path in completed_mtimes} == {
        *REPORTS,
        "page_errors",
    } - {"active_agents"}

    manifest_df = report_refresh(spark, awkward_desk, output=str(tmp_path))
    assert_same_rows(manifest_df, run_reference_sql("report_refresh", awkward_desk))
    assert completed_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert_same_rows(
        read_table(spark, str(tmp_path), "page_errors"),
        run_reference_sql("page_errors", awkward_desk),
    )

    report_refresh(spark, awkward_desk, output=str(tmp_path), edition=2)
    current_files = [
        path
        for name in REPORTS
        for path in read_table(spark, str(tmp_path), name).inputFiles()
    ]
    assert all("version=2" in path for path in current_files)


def test_nothing_is_published_when_input_schema_is_invalid(
    spark, awkward_desk, tmp_path
):
    desk = Desk(
        spark, awkward_desk, shifts=make_dataframe(spark, [], "object_id string")
    )
    with pytest.raises(SchemaError, match="shifts.weekday"):
        report_refresh(spark, desk, output=str(tmp_path))
    assert not list(tmp_path.iterdir())
