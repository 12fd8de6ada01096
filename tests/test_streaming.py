"""Check that streaming tables converge regardless of arrival order and recover from a failure between their two steps."""

import pytest

from deskmetrics import Desk
from deskmetrics.codes import ACCEPTED, EDITED, FORWARDED_TO_ROLE
from deskmetrics.plans.history.interactions import INTERACTION_KEYS
from deskmetrics.sources.desk import SCHEMAS
from deskmetrics.sources.page_files import stream_page_files, write_page_files
from deskmetrics.streaming.agents import AgentActivity, AgentSessions
from deskmetrics.streaming.pages import CurrentTickets, TicketActivities
from deskmetrics.streaming.roles import CurrentRoles, RoleEvents, RoleInflow
from deskmetrics.streaming.tickets import ForwardAcceptance, IdleTickets, TicketFlags
from tests.helpers import (
    at,
    make_entry,
    get_parquet_mtimes,
    make_dataframe,
    guid,
    pages,
    collect_sorted_rows,
    rows_searched_for_hot_groups,
    run,
    settings,
    shuffles_into,
    corrupt_files,
    stop,
    ticket,
)

LIVE_TABLES = {
    "stream_role_events": RoleEvents,
    "stream_role_inflow": RoleInflow,
    "stream_current_role": CurrentRoles,
    "stream_agent_activity": AgentActivity,
    "stream_agent_sessions": AgentSessions,
    "stream_ticket_flags": TicketFlags,
    "stream_forward_acceptance": ForwardAcceptance,
    "stream_idle_tickets": lambda desk, output: IdleTickets(
        desk, output, until=at("2024-10-01")
    ),
    "stream_ticket_activities": TicketActivities,
    "stream_ticket_upsert": CurrentTickets,
}


def ingest_rows(table, df):
    """Append the rows to the table's inbox and run a new streaming query until all available data is processed."""
    df.write.mode("append").parquet(f"{table.folder}/inbox/later")
    table.start(table.inbox_stream(), availableNow=True).awaitTermination()


def ingest_entries(table, *entries):
    ingest_rows(
        table, make_dataframe(table.spark, list(entries), SCHEMAS["ticket_journal"])
    )


def test_stream_resumes_from_backfill(spark, make_desk, tmp_path):
    backfilled_entry = make_entry("t", "09:00", FORWARDED_TO_ROLE)
    new_entry = make_entry("t", "10:00", FORWARDED_TO_ROLE)
    events = (
        RoleEvents(
            Desk(spark, make_desk(ticket_journal=[backfilled_entry])), str(tmp_path)
        )
        .replay()
        .replay()
    )
    ingest_entries(events, backfilled_entry, new_entry)
    assert collect_sorted_rows(events.read()) == [
        ("t", at("09:00"), None),
        ("t", at("10:00"), None),
    ]


def test_idle_alert_is_raised_as_time_advances_and_retracted_by_late_entry(
    spark, make_desk, tmp_path
):
    idle_tickets = IdleTickets(Desk(spark, make_desk()), str(tmp_path))
    ingest_entries(
        idle_tickets,
        make_entry("quiet", "2024-01-01", EDITED),
        make_entry("busy", "2024-01-08", EDITED),
    )
    assert collect_sorted_rows(idle_tickets.read()) == []
    ingest_entries(idle_tickets, make_entry("busy", "2024-01-09", EDITED))
    assert collect_sorted_rows(idle_tickets.read()) == [
        ("quiet", at("2024-01-01"), None)
    ]
    ingest_entries(idle_tickets, make_entry("quiet", "2024-01-08", EDITED))
    assert collect_sorted_rows(idle_tickets.read()) == []


def test_late_interaction_merges_two_sessions(spark, make_desk, tmp_path):
    sessions = AgentSessions(
        Desk(spark, make_desk(tickets=[ticket("a"), ticket("b")])), str(tmp_path)
    )
    ingest_entries(
        sessions,
        *(
            make_entry("a", time, EDITED, by="ann")
            for time in ("09:00", "10:00", "15:00")
        ),
    )
    ingest_entries(sessions, make_entry("b", "09:30", EDITED, by="ann"))
    assert collect_sorted_rows(sessions.read()) == [
        ("ann", at("09:00"), at("10:00"), 3, 2),
        ("ann", at("15:00"), at("15:00"), 1, 1),
    ]
    assert collect_sorted_rows(
        sessions.sessions.changes(1), "session_start", "deleted"
    ) == [(at("09:00"), False), (at("10:00"), True)]


def test_sessionization_shuffles_unskewed_interactions_once(spark, make_desk, tmp_path):
    sessions = AgentSessions(
        Desk(spark, make_desk(tickets=[ticket("a"), ticket("b")])), str(tmp_path)
    )
    with shuffles_into("sessions", "object_id") as shuffle_counts:
        ingest_entries(
            sessions,
            *(
                make_entry("a", time, EDITED, by="ann")
                for time in ("09:00", "09:29", "09:59")
            ),
        )
        ingest_entries(
            sessions,
            make_entry("b", "09:01", EDITED, by="ann"),
            make_entry("a", "08:30", EDITED, by="ann"),
        )
    assert shuffle_counts == [1, 1]
    assert collect_sorted_rows(sessions.sessions.changes(1)) == [
        ("ann", at("08:30"), at("09:59"), 5, 2, False),
        ("ann", at("09:00"), None, None, None, True),
    ]


def test_sessionization_shuffles_new_interactions_once_without_broadcast(
    spark, make_desk, tmp_path, as_if_huge
):
    sessions = AgentSessions(
        Desk(spark, make_desk(tickets=[ticket("a"), ticket("b")])), str(tmp_path)
    )
    with shuffles_into("sessions", "object_id") as shuffle_counts:
        ingest_entries(
            sessions,
            make_entry("a", "09:00", EDITED, by="ann"),
            make_entry("b", "09:30", EDITED, by="ann"),
        )
    assert shuffle_counts == [1]
    assert collect_sorted_rows(sessions.read()) == [
        ("ann", at("09:00"), at("09:30"), 2, 2)
    ]


def test_sessions_merge_across_midnight_for_skewed_and_unskewed_users(
    spark, make_desk, tmp_path, as_if_huge
):
    ticket_names = [f"t{i}" for i in range(100)]
    sessions = AgentSessions(
        Desk(spark, make_desk(tickets=[ticket(name) for name in ticket_names])),
        str(tmp_path),
    )
    before_midnight = "2024-01-31 23:30"
    midnight = "2024-02-01 00:00"
    after_midnight = "2024-02-01 00:30"
    ticket_user_pairs = [("t0", "ann"), *((name, "robot") for name in ticket_names)]
    ingest_entries(
        sessions,
        *(
            make_entry(name, time, EDITED, by=user)
            for name, user in ticket_user_pairs
            for time in (before_midnight, after_midnight)
        ),
    )
    ingest_entries(
        sessions,
        *(make_entry("t1", midnight, EDITED, by=user) for user in ("ann", "robot")),
    )
    assert collect_sorted_rows(sessions.read()) == [
        ("ann", at(before_midnight), at(after_midnight), 3, 2),
        ("robot", at(before_midnight), at(after_midnight), 201, 100),
    ]


def test_sessions_detect_hot_keys_without_rescanning_full_batch(
    spark, make_desk, tmp_path
):
    sessions = AgentSessions(
        Desk(spark, make_desk(tickets=[ticket("a")])), str(tmp_path)
    )
    with rows_searched_for_hot_groups() as scanned_row_counts:
        ingest_entries(
            sessions,
            *(make_entry("a", "09:00", EDITED, by=f"user{i}") for i in range(400)),
        )
    assert (
        0 < sum(scanned_row_counts["object_id"]) < 100
        and sum(scanned_row_counts["user_id"]) < 100
    )
    assert (
        collect_sorted_rows(sessions.read(), "interactions", "tickets")
        == [(1, 1)] * 400
    )


def test_sessions_ignore_null_keys_duplicates_and_redelivered_batch(
    spark, make_desk, tmp_path
):
    sessions = AgentSessions(
        Desk(spark, make_desk(tickets=[ticket("a")])), str(tmp_path)
    )
    valid_entry = make_entry("a", "09:00", EDITED, by="ann")
    for _ in range(2):
        ingest_entries(
            sessions,
            valid_entry,
            valid_entry,
            *(valid_entry | {key: None} for key in INTERACTION_KEYS),
        )
    assert collect_sorted_rows(sessions.read()) == [
        ("ann", at("09:00"), at("09:00"), 1, 1)
    ]
    assert sessions.sessions.has(1) and sessions.sessions.changes(1).isEmpty()


def test_activity_detects_hot_keys_without_rescanning_full_batch(
    spark, make_desk, tmp_path
):
    activity = AgentActivity(
        Desk(spark, make_desk(tickets=[ticket("a")])), str(tmp_path)
    )
    with rows_searched_for_hot_groups() as scanned_row_counts:
        ingest_entries(
            activity,
            *(make_entry("a", "09:00", EDITED, by=f"user{i}") for i in range(400)),
        )
    assert 0 < sum(scanned_row_counts["object_id"]) < activity.log.read().count() / 4
    assert (
        collect_sorted_rows(activity.read(), "interactions", "tickets")
        == [(1, 1)] * 400
    )


def test_activity_ignores_null_keys_duplicates_and_redelivered_batch(
    spark, make_desk, tmp_path
):
    activity = AgentActivity(
        Desk(spark, make_desk(tickets=[ticket("a")])), str(tmp_path)
    )
    valid_entry = make_entry("a", "09:00", EDITED, by="ann")
    for _ in range(2):
        ingest_entries(
            activity,
            valid_entry,
            valid_entry,
            *(valid_entry | {key: None} for key in INTERACTION_KEYS),
        )
    assert collect_sorted_rows(activity.read()) == [
        (at("09:00").date(), "ann", 1, 1, at("09:00"), at("09:00"))
    ]
    assert activity.days.has(1) and activity.days.changes(1).isEmpty()


def test_inflow_deduplicates_entries_and_quarantines_late_exports(
    spark, make_desk, tmp_path
):
    inflow = RoleInflow(Desk(spark, make_desk()), str(tmp_path))
    role_id = guid(1)
    first_entry = make_entry("a", "09:10", FORWARDED_TO_ROLE, role_id)
    boundary_entry = make_entry(
        "b", "09:30", FORWARDED_TO_ROLE, role_id, exported="2024-01-09 09:30"
    )
    late_entry = make_entry(
        "c", "09:30", FORWARDED_TO_ROLE, role_id, exported="2024-01-09 09:30:01"
    )
    ingest_entries(inflow, first_entry)
    ingest_entries(inflow, first_entry, boundary_entry, late_entry, late_entry)
    assert collect_sorted_rows(inflow.read()) == [
        (at("08:30"), role_id, 1),
        (at("09:00"), role_id, 2),
        (at("09:30"), role_id, 1),
    ]
    assert [
        row.asDict() for row in inflow.late_entries.read().drop("batch").collect()
    ] == [late_entry]


def test_inflow_counts_on_time_export_delivered_three_weeks_out_of_order(
    spark, make_desk, tmp_path
):
    inflow = RoleInflow(Desk(spark, make_desk()), str(tmp_path))
    first, second, third = (
        make_entry("a", f"2024-01-{day}", FORWARDED_TO_ROLE, guid(1))
        for day in ("01", "22", "23")
    )
    for batch in ([second], [third], [first], [first]):
        ingest_entries(inflow, *batch)
    assert collect_sorted_rows(inflow.read(), "assignments") == [(1,)] * 6


@pytest.mark.parametrize(
    "live_table",
    [RoleInflow, AgentActivity, AgentSessions, ForwardAcceptance, IdleTickets],
)
def test_batch_skips_files_for_unrelated_tickets_and_months(
    spark, make_desk, tmp_path, monkeypatch, live_table
):
    def make_entries(name, time):
        return make_entry(name, time, FORWARDED_TO_ROLE, guid(1)), make_entry(
            name, time, ACCEPTED, by=name
        )

    monkeypatch.setattr("deskmetrics.sources.stored.current_batches", stop)
    table = live_table(
        Desk(spark, make_desk(tickets=[ticket("a"), ticket("b")])), str(tmp_path)
    )
    ingest_entries(table, *make_entries("a", "2024-03-28"))
    corrupt_files(
        path for path in get_parquet_mtimes(tmp_path) if "clock" not in path.parts
    )
    ingest_entries(table, *make_entries("b", "2024-01-10"))
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}):
        assert not table.read().isEmpty()


def test_page_files_are_ingested_incrementally(spark, make_desk, tmp_path):
    table = TicketActivities(
        Desk(spark, make_desk(extract_runs=[run(1)])), str(tmp_path)
    )
    input_folder = str(tmp_path / "in")
    # The truncated first page is synthetic test data.
    for page in pages(1, '[{"Id": ', [{"Id": "behind the failure"}]):
        write_page_files(
            make_dataframe(spark, [page], SCHEMAS["extract_pages"]), input_folder
        )
        table.start(
            stream_page_files(spark, input_folder), availableNow=True
        ).awaitTermination()
    assert collect_sorted_rows(table.read(), "id") == [("behind the failure",)]
    assert collect_sorted_rows(table.errors.read(), "page_no", "error") == [
        (0, "bad_json")
    ]
