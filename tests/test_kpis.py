"""Tests for role history and KPI flags against manually calculated results."""

from datetime import date

from deskmetrics.codes import (
    ACCEPTED,
    CLOSED,
    CREATED_AT_DESK,
    EDITED,
    FORWARDED_TO_ROLE,
    FORWARDED_TO_USER,
)
from deskmetrics.plans.agents.activity import active_agents, active_agents_full_history
from deskmetrics.plans.history.roles import participating_roles, role_intervals
from deskmetrics.plans.kpis.first_level import first_level_resolution
from deskmetrics.plans.kpis.single_contact import single_contact_resolution
from tests.helpers import at, make_entry, guid, collect_sorted_rows, ticket

FIRST_A, FIRST_B, SECOND, DISPATCHER, ANN, BEN = map(guid, range(6))
SUPPORT_ROLES = [(FIRST_A, 10), (FIRST_B, 10), (SECOND, 20), (DISPATCHER, 20)]


def make_desk_with_histories(make_desk, histories, default_roles):
    return make_desk(
        tickets=[ticket(ticket_id) for ticket_id in histories],
        ticket_state=[
            (ticket_id, 202 if "open" in ticket_id else 204) for ticket_id in histories
        ],
        ticket_journal=[
            make_entry(ticket_id, f"1{hour}:00", FORWARDED_TO_ROLE, role)
            for ticket_id, roles in histories.items()
            for hour, role in enumerate(roles)
        ],
        support_roles=SUPPORT_ROLES,
        desk_config=default_roles,
    )


def test_first_level_flags(spark, make_desk):
    histories = {
        "a stays": [FIRST_A, FIRST_B],
        "b open": [FIRST_A],
        "c comes back": [FIRST_A, SECOND, FIRST_A],
        "d open and escalated": [FIRST_A, SECOND],
        "e dispatched": ["unreadable", DISPATCHER, FIRST_A],
        "f starts elsewhere": [SECOND, FIRST_A],
        "g only dispatched": [DISPATCHER],
    }
    desk = make_desk_with_histories(
        make_desk, histories, [(DISPATCHER, DISPATCHER, FIRST_A)]
    )
    assert [
        (ticket_id[0], *flags)
        for ticket_id, *flags in collect_sorted_rows(
            first_level_resolution(spark, desk)
        )
    ] == [
        ("A", 1, 1, 1, 0),
        ("B", 0, 1, 0, 0),
        ("C", 1, 1, 0, 1),
        ("D", 0, 1, 0, 1),
        ("E", 1, 1, 1, 0),
        ("F", 1, 0, 0, 0),
    ]


def test_null_default_role_masks_escalations_unless_ignored(spark, make_desk):
    desk = make_desk_with_histories(
        make_desk, {"t": [FIRST_A, SECOND]}, [(DISPATCHER, None, DISPATCHER)]
    )
    assert collect_sorted_rows(first_level_resolution(spark, desk)) == [
        ("T", 1, 1, 1, 0)
    ]
    assert collect_sorted_rows(
        first_level_resolution(spark, desk, ignore_null_defaults=True)
    ) == [("T", 1, 1, 0, 1)]


def test_empty_config_defines_no_dispatcher_roles(spark, make_desk):
    desk = make_desk_with_histories(make_desk, {"t": [DISPATCHER, FIRST_A]}, [])
    assert collect_sorted_rows(first_level_resolution(spark, desk)) == [
        ("T", 1, 0, 0, 0)
    ]


def test_look_back_window_is_relative_to_as_of(spark, make_desk):
    desk = make_desk_with_histories(make_desk, {"t": [FIRST_A]}, [])
    assert first_level_resolution(spark, desk, at("2027-01-08 08:00:00")).count() == 1
    assert first_level_resolution(spark, desk, at("2027-01-08 08:00:01")).count() == 0


def test_single_contact_counts_participants_but_not_editors(spark, make_desk):
    journal = [
        make_entry("edited", "09:00", CLOSED, by=ANN),
        make_entry("edited", "09:00", EDITED, by=BEN),
        make_entry("open", "09:00", ACCEPTED, by=ANN),
        make_entry("passed on", "09:00", ACCEPTED, by=ANN),
        make_entry("passed on", "10:00", FORWARDED_TO_USER, BEN, by=ANN),
        make_entry("upper case", "09:00", FORWARDED_TO_USER, ANN.upper(), by=BEN),
        make_entry("upper case", "10:00", CLOSED, by=ANN),
        make_entry("nobody", "09:00", FORWARDED_TO_USER, "unreadable", by=ANN),
    ]
    ticket_ids = {row["object_id"] for row in journal}
    states = [
        (ticket_id, 202 if ticket_id == "open" else 204) for ticket_id in ticket_ids
    ]
    desk = make_desk(
        tickets=[ticket(ticket_id) for ticket_id in ticket_ids],
        ticket_state=states,
        ticket_journal=journal,
    )
    flags = collect_sorted_rows(single_contact_resolution(spark, desk))
    assert flags == [
        ("EDITED", 1, 1),
        ("OPEN", 0, 0),
        ("PASSED ON", 1, 0),
        ("UPPER CASE", 1, 1),
    ]


def test_timeline_role_intervals_and_agent_counts_for_forwarded_ticket(
    spark, make_desk
):
    journal = [
        make_entry("t", "09:00", CREATED_AT_DESK, FIRST_A),
        make_entry("t", "11:00", FORWARDED_TO_ROLE, SECOND),
        *(
            make_entry("t", time, EDITED, by=ANN)
            for time in ("10:00", "11:00", "12:00", "12:00")
        ),
    ]
    desk = make_desk(
        tickets=[ticket("t", "09:00", "13:00", recipient_role_id=SECOND)],
        ticket_journal=journal,
    )
    day = date(2024, 1, 8)
    created_at = at("09:00")
    forwarded_at = at("11:00")
    closed_at = at("13:00")
    assert collect_sorted_rows(participating_roles(spark, desk)) == [
        ("t", created_at, FIRST_A),
        ("t", forwarded_at, SECOND),
        ("t", closed_at, SECOND),
    ]
    assert collect_sorted_rows(role_intervals(spark, desk)) == [
        ("t", 1, FIRST_A, created_at, forwarded_at),
        ("t", 2, SECOND, forwarded_at, closed_at),
    ]
    assert collect_sorted_rows(active_agents(spark, desk)) == [(day, ANN, SECOND, 2)]
    assert collect_sorted_rows(active_agents_full_history(spark, desk)) == [
        (day, ANN, FIRST_A, 1),
        (day, ANN, SECOND, 2),
    ]


def test_timeline_and_agent_counts_are_sorted(spark, awkward_desk):
    timeline = [
        (row["object_id"], row["valid_from"])
        for row in participating_roles(spark, awkward_desk).collect()
    ]
    counts = [
        (-row["date"].toordinal(), *row[1:3])
        for row in active_agents(spark, awkward_desk).collect()
    ]
    assert timeline == sorted(timeline)
    assert counts == sorted(counts)
