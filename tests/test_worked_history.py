"""Check the history, agent, flow and audit jobs against hand-calculated results for four synthetic tickets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from deskmetrics.codes import (
    ACCEPTED,
    CLOSED,
    CREATED_AT_DESK,
    FORWARDED_TO_ROLE,
    MERGES,
    ROLE_CHANGED,
)
from deskmetrics.jobs import all_jobs
from tests.helpers import (
    at,
    make_entry,
    guid,
    pages,
    collect_sorted_rows,
    run,
    ticket,
    write_desk,
)

A, B, DELETED = map(guid, range(3))
RALLY, QUIET, OLD, BARE = (guid(i, 0xB) for i in range(4))
FIRST_DAY = date(2021, 10, 1)
JANUARY = date(2024, 1, 1)
MONDAY = date(2024, 1, 8)
OFFICE = {"sla_id": "office", "priority": 1}


def make_contact_record(record_id, created_at, initiator_id, **fields):
    return {
        "Id": record_id,
        "CreatedDate": f"{created_at}Z",
        "Initiator_Value": initiator_id,
        "Category_Value": "c",
        **fields,
    }


RECORDS = [
    make_contact_record(
        RALLY.upper(),
        "2024-01-01T00:00:00",
        "X",
        SLA_Value="S",
        InitiatorCompany=" Acme ",
        SolutionTimeEscalated="TRUE",
        SolutionPoint="2024-01-08T10:00:00Z",
        State_Value=204,
        RecipientRole_Value=A,
    ),
    make_contact_record(
        "u",
        "2024-01-08T00:00:00",
        "x",
        SLA_Value="s",
        InitiatorCompany="ACME",
        SolutionTimeEscalated=None,
        SolutionPoint="2024-10-01T00:00:00Z",
        State_Value="",
    ),
    make_contact_record("v", "2024-01-15T00:00:01", "x"),
    7,
]

# Timestamps are UTC, one hour behind Berlin. Business hours are 08:00 to 17:00 local time on weekdays.
TABLES = {
    "tickets": [
        ticket(
            "rally", "08:00", "12:00", ticket_id=RALLY, recipient_role_id=A, **OFFICE
        ),
        ticket("quiet", "16:00", ticket_id=QUIET, recipient_role_id=B, **OFFICE),
        ticket("old", "2021-09-30", "2021-10-01", ticket_id=OLD),
        ticket(
            "bare",
            "09:00",
            "08:00",
            ticket_id=BARE,
            recipient_role_id=DELETED,
            sla_id="gone",
            type_ticket=None,
        ),
    ],
    "ticket_state": [("rally", 204), ("quiet", 204), ("bare", None)],
    "ticket_journal": [
        make_entry("rally", "08:00", CREATED_AT_DESK, A),
        make_entry("rally", "08:00", ACCEPTED, by="ben"),
        make_entry("rally", "08:00", ACCEPTED, by="ann"),
        make_entry("rally", "09:00", FORWARDED_TO_ROLE, B.upper()),
        *[make_entry("rally", "10:00", CLOSED, by="ann")] * 2,
        make_entry("rally", "10:00", CLOSED, by="ann"),
        make_entry("rally", "10:30", ROLE_CHANGED, B, A),
        make_entry("rally", "11:00", FORWARDED_TO_ROLE, "unreadable", exported="12:00"),
        make_entry("rally", "12:00", CLOSED, by="ben", exported="2024-01-09 12:00"),
        make_entry("quiet", "15:00", FORWARDED_TO_ROLE, A),
        make_entry("quiet", "15:00", MERGES[0], OLD),
        make_entry("quiet", "15:30", ACCEPTED),
        make_entry("old", "2021-10-01", MERGES[1], RALLY, by="ann"),
        make_entry("ghost", "09:00", ACCEPTED, by="ann"),
        make_entry("ghost", "09:00", ACCEPTED, by="ben"),
    ],
    "support_roles": [(A, 10), (B, 20)],
    "slas": [("office", "office")],
    "sla_levels": [("office", 1, "office")],
    "time_profiles": [("office", "office", 1)],
    "time_zones": [(1, "W. Europe Standard Time", "Europe/Berlin")],
    "shifts": [("office", day, 480, 1_020) for day in range(1, 6)],
    "extract_runs": [run(1)],
    "extract_pages": pages(1, RECORDS),
}

EXPECTED = {
    "role_events": [
        ("quiet", at("15:00"), A),
        ("rally", at("08:00"), A),
        ("rally", at("09:00"), B),
        ("rally", at("10:30"), A),
        ("rally", at("11:00"), None),
    ],
    "current_role_since": [
        ("quiet", at("15:00"), B, A, False),
        ("rally", at("11:00"), A, A, True),
    ],
    "participating_users": [
        ("ghost", "ann"),
        ("ghost", "ben"),
        ("quiet", None),
        ("rally", "ann"),
        ("rally", "ben"),
    ],
    "agent_interactions": [
        ("old", at("2021-10-01"), "ann", 1),
        ("rally", at("08:00"), "ann", 1),
        ("rally", at("08:00"), "ben", 1),
        ("rally", at("10:00"), "ann", 2),
        ("rally", at("12:00"), "ben", 1),
    ],
    "ranked_relevant_roles": [
        ("quiet", 1, at("15:00"), A, 1),
        ("rally", 1, at("08:00"), A, 1),
        ("rally", 2, at("09:00"), B, 0),
        ("rally", 3, at("10:30"), A, 1),
    ],
    "time_to_escalation": [(RALLY, at("09:00"), A, B, 3_600, True)],
    "reopened_tickets": [(RALLY, 2, at("10:00"), at("12:00"), 1, 0)],
    "ticket_bounces": [(RALLY, 3, 2, 1, 1, 1)],
    "role_handoff_matrix": [(A, B, 1, 1, 3_600, 1.0), (B, A, 1, 1, 5_400, 1.0)],
    "agent_handovers": [
        ("ann", "ben", 2, 1, at("12:00")),
        ("ben", "ann", 1, 1, at("10:00")),
    ],
    "agent_handover_rank": [("ann", pytest.approx(0.5)), ("ben", pytest.approx(0.5))],
    "agent_communities": [("ann", "ann", 2), ("ben", "ann", 2)],
    "agent_shared_tickets": [("ann", "ben", 2, 1.0)],
    "top_agents_per_role": [
        (JANUARY, A, 1, "ben", 2, 2 / 3),
        (JANUARY, A, 2, "ann", 1, 1 / 3),
        (JANUARY, B, 1, "ann", 1, 1.0),
    ],
    "rolling_active_agents": [
        (A, MONDAY, 1, 1, 1, 1),
        (A, date(2024, 1, 14), 0, 1, 1, 1),
        (A, date(2024, 1, 15), 0, 0, 1, 1),
        (A, date(2024, 2, 4), 0, 0, 1, 1),
        (A, date(2024, 2, 5), 0, 0, 0, 0),
    ],
    "arrival_heatmap": [("office", 1, 9, 1, 0), ("office", 1, 17, 1, 1)],
    "first_response_time": [
        (RALLY, at("08:00"), "ann", 0, 0),
        (QUIET, None, None, None, None),
    ],
    "role_service_time": [
        (A, JANUARY, 3, 2, 60 + 90 + 60 + 17 * 540),
        (A, date(2024, 2, 1), 1, 1, 21 * 540),
        (B, JANUARY, 1, 1, 90),
    ],
    "turnaround_percentiles": [("office", 1, 1, 4.0, 4, 4, 4)],
    "backlog_aging": [(B, 90, 1, 1, at("16:00"))],
    "closure_survival": [(1, 0, 2, 1, 0, 0.5), (1, 266, 1, 0, 1, 0.5)],
    "ticket_flow_daily": [(None, FIRST_DAY, 0, 1, 0), (1, MONDAY, 2, 1, 1)],
    "merged_ticket_groups": [(RALLY, OLD, 3), (QUIET, OLD, 3), (OLD, OLD, 3)],
    "action_transitions": [
        (1, 7, 1, 1, 0, 0),
        (3, 8, 2, 1, 7_200, 3_600),
        (3, 9, 1, 1, 0, 0),
        (7, 3, 1, 1, 3_600, 3_600),
        (7, 7, 2, 2, 0, 0),
        (8, 8, 1, 1, 0, 0),
        (8, 74, 1, 1, 1_800, 1_800),
        (9, 7, 1, 1, 1_800, 1_800),
        (74, 3, 1, 1, 1_800, 1_800),
    ],
    "process_variants": [("1>7>3>8>74", 1, 9, 1, 0.5), ("3>9>7", 1, 3, 0, 0.5)],
    "kpi_coverage": [
        ("first_level_resolution", "included", 2),
        *(("first_level_resolution", outcome, 1) for outcome in ("too_old", "untyped")),
        *(
            ("single_contact_resolution", outcome, 1)
            for outcome in ("included", "no_participant", "too_old", "untyped")
        ),
        *(
            ("ticket_turnaround", outcome, 1)
            for outcome in ("included", "no_level", "not_closed", "too_old")
        ),
    ],
    "source_integrity_audit": [
        ("closed_before_created", 1),
        ("entries_before_ticket", 3),
        ("entries_without_ticket", 2),
        ("repeated_journal_rows", 1),
        ("several_levels", 0),
        ("state_disagrees", 2),
        ("unknown_role", 1),
        ("unknown_sla", 1),
        ("without_journal", 1),
        ("without_state", 1),
    ],
    "journal_export_lag": [
        (FIRST_DAY, 1, 0, 0, 0, at("2021-10-01")),
        (MONDAY, 13, 0, 0, 0, at("08:00")),
        (date(2024, 1, 9), 1, 1, 0, 1, at("12:00")),
    ],
    "journal_heavy_hitters": [("ticket", "rally", 10), ("user", "ann", 6)],
    "ticket_review_sample": [
        (RALLY, A, JANUARY, 1, 1.0),
        (OLD, None, FIRST_DAY, 1, 1.0),
    ],
    "repeat_contacts": [("u", RALLY, 168 * 3_600, RALLY)],
    "sla_breach_rates": [("acme", "s", 2, 0, 1, None, 1.0, 1)],
    "breach_role_attribution": [(RALLY, None, B, A, 3_600)],
    "extract_reconciliation": [
        (RALLY, "differs", True, False, False),
        (QUIET, "not_extracted", None, None, None),
        ("u", "unknown_ticket", None, None, None),
        ("v", "unknown_ticket", None, None, None),
    ],
    "extract_cast_errors": [
        ("q", "SolutionTimeEscalated", 2, 1, 0),
        ("q", "State_Value", 1, 1, 1),
    ],
    "discover_fields": [
        ("q", "Id", 1, 1, 3, 0),
        ("q", "SolutionTimeEscalated", 7, 1, 2, 1),
    ],
}

JOB_OPTIONS = {
    "agent_shared_tickets": {"at_least": 2},
    "journal_heavy_hitters": {"min_share": 6 / 16},
}

# For jobs with large outputs, the expected results cover only the rows matching these filters.
RESULT_FILTERS = {
    "rolling_active_agents": "datediff(date, '2024-01-08') IN (0, 6, 7, 27, 28)",
    "role_service_time": "month < '2024-03-01'",
    "ticket_flow_daily": "opened + closed > 0",
    "extract_cast_errors": "field IN ('SolutionTimeEscalated', 'State_Value')",
    "discover_fields": "field IN ('Id', 'SolutionTimeEscalated')",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    desk = write_desk(tmp_path_factory.mktemp("history"), **TABLES)

    def run_job(name):
        return collect_sorted_rows(
            all_jobs()[name](spark, desk, **JOB_OPTIONS.get(name, {})).where(
                RESULT_FILTERS.get(name, "true")
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]


def test_volume_spikes_requires_five_tickets_and_includes_null_sla(spark, make_desk):
    tickets = [ticket(str(i), sla_id="few" if i < 4 else None) for i in range(9)]
    assert collect_sorted_rows(
        all_jobs()["volume_spikes"](spark, make_desk(tickets=tickets))
    ) == [(None, MONDAY, 5, 0.0, 0.0)]
