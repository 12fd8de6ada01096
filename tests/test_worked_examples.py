"""Check jobs against hand-calculated results for synthetic tickets covering ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from deskmetrics import Desk, read_table
from deskmetrics.codes import (
    ACCEPTED,
    CLOSED,
    CREATED_AT_DESK,
    EDITED,
    FORWARDED_TO_ROLE,
    PAUSES,
)
from deskmetrics.jobs import all_jobs
from deskmetrics.sources.desk import SchemaError
from tests.helpers import (
    at,
    make_entry,
    make_dataframe,
    guid,
    pages,
    collect_sorted_rows,
    run,
    ticket,
    write_desk,
)

FIRST_A, FIRST_B, SECOND, DISPATCHER = map(guid, range(4))
OCTOBER_2021 = date(2021, 10, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
OFFICE = {"sla_id": "office", "priority": 1}

# Timestamps are UTC, one hour behind Berlin. Business hours are 08:00 to 17:00 local time on weekdays.
TABLES = {
    "tickets": [
        ticket("resolved", "2024-01-05 15:00", "08:00", **OFFICE),
        ticket("escalated", "2024-01-01", "2024-01-02 08:00", **OFFICE),
        ticket("open", "09:00"),
        ticket("tied", "09:00"),
        ticket("december", "2023-12-31 23:59:59.999999"),
        ticket("oldest", "2021-10-01"),
        ticket("too old", "2021-09-30 23:59:59.999999"),
    ],
    "ticket_state": [
        (name, 204) for name in ("resolved", "escalated", "tied", "december", "too old")
    ]
    + [("open", None), ("oldest", 202)],
    "ticket_journal": [
        make_entry("resolved", "2024-01-05 15:00", CREATED_AT_DESK, FIRST_A),
        make_entry("resolved", "2024-01-05 15:30", PAUSES[0]),
        make_entry("resolved", "2024-01-05 15:30", EDITED),
        make_entry("resolved", "2024-01-05 15:45", PAUSES[1]),
        make_entry("resolved", "07:10", ACCEPTED, by="ann"),
        make_entry("resolved", "08:00", CLOSED, by="ann"),
        make_entry("resolved", "08:00", PAUSES[0]),
        make_entry("escalated", "2024-01-01", CREATED_AT_DESK, FIRST_B),
        make_entry("escalated", "2024-01-01 12:00", ACCEPTED, by="ann"),
        make_entry(
            "escalated", "2024-01-02", FORWARDED_TO_ROLE, SECOND, exported="2024-02-01"
        ),
        make_entry("escalated", "2024-01-02 08:00", CLOSED, by="ben"),
        make_entry("open", "08:00", FORWARDED_TO_ROLE, FIRST_A),
        make_entry("tied", "09:00", FORWARDED_TO_ROLE, SECOND),
        make_entry("tied", "09:00", FORWARDED_TO_ROLE, FIRST_A),
        make_entry("december", "2024-01-01", FORWARDED_TO_ROLE, FIRST_B),
        make_entry("oldest", "2021-10-01", ACCEPTED, by="ann"),
        make_entry("too old", "2021-10-01", FORWARDED_TO_ROLE, SECOND),
    ],
    "support_roles": [(FIRST_A, 10), (FIRST_B, 10), (SECOND, 20)],
    "desk_config": [(DISPATCHER,) * 3],
    "slas": [("office", "office")],
    "sla_levels": [("office", 1, "office")],
    "time_profiles": [("office", "office", 1)],
    "time_zones": [(1, "W. Europe Standard Time", "Europe/Berlin")],
    "shifts": [("office", day, 480, 1_020) for day in range(1, 6)],
    "holidays": [("office", day) for day in (JANUARY, JANUARY, date(2024, 1, 6), None)]
    + [("other", date(2024, 1, 8))],
}


def record(record_id, change_date=None, **fields):
    return {
        "Id": record_id,
        "LastChangeDate": change_date and f"{change_date}T00:00:00Z",
        **fields,
    }


def role(role_id, name):
    return {"RecipientRole_Value": role_id, "RecipientRole": name}


# Runs 2 and 3 have the same fetch timestamp, and the first page of run 3 is missing.
EXTRACT_TABLES = {
    "extract_runs": [run(1, "2024-06-01"), run(2), run(3), run(4, query="other")],
    "extract_pages": [
        *pages(
            1,
            [
                record("same", Category="older", **role(FIRST_B, "Old name")),
                record("changed", "2024-02-01"),
                record("gone"),
                record("at the end", "2024-07-01", ClosedDate="2024-07-01T00:00:00Z"),
            ],
            [],
        ),
        *pages(
            2,
            [
                record("SAME", **role(FIRST_B.upper(), " Desk ")),
                record(
                    "changed",
                    "2024-03-01",
                    **role(FIRST_B, "desk"),
                    **{"Sys-ObjectId": "ESCALATED"},
                ),
                record("changed", **role(SECOND, " ")),
                record("new"),
                record(None, **role(" ", "Nobody")),
            ],
        ),
        *pages(4, []),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    desk = write_desk(tmp_path_factory.mktemp("worked"), **TABLES, **EXTRACT_TABLES)
    return lambda job_name, **options: all_jobs()[job_name](spark, desk, **options)


def test_kpi_rates(result):
    assert collect_sorted_rows(result("kpi_rates")) == [
        (OCTOBER_2021, 0, 0, 0, 0, 0, 0, None, None, None),
        (DECEMBER, 1, 1, 1, 0, 0, 0, 1.0, 0.0, None),
        (JANUARY, 4, 3, 1, 2, 2, 1, 1 / 3, 0.5, 0.5),
    ]


def test_kpi_cube_distinguishes_null_priority_from_grand_total(result):
    assert collect_sorted_rows(
        result("kpi_cube")
        .where("rolled_up >= 14")
        .drop("month", "ticket_type", "channel")
    ) == [
        (14, None, 4, 0.5, 1 / 3, None, None),
        (14, 1, 2, 0.5, 0.5, 0.5, 6.0),
        (15, None, 6, 0.5, 0.4, 0.5, 6.0),
    ]


def test_ticket_kpi_fact(result):
    facts_df = result("ticket_kpi_fact").where(
        "ticket_id IN ('ESCALATED', 'OLDEST', 'TOO OLD')"
    )
    assert collect_sorted_rows(facts_df) == [
        (
            "ESCALATED",
            JANUARY,
            "ticket",
            "desk",
            1,
            "office",
            None,
            1,
            1,
            0,
            1,
            0,
            Decimal(10),
            2,
        ),
        (
            "OLDEST",
            OCTOBER_2021,
            "ticket",
            "unknown",
            None,
            None,
            None,
            0,
            None,
            None,
            None,
            0,
            None,
            None,
        ),
    ]


def test_first_level_scorecard(result):
    assert collect_sorted_rows(result("first_level_scorecard")) == [
        (FIRST_A, JANUARY, 3, 2, 1, 1, 0.5, 0.5, 1, 1),
        (FIRST_B, DECEMBER, 1, 1, 1, 0, 1.0, 1.0, 1, 0),
        (FIRST_B, JANUARY, 1, 1, 0, 1, 0.0, 0.5, 2, 1),
    ]


def test_escalation_rate_backfill_uses_only_entries_exported_before_each_date(result):
    rates_by_date = {
        day: tuple(metrics)
        for day, *metrics in collect_sorted_rows(result("escalation_rate_backfill"))
    }
    assert len(rates_by_date) == 12
    assert [rates_by_date[date(2024, month, 1)] for month in (1, 2, 3, 10)] == [
        (1, 0, 0, None),
        (6, 5, 1, 0.2),
        (6, 5, 2, 0.4),
        (5, 5, 2, 0.4),
    ]


def test_ticket_day_windows(result):
    windows_df = result("ticket_day_windows").selectExpr(
        "ticket_id", "day(date)", "effective_start", "effective_end"
    )
    assert collect_sorted_rows(windows_df) == [
        ("ESCALATED", 1, 480, 1_020),
        ("ESCALATED", 2, 480, 540),
        ("RESOLVED", 5, 960, 1_020),
        ("RESOLVED", 6, None, None),
        ("RESOLVED", 7, None, None),
        ("RESOLVED", 8, 480, 540),
    ]


def test_turnaround_net_of_pauses_merges_pauses_and_drops_zero_length_pause(result):
    assert collect_sorted_rows(result("turnaround_net_of_pauses")) == [
        ("ESCALATED", 600, 0, 0, 600),
        ("RESOLVED", 120, 1, 40, 80),
    ]


def test_holiday_turnaround_counts_only_profile_holidays_on_business_days(result):
    assert collect_sorted_rows(result("holiday_turnaround")) == [
        ("ESCALATED", "office", 600, 1, 540, 60),
        ("RESOLVED", "office", 120, 0, 0, 120),
    ]


def test_role_backlog_daily_does_not_double_count_simultaneous_departure_and_arrival(
    result,
):
    backlog = {
        (role_id, day): counts
        for role_id, day, *counts in collect_sorted_rows(result("role_backlog_daily"))
    }
    assert len(backlog) == 3 * 1_096 and backlog[SECOND, OCTOBER_2021] == [1, 1]
    assert [backlog[FIRST_A, date(2024, 1, day)] for day in (4, 5, 8)] == [
        [0, 0],
        [0, 1],
        [1, 1],
    ]
    assert [backlog[FIRST_B, date(2024, 1, day)] for day in (1, 2)] == [[2, 2], [1, 1]]
    assert [backlog[SECOND, date(2024, 1, day)] for day in (2, 3, 8)] == [
        [2, 2],
        [1, 1],
        [1, 2],
    ]


def test_refresh_changes(result):
    assert collect_sorted_rows(result("refresh_changes")) == [
        (2, "changed", 1, "changed"),
        (2, "gone", 1, "removed"),
        (2, "new", 1, "added"),
        *((3, record_id, 2, "removed") for record_id in ("changed", "new", "same")),
    ]


def test_latest_ticket_snapshot_does_not_fill_nulls_from_older_rows(result):
    assert collect_sorted_rows(
        result("latest_ticket_snapshot"), "id", "run_id", "position", "category"
    ) == [
        ("changed", 2, 1, None),
        ("gone", 1, 2, None),
        ("new", 2, 3, None),
        ("same", 2, 0, None),
    ]


def test_load_metrics_and_page_errors(result):
    assert collect_sorted_rows(
        result("load_metrics"), "run_id", "pages_fetched", "rows_fetched", "stop_reason"
    ) == [
        (1, 1, 4, "empty"),
        (2, 1, 5, "missing"),
        (3, 0, 0, "missing"),
        (4, 0, 0, "empty"),
    ]
    assert collect_sorted_rows(result("page_errors"), "run_id", "page_no", "error") == [
        (2, 1, "missing"),
        (3, 0, "missing"),
    ]


def test_extract_refetch_plan_caps_run_coverage_at_fetch_time(result):
    assert collect_sorted_rows(result("extract_refetch_plan")) == [
        ("other", at("2024-07-01"), at("2024-10-01"), 0, None),
        ("q", at("2024-06-01"), at("2024-10-01"), 2, 3),
    ]


def test_extract_dimensions(result):
    assert collect_sorted_rows(
        result("extract_dimensions"), "dimension", "member_id", "name", "tickets"
    ) == [("role", FIRST_B, "Desk", 2), ("role", SECOND, None, 1)]


def test_ticket_detail_report_uses_role_names_when_available(result):
    assert collect_sorted_rows(
        result("ticket_detail_report"), "id", "is_escalated", "roles"
    ) == [
        ("changed", None, ["Desk", SECOND]),
        ("gone", None, []),
        ("new", None, []),
        ("same", None, []),
    ]


def test_source_import_lowercases_guids_and_quarantines_unknown_time_zones(
    spark, make_desk, tmp_path
):
    tickets = [
        ticket(
            "RESOLVED",
            "2024-07-01",
            recipient_role_id=SECOND.upper(),
            sla_id="OFFICE",
            priority=1,
        )
    ]
    folder = make_desk(**TABLES | {"tickets": tickets})
    zone_ids = [
        "W. Europe Standard Time",
        "Asia/Tokyo",
        "UTC+12",
        "w. europe standard time",
        "+01:00",
        None,
    ]
    zones_df = make_dataframe(
        spark, list(enumerate(zone_ids, 1)), "zone_key bigint, zone_id string"
    )
    with pytest.raises(SchemaError, match="zone_id"):
        all_jobs()["source_import"](
            spark,
            Desk(spark, folder, time_zones=zones_df.drop("zone_id")),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())

    imported_df = all_jobs()["source_import"](
        spark, Desk(spark, folder, time_zones=zones_df), str(tmp_path)
    )
    assert collect_sorted_rows(imported_df) == [
        (
            "resolved",
            "resolved",
            SECOND,
            204,
            20,
            "office",
            at("2024-07-01 02:00"),
            7,
            1,
        )
    ]
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "time_zones"), "zone_key", "iana_id"
    ) == [(1, "Europe/Berlin"), (2, "Asia/Tokyo"), (3, "Etc/GMT-12")]
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "quarantined_zones"), "zone_key"
    ) == [(4,), (5,), (6,)]


def test_null_default_and_midnight_options_propagate_to_reports(spark, make_desk):
    table_overrides = {
        "desk_config": [(None,) * 3],
        "shifts": [("office", day, 0, 1_440) for day in range(1, 8)],
    }
    desk = make_desk(**TABLES | table_overrides)
    jobs = all_jobs()
    enabled_options = {"ignore_null_defaults": True, "midnight_is_end_of_day": True}
    total_dfs = [
        jobs["kpi_cube"](spark, desk, **options).where("rolled_up = 15")
        for options in ({}, enabled_options)
    ]
    assert [
        collect_sorted_rows(total_df, "escalation_rate", "mean_hours")
        for total_df in total_dfs
    ] == [[(0.0, 0.0)], [(0.4, 48.5)]]
    assert collect_sorted_rows(
        jobs["kpi_rates"](spark, desk, ignore_null_defaults=True), "escalated"
    )[-1] == (2,)
    assert collect_sorted_rows(
        jobs["ticket_kpi_fact"](spark, desk, **enabled_options),
        "is_escalated",
        "net_turnaround_hours",
    )[-1] == (1, 32)
    manifest_df = jobs["report_refresh"](spark, desk, **enabled_options)
    assert ("first_level_resolution", 2) in collect_sorted_rows(
        manifest_df, "dataset", "control_total"
    )
