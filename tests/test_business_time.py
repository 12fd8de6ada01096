"""Tests for turnaround and service time against manually calculated values.

All time profiles use Europe/Berlin; ticket timestamps are in UTC.
"""

from decimal import Decimal

import pytest

from deskmetrics.plans.business_time.service_time import (
    service_turnaround,
    sla_due_times,
)
from deskmetrics.plans.business_time.turnaround import ticket_turnaround
from tests.helpers import at, collect_sorted_rows, ticket

WEEKDAYS, ALL_DAYS = range(1, 6), range(1, 8)
SCHEDULES = {
    "office": [(day, 480, 1_020) for day in WEEKDAYS],
    "twice": [(day, 480, 1_020) for day in WEEKDAYS],
    "lunch": [(day, *span) for day in WEEKDAYS for span in ((480, 720), (780, 1_020))],
    "always": [(day, 0, 1_440) for day in ALL_DAYS],
    "late": [(day, 480, 1_440) for day in ALL_DAYS],
    "sunday night": [(7, 1_320, 360)],
    "none": [],
}

# Inputs (schedule, created_at, closed_at), then expected turnaround hours, turnaround days and service minutes.
CASES = [
    ("office", "09:00", "11:30", "2.50", 1, 150),
    ("lunch", "09:00", "11:30", "2.50", 1, 120),
    ("twice", "09:00", "11:30", "5.00", 2, 150),
    ("office", "2024-01-05 15:00", "08:00", "2.00", 2, 120),
    ("office", "2024-01-06 09:00", "2024-01-07 09:00", "0.00", 0, 0),
    ("office", "17:00", "2024-01-09 06:00", "0.00", 2, 0),
    ("office", "09:00:59", "09:01:00", "0.02", 1, 1),
    ("office", "2024-03-29 15:00", "2024-04-01 07:00", "2.00", 2, 120),
    ("office", "2024-01-07 23:30", "08:00", "1.00", 1, 60),
    ("office", "11:00", "10:00", "-1.00", 1, 0),
    ("office", "2024-01-09 11:00", "10:00", None, None, 0),
    ("office", "2099-12-31 15:00", "2100-01-01 08:00", "1.00", 1, 120),
    ("always", "09:00", "2024-01-10 09:00", "0.00", 3, 2_880),
    ("late", "09:00", "2024-01-10 09:00", "-16.00", 3, 1_920),
    ("sunday night", "2024-01-06 12:00", "12:00", "-16.00", 1, 480),
    ("none", "09:00", "11:30", "0.00", 0, 0),
]


@pytest.fixture
def desk(make_desk):
    return make_desk(
        tickets=[
            ticket(f"{n:02}", start, end, sla_id=name, priority=1)
            for n, (name, start, end, *_) in enumerate(CASES)
        ],
        slas=[(name, name) for name in SCHEDULES],
        sla_levels=[(name, 1, name) for name in [*SCHEDULES, "twice"]],
        time_profiles=[(name, name, 1) for name in SCHEDULES],
        time_zones=[(1, "Central Europe", "Europe/Berlin")],
        shifts=[
            (name, *shift) for name, shifts in SCHEDULES.items() for shift in shifts
        ],
    )


def test_turnaround(spark, desk):
    expected = [
        (f"{n:02}", Decimal(hours), days)
        for n, (*_, hours, days, _) in enumerate(CASES)
        if hours
    ]
    assert (
        collect_sorted_rows(
            ticket_turnaround(spark, desk),
            "ticket_id",
            "net_turnaround_hours",
            "net_turnaround_days",
        )
        == expected
    )


def test_turnaround_with_midnight_as_end_of_day(spark, desk):
    hours = dict(
        collect_sorted_rows(
            ticket_turnaround(spark, desk, midnight_is_end_of_day=True),
            "ticket_id",
            "net_turnaround_hours",
        )
    )
    assert (hours["00"], hours["12"], hours["13"]) == (Decimal("2.50"), 48, 32)


def test_service_minutes(spark, desk):
    assert [
        minutes for *_, minutes in collect_sorted_rows(service_turnaround(spark, desk))
    ] == [case[-1] for case in CASES]


def test_sla_due_time_can_equal_shift_end(spark, desk):
    due_by_ticket = {
        ticket_id: values
        for ticket_id, _, *values in collect_sorted_rows(
            sla_due_times(spark, desk, target_minutes={1: 120})
        )
    }
    assert due_by_ticket["00"] == [at("12:00"), True]
    assert due_by_ticket["01"] == [at("12:00"), False]
    assert due_by_ticket["03"] == [at("09:00"), False]
    assert due_by_ticket["14"] == [at("00:00"), True]
    assert due_by_ticket["15"] == [None, False]
