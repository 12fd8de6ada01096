"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from deskmetrics import Desk
from deskmetrics.plans.agents.activity import active_agents
from deskmetrics.plans.business_time.service_time import service_turnaround
from deskmetrics.plans.business_time.turnaround import ticket_turnaround
from deskmetrics.plans.extract.paging import Extract
from deskmetrics.plans.extract.snapshots import latest_ticket_snapshot
from deskmetrics.plans.history.roles import participating_roles, role_intervals
from deskmetrics.plans.kpis.facts import kpi_cube
from deskmetrics.plans.kpis.first_level import first_level_resolution
from deskmetrics.plans.kpis.single_contact import single_contact_resolution
from deskmetrics.plans.kpis.trends import escalation_rate_backfill
from deskmetrics.plans.quality.sampling import ticket_review_sample
from tests.helpers import get_query_plan

JOURNAL_JOBS = [
    participating_roles,
    role_intervals,
    first_level_resolution,
    single_contact_resolution,
    escalation_rate_backfill,
    kpi_cube,
]


@pytest.mark.parametrize("job", JOURNAL_JOBS)
def test_journal_is_scanned_once_with_filter_pushdown_and_parsed_once_in_jvm(
    spark, sample_desk, job
):
    plan = get_query_plan(job(spark, sample_desk))
    assert len(re.findall(r"Location: .*ticket_journal", plan)) == 1
    assert re.search(r"PushedFilters: .*In\(action_code", plan)
    assert plan.count("from_xml(") == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_active_agents_prunes_payload_column(spark, sample_desk):
    assert "payload" not in get_query_plan(active_agents(spark, sample_desk))


def test_turnaround_does_not_explode_tickets_into_days(spark, sample_desk):
    assert not re.search(
        "sequence|NestedLoop", get_query_plan(ticket_turnaround(spark, sample_desk))
    )


def test_service_turnaround_does_not_shuffle(spark, sample_desk):
    assert "hashpartitioning" not in get_query_plan(
        service_turnaround(spark, sample_desk)
    )


@pytest.mark.parametrize("job", [ticket_review_sample, latest_ticket_snapshot])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_desk, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, sample_desk))
    )


def test_latest_snapshot_does_not_shuffle_page_bodies(spark, sample_desk):
    exchanges = re.findall(
        r"\) Exchange\nInput .*",
        get_query_plan(latest_ticket_snapshot(spark, sample_desk)),
    )
    assert exchanges and not any("body" in exchange for exchange in exchanges)


def test_run_id_range_is_pushed_down_to_page_scan(spark, sample_desk):
    desk = Desk(spark, sample_desk)
    plan = get_query_plan(
        Extract(desk["extract_runs"].limit(3), desk["extract_pages"]).kept_pages()
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(run_id.*LessThanOrEqual\(run_id", plan
    )
