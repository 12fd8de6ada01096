"""Tests that compare jobs without reference SQL against exact values computed in pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from deskmetrics.plans.agents.activity import approx_active_agents
from deskmetrics.plans.business_time.turnaround import approx_turnaround_quantiles
from deskmetrics.plans.flow.handoffs import expected_handoffs
from tests.helpers import run_reference_sql, collect_sorted_rows


@pytest.fixture(params=["sample_desk", "awkward_desk"])
def desk(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, desk):
    interactions = run_reference_sql("agent_interactions", desk).to_pandas()
    exact_counts = {
        (grain, period.start_time.date()): (
            len(group),
            group["creator_id"].nunique(),
            group["object_id"].nunique(),
        )
        for grain in ("day", "month", "year")
        for period, group in interactions.groupby(
            interactions["created_at"].dt.to_period(grain[0].upper())
        )
    }
    estimates = {
        (grain, start): counts
        for grain, start, *counts in collect_sorted_rows(
            approx_active_agents(spark, desk)
        )
    }
    assert estimates.keys() == exact_counts.keys()
    for period, counts in estimates.items():
        assert counts[0] == exact_counts[period][0]
        assert counts == pytest.approx(exact_counts[period], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, desk):
    tickets = (
        run_reference_sql("ticket_turnaround", desk)
        .to_pandas()
        .merge(pd.read_parquet(f"{desk}/tickets.parquet"))
    )
    by_month = tickets.groupby(
        tickets["created_at"].dt.to_period("M").dt.start_time.dt.date
    )
    hours_by_month = {
        month: sorted(group["net_turnaround_hours"])
        for month, group in [*by_month, (None, tickets)]
    }
    quantiles = collect_sorted_rows(approx_turnaround_quantiles(spark, desk))
    assert len(quantiles) == 4 * len(hours_by_month)
    for month, percentile, n_tickets, value in quantiles:
        min_rank = math.floor(n_tickets * (percentile - 0.5) / 100)
        max_rank = math.ceil(n_tickets * (percentile + 0.5) / 100)
        assert n_tickets == len(hours_by_month[month])
        assert value in hours_by_month[month][max(min_rank - 1, 0) : max_rank]


def test_expected_handoffs_and_hours_satisfy_markov_chain_equations(spark, desk):
    tickets = (
        run_reference_sql("recent_typed_tickets", desk)
        .to_pandas()
        .query("closed_at < '2024-10-01'")
    )
    intervals = (
        run_reference_sql("role_intervals", desk)
        .to_pandas()
        .merge(tickets)
        .sort_values("stay_no")
    )
    estimates = (
        expected_handoffs(spark, desk).toPandas().set_index("role_id").sort_index()
    )

    next_role_estimates = estimates.reindex(
        intervals.groupby("object_id")["role_id"].shift(-1)
    ).set_axis(intervals.index)
    intervals["handoffs"] = (1 + next_role_estimates["expected_handoffs"]).fillna(0)
    intervals["hours"] = (
        intervals["valid_to"] - intervals["valid_from"]
    ) / pd.Timedelta(hours=1) + next_role_estimates["expected_hours"].fillna(0)
    means = intervals.groupby("role_id").agg(
        n=("stay_no", "size"), handoffs=("handoffs", "mean"), hours=("hours", "mean")
    )
    assert list(estimates.index) == list(means.index)
    np.testing.assert_allclose(estimates, means, rtol=1e-9)
