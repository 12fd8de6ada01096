"""Tests that the models outperform simple baselines on holdout tickets without label leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskmetrics import Desk
from deskmetrics.codes import CLOSED, EDITED, FORWARDED_TO_ROLE
from deskmetrics.models.escalation import escalation_risk_model
from deskmetrics.models.forecast import ticket_volume_forecast
from deskmetrics.models.routing import routing_model
from deskmetrics.models.turnaround import turnaround_model
from deskmetrics.models.work_profiles import WORK_CATEGORIES, agent_work_profiles
from deskmetrics.sources.desk import SCHEMAS
from tests.helpers import (
    at,
    run_reference_sql,
    make_entry,
    make_dataframe,
    guid,
    collect_sorted_rows,
    ticket,
)

HOLDOUT_CONDITION = "created_at >= '2024-01-01'"


def make_desk_with_updated_tickets(spark, folder, condition, column, value_expr):
    tickets_df = Desk(spark, folder)["tickets"]
    return Desk(
        spark,
        folder,
        tickets=tickets_df.withColumn(
            column, F.expr(f"IF({condition}, {value_expr}, {column})")
        ),
    )


def test_escalation_risk_ranks_escalated_tickets_higher_without_label_leakage(
    spark, sample_desk
):
    scored = escalation_risk_model(spark, sample_desk).toPandas().set_index("ticket_id")
    positive_scores, negative_scores = (
        scored.query(f"is_escalated == {label}")["risk"].to_numpy() for label in (1, 0)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.7

    desk = Desk(spark, sample_desk)
    holdout_tickets = desk["tickets"].where(HOLDOUT_CONDITION).collect()
    forward_entries = [
        make_entry(row["object_id"], "2030-01-01", FORWARDED_TO_ROLE, guid(1))
        for row in holdout_tickets
    ]
    escalated_journal_df = desk["ticket_journal"].union(
        make_dataframe(spark, forward_entries, SCHEMAS["ticket_journal"])
    )
    rescored = escalation_risk_model(
        spark, Desk(spark, sample_desk, ticket_journal=escalated_journal_df)
    ).toPandas()
    assert rescored["is_escalated"].all()
    assert rescored.set_index("ticket_id")["risk"].to_dict() == pytest.approx(
        scored["risk"].to_dict(), abs=1e-6
    )


def test_turnaround_model_beats_median_baseline_without_label_leakage(
    spark, sample_desk
):
    actuals = (
        run_reference_sql("ticket_turnaround", sample_desk)
        .to_pandas()
        .astype({"net_turnaround_hours": float})
    )
    training_tickets = actuals.merge(
        pd.read_parquet(f"{sample_desk}/tickets.parquet")
    ).query(f"not {HOLDOUT_CONDITION}")
    median = training_tickets.query("net_turnaround_hours >= 0")[
        "net_turnaround_hours"
    ].median()
    scored = (
        turnaround_model(spark, sample_desk)
        .toPandas()
        .set_index("ticket_id")
        .astype(float)
    )
    actual = np.log1p(scored["actual_hours"])
    predicted = np.log1p(scored["predicted_hours"])
    assert (actual - predicted).abs().mean() < 0.92 * (
        actual - np.log1p(median)
    ).abs().mean()

    zero_turnaround_desk = make_desk_with_updated_tickets(
        spark, sample_desk, HOLDOUT_CONDITION, "closed_at", "created_at"
    )
    rescored = (
        turnaround_model(spark, zero_turnaround_desk)
        .toPandas()
        .join(scored, on="ticket_id", how="inner", rsuffix="_before")
    )
    np.testing.assert_allclose(
        rescored["predicted_hours"], rescored["predicted_hours_before"], rtol=1e-4
    )


def test_routing_model_beats_most_frequent_roles_baseline_without_label_leakage(
    spark, sample_desk
):
    tickets = (
        run_reference_sql("recent_typed_tickets", sample_desk)
        .to_pandas()
        .dropna(subset=["closed_at", "recipient_role_id"])
    )
    top_roles = (
        tickets.query(f"not {HOLDOUT_CONDITION}")["recipient_role_id"]
        .value_counts()
        .index[:3]
    )
    suggestions = routing_model(spark, sample_desk).toPandas()
    hit_rate = (
        3 * (suggestions["suggested_role_id"] == suggestions["actual_role_id"]).mean()
    )
    assert len(
        suggestions.drop_duplicates(["ticket_id", "suggested_role_id"])
    ) == 3 * len(tickets.query(HOLDOUT_CONDITION))
    assert hit_rate > suggestions["actual_role_id"].isin(top_roles).mean() + 0.15

    rescored_df = routing_model(
        spark,
        make_desk_with_updated_tickets(
            spark, sample_desk, HOLDOUT_CONDITION, "recipient_role_id", "'other'"
        ),
    )
    columns = ["ticket_id", "place", "suggested_role_id"]
    assert set(suggestions[columns].itertuples(index=False)) <= set(
        collect_sorted_rows(rescored_df, *columns)
    )


def test_forecast_beats_yearly_mean_baseline_without_label_leakage(spark, larger_desk):
    tickets = pd.read_parquet(f"{larger_desk}/tickets.parquet").fillna({"priority": 0})
    daily_means = (
        tickets.query("'2023-09-05' <= created_at < '2024-09-03'")
        .groupby("priority")
        .size()
        / 364
    )
    forecast_df = ticket_volume_forecast(spark, larger_desk)
    daily_volumes = forecast_df.fillna(0).toPandas()
    assert len(daily_volumes) == 28 * tickets["priority"].nunique()
    assert daily_volumes["actual"].sum() == len(
        tickets.query("'2024-09-03' <= created_at < '2024-10-01'")
    )
    assert (daily_volumes["actual"] - daily_volumes["forecast"]).abs().sum() < 0.8 * (
        daily_volumes["actual"] - daily_volumes["priority"].map(daily_means)
    ).abs().sum()

    reforecast_df = ticket_volume_forecast(
        spark,
        make_desk_with_updated_tickets(
            spark, larger_desk, "created_at >= '2024-09-03'", "priority", 9
        ),
    )
    assert collect_sorted_rows(reforecast_df.drop("actual")) == collect_sorted_rows(
        forecast_df.drop("actual")
    )


def test_work_profiles_form_compact_clusters_around_centroids(spark, sample_desk):
    entries = run_reference_sql("agent_entries", sample_desk).to_pandas()
    categories = entries["action_code"].map(
        {
            code: category
            for category, codes in WORK_CATEGORIES.items()
            for code in codes
        }
    )
    counts = pd.crosstab(entries["creator_id"], categories).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        agent_work_profiles(spark, sample_desk)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    distances = np.linalg.norm(
        shares.to_numpy()[:, None]
        - shares.groupby(result["cluster"]).mean().to_numpy(),
        axis=2,
    )

    assert result["entries"].to_dict() == counts.sum(axis=1).to_dict()
    assert set(result["cluster"]) == {0, 1, 2, 3}
    assert result["distance"].to_numpy() == pytest.approx(
        distances[range(len(result)), result["cluster"]]
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.95
    assert (result["distance"] ** 2).sum() < 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "actions", [[EDITED], [EDITED, EDITED], [EDITED, CLOSED, CLOSED]]
)
def test_one_cluster_per_distinct_profile_when_fewer_profiles_than_clusters(
    spark, make_desk, actions
):
    journal = [
        make_entry("t", "09:00", action, by=str(agent))
        for agent, action in enumerate(actions)
        for _ in range(20)
    ]
    result = agent_work_profiles(
        spark, make_desk(tickets=[ticket("t")], ticket_journal=journal)
    ).toPandas()
    assert result["cluster"].nunique() == len(set(actions))
    assert list(result["distance"]) == [0.0] * len(actions)


@pytest.mark.parametrize(
    "train_before", ["2000-01-01", "2021-10-01 01:30", "2024-01-01"]
)
def test_scores_stay_in_range_with_empty_small_or_edge_case_training_data(
    spark, awkward_desk, train_before
):
    risks = escalation_risk_model(
        spark, awkward_desk, train_before=at(train_before)
    ).toPandas()["risk"]
    hours = turnaround_model(
        spark, awkward_desk, train_before=at(train_before)
    ).toPandas()["predicted_hours"]
    assert len(risks) and risks.between(0, 1).all()
    assert len(hours) and hours.between(0, 1e7).all()
