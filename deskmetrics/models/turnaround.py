"""Predict a new ticket's turnaround time in business hours."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.models.features import (
    category_terms,
    split_by_creation,
    train_on_terms,
    with_creation_features,
)
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.business_time.profiles import LEVEL_KEYS, sla_profiles
from deskmetrics.plans.business_time.turnaround import with_turnaround
from deskmetrics.sources.desk import Desk, Source

FEATURES = (
    ("priority",),
    ("sla_id",),
    ("ticket_type",),
    ("initial_role_id",),
    ("profile_id",),
    ("profile_id", "priority"),
    ("profile_id", "part_of_day"),
)

# L2 penalty on the summed loss. It shrinks the weights of rare categories and has less effect as the data grows.
PENALTY = 10.0


def turnaround_model(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    train_before: datetime | None = None,
) -> DataFrame:
    """Return predicted and actual business hours for the test set, using only features available at creation.

    Turnaround has a very long tail, so a robust (Huber) regression is fitted to ``ln(1 + hours)`` on the
    tickets created before ``train_before``.
    """
    desk = Desk.open(spark, source)
    hours = with_turnaround(desk, as_of, ["object_id"]).withColumnRenamed(
        "net_turnaround_hours", "actual_hours"
    )
    profiles = broadcast_if_small(
        sla_profiles(desk)
        .groupBy(*LEVEL_KEYS)
        .agg(F.min("profile_id").alias("profile_id"))
    )
    examples = (
        with_creation_features(desk, desk["tickets"].join(profiles, LEVEL_KEYS))
        .join(hours.where(F.col("actual_hours") >= 0), "object_id")
        .withColumns(
            {
                "part_of_day": F.floor(F.hour("created_at") / 3),
                "label": F.log1p("actual_hours"),
            }
        )
        .select(
            "ticket_id",
            "created_at",
            "actual_hours",
            "label",
            category_terms(*FEATURES),
        )
    )
    train_df, test_df = split_by_creation(examples, as_of, train_before)
    n_train, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return test_df.select(
            "ticket_id",
            "actual_hours",
            F.expm1(F.lit(min_label or 0.0)).alias("predicted_hours"),
        )

    estimator = LinearRegression(
        loss="huber",
        epsilon=1.1,
        regParam=PENALTY / n_train,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    predictions = train_on_terms(
        estimator, train_df, output, "turnaround_model"
    ).transform(test_df)
    clamped_prediction = F.greatest(
        F.least("prediction", F.lit(max_label)), F.lit(min_label)
    )
    return predictions.select(
        "ticket_id",
        "actual_hours",
        F.expm1(clamped_prediction).alias("predicted_hours"),
    )
