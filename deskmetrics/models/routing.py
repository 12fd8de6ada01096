"""Predict which role will resolve a new ticket."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.models.features import (
    category_terms,
    split_by_creation,
    with_creation_features,
)
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ranking import top_n_per_group
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.tickets import recent_typed_tickets
from deskmetrics.sources.desk import Desk, Source

FEATURES = (("initial_role_id",), ("sla_id", "ticket_type"))

# Pseudocount of tickets added to each category, distributed across roles according to their priors.
SMOOTHING = 20.0

_PRIOR_TERM = "any ticket"


def routing_model(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    train_before: datetime | None = None,
    suggestions: int = 3,
) -> DataFrame:
    """Return the most likely resolving roles and the actual role for each closed ticket in the test set.

    The model is naive Bayes, trained on counts of the tickets created before ``train_before``. Roles are
    ranked once per distinct combination of features, not once per ticket.
    """
    desk = Desk.open(spark, source)
    closed_tickets = recent_typed_tickets(desk, as_of).dropna(
        subset=["closed_at", "recipient_role_id"]
    )
    examples = with_creation_features(desk, closed_tickets).select(
        "ticket_id",
        "created_at",
        F.col("recipient_role_id").alias("actual_role_id"),
        category_terms(*FEATURES),
    )
    train_df, test_df = split_by_creation(examples, as_of, train_before)
    scores = (
        test_df.select("terms")
        .distinct()
        .withColumn("term", F.explode(F.array_append("terms", _PRIOR_TERM)))
        .join(_train(train_df), "term")
        .groupBy("terms", "suggested_role_id")
        .agg(F.sum("weight").alias("score"))
    )
    top_roles = top_n_per_group(
        scores, ["terms"], [F.desc("score"), "suggested_role_id"], suggestions
    )
    predictions = test_df.join(broadcast_if_small(top_roles), "terms")
    return predictions.select(
        "ticket_id", "place", "suggested_role_id", "actual_role_id"
    )


def _train(examples: DataFrame) -> DataFrame:
    """Compute the ``weight`` that each ``term`` adds to a role's log score. Unseen pairs contribute nothing.

    Weights are decimals, so that their sums and the resulting ranking do not depend on row order.
    """
    examples = examples.withColumnRenamed("actual_role_id", "suggested_role_id")
    prior = F.try_divide(F.count("*"), F.lit(examples.count()))
    priors = examples.groupBy("suggested_role_id").agg(prior.alias("prior"))
    term_weights = (
        examples.select("suggested_role_id", F.explode("terms").alias("term"))
        .groupBy("suggested_role_id", "term")
        .count()
        .join(priors, "suggested_role_id")
        .select(
            "suggested_role_id",
            "term",
            F.log1p(F.col("count") / (SMOOTHING * F.col("prior"))).alias("weight"),
        )
    )
    weights = term_weights.union(
        priors.select("suggested_role_id", F.lit(_PRIOR_TERM), F.log("prior"))
    )
    return weights.withColumn("weight", F.col("weight").cast("decimal(18,12)"))
