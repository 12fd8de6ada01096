"""Predict the risk that a ticket is escalated from first-level support."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.models.features import (
    category_terms,
    split_by_creation,
    train_on_terms,
)
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.kpis.first_level import (
    flag_first_level_tickets,
    get_relevant_assignments,
)
from deskmetrics.plans.tickets import ticket_type
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source

FEATURES = (("priority",), ("sla_id",), ("ticket_type",), ("first_role.role_id",))

# L2 penalty on the summed loss. It shrinks the weights of rare categories and has less effect as the data grows.
PENALTY = 4.0


def escalation_risk_model(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    train_before: datetime | None = None,
) -> DataFrame:
    """Return the escalation probability and actual outcome for each closed first-level ticket in the test set.

    A logistic regression is trained on tickets created before ``train_before``, using only features available
    when a ticket reaches first level. Tickets with the same features and label are aggregated into one weighted
    row, so the cost of an iteration does not grow with the number of tickets.
    """
    desk = Desk.open(spark, source)
    examples = (
        flag_first_level_tickets(
            desk, get_relevant_assignments(desk, desk["ticket_journal"]), as_of
        )
        .where((F.col("is_created_for_fls") == 1) & (F.col("is_closed") == 1))
        .withColumn("ticket_type", ticket_type())
        .select("ticket_id", "created_at", "is_escalated", category_terms(*FEATURES))
    )
    train_df, test_df = split_by_creation(examples, as_of, train_before)
    n_train, n_escalated = train_df.agg(
        F.count("*"), F.count_if(F.col("is_escalated") == 1)
    ).first()
    if n_escalated in (0, n_train):
        return test_df.select(
            "ticket_id",
            "is_escalated",
            F.lit((n_escalated + 1) / (n_train + 2)).alias("risk"),
        )

    estimator = LogisticRegression(
        labelCol="is_escalated",
        weightCol="count",
        regParam=PENALTY / n_train,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    weighted_examples = checkpoint(train_df.groupBy("terms", "is_escalated").count())
    predictions = train_on_terms(
        estimator, weighted_examples, output, "escalation_risk_model"
    ).transform(test_df)
    return predictions.select(
        "ticket_id",
        "is_escalated",
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )
