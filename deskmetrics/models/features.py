"""Features available at ticket creation, and the time-based train/test split."""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.codes import CHANNELS
from deskmetrics.functions.times import timestamp_ntz_literal
from deskmetrics.plans.history.entries import action_in, with_role_and_user
from deskmetrics.plans.tickets import ticket_type
from deskmetrics.session import checkpoint, resolve_output_folder
from deskmetrics.sources.desk import Desk
from deskmetrics.sources.folders import new_version


def with_creation_features(desk: Desk, tickets: DataFrame) -> DataFrame:
    """Add ``ticket_type``, and the ``channel`` and ``initial_role_id`` of the earliest creation entry."""
    creation_entries = (
        with_role_and_user(desk["ticket_journal"].where(action_in(*CHANNELS)))
        .groupBy("object_id")
        .agg(
            F.min(F.struct("created_at", "entry_id", "action_code", "role_id")).alias(
                "first"
            )
        )
        .select("object_id", "first.action_code", "first.role_id")
        .toDF("object_id", "channel", "initial_role_id")
    )
    return tickets.join(creation_entries, "object_id", "left").withColumn(
        "ticket_type", ticket_type()
    )


def train_on_terms(
    estimator: Estimator, examples: DataFrame, output: str | None, model_name: str
) -> PipelineModel:
    """Fit ``estimator`` on the one-hot encoded ``terms``, and save the model to ``<output>/<model_name>``.

    Terms not seen in training are ignored in scoring. The saved model is reloaded to drop the training
    summary, which would otherwise be serialised with every scoring task.
    """
    spark = examples.sparkSession
    n_terms = examples.select(F.explode("terms")).distinct().count()
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=max(n_terms, 1)
    )
    model = Pipeline(stages=[encoder, estimator]).fit(examples)
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/{model_name}"
    ) as version_path:
        model.save(version_path)
    return PipelineModel.load(version_path)


def category_terms(*features: tuple[str, ...]) -> Column:
    """Build the ``terms`` array, with one JSON string of column names and values per feature."""
    return F.array(
        *(
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
            for columns in features
        )
    ).alias("terms")


def split_by_creation(
    examples: DataFrame, as_of: datetime, train_before: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows created before ``train_before`` and test rows created at or after it.

    The cutoff defaults to the start of the year of ``as_of``.
    """
    examples = checkpoint(examples)
    is_train = F.col("created_at") < timestamp_ntz_literal(
        train_before or datetime(as_of.year, 1, 1)
    )
    return examples.where(is_train), examples.where(~is_train)
