"""Clustering of agents by activity profile."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import (
    ACCEPTED,
    CLOSED,
    EDITED,
    MAIL_SENT,
    MERGES,
    PAUSES,
    RESOLVED,
    TYPE_CHANGES,
)
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.history.entries import action_in
from deskmetrics.plans.history.interactions import agent_entries
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source

WORK_CATEGORIES = {
    "editing": (EDITED,),
    "accepting": (ACCEPTED,),
    "mailing": (MAIL_SENT,),
    "pausing": PAUSES,
    "finishing": (CLOSED, RESOLVED),
    "tidying": (*MERGES, *TYPE_CHANGES),
}

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
KMEANS_RUNS = 3


def agent_work_profiles(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    clusters: int = 4,
    min_entries: int = 20,
) -> DataFrame:
    """Cluster agents with k-means on the fraction of their entries in each of six work categories.

    ``distance`` is the Euclidean distance from an agent's features to the cluster centroid. Activity counts
    are only comparable within a cluster: an agent who mostly sends mail has more entries per ticket.
    """
    feature_cols = (
        (F.count_if(action_in(*codes)) / F.count("*")).alias(name)
        for name, codes in WORK_CATEGORIES.items()
    )
    profiles = checkpoint(
        agent_entries(Desk.open(spark, source), as_of)
        .groupBy(F.col("creator_id").alias("user_id"))
        .agg(F.count("*").alias("entries"), *feature_cols)
        .where(F.col("entries") >= min_entries)
        .orderBy("user_id")
    )
    # Spark's k-means fails if it finds fewer distinct initial centers than clusters.
    clusters = profiles.select(*WORK_CATEGORIES).distinct().limit(clusters).count()
    if clusters < 2:
        return profiles.select(
            "user_id",
            "entries",
            F.lit(0).alias("cluster"),
            F.lit(0.0).alias("distance"),
        )

    features = profiles.withColumn(
        "features", array_to_vector(F.array(*WORK_CATEGORIES))
    )
    kmeans = KMeans(
        k=clusters, initSteps=clusters, maxIter=100, predictionCol="cluster"
    )
    models = (kmeans.setSeed(seed).fit(features) for seed in range(KMEANS_RUNS))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in WORK_CATEGORIES)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in WORK_CATEGORIES)
    )
    with_centroids = clustered.join(broadcast_if_small(centroids, clusters), "cluster")
    return with_centroids.select(
        "user_id", "entries", "cluster", distance.alias("distance")
    )
