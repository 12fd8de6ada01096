"""Detection of near-duplicate cliques without pairwise comparison.

Jaccard distance satisfies the triangle inequality. Sets within half the maximum distance of a centroid are
therefore within the maximum distance of each other, so each needs only one comparison regardless of clique size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.batches import to_numpy_views, map_batches
from deskmetrics.llm.frames import salted_join
from deskmetrics.llm.shingles import token_sets
from deskmetrics.session import materialize

# Approximate number of sets sampled per family. A poor centroid only leaves more sets to be compared in groups.
_CENTROID_SAMPLE_SIZE = 16


def find_central_sets(
    candidates: DataFrame, shingle_words: int, threshold: Fraction, levels: Broadcast
) -> DataFrame:
    """Return each ``set`` close enough to its family's centroid to be a near-duplicate of all other such sets.

    ``candidates`` is a materialized DataFrame with ``set``, ``text``, ``family`` and the family size ``n_sets``.
    """

    def filter_central_sets(batch: pa.RecordBatch) -> dict:
        pairs = zip(
            token_sets(batch["text"], shingle_words, levels.value),
            to_numpy_views(batch["centre"]),
        )
        return {
            "set": batch["set"].filter(
                [is_central(tokens, centroid, threshold) for tokens, centroid in pairs]
            )
        }

    centroids = materialize(_compute_centroids(candidates, shingle_words, levels))
    n_tokens = centroids.agg(F.sum(F.size("centre"))).first()[0] or 0
    with_centroids = salted_join(
        candidates, centroids, ["family"], "set", table_size=n_tokens
    ).select("set", "text", "centre")
    return map_batches(with_centroids, filter_central_sets, "set string").distinct()


def is_central(tokens: np.ndarray, centroid: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the Jaccard distance between two sets of distinct tokens is at most ``(1 - threshold) / 2``."""
    intersection_size = int(np.isin(tokens, centroid, assume_unique=True).sum())
    union_size = len(tokens) + len(centroid) - intersection_size
    return 2 * (union_size - intersection_size) <= (1 - threshold) * union_size


def _compute_centroids(
    candidates: DataFrame, shingle_words: int, levels: Broadcast
) -> DataFrame:
    """Compute the centroid (``centre``) of each ``family``.

    The centroid is the tokens found in a majority of the sampled sets, which filters out their individual edits.
    """

    def tokenize(batch: pa.RecordBatch) -> dict:
        return {
            "family": batch["family"],
            "tokens": token_sets(batch["text"], shingle_words, levels.value),
        }

    def get_majority_tokens(samples: pa.Array) -> np.ndarray:
        tokens, counts = np.unique(samples.flatten().to_numpy(), return_counts=True)
        return tokens[2 * counts > len(samples)]

    def compute_batch_centroids(batch: pa.RecordBatch) -> dict:
        return {
            "family": batch["family"],
            "centre": [
                get_majority_tokens(samples.values) for samples in batch["ballots"]
            ],
        }

    sampled_sets = candidates.where(
        F.pmod(F.xxhash64("set"), F.col("n_sets")) < _CENTROID_SAMPLE_SIZE
    ).dropDuplicates(["set"])
    tokenized = map_batches(
        sampled_sets.select("family", "text"),
        tokenize,
        "family bigint, tokens array<bigint>",
    )
    samples_by_family = tokenized.groupBy("family").agg(
        F.collect_list("tokens").alias("ballots")
    )
    return map_batches(
        samples_by_family,
        compute_batch_centroids,
        "family bigint, centre array<bigint>",
    ).where(F.size("centre") > 0)
