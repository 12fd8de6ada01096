"""Document toxicity scoring and toxic sentence detection, using a model from ``noisy_or``."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.batches import to_list_array, slice_batches, make_struct_udf
from deskmetrics.llm.frames import text_or_empty, unique_column_name
from deskmetrics.llm.noisy_or import NoisyOrModel, Sentences, fit_noisy_or
from deskmetrics.session import materialize

DEFAULT_THRESHOLD = 0.7

_RESULT_FIELDS = {
    "score": "double",
    "offending": "array<struct<start: int, end: int, score: double>>",
}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 16_000_000,
    max_features: int = 4_096,
    penalty: float = 1.0,
) -> NoisyOrModel:
    """Train a toxicity model on the labelled ``docs``. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    The model is fitted on a deterministic uniform sample of at most ``max_examples`` documents and ``max_bytes`` of
    text, and has at most ``max_features`` weights. Ids are used only for sampling; all features come from the text.

    Null ids, null labels and null or empty texts are dropped. Texts are deduplicated, and count as toxic if any
    copy is labelled toxic. Without examples of both classes, the model scores everything 0.
    """
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"draw": F.xxhash64("text"), "size": F.octet_length("text")})
        .where(F.col("size").between(1, max_bytes))
    )
    sizes = examples.select("draw", "size").orderBy("draw").take(max_examples)
    hashes_in_budget = [
        row.draw
        for row, total in zip(sizes, accumulate(row.size for row in sizes))
        if total <= max_bytes
    ]
    sample = (
        examples.where(F.col("draw") <= F.lit(max(hashes_in_budget, default=None)))
        .toArrow()
        .sort_by("draw")
    )
    return fit_noisy_or(list(slice_batches(sample.to_batches())), max_features, penalty)


def score_toxicity(
    docs: DataFrame,
    model: NoisyOrModel,
    threshold: float = DEFAULT_THRESHOLD,
    sentence_threshold: float = 0.25,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``offending`` columns to ``docs``.

    ``offending`` lists the sentences that score at least ``sentence_threshold``, each with its ``start`` and exclusive
    ``end`` in code points and its ``score``. No shuffle is required.

    Null, empty and wordless texts score 0, and long texts are not truncated. Identical texts get identical scores. An
    empty input gives an empty result. Other columns pass through, unless an output column has the same name.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        sentences = Sentences(batch["text"])
        hazards = model.hazards(sentences)
        scores = -np.expm1(-hazards)
        toxic_idx = np.flatnonzero(scores >= sentence_threshold)
        spans = sentences.words.spans(
            sentences.first[toxic_idx],
            (sentences.first + sentences.sizes)[toxic_idx] - 1,
        )
        offending = pa.StructArray.from_arrays(
            [*spans, scores[toxic_idx]], ["start", "end", "score"]
        )
        return {
            "score": np.abs(
                np.expm1(-np.bincount(sentences.owners, hazards, len(batch)))
            ),
            "offending": to_list_array(
                offending,
                np.searchsorted(sentences.owners[toxic_idx], np.arange(len(batch) + 1)),
            ),
        }

    score_udf = make_struct_udf(score_batch, _RESULT_FIELDS)
    temp_name = unique_column_name(docs, "scored")
    result = F.col(temp_name)
    output_columns = {
        "score": result["score"],
        "predicted": (result["score"] >= threshold).cast("int"),
        "offending": result["offending"],
    }
    return (
        docs.withColumn(temp_name, score_udf(text=text_or_empty()))
        .withColumns(output_columns)
        .drop(temp_name)
    )


def drop_toxic(
    docs: DataFrame, model: NoisyOrModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.where(F.col("predicted") == 0).select("row.*")
