"""Pipeline that turns raw documents into a sharded training mix. Entry point: ``run(spark, sf_dir)``.

The input directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes the
full output of the previous one, and all but the last preserve the document schema. In every stage, texts are never
truncated, a null id, language or source is treated as a regular value, extra columns pass through, and empty input
produces empty output. Duplicate rows are treated identically, except that the near-duplicate stage keeps only one.
"""

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.llm.decontamination import drop_leaks
from deskmetrics.llm.jaccard_join import drop_near_duplicates
from deskmetrics.llm.mixing import mix_sources
from deskmetrics.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    toxicity_model,
)
from deskmetrics.llm.sharding import assign_shards
from deskmetrics.llm.toxicity import drop_toxic
from deskmetrics.session import make_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Rows without text are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Rows without words are not clustered.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Rows without text are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so word counts follow the source weights. Rows without words are dropped."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns. All copies of a document get the same values."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to the documents, writing each result to ``<output>/<stage>`` and reading it back.

    If ``output`` is omitted, results are stored in ``spark.checkpoint.dir`` until the application ends.
    """
    output_dir = output or make_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
