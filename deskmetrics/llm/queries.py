"""Run the operators with standard settings on a ``data_dir`` containing one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.decontamination import mark_leaks
from deskmetrics.llm.html_extraction import extract_main_text
from deskmetrics.llm.jaccard_join import cluster_near_duplicates
from deskmetrics.llm.line_dedup import drop_repeated_lines
from deskmetrics.llm.mixing import plan_mix
from deskmetrics.llm.noisy_or import NoisyOrModel
from deskmetrics.llm.passage_dedup import drop_repeated_passages
from deskmetrics.llm.sharding import assign_shards
from deskmetrics.llm.top_k import top_inner_products
from deskmetrics.llm.toxicity import score_toxicity, train_toxicity_model

SHARDS = 64
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents; return line counts and a hash of each remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, and report each one's highest-coverage item."""
    annotated = mark_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return annotated.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and assigned shard."""
    return assign_shards(read_corpus_table(spark, data_dir), SHARDS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words; return each document's text, word counts and removed spans."""
    deduplicated = drop_repeated_passages(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "removed_spans",
        "text",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50.

    Components are first quantised to ``floor(256 * x)``. Vectors with a null or non-finite component are excluded.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(256 * component.cast("double"))
        )

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.9 on 3-word shingles."""
    clustered = cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, and whether it is in the holdout set."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "offending"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> NoisyOrModel:
    """Train the model on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity_model(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").where(~_is_held_out()),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan, with source weights cycling through 5, 2 and 1."""
    return plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
