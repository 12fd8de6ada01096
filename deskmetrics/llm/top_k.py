"""Exact top-k inner product search, based on Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in
Recommender Systems" (2017).

Queries and vectors are hash-partitioned into blocks of bounded size. Each task searches one vector block for one
query block, scanning the vectors by descending norm. A query terminates early once the product of the norms falls
below its k-th best score. Otherwise a partial inner product is computed over the leading coordinates in the vectors'
singular basis, the Cauchy-Schwarz inequality bounds the remainder, and only unpruned pairs are scored in full.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from deskmetrics.llm.batches import concat_ranges
from deskmetrics.session import materialize

# Bounds are widened by this fraction of the product of the norms, far more than the rotation's rounding error.
_BOUND_TOLERANCE = 1e-9
_TILE_VECTORS = 512
_SCORE_BATCH_VALUES = 1 << 20


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    head_energy: float = 0.85,
    query_block: int = 2_048,
    vector_block: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an ``embedding`` array. Scores are exact integers if both hold integers, and
    doubles otherwise. Ties go to the smaller id. ``skip_own_id`` excludes vectors with the same id as the query.
    The other options affect only performance: ``head_energy`` is the fraction of the squared singular values covered
    by the leading coordinates, and ``query_block`` and ``vector_block`` are approximate block sizes in rows.

    A row is dropped if its id or vector is null, a component is null or not finite, or its squared norm overflows
    the score's type. Short and empty vectors are zero-padded. Every row of ``vectors`` is a candidate, so
    duplicates may be returned more than once. Queries are deduplicated, and distinct queries with the same id share
    one ranking. An empty input gives an empty result, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = materialize(
        _filter_valid_vectors(queries, score_type).distinct()
    ), materialize(_filter_valid_vectors(vectors, score_type))
    shape_aggs = F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    (n_queries, query_dim), (n_vectors, vector_dim) = (
        queries.agg(*shape_aggs).first(),
        vectors.agg(*shape_aggs).first(),
    )
    basis, n_head = _compute_singular_basis(
        vectors, max(query_dim, vector_dim), head_energy
    )
    n_query_blocks = n_queries // query_block + 1
    n_vector_blocks = n_vectors // vector_block + 1

    def search_block(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _BlockSearch(query_table, vector_table, basis, n_head).best(
            k, skip_own_id
        )

    blocked_queries = queries.withColumns(
        {
            "row": _hash_block_id(n_query_blocks),
            "column": _explode_block_ids(n_vector_blocks),
        }
    )
    blocked_vectors = _limit_duplicates(k, vectors).withColumn(
        "column", _hash_block_id(n_vector_blocks)
    )
    blocked_vectors = blocked_vectors.withColumn(
        "row", _explode_block_ids(n_query_blocks)
    )
    candidates = (
        blocked_queries.groupBy("row", "column")
        .cogroup(blocked_vectors.groupBy("row", "column"))
        .applyInArrow(
            search_block, f"query_id bigint, vec_id bigint, score {score_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, score_type: str) -> DataFrame:
    """Keep rows with a non-null id and a squared norm that fits ``score_type``.

    The norm check also rejects null and NaN components: a null makes the sum null, and Spark orders NaN above
    every number.
    """
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    in_range = squared_norm < (2.0**63 if score_type == "bigint" else float("inf"))
    valid_df = df.where(F.col("vec_id").isNotNull() & in_range)
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{score_type}>")
    )


def _limit_duplicates(k: int, vectors: DataFrame) -> DataFrame:
    """Keep at most ``k`` copies of each row. More can never be returned, and would all hash to the same block."""
    repeats = F.sequence(F.lit(1), F.least(F.count("*"), F.lit(k)))
    grouped = vectors.groupBy("vec_id", "embedding").agg(repeats.alias("repeats"))
    return grouped.withColumn("repeats", F.explode("repeats")).drop("repeats")


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _compute_singular_basis(
    vectors: DataFrame, dim: int, head_energy: float
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors of the normalised embeddings, and how many cover ``head_energy``.

    They are returned as columns, by descending singular value, and computed as the eigenvectors of the Gram matrix.
    That matrix is summed across partitions, and its size depends only on ``dim``.
    """

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            rows = _to_matrix(batch["embedding"], dim).astype(float)
            rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-150)
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.bincount(
        cell_sums["cell"].to_numpy(), cell_sums["value"].to_numpy(), dim * dim
    )
    eigenvalues, basis = np.linalg.eigh(gram.reshape(dim, dim))
    return (
        basis[:, ::-1].copy(),
        int(
            np.searchsorted(
                np.cumsum(eigenvalues[::-1]), head_energy * eigenvalues.sum()
            )
        )
        + 1,
    )


def _to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    values = column.flatten().to_numpy()
    matrix = np.zeros((len(column), dim), values.dtype)
    matrix[np.arange(dim) < column.value_lengths().to_numpy()[:, None]] = values
    return matrix


class _VectorBlock:
    """Vectors sorted by descending norm. ``bounds`` holds their leading rotated coordinates and residual norm,
    so the inner product of two such rows is the partial sum plus the Cauchy-Schwarz bound on the remainder.
    """

    def __init__(self, table: pa.Table, basis: np.ndarray, n_head: int):
        ids = table["vec_id"].to_numpy()
        values = _to_matrix(table["embedding"].combine_chunks(), len(basis))
        norms = np.linalg.norm(values, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.values = values[order]
        self.lengths = norms[order]
        rotated = self.values @ basis
        residual_norms = np.linalg.norm(rotated[:, n_head:], axis=1)
        self.bounds = np.column_stack(
            [
                rotated[:, :n_head],
                residual_norms,
                np.sqrt(_BOUND_TOLERANCE) * self.lengths,
            ]
        )


class _BlockSearch:
    def __init__(
        self, queries: pa.Table, vectors: pa.Table, basis: np.ndarray, n_head: int
    ):
        self.queries = _VectorBlock(queries, basis, n_head)
        self.vectors = _VectorBlock(vectors, basis, n_head)

    def best(self, k: int, skip_own_id: bool) -> pa.Table:
        """Return each query's top ``k`` matches in this block.

        Tiles start small and double in size, so that pruning thresholds are available early.
        """
        queries, vectors = self.queries, self.vectors
        thresholds = np.full(len(queries.ids), -np.inf)
        query_idx, vec_ids, scores = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, vectors.values.dtype),
        )
        start = 0
        while start < len(vectors.ids):
            active = np.flatnonzero(
                queries.lengths * vectors.lengths[start] * (1 + _BOUND_TOLERANCE)
                >= thresholds
            )
            if not len(active):
                break
            end = start + min(start + k, _TILE_VECTORS)
            rows, columns = np.nonzero(
                queries.bounds[active] @ vectors.bounds[start:end].T
                >= thresholds[active, None]
            )
            rows = active[rows]
            columns = columns + start
            start = end
            exact_scores = self._scores(rows, columns)
            is_candidate = (exact_scores >= thresholds[rows]) & ~(
                skip_own_id & (queries.ids[rows] == vectors.ids[columns])
            )
            query_idx, vec_ids = np.append(query_idx, rows[is_candidate]), np.append(
                vec_ids, vectors.ids[columns[is_candidate]]
            )
            scores = np.append(scores, exact_scores[is_candidate])

            order, ranks = np.lexsort((vec_ids, -scores, query_idx)), concat_ranges(
                1, np.bincount(query_idx)
            )
            thresholds[query_idx[order[ranks == k]]] = scores[order[ranks == k]]
            query_idx, vec_ids, scores = (
                column[order[ranks <= k]] for column in (query_idx, vec_ids, scores)
            )
        return pa.table(
            {"query_id": queries.ids[query_idx], "vec_id": vec_ids, "score": scores}
        )

    def _scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute exact inner products of the unrotated vectors, in chunks of bounded size."""
        n_chunks = len(rows) * self.vectors.values.shape[1] // _SCORE_BATCH_VALUES + 1
        chunks = zip(np.array_split(rows, n_chunks), np.array_split(columns, n_chunks))
        return np.concatenate(
            [
                np.einsum("ij,ij->i", self.queries.values[a], self.vectors.values[b])
                for a, b in chunks
            ]
        )
