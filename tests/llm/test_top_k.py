import numpy as np
import pyarrow.parquet as pq
import pytest

from deskmetrics.llm.definitions import NEAREST_EMBEDDINGS_SQL
from deskmetrics.llm.queries import nearest_embeddings
from deskmetrics.llm.top_k import top_inner_products
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
)
from tests.llm.corpora import run_duckdb_query, with_clashing_columns

RNG = np.random.default_rng(0)
MATRICES = {
    "many ties": RNG.integers(-1, 2, (600, 4)),
    "uneven lengths": RNG.integers(-9, 10, (600, 12))
    * RNG.integers(0, 40, (600, 1)) ** 2,
    "low rank": RNG.integers(-9, 10, (600, 2)) @ RNG.integers(-9, 10, (2, 16)),
    "beyond doubles": 2**29 + RNG.integers(-2, 3, (600, 8)),
}


def vectors(spark, rows, element_type="bigint"):
    return make_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_sample_embeddings_match_reference_sql(spark, larger_corpus):
    expected = run_duckdb_query(NEAREST_EMBEDDINGS_SQL, larger_corpus, "embeddings")
    assert_same_rows(nearest_embeddings(spark, larger_corpus), expected)


@pytest.mark.parametrize("name", MATRICES)
def test_blockwise_search_matches_brute_force(spark, name):
    matrix = MATRICES[name]
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    top_k_df = top_inner_products(
        vectors_df.where("vec_id % 20 = 0"),
        vectors_df,
        7,
        True,
        query_block=16,
        vector_block=250,
    )
    expected = []
    for query_id in range(0, len(matrix), 20):
        scores = (matrix @ matrix[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert collect_sorted_rows(top_k_df) == expected


def test_excludes_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
        [3e38, 0.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (None, [1.0, 1.0]),
        *((50 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    pq.write_table(
        make_arrow_table(rows, "vec_id bigint, embedding array<float>"),
        tmp_path / "embeddings.parquet",
    )
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128 - 256)
    ]


def test_handles_duplicate_rows_mismatched_dimensions_and_clashing_columns(spark):
    queries_df = vectors(spark, [(1, [1.0, 2.0, 3.0])] * 2, "double")
    candidates_df = vectors(
        spark, [(1, [0.5]), (2, []), (3, [1.0, 1.0]), (3, [1.0, 1.0])], "float"
    )
    top_k_df = top_inner_products(
        with_clashing_columns(queries_df), with_clashing_columns(candidates_df), 9
    )
    assert collect_sorted_rows(top_k_df) == [
        (1, 1, 3, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 1, 0.5),
        (1, 4, 2, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        collect_sorted_rows(top_inner_products(non_empty_df, empty_df, 3))
        == collect_sorted_rows(top_inner_products(empty_df, non_empty_df, 3))
        == []
    )
