import random

import pytest
from pyspark.sql import functions as F

from deskmetrics.llm.mixing import mix_sources, plan_mix
from deskmetrics.llm.queries import source_mix
from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)


def make_sized_documents(spark, doc_specs):
    """Build a DataFrame with one document per (source, word count) pair."""
    return documents(
        spark,
        [(n, "w\t" * size, None, source) for n, (source, size) in enumerate(doc_specs)],
    )


def collect_source_targets(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def assert_near_targets(plan_df):
    source_totals_df = plan_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    )
    assert all(
        abs(row.taken - row.target) <= row.largest / 2 + 1e-6
        for row in source_totals_df.collect()
    )
    assert plan_df.where(
        "size > 0 AND (abs(copies - target / source_size) >= 1 OR taken != copies * size)"
    ).isEmpty()


def test_sample_corpus_meets_source_targets(spark, sample_corpus):
    plan_df = source_mix(spark, sample_corpus)
    assert_near_targets(plan_df)
    assert sum(collect_source_targets(plan_df).values()) == pytest.approx(
        plan_df.agg(F.sum("size")).first()[0]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    plan_df = plan_mix(
        make_sized_documents(spark, [("Z", 10), ("a", 60), ("é", 500), (None, 430)]),
        (5, 2, 1),
    )
    assert collect_source_targets(plan_df) == pytest.approx(
        {"Z": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )


def test_sampling_with_small_fan_in_meets_targets_and_is_unbiased_and_deterministic(
    spark, as_if_huge
):
    rng = random.Random(1)
    docs_df = make_sized_documents(
        spark,
        [
            (rng.choice(["hot"] * 4 + ["b", None]), rng.choice([1, 40]))
            for _ in range(6_000)
        ],
    )
    plan_df = plan_mix(docs_df, (1,), fan_in=5)
    assert_near_targets(plan_df)
    bias_by_size_df = (
        plan_df.where("source = 'hot'")
        .groupBy("size")
        .agg(F.expr("avg(copies - target / source_size)"))
    )
    assert all(abs(bias) < 0.04 for _, bias in bias_by_size_df.collect())
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs_df.repartition(3), (1,), fan_in=5)
    )
    assert collect_sorted_rows(plan_mix(docs_df, (1,))) != collect_sorted_rows(
        plan_mix(docs_df, (1,), seed=1)
    )


def test_handles_weights_table_with_infeasible_budget(spark):
    weights_df = make_dataframe(
        spark,
        [("a", 3.0), (None, 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    plan_df = plan_mix(
        make_sized_documents(spark, [("a", 10), (None, 20), ("unlisted", 70)]),
        weights_df,
        budget=2.0,
    )
    assert collect_sorted_rows(plan_df, "source", "target", "taken") == [
        (None, 60.0, 60),
        ("a", 30.0, 30),
        ("unlisted", 0.0, 0),
    ]


def test_mixed_corpus_matches_plan_for_edge_cases_and_clashing_columns(spark):
    rows = [
        (None, "x y", None, "a"),
        (1, "z", None, "a"),
        (1, "z", None, "a"),
        (2, None, None, "a"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (3, " ", None, "b"), (4, "long " * 300_000)])
    )
    assert collect_sorted_rows(
        plan_mix(docs_df, (1,)), "doc_id", "size", "source_size", "copies"
    ) == [
        (None, 2, 4, 3),
        (1, 1, 4, 3),
        (1, 1, 4, 3),
        (2, 0, 4, 0),
        (3, 0, 0, 0),
        (4, 300_000, 300_000, 1),
    ]
    mixed_df = mix_sources(docs_df, (1,))
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == [
        (None, 3),
        (1, 6),
        (4, 1),
    ]
    assert_clashing_columns_kept(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), (5, 2, 1)).collect() == []
