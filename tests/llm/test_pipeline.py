"""End-to-end tests that the pipeline stages are applied in order. "grobnik" is a made-up toxic word."""

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.helpers import make_arrow_table, collect_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text

BENCHMARK_ITEM = generate_text("item", 20)


def write_corpus(corpus_dir, docs, labels):
    pq.write_table(
        make_arrow_table(docs, f"{DOCUMENT_SCHEMA}, score string, doc string"),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_the_expected_rows(spark, tmp_path):
    clean = [(n, generate_text(n, 60), "en", "ab"[n % 2]) for n in range(100)]
    toxic = [(n, f"{generate_text(n, 30)} grobnik", "en", "a") for n in range(100, 130)]
    duplicates = [(130, clean[0][1]), (131, f"{clean[1][1]} more"), clean[2]]
    contaminated = [(132, f"{generate_text(132, 50)} {BENCHMARK_ITEM}")]
    edge_cases = [(133, None), (134, ""), (None, "no id")]
    labels = [(n, int(n >= 100)) for n in range(125)]
    final_df = run(
        spark,
        write_corpus(
            tmp_path, clean + toxic + duplicates + contaminated + edge_cases, labels
        ),
        str(tmp_path / "out"),
    )

    stage_dfs = [spark.read.parquet(str(tmp_path / "out" / name)) for name, _ in STAGES]
    for stage_df, remaining in zip(
        stage_dfs, [duplicates + contaminated, contaminated, []]
    ):
        assert collect_sorted_rows(stage_df, "doc_id") == [
            (None,),
            *sorted(row[:1] for row in clean + remaining),
            (133,),
            (134,),
        ]
    assert all(stage_df.columns == final_df.columns[:-2] for stage_df in stage_dfs[:-1])
    assert collect_sorted_rows(stage_dfs[3].groupBy("source").count()) == [
        (None, 3),
        ("a", 71),
        ("b", 29),
    ]
    assert collect_sorted_rows(final_df.drop("slot", "shard")) == collect_sorted_rows(
        stage_dfs[3]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [])).isEmpty()
