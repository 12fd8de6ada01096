"""Tests for toxicity scoring. The made-up word "grobnik", with any suffix, stands in for toxic language."""

import numpy as np
import pytest

from deskmetrics.llm.queries import read_corpus_table, toxicity_scores
from deskmetrics.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


def labels(spark, rows):
    return make_dataframe(spark, rows, "doc_id bigint, toxic int")


def generate_non_toxic_text(seed, n_sentences):
    return ". ".join(generate_text(f"{seed} {i}", 8) for i in range(n_sentences))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            n,
            generate_non_toxic_text(n, 5)
            + f" grobnik{generate_text(n, 1)}" * (n % 4 == 0),
        )
        for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    edge_case_rows = [(None, "x"), (200, None), (201, ""), (202, "?!"), rows[0]]
    edge_case_labels = [(None, 1), (1, None), (0, 0)]
    edge_case_labels += [(n, 1) for n in range(200, 204)]
    return with_clashing_columns(documents(spark, rows + edge_case_rows)), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_held_out_auc_recall_and_precision_exceed_thresholds(spark, larger_corpus):
    scored_df = toxicity_scores(spark, larger_corpus).where("held_out")
    held_out_df = scored_df.join(
        read_corpus_table(spark, larger_corpus, "labels"), "doc_id"
    ).select("toxic", "score", "predicted")
    toxic, scores, predicted = np.array(held_out_df.collect()).T
    assert (scores[toxic == 1, None] > scores[toxic == 0]).mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.8 and toxic[predicted == 1].mean() > 0.9


def test_locates_single_toxic_sentence_in_long_text(spark, model):
    text = f"{generate_non_toxic_text('long', 30_000)}. «Such a GROBNIKER, really»! {generate_non_toxic_text('end', 2)}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [text[span.start : span.end] for span in row.offending] == [
        "Such a GROBNIKER, really"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = score_toxicity(
        documents(spark, [(1, "One. Grobby two\nthree")]), model, sentence_threshold=0
    ).collect()
    assert len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - np.prod([1 - span.score for span in row.offending])
    )


def test_stem_variants_increase_score_but_repeated_words_do_not(spark, model):
    docs_df = documents(
        spark, [(1, "grobniks"), (2, "grobniks grobniks"), (3, "grobniks grobniker")]
    )
    (_, single_score), (_, repeated_score), (_, variants_score) = collect_sorted_rows(
        score_toxicity(docs_df, model), "doc_id", "score"
    )
    assert (
        single_score == pytest.approx(repeated_score) and single_score < variants_score
    )


def test_handles_edge_cases_empty_input_and_clashing_columns(spark, model):
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "..."),
        (4, generate_non_toxic_text("new", 300)),
        (4, generate_non_toxic_text("new", 300)),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark, [*clean_rows, (None, "grobniks"), (5, "grobniks"), (5, "grobniks")]
        )
    )
    assert (
        collect_sorted_rows(
            score_toxicity(docs_df.where("doc_id < 4"), model), "score", "offending"
        )
        == [(0.0, [])] * 3
    )
    assert (
        collect_sorted_rows(drop_toxic(docs_df, model), "doc_id", "text") == clean_rows
    )
    assert_clashing_columns_kept(drop_toxic(docs_df, model))
    assert_clashing_columns_kept(score_toxicity(docs_df, model))
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_scores_are_zero_without_training_examples(spark, examples):
    docs_df, labels_df = examples
    for model in (
        train_toxicity_model(docs_df, labels(spark, [])),
        train_toxicity_model(docs_df, labels_df, max_bytes=1),
    ):
        assert collect_sorted_rows(
            score_toxicity(docs_df, model).select("score").distinct()
        ) == [(0.0,)]
