import random
from collections import defaultdict

import pytest

from deskmetrics.llm.passage_dedup import drop_repeated_passages
from deskmetrics.llm.queries import read_corpus_table, deduplicated_passages
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

PASSAGE = generate_text("passage", 50)


def brute_force_passage_dedup(rows, window_size):
    """Compute the expected deduplication result by indexing every sliding window of words in every text."""
    window_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = text.split()
        for start in range(len(words) - window_size + 1):
            window_index[" ".join(words[start : start + window_size])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in window_index.values():
        for positions_by_doc, selected in (
            (repeated, occurrences if len(occurrences) > 1 else []),
            (removed, occurrences[1:]),
        ):
            for doc_id, start in selected:
                positions_by_doc[doc_id].update(range(start, start + window_size))
    return [
        (
            doc_id,
            [word for n, word in enumerate(text.split()) if n not in removed[doc_id]],
            len(repeated[doc_id]),
        )
        for doc_id, text in sorted(rows)
    ]


def outcome(result_df):
    rows = result_df.orderBy("doc_id").collect()
    assert all(
        row.n_words - row.n_removed_words == len(row.text.split()) for row in rows
    )
    return [(row.doc_id, row.text.split(), row.n_repeated_words) for row in rows]


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_corpus), "doc_id", "text"
    )
    assert outcome(
        deduplicated_passages(spark, sample_corpus)
    ) == brute_force_passage_dedup(rows, 50)


@pytest.mark.parametrize(
    ("anchor_words", "part_size", "block"),
    [(3, 100_000, 10_000), (5, 4, 37), (14, 2, 50)],
)
def test_dense_duplicates_match_brute_force_regardless_of_bucket_splits(
    spark, anchor_words, part_size, block
):
    rng = random.Random(anchor_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 70))))
        for doc_id in range(-20, 60)
    ]
    rows += [(60, "a " * 60), (61, "a b " * 30)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block}):
        result_df = drop_repeated_passages(
            documents(spark, rows), 14, anchor_words, part_size
        )
        assert outcome(result_df) == brute_force_passage_dedup(rows, 14)


def test_removes_exact_span_and_keeps_passages_below_min_length(spark):
    whitespace_variant = PASSAGE.replace(" ", "\n ")
    short_passage = PASSAGE.partition(" ")[2]
    rows = [
        (1, f"first {PASSAGE}"),
        (2, f"é🙂 {whitespace_variant}\tend"),
        (3, short_passage),
    ]
    assert collect_sorted_rows(
        drop_repeated_passages(documents(spark, rows)),
        "doc_id",
        "text",
        "removed_spans",
    ) == [
        (1, f"first {PASSAGE}", []),
        (2, "é🙂 \tend", [(3, 3 + len(whitespace_variant))]),
        (3, short_passage, []),
    ]


def test_handles_edge_cases_and_clashing_columns(spark):
    long_text = generate_text(1, 200_000)
    duplicate_text = generate_text(2, 60)
    rows = [
        (None, PASSAGE),
        (1, None),
        (2, ""),
        (3, f"{long_text} {PASSAGE}"),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    result_df = drop_repeated_passages(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_repeated_words") == [
        (None, PASSAGE, 50),
        (1, "", 0),
        (2, "", 0),
        (3, f"{long_text} ", 50),
        (4, duplicate_text, 0),
        (4, duplicate_text, 0),
    ]
    assert_clashing_columns_kept(result_df)


def test_handles_single_repeated_word_and_invalid_utf8(spark):
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FF'), repeat(' a', 50000)) AS text"
    )
    assert collect_sorted_rows(
        drop_repeated_passages(docs_df), "text", "n_removed_words"
    ) == [("\ufffd a ", 49_999)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
