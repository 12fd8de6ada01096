from deskmetrics.llm.definitions import DEDUPLICATED_LINES_SQL
from deskmetrics.llm.line_dedup import drop_repeated_lines
from deskmetrics.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    run_duckdb_query,
    documents,
    with_clashing_columns,
)

LINE = "exactly twenty chärs"


def run_line_dedup(spark, rows):
    return collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    assert_same_rows(
        deduplicated_lines(spark, sample_corpus),
        run_duckdb_query(DEDUPLICATED_LINES_SQL, sample_corpus),
    )


def test_keeps_duplicate_line_only_in_max_doc_id(spark):
    rows = [
        (1, f"a\n \tEXACTLY Twenty chärs\r\n\nb\n{LINE}"),
        (2, LINE),
        (3, f"{LINE}\n{LINE}\n"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "a\n\nb", 5, 2),
        (2, "", 1, 1),
        (3, f"{LINE}\n{LINE}\n", 3, 0),
    ]


def test_keeps_short_lines_and_lines_in_only_two_documents(spark):
    short_line = "é" * 19
    rows = [
        (1, f"{short_line}\n{LINE}\n{LINE}"),
        (2, f"{short_line}\n{LINE}"),
        (3, f"{short_line} \n{LINE.upper()}"),
    ]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == rows


def test_duplicate_rows_count_once_and_null_ids_never_keep_duplicate_lines(spark):
    assert run_line_dedup(spark, [(1, LINE)] * 3) == [(1, LINE, 1, 0)] * 3
    rows = [(None, LINE), (None, f"x\n{LINE}"), (-5, LINE), (6, None), (7, "")]
    assert run_line_dedup(spark, rows) == [
        (None, "", 1, 1),
        (None, "x", 2, 1),
        (-5, LINE, 1, 0),
        (6, "", 1, 0),
        (7, "", 1, 0),
    ]


def test_keeps_duplicate_line_in_all_documents_tied_on_max_doc_id(spark):
    rows = [(1, LINE), (2, LINE), (3, f"a\n{LINE}"), (3, f"b\n{LINE}")]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == [
        (1, ""),
        (2, ""),
        *rows[2:],
    ]


def test_processes_long_text_without_truncation(spark):
    rows = [(1, f"{LINE}\nx\n" * 100_000 + LINE), (2, LINE), (3, LINE)]
    assert run_line_dedup(spark, rows)[0] == (
        1,
        "\n".join("x" * 100_000),
        200_001,
        100_001,
    )


def test_handles_empty_input_and_clashing_columns(spark):
    assert run_line_dedup(spark, []) == []
    assert_clashing_columns_kept(
        drop_repeated_lines(with_clashing_columns(documents(spark, [(1, LINE)])))
    )
