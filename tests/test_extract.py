"""Tests for extract job output, logging and error handling. The failed pages are synthetic."""

import json

import pytest

from deskmetrics import Desk
from deskmetrics.plans.extract.checks import validate_records
from deskmetrics.plans.extract.export import export_ticket_pages
from deskmetrics.plans.extract.loading import (
    load_extract,
    load_query_window,
    ticket_activities,
)
from deskmetrics.plans.extract.paging import Extract, PageError
from deskmetrics.sources.desk import SCHEMAS
from deskmetrics.sources.page_files import read_page_files, write_page_files
from deskmetrics.sources.stored import read_table
from tests.helpers import at, make_dataframe, pages, collect_sorted_rows, run, ticket


@pytest.fixture
def desk(make_desk):
    bodies = (
        [{"Id": "a", "Extra": [1]}, {"Id": "b", "ID": 2}],
        [{"Id": "c"}],
        "<html/>",
        [{"Id": "d"}],
        [],
    )
    return make_desk(extract_runs=[run(1)], extract_pages=pages(1, *bodies))


def stored(spark, table_path, *columns):
    return collect_sorted_rows(
        read_table(spark, str(table_path.parent), table_path.name), *columns
    )


def test_failed_page_stops_run_and_is_logged(spark, desk, tmp_path, caplog):
    assert collect_sorted_rows(ticket_activities(spark, desk, str(tmp_path)), "id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert (
        f"Pages not loaded: 1. Each is listed in {tmp_path}/page_errors"
        in caplog.messages
    )
    assert stored(spark, tmp_path / "page_errors", "message") == [
        ("Page 2 of run 1 was not loaded: bad_json",)
    ]
    assert stored(
        spark, tmp_path / "page_errors", "page_no", "error", "rows_after"
    ) == [(2, "bad_json", 1)]
    assert stored(spark, tmp_path / "ticket_activities", "id", "other_fields")[0] == (
        "a",
        {"Extra": "[1]"},
    )
    assert sorted(path.name for path in tmp_path.rglob("*.json")) == [
        f"run-1-page-{n}.json" for n in range(5)
    ]


def test_on_error_skips_failed_page_or_raises(spark, desk):
    assert ticket_activities(spark, desk, on_error="skip").count() == 4
    with pytest.raises(PageError, match="Page 2 of run 1"):
        ticket_activities(spark, desk, on_error="fail")


def test_pagination_can_start_at_page_one(spark, make_desk):
    desk = Desk(
        spark,
        make_desk(
            extract_runs=[run(1)], extract_pages=pages(1, None, [{}, {}], [])[1:]
        ),
    )
    extract = Extract(desk["extract_runs"], desk["extract_pages"], first_page=1)
    assert collect_sorted_rows(extract.kept_pages(), "page_no") == [(1,)]
    assert collect_sorted_rows(
        extract.metrics(), "pages_fetched", "rows_fetched", "stop_reason"
    ) == [(1, 2, "empty")]


def test_wide_table_has_one_column_per_field(spark, desk, tmp_path):
    cells = collect_sorted_rows(load_extract(spark, desk, str(tmp_path)))
    wide_df = spark.read.parquet(str(tmp_path / "extract"))
    assert [field.metadata["field"] for field in wide_df.schema if field.metadata] == [
        "Id",
        "Extra",
        "ID",
    ]
    assert collect_sorted_rows(wide_df, "Id", "Extra", "ID_") == [
        ("a", "[1]", None),
        ("b", None, "2"),
        ("c", None, None),
    ]
    assert stored(
        spark, tmp_path / "load_metrics", "pages_fetched", "rows_fetched", "stop_reason"
    ) == [(2, 3, "failed")]
    assert len(cells) == 9


def test_large_extract_does_not_truncate_fields_or_page_errors(
    spark, make_desk, tmp_path
):
    record = {f"field{i}": str(i) for i in range(1_005)}
    desk = make_desk(
        extract_runs=[run(1)], extract_pages=pages(1, [record], *["<html/>"] * 1_100)
    )
    assert (
        dict(
            collect_sorted_rows(
                load_extract(spark, desk, str(tmp_path)), "field", "value"
            )
        )
        == record
    )
    assert read_table(spark, str(tmp_path), "extract").columns[3:] == list(record)
    assert stored(spark, tmp_path / "page_errors", "page_no", "message") == [
        (page_no, f"Page {page_no} of run 1 was not loaded: bad_json")
        for page_no in range(1, 1_101)
    ]


def test_repaired_page_is_loaded_on_next_run(spark, make_desk, tmp_path):
    for body, expected_ids in (('[{"Id', []), ([{"Id": "a"}], [("a",)])):
        desk = make_desk(extract_runs=[run(1)], extract_pages=pages(1, body))
        assert (
            collect_sorted_rows(ticket_activities(spark, desk, str(tmp_path)), "id")
            == expected_ids
        )


def test_load_filters_by_saved_query_and_window(spark, make_desk, tmp_path):
    runs = [run(1, query="a"), run(2, query="b"), run(3, query="a", start="2023-12-31")]
    desk = make_desk(
        extract_runs=runs,
        extract_pages=[page for n in (1, 2, 3) for page in pages(n, [{}])],
    )
    loaded_df = ticket_activities(
        spark, desk, str(tmp_path), data_query_id="A", range_start=at("2024-01-01")
    )
    assert collect_sorted_rows(loaded_df, "run_id") == [(1,)]
    assert [path.name for path in tmp_path.rglob("*.json")] == ["run-1-page-0.json"]


def test_query_window_uses_latest_record_per_ticket_from_landed_pages(
    spark, make_desk, tmp_path
):
    def make_closed_record(ticket_id, change_date):
        return {
            "Id": ticket_id,
            "LastChangeDate": f"{change_date}T00:00:00Z",
            "ClosedDate": "2024-01-01T00:00:00Z",
        }

    records = [
        make_closed_record("AT START", "2024-06-15"),
        make_closed_record("moved on", "2024-07-01"),
        {"Id": "open"},
        {},
    ]
    landed_pages = pages(
        1, None, records, [make_closed_record("MOVED ON", "2024-09-15")], "cut off"
    )[1:]
    landed_pages += pages(2, None, [{"Id": "other"}])
    write_page_files(
        make_dataframe(spark, landed_pages, SCHEMAS["extract_pages"]),
        str(tmp_path / "in"),
    )
    desk = make_desk(extract_runs=[run(1), run(2, query="other")])
    options = {
        "page_folder": str(tmp_path / "in"),
        "data_query_id": "q",
        "first_page": 1,
    }
    assert collect_sorted_rows(
        load_query_window(spark, desk, str(tmp_path), **options), "id"
    ) == [("at start",), ("open",)]
    (tmp_path / "in" / "run-1" / "run-1-page-3.json").write_text('[{"Id": "repaired"}]')
    assert load_query_window(spark, desk, str(tmp_path), **options).count() == 3


def test_rejected_records_are_stored_as_json(spark, make_desk, tmp_path):
    desk = make_desk(
        extract_runs=[run(1)],
        extract_pages=pages(1, [{"Id": None}, None, "7", 7, {"b": 1, "a": 2}]),
    )
    validate_records(spark, desk, str(tmp_path))
    assert stored(
        spark, tmp_path / "rejected_records", "position", "error", "json_text"
    ) == [
        (1, "null_record", "null"),
        (2, "not_object", '"7"'),
        (3, "not_object", "7"),
        (4, "no_field", '{"b":1,"a":2}'),
    ]


def test_page_files_round_trip_with_special_characters_in_path(spark, tmp_path):
    folder = str(tmp_path / "landed pages 100% é")
    write_page_files(
        make_dataframe(
            spark, pages(2**40, '["é 🙂"]\r\n', None), SCHEMAS["extract_pages"]
        ),
        folder,
    )
    runs_df = make_dataframe(spark, [(2**40,), (7,)], "run_id bigint")
    assert collect_sorted_rows(read_page_files(runs_df, folder)) == [
        (2**40, 0, '["é 🙂"]\r\n\n'),
        (2**40, 1, "\n"),
    ]


def test_export_fills_pages_in_order_and_ends_with_empty_page(
    spark, make_desk, tmp_path, as_if_huge
):
    desk = make_desk(tickets=[ticket(f"{i:02}") for i in reversed(range(25))])
    records = collect_sorted_rows(
        export_ticket_pages(spark, desk, output=str(tmp_path), page_size=10),
        "page_no",
        "position",
        "id",
    )
    exported_pages = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.rglob("*.json"), key=lambda path: path.name)
    ]
    assert records == [(*divmod(i, 10), f"{i:02}") for i in range(25)]
    assert [len(page) for page in exported_pages] == [10, 10, 5, 0]
    created_at = "2024-01-08T08:00:00.0000000+00:00"
    assert exported_pages[0][0] == {
        "Id": "00",
        "CreatedDate": created_at,
        "ClosedDate": None,
        "LastChangeDate": created_at,
    }
