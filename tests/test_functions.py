"""Tests for date and time handling, type conversion and page parsing. The malformed values are synthetic."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from deskmetrics.functions.conversions import convert_to_type
from deskmetrics.functions.json_pages import (
    element_count,
    element_texts,
    classify_page_error,
    page_records,
)
from deskmetrics.functions.times import iso_utc_text, with_utc_zone, to_utc_ntz
from deskmetrics.periods import look_back_start, months_before, reporting_date_range
from deskmetrics.sources.calendar import build_calendar, install_calendar
from tests.helpers import at, make_dataframe, collect_sorted_rows


def evaluate_expression(spark, expression, values, data_type="string"):
    result_df = make_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(expression(F.col("value")))
    return dict(zip(values, result_df.toArrow().column(0).to_pylist()))


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    nine_am_utc = datetime(2024, 1, 8, 9, tzinfo=UTC)
    cases = {
        "2024-01-08T09:00:00": nine_am_utc,
        "2024-01-08T09:00": nine_am_utc,
        "2024-01-08T10:00+01": nine_am_utc,
        "2024-01-08T03:30:00-05:30": nine_am_utc,
        "2024-01-08T09:00:00.1234569Z": nine_am_utc + timedelta(microseconds=123_456),
        **dict.fromkeys(
            [
                "2024-01-08",
                "2024",
                "2024-02-30T09:00:00Z",
                "2024-01-08T25:00:00",
                "now",
                "",
                None,
            ]
        ),
    }
    assert (
        evaluate_expression(
            spark, lambda text: convert_to_type(text, "timestamp"), cases
        )
        == cases
    )


def test_booleans_and_integers_convert_strictly(spark):
    booleans = {"true": True, "FALSE": False, **dict.fromkeys(["yes", "t", "1", ""])}
    integers = {
        "204": 204,
        "-1": -1,
        **dict.fromkeys([str(2**63), "1.5", "closed", ""]),
    }
    assert (
        evaluate_expression(
            spark, lambda text: convert_to_type(text, "boolean"), booleans
        )
        == booleans
    )
    assert (
        evaluate_expression(
            spark, lambda text: convert_to_type(text, "bigint"), integers
        )
        == integers
    )


def test_page_must_be_single_well_formed_json_array(spark):
    cases = {
        **dict.fromkeys([" [ ] \n", "[1, null]"]),
        **dict.fromkeys([None, "", " \n"], "no_body"),
        **dict.fromkeys(
            [
                "[1",
                "[1] x",
                "[1]]",
                "[1][2]",
                "[1],[2]",
                "[1,]",
                "['a']",
                "[NaN]",
                '["\t"]',
            ],
            "bad_json",
        ),
        **dict.fromkeys(
            ['[{"Id":"a"}]],"x":[1', '[1],"x":[1]', '[1],"value":[1]'], "bad_json"
        ),
        **dict.fromkeys(
            ["[1]}}", '[1]},"x":{"y":1', "[01.5]", "[1.]", "[{1.5: 2.5}]"], "bad_json"
        ),
        **dict.fromkeys(["null", "5", '"[]"', '""', "{}", '{"a": []}'], "not_array"),
    }
    assert (
        evaluate_expression(
            spark,
            lambda body: F.when(
                element_count(body).isNull(), classify_page_error(body)
            ),
            cases,
        )
        == cases
    )
    assert (
        evaluate_expression(
            spark,
            lambda body: F.when(page_records(body).isNull(), classify_page_error(body)),
            cases,
        )
        == cases
    )


def test_json_numbers_are_preserved_verbatim_even_when_nested(spark):
    numbers = [
        "12345678901234567.89",
        "1e400",
        "12345678.5",
        "1.10",
        "-0",
        "-0.0E+0",
        "123456789012345678901234567890",
    ]
    nested = f'{{"n":[{",".join(numbers)}],"s":"\\":1.50,"}}'
    fields = dict(zip("abcdefgh", [*numbers, nested]))
    record = "{" + ",".join(f'"{name}":{text}' for name, text in fields.items()) + "}"
    body = f"[{record}, 2.50 ]"
    assert evaluate_expression(spark, page_records, [body])[body] == [
        list(fields.items()),
        None,
    ]
    assert evaluate_expression(
        spark, lambda body: page_records(body, list(fields)), [body]
    )[body] == [fields, None]
    assert evaluate_expression(spark, element_texts, [body])[body] == [record, "2.50"]


def test_stringified_json_object_is_not_parsed_as_record(spark):
    body = r'[{"b": [1, "x y"], "a": "é"}, "{\"a\": 1}", "\u007b}", null, 7]'
    assert evaluate_expression(spark, page_records, [body])[body] == [
        [("b", '[1,"x y"]'), ("a", "é")],
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, element_texts, [body])[body] == [
        '{"b":[1,"x y"],"a":"é"}',
        r'"{\"a\": 1}"',
        '"{}"',
        "null",
        "7",
    ]


def test_conversions_preserve_timestamp_in_session_time_zone_dst_gap(spark):
    cases = {
        at("2024-03-10 02:30:00.123"): "2024-03-10T02:30:00.1230000+00:00",
        at("2100-12-31"): "2100-12-31T00:00:00.0000000+00:00",
    }
    assert evaluate_expression(spark, iso_utc_text, cases, "timestamp_ntz") == cases
    assert evaluate_expression(spark, with_utc_zone, cases, "timestamp_ntz") == {
        ts: ts.replace(tzinfo=UTC) for ts in cases
    }
    round_tripped = evaluate_expression(
        spark, lambda ts: to_utc_ntz(with_utc_zone(ts)), cases, "timestamp_ntz"
    )
    assert list(round_tripped.values()) == list(cases)


def test_look_back_preserves_time_of_day_and_clamps_to_month_end():
    assert look_back_start(at("2024-02-29 12:30")) == at("2021-02-28 12:30")
    assert months_before(at("2024-01-31"), 2) == at("2023-11-30")
    assert reporting_date_range(at("2024-10-01")) == (
        date(2021, 10, 1),
        date(2024, 9, 30),
    )


def test_default_calendar_covers_2010_through_2099(spark):
    days = collect_sorted_rows(build_calendar(spark))
    assert (len(days), days[0], days[-1]) == (
        32_872,
        (0, date(2010, 1, 1), 5),
        (32_871, date(2099, 12, 31), 4),
    )


def test_install_calendar_overwrites_existing_calendar(spark, tmp_path):
    install_calendar(spark, str(tmp_path))
    assert collect_sorted_rows(
        install_calendar(spark, str(tmp_path), date(2024, 1, 8), date(2024, 1, 8))
    ) == [(0, date(2024, 1, 8), 1)]
