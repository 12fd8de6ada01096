"""Strict parsing of page bodies, each of which should be a single JSON array of records."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName, column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Random sentinel that cannot collide with page content. Used in the envelope's keys and to mark numbers.
_NUMBER_MARKER = f"mark{uuid.uuid4().hex}"

# Spark parses numbers with a fraction or exponent as doubles, which changes their digits, and drops the sign of -0.
_VALUE_END = r"(?=\s*+[,\]}])"
_FRACTION_CANDIDATE = rf"[:,\[]\s*+(?:-0|-?\d++[.eE][\d+eE-]*+){_VALUE_END}"
_NON_FRACTION_TEXT = (
    r"""(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:-?[1-9]\d*+|0)(?![.eE]))*+"""
)
_NEXT_FRACTION = rf"\G({_NON_FRACTION_TEXT})(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?){_VALUE_END}"


def element_count(body: ColumnOrName) -> Column:
    """Return the number of elements in the page, or null if the body is not a well-formed JSON array."""
    return F.array_size(_parse_json_array(column(body), "string"))


def classify_page_error(body: ColumnOrName) -> Column:
    """Classify a body that is not a well-formed JSON array as ``no_body``, ``bad_json`` or ``not_array``."""
    body = column(body)
    return (
        F.when(body.isNull() | body.rlike(r"\A\s*+\z"), "no_body")
        .when(_parse_strict_json(body, "string").isNull(), "bad_json")
        .otherwise("not_array")
    )


def page_records(body: ColumnOrName, fields: Sequence[str] | None = None) -> Column:
    """Parse the page into an array of records. Elements that are not JSON objects become null.

    A record is a struct of the given ``fields`` or, if none are given, a map of all its fields in source order.
    String values are decoded, and other values become compact JSON with their number literals preserved.
    Pages containing only objects are parsed in a single pass; others fall back to per-element parsing. The result
    is null if the body is not a well-formed JSON array.
    """
    record_schema = (
        f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"
        if fields
        else "map<string, string>"
    )

    def parse_records(body: Column) -> Column:
        may_have_object_like_strings = body.contains('"{') | body.contains(r'"\u007')
        texts = F.when(
            may_have_object_like_strings, _extract_element_texts(body)
        ).otherwise(_parse_json_array(body, "string"))
        fallback_records = F.transform(
            texts,
            lambda text: F.when(text.startswith("{"), F.from_json(text, record_schema)),
        )
        return F.coalesce(_parse_json_array(body, record_schema), fallback_records)

    def restore_numbers(parsed: Column) -> Column:
        if fields:
            return F.from_json(
                F.regexp_replace(
                    F.to_json(parsed),
                    rf'(?:\\")?<{_NUMBER_MARKER}|{_NUMBER_MARKER}>(?:\\")?',
                    "",
                ),
                record_schema,
            )
        return F.transform_values(parsed, lambda _, value: _strip_number_markers(value))

    return _parse_preserving_numbers(column(body), parse_records, restore_numbers)


def element_texts(body: ColumnOrName) -> Column:
    """Return the page's elements as compact JSON strings, preserving their number literals."""
    return _parse_preserving_numbers(
        column(body), _extract_element_texts, _strip_number_markers
    )


def _extract_element_texts(body: Column) -> Column:
    """Extract each array element as JSON text, keeping string elements quoted.

    Spark returns strings unquoted, so the string ``"{}"`` would be mistaken for an object. Parsing again with
    a space inserted after every quote disambiguates them, because only strings then start with a space.
    """

    def to_json_text(text: Column, spaced_text: Column) -> Column:
        array_json = F.to_json(F.array(text))
        quoted = array_json.substr(F.lit(2), F.length(array_json) - 2)
        return F.when(text.isNull() | spaced_text.startswith(" "), quoted).otherwise(
            text
        )

    spaced_body = F.replace(body, F.lit('"'), F.lit('" '))
    return F.zip_with(
        _parse_json_array(body, "string"),
        _parse_json_array(spaced_body, "string"),
        to_json_text,
    )


def _parse_preserving_numbers(
    body: Column, parse: Callable[[Column], Column], restore: Callable[[Column], Column]
) -> Column:
    """Encode fractional numbers as marked strings, ``parse`` the body, and ``restore`` its elements if it changed."""

    def parse_marked(marked_body: Column) -> Column:
        is_unchanged = F.octet_length(marked_body) == F.octet_length(body)
        return let(
            parse(marked_body),
            lambda parsed: F.when(is_unchanged, parsed).otherwise(
                F.transform(parsed, restore)
            ),
        )

    with_markers = F.regexp_replace(
        body, _NEXT_FRACTION, f'$1"<{_NUMBER_MARKER}$2{_NUMBER_MARKER}>"'
    )
    return let(
        F.when(body.rlike(_FRACTION_CANDIDATE), with_markers).otherwise(body),
        parse_marked,
    )


def _strip_number_markers(text: Column) -> Column:
    return F.regexp_replace(text, f'"?<{_NUMBER_MARKER}|{_NUMBER_MARKER}>"?', "")


def _parse_json_array(body: Column, element_type: str) -> Column:
    return _parse_strict_json(body, f"array<{element_type}>")[0]


def _parse_strict_json(body: Column, value_type: str) -> Column:
    """Return an array starting with the parsed body, or null unless the body is exactly one ``value_type`` JSON value.

    Spark ignores trailing content after the first value, so the body is parsed inside an envelope object, which
    must contain only that value followed by the sentinel key.
    """
    text = F.concat(
        F.lit(f'{{"in_{_NUMBER_MARKER}":{{"value":'),
        body,
        F.lit(f',"{_NUMBER_MARKER}":null}}}}'),
    )
    envelope = F.from_json(
        text,
        f"in_{_NUMBER_MARKER} map<string, {value_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        members = parsed[f"in_{_NUMBER_MARKER}"]
        is_valid = parsed["corrupt"].isNull() & (
            F.map_keys(members) == F.lit(["value", _NUMBER_MARKER])
        )
        return F.when(is_valid, F.map_values(members))

    return let(envelope, unwrap)
