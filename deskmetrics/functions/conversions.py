"""Conversion of string fields to their declared types. Invalid values become null and never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS = r"(?::\d\d(?:\.\d+)?)"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def convert_to_type(text: Column, type_name: str) -> Column:
    """Convert ``text`` to ``string``, ``timestamp``, ``boolean`` or ``bigint``."""
    return text if type_name == "string" else _CONVERTERS[type_name](text)


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds. Assume UTC if it has no offset."""
    with_seconds = F.regexp_replace(text, rf"{_MINUTE}(?!:)", "$0:00")
    normalized = (
        F.when(text.rlike(rf"{_MINUTE}{_SECONDS}{_OFFSET}\z"), text)
        .when(
            text.rlike(rf"{_MINUTE}{_SECONDS}?\z"), F.concat(with_seconds, F.lit("Z"))
        )
        .when(text.rlike(rf"{_MINUTE}{_OFFSET}\z"), with_seconds)
    )
    return normalized.try_cast("timestamp_ltz")


def _parse_boolean(text: Column) -> Column:
    return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


_CONVERTERS = {
    "timestamp": _parse_timestamp,
    "boolean": _parse_boolean,
    "bigint": _parse_integer,
}
