"""Extraction of ids from the XML payload of a journal entry.

A *fragment* is an element at ``/parameters/JournalEntryParameterBase/FragmentIds/fragmentId``.
Fragments are numbered from 1 in document order, across all blocks. A payload may declare plain-text
entities; a payload that uses an external, nested or very long entity is treated as malformed.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName, column, let

# Element names on the path from the root to a fragment.
_FRAGMENT_PATH = (
    "parameters",
    "JournalEntryParameterBase",
    "FragmentIds",
    "fragmentId",
)
_ROOT, _BLOCK, _LIST, _FRAGMENT = _FRAGMENT_PATH

_SPACE = r"[ \t\r\n]"
_GUID = rf"\A{_SPACE}*+(\p{{XDigit}}{{8}}(?:-\p{{XDigit}}{{4}}){{3}}-\p{{XDigit}}{{12}}){_SPACE}*+\z"


def _build_element_pattern(name: str, child_pattern: str) -> str:
    """Build a regex for an element with at most one simple attribute and any number of ``child_pattern`` matches."""
    return rf'<{name}(?:>| (?:kind|version)="[\w.]*+">)(?:{child_pattern}|{_SPACE}++)*+</{name}>'


def _build_declaration_attribute_pattern(name: str, value_pattern: str) -> str:
    """Build a regex for one attribute of the XML declaration."""
    return rf"""(?:{_SPACE}+{name}{_SPACE}*={_SPACE}*(?:"(?:{value_pattern})"|'(?:{value_pattern})'))"""


_DECLARATION = (
    rf"<\?xml{_build_declaration_attribute_pattern('version', '1[.][0-9]+')}{_build_declaration_attribute_pattern('encoding', '[A-Za-z][A-Za-z0-9._-]*')}?"
    rf"{_build_declaration_attribute_pattern('standalone', 'yes|no')}?{_SPACE}*\?>"
)

# Fast path for the layout of nearly every payload: blocks of ids and plain-text notes. A matching
# payload is well-formed and has no elements that could be mistaken for fragments, so it can skip the XML parser.
_VALUE_ELEMENT = r"<Value>(?:[?-\uD7FF -%'-;=\t\r\n]+|[\uE000-\uFFFD\x{10000}-\x{10FFFF}]|&(?:amp|lt|gt|quot|apos);)*+</Value>"
_FRAGMENT_IDS_ELEMENT = _build_element_pattern(
    _LIST, rf"<{_FRAGMENT}>[\w \t\r\n-]*</{_FRAGMENT}>"
)
_STANDARD_LAYOUT = rf"\A(?:{_DECLARATION})?+{_SPACE}*+{_build_element_pattern(_ROOT, _build_element_pattern(_BLOCK, f'{_FRAGMENT_IDS_ELEMENT}|{_VALUE_ELEMENT}'))}\z"

# XML document components. Only whitespace, comments and processing instructions may surround the root element.
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_XML_MISC = rf"(?:{_SPACE}++|{_COMMENT_OR_PI})*+"
_TAG = rf"""<(?![!?])(?:[^"'>]++|{_QUOTED})*+>"""
_DOCTYPE = rf"""<!DOCTYPE{_SPACE}(?:[^"'\[>]++|{_QUOTED})++(?:\[(?:{_COMMENT_OR_PI}|{_QUOTED}|[^\]])*+\]{_SPACE}*+)?>"""
_PROLOG = rf"(?s)\A\uFEFF?(?:{_DECLARATION})?+({_XML_MISC})({_DOCTYPE})?+"
_DOCUMENT_STRUCTURE = rf"{_PROLOG}{_XML_MISC}{_TAG}(?:(?:[^<]++|{_COMMENT_OR_PI}|<!\[CDATA\[.*?\]\]>)*+{_TAG})*+{_XML_MISC}\z"

# Only short plain-text entities are expanded, to prevent unbounded entity expansion (XML bombs).
_ENTITY = rf"""<!ENTITY{_SPACE}++([\w.:-]++){_SPACE}++(["'])([^"'<&%]{{0,256}})\2{_SPACE}*+>"""

_PATH_TAG_NAMES = "|".join(_FRAGMENT_PATH)
_WRONG_CASE_TAG = rf"(</?)(?!(?:{_PATH_TAG_NAMES})[\s/>])(?=(?i:{_PATH_TAG_NAMES}|xs_any|_VALUE)[\s/>])"

# The envelope name is random so payloads cannot spoof it. Spark maps unknown elements to xs_any and text to _VALUE.
_ENVELOPE = f"envelope-{uuid.uuid4().hex}"
_ENVELOPE_SCHEMA = f"""
    {_ROOT} array<struct<{_BLOCK}: array<struct<{_LIST}: array<struct<{_FRAGMENT}: array<string>>>>>>>,
    xs_any array<string>,
    _VALUE array<string>,
    _corrupt string
"""


def extract_fragment_texts(payload: ColumnOrName) -> Column:
    """Return the text of every fragment in order, or null if the payload is not a well-formed XML document."""
    payload = column(payload)
    matches = F.regexp_extract_all(payload, F.lit(f"<{_FRAGMENT}>([^<]*)"))
    return F.when(payload.rlike(_STANDARD_LAYOUT), matches).otherwise(
        _parse_fragments(payload)
    )


def extract_fragment_guid(fragments: ColumnOrName, index: Column | int) -> Column:
    """Return the fragment at 1-based ``index`` as a lowercase GUID, or null if it is missing or not a GUID."""
    return normalize_guid(F.try_element_at(fragments, F.lit(index)))


def normalize_guid(text: ColumnOrName) -> Column:
    """Trim and lowercase a GUID. Return null if the text is not a GUID."""
    text = column(text)
    return F.when(text.rlike(_GUID), F.lower(F.btrim(text, F.lit(" \t\r\n"))))


def _parse_fragments(payload: Column) -> Column:
    """Parse fragments with Spark's XML parser, working around three ways in which it is too lenient.

    It ignores the root element's name and any content after the root, so the document is parsed inside an
    envelope that must contain exactly one element and no text. It also matches names case-insensitively, so
    elements that differ from the expected ones only in case are renamed first.
    """

    def expand_entity(text: Column, entity: Column) -> Column:
        return F.replace(
            text,
            F.regexp_replace(entity, _ENTITY, "&$1;"),
            F.regexp_extract(entity, _ENTITY, 3),
        )

    entities = F.regexp_extract_all(
        F.regexp_extract(payload, _PROLOG, 2), F.lit(_ENTITY), 0
    )
    expanded = F.aggregate(
        entities, F.regexp_replace(payload, _PROLOG, "$1"), expand_entity
    )
    content = F.regexp_replace(expanded, _WRONG_CASE_TAG, "$1other-")
    wrapped = F.concat(F.lit(f"<{_ENVELOPE}>"), content, F.lit(f"</{_ENVELOPE}>"))
    envelope = F.from_xml(
        wrapped, _ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}
    )
    return F.when(
        payload.rlike(_DOCUMENT_STRUCTURE), let(envelope, _extract_envelope_fragments)
    )


def _extract_envelope_fragments(envelope: Column) -> Column:
    n_roots = sum(
        F.coalesce(F.array_size(envelope[name]), F.lit(0)) for name in (_ROOT, "xs_any")
    )
    elements = envelope[_ROOT]
    for child in _FRAGMENT_PATH[1:]:
        elements = F.flatten(F.array_compact(elements[child]))
    is_well_formed = (
        envelope["_corrupt"].isNull() & envelope["_VALUE"].isNull() & (n_roots == 1)
    )
    return F.when(is_well_formed, F.coalesce(elements, F.array()))
