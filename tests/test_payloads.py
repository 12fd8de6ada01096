"""Check that fragment extraction matches a conforming XML parser. The malformed payloads are synthetic."""

from random import Random
from xml.etree import ElementTree

from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.functions.payloads import extract_fragment_guid, extract_fragment_texts
from tests.helpers import make_dataframe, guid, payload

ONE, TWO = guid(1), guid(2)
FRAGMENT_XPATH = "JournalEntryParameterBase/FragmentIds/fragmentId"
PARAMETER_BLOCK = (
    payload(ONE).removeprefix("<parameters>").removesuffix("</parameters>")
)


def parse_with_spark(spark, payloads):
    rows = (
        make_dataframe(spark, [(text,) for text in payloads], "payload string")
        .select(extract_fragment_texts("payload"))
        .collect()
    )
    return [texts and [text.strip() for text in texts] for (texts,) in rows]


def parse_with_expat(text):
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None
    return (
        [(element.text or "").strip() for element in root.findall(FRAGMENT_XPATH)]
        if root.tag == "parameters"
        else []
    )


def make_payload_with_note(note):
    block = f'<JournalEntryParameterBase kind="note"><Value>{note}</Value></JournalEntryParameterBase>'
    return f"<parameters>{block}{PARAMETER_BLOCK}</parameters>"


def test_handles_edge_case_and_malformed_payloads(spark):
    cases = {
        payload(ONE, TWO): [ONE, TWO],
        f"<parameters>{PARAMETER_BLOCK}<JournalEntryParameterBase/>{PARAMETER_BLOCK}</parameters>": [
            ONE,
            ONE,
        ],
        f'<?xml version="1.0" encoding="utf-16"?>\r\n{payload(ONE)}\n<!-- end -->': [
            ONE
        ],
        f"<!DOCTYPE parameters>{payload(ONE)}": [ONE],
        payload("", f"<![CDATA[{ONE}]]>", f"&#48;{ONE[1:]}"): ["", ONE, ONE],
        payload(ONE).replace("<fragmentId>", "<fragmentId kind='a>b'>"): [ONE],
        make_payload_with_note(f"<![CDATA[{payload(TWO)}]]>"): [ONE],
        make_payload_with_note(f"<!-- {payload(TWO)} -->"): [ONE],
        make_payload_with_note(payload(TWO)): [ONE],
        make_payload_with_note("café &amp; 🙂 " * 20_000): [ONE],
        payload(*[ONE] * 5_000): [ONE] * 5_000,
        payload(ONE).replace("fragmentId", "FragmentId"): [],
        payload(ONE).replace("parameters", "Parameters"): [],
        "<parameters/>": [],
        make_payload_with_note("in & out"): None,
        make_payload_with_note("&nbsp;"): None,
        make_payload_with_note("\x01"): None,
        make_payload_with_note("]]>"): None,
        payload(ONE) * 2: None,
        payload(ONE) + "text": None,
        f' <?xml version="1.0"?>{payload(ONE)}': None,
        f"<!-- <!DOCTYPE x> --><?note?>\n<!DOCTYPE parameters [<!-- ]> -->]>{payload(ONE)}<?end?>": [
            ONE
        ],
        f"<!DOCTYPE parameters [<!ENTITY e ']>'><!ENTITY id '{ONE}'>]>{payload('&id;')}": [
            ONE
        ],
        f"<!DOCTYPE parameters [<!ENTITY id SYSTEM 'file:///id'>]>{payload('&id;')}": None,
        **{
            payload(ONE) + suffix: None
            for suffix in ("<![CDATA[ ]]>", "&#32;", "</payload-envelope>junk")
        },
        **{prefix + payload(ONE): None for prefix in ("<![CDATA[ ]]>", "&#32;")},
        "plain text": None,
        "": None,
        None: None,
    }
    assert parse_with_spark(spark, cases) == list(cases.values())


def test_matches_expat_for_every_truncation_and_single_character_deletion(spark):
    valid_payload = make_payload_with_note("a &lt; b")
    mutated_payloads = [
        valid_payload[:index] + suffix
        for index in range(len(valid_payload))
        for suffix in ("", valid_payload[index + 1 :])
    ]
    assert parse_with_spark(spark, mutated_payloads) == [
        parse_with_expat(text) for text in mutated_payloads
    ]


def generate_xml_element(rng, depth):
    name = rng.choice(
        [["parameters", *FRAGMENT_XPATH.split("/")][depth]] * 6
        + ["other", "FRAGMENTIDS", "fragmentId"[: 7 + depth]]
    )
    tag = name + rng.choice(["", "", " ", ' kind="ids"', " a='1' b=\"2\""])
    if depth == 3:
        content = rng.choice([ONE, f" {TWO}\n", "", "x &amp; y"])
    else:
        fillers = [
            "",
            "",
            "\n  ",
            "text",
            "<!-- <fragmentId/> -->",
            "<?target data?>",
            "<![CDATA[<a>]]>",
        ]
        content = "".join(
            rng.choice(fillers) + generate_xml_element(rng, depth + 1)
            for _ in range(rng.randint(0, 3))
        )
    return (
        f"<{tag}>{content}</{name}>" if content or rng.random() < 0.5 else f"<{tag}/>"
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.integers())
def test_matches_expat_for_random_documents(spark, seed):
    rng = Random(seed)
    documents = [generate_xml_element(rng, 0) for _ in range(400)]
    assert dict(zip(documents, parse_with_spark(spark, documents))) == {
        text: parse_with_expat(text) for text in documents
    }


def test_extract_fragment_guid_returns_null_for_non_guids(spark):
    texts_df = make_dataframe(
        spark,
        [([f" {ONE.upper()}\n", "unknown", f"{{{ONE}}}", ONE + "0"],)],
        "texts array<string>",
    )
    guids = texts_df.select(
        *(extract_fragment_guid("texts", position) for position in range(1, 6))
    ).first()
    assert tuple(guids) == (ONE, None, None, None, None)
