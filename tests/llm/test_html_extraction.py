"""Tests for HTML text extraction. All pages and sites are synthetic, and some markup is intentionally malformed."""

import re

import pytest

from deskmetrics.llm.html_blocks import Page
from deskmetrics.llm.html_extraction import extract_main_text
from deskmetrics.llm.queries import read_corpus_table, page_texts
from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.corpora import assert_clashing_columns_kept, with_clashing_columns


def pages(spark, rows):
    return make_dataframe(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id bigint, url string, html string",
    )


def texts(spark, rows):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <b>b</b>c\n\t d<p>e<br/>f<ul><li>g<li>h</ul>i",
            ["a bc d", "e", "f", "g", "h", "i"],
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", ["<p> &amp; ééé 1 < 2"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<nav><p>x</nav><div class='top Cookie-note'><div>x</div>x</div><p hidden>x<p class=read>y",
            ["y"],
        ),
        (
            "<header>x</header><article><header>y</header><form>x</form><svg/>z</article>",
            ["y", "z"],
        ),
        (
            "<div class=page-with-sidebar><article class='post tag-ads'>y</article><button><p>x</button>z",
            ["y", "z"],
        ),
        (
            "<form>x<article>y</article><div id=comments><article>x</article></div></form><nav><main>z",
            ["y", "z"],
        ),
        ("</div></b>a<div><i>b</div>c<a href='", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<!--" * 20_000, ["deep"]),
    ],
    ids=[
        "blocks",
        "references",
        "invisible",
        "furniture",
        "headers",
        "topics",
        "wrapped",
        "broken",
        "deep",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_decodes_very_long_numeric_character_references():
    (block,) = Page(f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#{'0' * 5_000};").blocks
    assert block.text == "\ufffd A \ufffd"


@pytest.mark.parametrize(
    "markup",
    [
        "<!-->",
        "<!--->",
        "<!-- x --!>",
        "<svg><title/></svg>",
        '<iframe src="x"/>',
        "<script>x</script defer>",
        "<script src=//a.test/>x</script>",
        "<script>'<br/></scripts>'</script>",
    ],
)
def test_parsing_continues_after_irregularly_closed_markup(markup):
    assert [block.text for block in Page(f"<p>before{markup}<p>after").blocks] == [
        "before",
        "after",
    ]


@pytest.mark.parametrize(
    "html",
    [
        "<div class='layout sidebar-left'><nav>x</nav><article><h1>a</h1><p>b<p class=ad>x</article></div>",
        "<article class='post comments-open'><header><h1>a</h1></header>b<div class=comments>x</div></article>",
        "<div class=sidebar><article><h1>x</h1></article></div><article><h1>a</h1>b</article>",
        "<h1>a</h1>b<div id=comments><article>x</article></div>",
        "<article><h2 id=social-history>a</h2>b<h2 class=related>x</h2></article>",
    ],
    ids=["wrapper", "own class", "teaser", "comments", "heading id"],
)
def test_keeps_article_despite_boilerplate_like_class_or_id(html):
    assert [block.text for block in Page(html).blocks] == ["a", "b"]


def test_text_extracted_from_sample_pages_matches_source_documents(
    spark, sample_corpus
):
    text_by_doc_id = dict(
        collect_sorted_rows(read_corpus_table(spark, sample_corpus), "doc_id", "text")
    )
    for page in page_texts(spark, sample_corpus).collect():
        lines = text_by_doc_id[int(re.search(r"/(\d+)", page.url)[1])].split("\n")
        assert page.text.split("\n")[1:] == [
            " ".join(line.split()) for line in lines if line.strip()
        ]
        assert page.n_chars == len(page.text)


@pytest.mark.parametrize("huge", [False, True])
def test_removes_unlabeled_template_only_on_host_where_it_repeats(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    template = "<div><p>Welcome</p><p>Sale</p></div><section><p>{}</p></section><div><a href=/>Next: {}</a></div>Imprint"
    urls = [
        "http://a.test/1",
        "https://WWW.a.test:80/2",
        "//user@a.test?3",
        "http://b.test/",
        None,
    ]
    bodies = ["one", "two", "Welcome", "four", "five"]
    assert texts(
        spark, [(url, template.format(body, body)) for url, body in zip(urls, bodies)]
    ) == [
        "one",
        "two",
        "Welcome",
        "Welcome\nSale\nfour\nImprint",
        "Welcome\nSale\nfive\nImprint",
    ]


def test_removes_article_blocks_only_if_repeated_on_nearly_every_page(spark):
    quotes = ["<p>A quote</p>"] * 7 + [""] * 3
    rows = [
        ("http://a.test", f"Hi {n}<article><p>{n}</p>{quote}<p>Like us")
        for n, quote in enumerate(quotes)
    ]
    assert texts(spark, rows) == [
        f"{n}\nA quote" if quote else str(n) for n, quote in enumerate(quotes)
    ]


def test_duplicate_pages_are_not_treated_as_template(spark):
    assert texts(spark, [("http://a.test/", "<p>same")] * 9) == ["same"] * 9


def test_handles_edge_case_rows_empty_tables_and_column_name_collisions(spark):
    rows = [
        ("http://a.test", None),
        (None, None),
        ("no url", ""),
        ("http://a.test", "<p>é " * 200_000),
    ]
    assert texts(spark, rows) == ["", "", "", "\n".join("é" * 200_000)]
    assert texts(spark, []) == []
    assert_clashing_columns_kept(
        extract_main_text(with_clashing_columns(pages(spark, rows[:1])))
    )
