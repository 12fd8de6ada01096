"""Extract the main text of web pages by removing each site's template.

A template is the set of element subtrees that recur across a host's pages (Gibson, Punera and Tomkins, "The volume
and evolution of web page templates", 2005), so it is detected even without hints in the markup. Frequency counts miss
rotating adverts and the menus of single-page hosts, so elements marked up as boilerplate are removed as well.
"""

from collections.abc import Collection

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.batches import map_batches, make_struct_udf
from deskmetrics.llm.frames import salted_join, text_or_empty, unique_column_name
from deskmetrics.llm.html_blocks import Page
from deskmetrics.session import materialize

# On pages with no marked article, a block with at least this link density is treated as a menu.
_MENU_LINK_SHARE = 0.75
_HOST_PATTERN = r"^\s*(?:[a-z][\w+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.5,
    min_article_pages: int = 5,
    min_article_share: float = 0.8,
) -> DataFrame:
    """Add the main ``text`` and its length ``n_chars`` to ``pages``, which must have ``url`` and ``html`` columns.

    A subtree is removed if it occurs on at least ``min_pages`` and ``min_share`` of its host's distinct pages. If a
    page marks its content with ``article`` or ``main``, only that content is kept. The stricter article thresholds
    apply there, since articles can share paragraphs, and an article is never removed entirely. Character references
    are decoded, whitespace within a block is collapsed, and blocks and ``br`` lines are joined by line feeds.

    Null, empty and text-free pages yield empty text; malformed and long pages are parsed in full. A page whose URL
    is null or has no host has no template. Duplicate rows and copies of a page count once, but all are returned.
    Empty input yields an empty result. Other columns pass through unless they share a name with an output column.
    """
    host_col, template_col, result_col = (
        unique_column_name(pages, name) for name in ("host", "template", "result")
    )
    pages_with_host = pages.withColumn(host_col, _extract_host())
    subtree_counts = _count_subtree_pages(
        pages_with_host.select(
            F.col(host_col).alias("host"), text_or_empty("html").alias("text")
        ),
        min_pages,
    )

    def is_frequent(count_threshold: int, share_threshold: float) -> Column:
        return (F.col("n_pages") >= count_threshold) & (
            F.col("n_pages") / F.col("host_pages") >= share_threshold
        )

    article_subtree = F.when(
        is_frequent(min_article_pages, min_article_share), F.col("subtree")
    )
    subtrees = F.struct(
        F.collect_list("subtree").alias("anywhere"),
        F.collect_list(article_subtree).alias("in_articles"),
    )
    templates = (
        subtree_counts.where(is_frequent(min_pages, min_share))
        .groupBy("host")
        .agg(subtrees)
        .toDF(host_col, template_col)
    )
    templates = materialize(templates)
    n_subtrees = (
        templates.agg(F.sum(F.size(F.col(template_col)["anywhere"]))).first()[0] or 0
    )

    extract_udf = make_struct_udf(_extract_batch_texts, {"text": "string"})
    return (
        salted_join(
            pages_with_host,
            templates,
            [host_col],
            "html",
            "left",
            table_size=n_subtrees,
        )
        .withColumn(
            result_col,
            extract_udf(text=text_or_empty("html"), template=F.col(template_col))[
                "text"
            ],
        )
        .withColumns(
            {"text": F.col(result_col), "n_chars": F.length(result_col).cast("long")}
        )
        .drop(host_col, template_col, result_col)
    )


def _extract_host() -> Column:
    """Return the URL's lowercase host without user info, port or leading ``www.``, or an empty string if it has none."""
    return F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)


def _count_subtree_pages(pages: DataFrame, min_pages: int) -> DataFrame:
    """Count distinct pages per ``host`` and recurring ``subtree`` (``n_pages``), and per host (``host_pages``).

    A template subtree must occur on a fixed share of the pages, so a host's template is at most a few pages in size.
    """

    def hash_pages(batch: pa.RecordBatch) -> dict:
        subtree_hashes = [
            sorted({subtree.hash for subtree in Page(html).subtrees})
            for html in batch["text"].to_pylist()
        ]
        content_hashes = [
            xxhash.xxh3_64_intdigest(repr(hashes).encode()) >> 1
            for hashes in subtree_hashes
        ]
        return {
            "host": batch["host"],
            "content": content_hashes,
            "subtrees": subtree_hashes,
        }

    schema = "host string, content bigint, subtrees array<bigint>"
    page_hashes = map_batches(pages.where(F.col("host") != ""), hash_pages, schema)
    distinct_pages = materialize(
        page_hashes.where(F.size("subtrees") > 0).dropDuplicates(["host", "content"])
    )
    host_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtree_counts = (
        distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    return salted_join(subtree_counts, host_counts, ["host"], "subtree")


def _extract_batch_texts(batch: pa.RecordBatch) -> dict:
    return {
        "text": [
            _extract_page_text(Page(row["text"]), **(row["template"] or {}))
            for row in batch.to_pylist()
        ]
    }


def _extract_page_text(
    page: Page, anywhere: Collection[int] = (), in_articles: Collection[int] = ()
) -> str:
    article_indices = [i for i, block in enumerate(page.blocks) if block.in_article]
    content_indices = article_indices or [
        i for i, block in enumerate(page.blocks) if block.link_share < _MENU_LINK_SHARE
    ]
    template_hashes = set(in_articles if article_indices else anywhere)
    template_indices = set().union(
        *(
            range(start, end)
            for digest, start, end in page.subtrees
            if digest in template_hashes
        )
    )
    output_indices = [
        i for i in content_indices if i not in template_indices
    ] or article_indices
    return "\n".join(page.blocks[i].text for i in output_indices)
