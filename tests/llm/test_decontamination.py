import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.llm.decontamination import drop_leaks, find_leaks, mark_leaks
from deskmetrics.llm.tiling import find_greedy_tiles
from deskmetrics.llm.words import splitmix64_finalize
from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

SENTENCES = [generate_text(f"item {number}", 6) for number in range(4)]
BENCHMARK_ITEM = ". ".join(SENTENCES)


def benchmark(spark, rows):
    return make_dataframe(spark, rows, "item_id bigint, text string")


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for item_pos in range(len(item) - length + 1):
            for text_pos in range(len(text) - length + 1):
                if (
                    item[item_pos : item_pos + length]
                    == text[text_pos : text_pos + length]
                ):
                    (
                        item[item_pos : item_pos + length],
                        text[text_pos : text_pos + length],
                    ) = [-1] * length, [-2] * length
                    tiles.append((item_pos, text_pos, length))
    return tiles


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_brute_force(item, text, min_match):
    word_hashes = (
        splitmix64_finalize(np.array(words, np.uint64)) for words in (item, text)
    )
    assert find_greedy_tiles(*word_hashes, min_match) == brute_force_tiles(
        item, text, min_match
    )


@pytest.mark.parametrize("huge", [False, True])
def test_finds_all_leaks_when_items_share_frequent_ngrams(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    items = [
        list("abcab") * rng.randint(0, 1) + rng.choices("abcd", k=rng.randint(0, 12))
        for _ in range(60)
    ]
    texts = [
        rng.choices("abcdz", k=rng.randint(0, 30)) + list("abcab") * rng.randint(0, 1)
        for _ in range(60)
    ]
    coverages = [
        (
            doc_id,
            item_id,
            sum(tile[2] for tile in brute_force_tiles(item, text, 3))
            / max(len(item), 1),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, rows))) for rows in (texts, items)
    )
    leaks_df = find_leaks(
        documents(spark, doc_rows), benchmark(spark, item_rows), min_match=3
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == [
        row for row in coverages if row[2] >= 0.5
    ]


def test_flags_reordered_and_reformatted_items_but_not_short_fragments(spark):
    reordered = f" {generate_text(1, 9)} ".join(reversed(SENTENCES))
    half = BENCHMARK_ITEM.split()[:12]
    under_half = BENCHMARK_ITEM.split()[:11]
    rows = [
        (1, reordered),
        (2, BENCHMARK_ITEM.upper().replace(" ", " —\n")),
        (3, " ".join(half)),
        (4, " ".join(under_half * 3)),
    ]
    marked_df = mark_leaks(
        documents(spark, rows),
        benchmark(
            spark, [(8, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM)]
        ),
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    ) == [
        (1, True, 2, 7, 1.0),
        (2, True, 2, 7, 1.0),
        (3, True, 2, 7, 0.5),
        (4, False, 0, None, 0.0),
    ]


def test_tile_offsets_locate_match_at_end_of_long_document(spark):
    text = f"{generate_text(1, 300_000)} {BENCHMARK_ITEM}!"
    (leak,) = find_leaks(
        documents(spark, [(1, text)]), benchmark(spark, [(None, BENCHMARK_ITEM)])
    ).collect()
    assert [
        (text[tile.start : tile.end], tile.item_word, tile.n_words)
        for tile in leak.tiles
    ] == [(BENCHMARK_ITEM, 0, 24)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, "two words"),
        (4, "two words"),
    ]
    items_df = benchmark(
        spark, [(1, BENCHMARK_ITEM), (2, None), (3, ""), (4, "two words")]
    )
    clean_df = drop_leaks(
        with_clashing_columns(documents(spark, rows)), with_clashing_columns(items_df)
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        row for row in rows if row[1] != BENCHMARK_ITEM
    ]
    assert_clashing_columns_kept(clean_df)


def test_handles_empty_tables(spark):
    assert mark_leaks(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_leaks(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
