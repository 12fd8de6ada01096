import random
from fractions import Fraction

import numpy as np
import pytest

from deskmetrics.llm import jaccard_join
from deskmetrics.llm.cliques import is_central
from deskmetrics.llm.definitions import SIMILAR_DOCUMENTS_SQL
from deskmetrics.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from deskmetrics.llm.queries import similar_documents
from deskmetrics.llm.token_groups import Group, find_links_between, pack_group
from tests.helpers import assert_same_rows, collect_sorted_rows, stop
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    run_duckdb_query,
    documents,
    generate_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_components(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in texts
    ]
    links = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if a and len(a & b) >= threshold * len(a | b)
        ]
        for a in shingle_sets
    ]
    components = list(range(len(shingle_sets)))
    while components != (
        updated := [
            min(components[n] for n in [node, *neighbors])
            for node, neighbors in enumerate(links)
        ]
    ):
        components = updated
    return [
        (n, len(shingles), components[n], max(len(links[n]) - 1, 0))
        for n, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed):
    """Generate tokenized texts, about a third of which are near-duplicates of a single base text.

    The rest form chains of successive edits, some with a common prefix.
    """
    rng = random.Random(seed)
    texts = [
        generate_text("shared", 30).split() * (n % 2)
        + generate_text(n, rng.randint(0, 90)).split()
        for n in range(30)
    ]
    texts[0] = generate_text("crowd", 120).split()
    for i in range(400):
        words = list(texts[0] if i % 3 == 0 else rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = generate_text(
                rng.random(), rng.randint(0, 1)
            ).split()
        texts.append(words)
    return rng.sample(texts, len(texts))


def replace_random_words(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    assert_same_rows(
        similar_documents(spark, sample_corpus),
        run_duckdb_query(SIMILAR_DOCUMENTS_SQL, sample_corpus),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "group_size"),
    [(3, "0.9", 512), (5, "0.8", 8), (1, "0.5", 1)],
)
def test_links_and_components_match_brute_force(
    spark, as_if_huge, width, threshold, group_size
):
    texts = generate_near_duplicates(width)
    clustered_df = cluster_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        width,
        float(threshold),
        group_size,
    )
    assert collect_sorted_rows(
        clustered_df, *RESULT_COLUMNS
    ) == brute_force_jaccard_components(texts, width, Fraction(threshold))


def test_large_clique_is_clustered_without_candidate_group_pairs(spark, monkeypatch):
    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    original_links = jaccard_join._links
    pair_counts = []
    words = generate_text("crowd", 200).split()
    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    near_duplicates_df = documents(
        spark, [(n, " ".join([*words, f"edit{n}"])) for n in range(6_000)]
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(near_duplicates_df)
        .groupBy("component_id", "n_links")
        .count()
    ) == [(0, 5_999, 6_000)]
    assert pair_counts == [0]


@pytest.mark.parametrize("huge", [False, True])
def test_clique_and_neighbor_links_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    texts = [
        replace_random_words(
            generate_text("crowd", 120).split(), (1, 1, 1, 2, 3, 5)[n % 6], n
        )
        for n in range(300)
    ]
    texts += texts[:20]
    clustered_df = cluster_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts)))), group_size=4
    )
    assert collect_sorted_rows(
        clustered_df, *RESULT_COLUMNS
    ) == brute_force_jaccard_components(texts, 5, Fraction(4, 5))


def test_small_groups_are_tokenized_in_one_batch_and_preserve_membership(
    spark, monkeypatch
):
    def map_batches_spy(df, func, schema):
        if "members" in df.columns:
            pack_calls.extend(
                (func, batch) for batch in df.toArrow().combine_chunks().to_batches()
            )
        return original_map_batches(df, func, schema)

    def token_sets_spy(texts, *args):
        text_counts.append(len(texts))
        return original_token_sets(texts, *args)

    original_map_batches = jaccard_join.map_batches
    original_token_sets = jaccard_join.token_sets
    pack_calls = []
    text_counts = []
    monkeypatch.setattr(jaccard_join, "map_batches", map_batches_spy)
    texts = [[*generate_text(n // 2, 60).split(), f"edit{n}"] for n in range(40)]
    edge_case_rows = [(None, None), (40, ""), (41, "twice"), (41, "twice")]
    clustered_df = cluster_near_duplicates(
        documents(spark, [*enumerate(map(" ".join, texts)), *edge_case_rows])
    )
    assert collect_sorted_rows(clustered_df, *RESULT_COLUMNS) == [
        (None, 0, None, 0),
        *brute_force_jaccard_components(texts, 5, Fraction(4, 5)),
        (40, 0, 40, 0),
        (41, 1, 41, 0),
        (41, 1, 41, 0),
    ]

    monkeypatch.setattr(jaccard_join, "token_sets", token_sets_spy)
    for pack, batch in pack_calls:
        pack(batch)
    assert text_counts == [40]


def test_is_central_accepts_up_to_half_the_max_distance():
    assert [
        is_central(np.arange(size), np.arange(20), Fraction(4, 5)) for size in (18, 17)
    ] == [True, False]


def test_group_is_pruned_by_token_union_without_building_matrices(monkeypatch):
    def make_group(*members):
        packed = pack_group(
            list(map(str, members)), [1] * len(members), list(map(np.array, members))
        )
        return Group(packed.pop("sets"), *map(np.array, packed.values()))

    monkeypatch.setattr(Group, "matrices", stop)
    assert (
        find_links_between(
            make_group([1, 2, 3, 4, 5]), make_group([1, 2, 6], [3, 7]), Fraction(4, 5)
        )
        == []
    )


def test_handles_threshold_boundary_case_folding_short_texts_and_edge_cases(spark):
    twelve_words = generate_text(1, 12).split()
    long_text = generate_text(2, 300_000)
    rows = [
        (n, " ".join(twelve_words[:size])) for n, size in ((1, 12), (2, 11), (3, 10))
    ]
    rows += [
        (4, "Ab É"),
        (5, " aB\nÉ"),
        (6, "ab é"),
        (7, None),
        (8, " "),
        (9, " "),
        (9, " "),
        (None, "ab É"),
    ]
    rows += [
        (None, "alone"),
        (10, long_text),
        (11, f"{long_text} end"),
        (11, f"{long_text} end"),
    ]
    clustered_df = cluster_near_duplicates(
        with_clashing_columns(documents(spark, rows)), 3, 0.9
    )
    assert collect_sorted_rows(clustered_df, *RESULT_COLUMNS) == [
        (None, 1, None, 0),
        (None, 1, 4, 2),
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
        (4, 1, 4, 2),
        (5, 1, 4, 2),
        (6, 1, 6, 0),
        (7, 0, 7, 0),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
        (9, 0, 9, 0),
        (10, 299_998, 10, 1),
        (11, 299_999, 10, 1),
        (11, 299_999, 10, 1),
    ]
    assert_clashing_columns_kept(clustered_df)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 40)
    rows = [
        (None, text),
        (2, f"{text} x", "en"),
        (2, f"{text} x", "de"),
        (3, text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "lang") == [
        (2, "de"),
        (4, None),
        (5, None),
        (6, None),
    ]
    assert_clashing_columns_kept(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
