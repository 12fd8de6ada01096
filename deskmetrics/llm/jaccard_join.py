"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, "LES3:
Learning-based Exact Set Similarity Search", 2021).

1. Deduplicate identical shingle sets, and partition similar sets into groups of bounded size.
2. Where near-duplicates span many groups, form a clique of the sets that are provably all linked. Its internal
   links are counted without comparisons, and its groups are compared only with sets outside it.
3. Find candidate group pairs by prefix filtering: similar sets must share many of their rarest tokens.
4. Store the candidate groups with their token unions. A set's overlap with a union bounds its overlap with every
   member, so members are compared only with the sets whose upper bound reaches the threshold.
5. Emit one row per linked set from each task instead of every pair, and merge them with connected components.
"""

from fractions import Fraction
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.batches import map_batches, slice_batches
from deskmetrics.llm.cliques import find_central_sets
from deskmetrics.llm.frames import (
    DOC_KEY_TYPE,
    annotate_documents,
    document_key,
    salted_join,
    select_keyed_texts,
    unique_column_name,
)
from deskmetrics.llm.shingles import (
    LEVEL_SHIFT,
    estimate_frequency_levels,
    get_frequency_level,
    token_sets,
)
from deskmetrics.llm.token_groups import (
    GROUP_TYPE,
    Group,
    find_links_between,
    find_links_within,
    pack_group,
)
from deskmetrics.operators.graphs import connected_components
from deskmetrics.operators.joins import broadcast_limit
from deskmetrics.session import materialize

# Maximum bytes of text in a group, excluding its first member.
_MAX_GROUP_BYTES = 1 << 21
# Approximate number of a family's groups built per task. A family with more groups counts as large.
_GROUPS_PER_PART = 2
# Approximate number of groups sharing a frequent token that are paired per task.
_GROUPS_PER_TILE = 64


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``n_links`` to every row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set is its distinct shingles of
    ``shingle_words`` words, or a single shingle if it has fewer words. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, using integer arithmetic. ``n_links`` counts the other documents linked to
    this one, and ``component_id`` is the smallest id in its connected component. ``group_size``, the maximum number
    of sets per group, affects only performance.

    Text that is null or has no words has an empty set and no links; long text is not truncated. Duplicate rows count
    as one document. ``component_id`` is null only if the component has no non-null id. Empty input yields an empty
    result. Other columns pass through unless they share a name with an output column.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "n_shingles": annotation["size"],
            "component_id": annotation["keeper"]["id"],
            "n_links": annotation["n_links"],
        }

    return annotate_documents(
        docs,
        _compute_components(docs, shingle_words, threshold, group_size),
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 512,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each component found by :func:`cluster_near_duplicates`."""
    key_col = unique_column_name(docs, "doc")
    row_number_col = unique_column_name(docs, "place")
    components = _compute_components(docs, shingle_words, threshold, group_size)
    canonical_keys = (
        components.where(F.col("doc") == F.col("keeper"))
        .select(F.col("doc").alias(key_col))
        .hint("shuffle_hash")
    )
    window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    distinct_docs = (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, F.row_number().over(window))
        .where(F.col(row_number_col) == 1)
    )
    return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, min_similarity: float, group_size: int
) -> DataFrame:
    """Return each ``doc`` with its set ``size``, ``n_links`` and its component's canonical document (``keeper``)."""
    if shingle_words < 1 or group_size < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words and group_size must be positive, and threshold above 0 and at most 1."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = select_keyed_texts(docs)
    levels = docs.sparkSession.sparkContext.broadcast(
        estimate_frequency_levels(texts, shingle_words)
    )
    profiles = materialize(_build_set_profiles(texts, shingle_words, threshold, levels))
    distinct_sets = materialize(_deduplicate_sets(profiles, group_size))
    central_sets = find_central_sets(
        materialize(_get_large_family_sets(texts, distinct_sets)),
        shingle_words,
        threshold,
        levels,
    )
    members = materialize(
        _assign_groups(
            materialize(_with_cliques(distinct_sets, central_sets)), profiles
        )
    )
    cliques = _Cliques(members)
    pairs = materialize(
        _find_candidate_group_pairs(members, cliques, threshold, group_size)
    )
    matrix = materialize(
        _build_group_matrices(texts, members, pairs, shingle_words, levels)
    )
    links = materialize(_links(pairs, matrix, threshold).union(cliques.links()))

    components = connected_components(
        links.select(F.col("set").alias("src"), F.col("root").alias("dst"))
    )
    linked_sets = materialize(
        members.select("set", "doc", "copies")
        .join(
            links.groupBy("set").agg(F.sum("n_links").alias("n_links")), "set", "left"
        )
        .join(components.withColumnRenamed("node", "set"), "set", "left")
        .select(
            "set",
            "doc",
            "component",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        .where(F.col("n_links") > 0)
        .withColumn("component", F.coalesce("component", "set"))
    )
    n_sets = linked_sets.count()
    canonical_keys = linked_sets.groupBy("component").agg(
        _min_document_key("doc").alias("keeper")
    )
    linked_sets = salted_join(
        linked_sets, canonical_keys, ["component"], "set", table_size=n_sets
    ).select("set", "n_links", "keeper")
    doc_components = salted_join(
        profiles.select("doc", "set", "size").distinct(),
        linked_sets,
        ["set"],
        "doc",
        "left",
        table_size=n_sets,
    )
    output_columns = {
        "n_links": F.zeroifnull("n_links"),
        "keeper": F.coalesce("keeper", "doc"),
    }
    return materialize(doc_components.withColumns(output_columns).drop("set"))


def _min_document_key(doc: str) -> Column:
    """Return an aggregate that selects the document key with the smallest id, nulls last."""
    return F.min(F.struct(F.col(doc)["id"].isNull(), doc))[doc]


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, levels: Broadcast
) -> DataFrame:
    """Compute each row's 128-bit ``set`` hash, set ``size``, ``prefix`` of rarest tokens and ``family``.

    The prefix length is ``needed`` plus the maximum number of tokens a similar set can be missing. The prefix overlap
    of two similar sets is therefore at least the smaller of their ``needed`` values.

    The family is a grouping key: the first token at the set's median frequency level. Near-duplicates share it because
    their edits are rare tokens, and unrelated documents differ on it because they have few phrases in common.
    """

    def profile_batch(batch: pa.RecordBatch) -> dict:
        sets = token_sets(batch["text"], shingle_words, levels.value)
        missing_limits = [int(len(tokens) * (1 - threshold)) for tokens in sets]
        prefixes = [
            tokens[: max_missing * 3 // 2 + 1]
            for tokens, max_missing in zip(sets, missing_limits)
        ]
        return {
            "doc": batch["doc"],
            "set": [xxhash.xxh3_128_hexdigest(tokens.tobytes()) for tokens in sets],
            "size": list(map(len, sets)),
            "n_bytes": pc.binary_length(batch["text"]),
            "prefix": prefixes,
            "needed": [
                len(prefix) - max_missing
                for prefix, max_missing in zip(prefixes, missing_limits)
            ],
            "family": [
                _select_family_token(tokens) if len(tokens) else None for tokens in sets
            ],
        }

    schema = f"doc {DOC_KEY_TYPE}, set string, size bigint, n_bytes int, prefix array<bigint>, needed int, family bigint"
    return map_batches(texts, profile_batch, schema)


def _select_family_token(tokens: np.ndarray) -> int:
    return tokens[
        np.searchsorted(tokens, tokens[len(tokens) // 2] >> LEVEL_SHIFT << LEVEL_SHIFT)
    ]


def _deduplicate_sets(profiles: DataFrame, group_size: int) -> DataFrame:
    """Return each non-empty ``set`` with its ``family``, first ``doc``, ``copies`` and byte weight in a group (``load``)."""
    doc_sets = (
        profiles.where(F.col("size") > 0)
        .select("set", "family", "size", "doc", "n_bytes")
        .distinct()
    )
    load = F.greatest(F.max("n_bytes"), F.lit(-(-_MAX_GROUP_BYTES // group_size)))
    return doc_sets.groupBy("set", "family", "size").agg(
        _min_document_key("doc").alias("doc"),
        F.count("*").alias("copies"),
        load.alias("load"),
    )


def _find_large_families(sets: DataFrame) -> DataFrame:
    """Return each ``family`` that is too large for one task, with its ``n_sets`` and partition count ``n_parts``."""
    n_parts = F.ceil(F.sum("load") / (_GROUPS_PER_PART * _MAX_GROUP_BYTES))
    families = sets.groupBy("family").agg(
        F.count("*").alias("n_sets"), n_parts.alias("n_parts")
    )
    return materialize(families.where((F.col("n_parts") > 1) & (F.col("n_sets") > 1)))


def _get_large_family_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets in large families, joined with their texts."""
    large_families = _find_large_families(sets)
    n_families, n_sets = large_families.agg(
        F.count("*"), F.zeroifnull(F.sum("n_sets"))
    ).first()
    family_sets = salted_join(
        sets, large_families, ["family"], "set", table_size=n_families
    ).select("doc", "set", "family", "n_sets")
    join_hint = (
        "broadcast" if n_sets <= broadcast_limit(texts.sparkSession) else "shuffle_hash"
    )
    return texts.join(family_sets.hint(join_hint), "doc").drop("doc")


def _with_cliques(sets: DataFrame, central_sets: DataFrame) -> DataFrame:
    """Move each family's ``central_sets`` into a new family, whose id is also their ``clique`` id."""
    flagged_sets = sets.join(
        central_sets.withColumn("central", F.lit(True)), "set", "left"
    )
    clique_id = F.when(F.col("central"), F.xxhash64("family"))
    return flagged_sets.withColumns(
        {"clique": clique_id, "family": F.coalesce(clique_id, "family")}
    ).drop("central")


def _assign_groups(sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign each set a ``group`` and add its ``prefix`` and ``needed``. Window partitions span only a few groups."""
    large_families = _find_large_families(sets)
    sets_with_counts = salted_join(
        sets,
        large_families,
        ["family"],
        "set",
        "left",
        table_size=large_families.count(),
    )
    cumulative_window = (
        Window.partitionBy("family", "part")
        .orderBy("size", "set")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assignments = (
        sets_with_counts.withColumn(
            "part", F.zeroifnull(F.pmod(F.xxhash64("set"), F.col("n_parts")))
        )
        .withColumn(
            "group",
            F.xxhash64(
                "family",
                "part",
                F.ceil(F.sum("load").over(cumulative_window) / _MAX_GROUP_BYTES),
            ),
        )
        .select("set", "size", "doc", "copies", "clique", "group")
    )
    return (
        profiles.select("set", "prefix", "needed")
        .dropDuplicates(["set"])
        .join(assignments, "set")
    )


def _pruning_columns() -> list[Column]:
    """Return the aggregates used alongside prefix tokens to prune candidate pairs of groups or cliques."""
    return [
        F.count("*").alias("n_sets"),
        F.min("needed").alias("needed"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    ]


class _Cliques:
    """Treats each clique as a single group during candidate generation, so its groups are never paired with each other."""

    def __init__(self, members: DataFrame):
        self._members = members.where(F.isnotnull("clique"))
        aggregates = F.min("set").alias("root"), F.sum("copies").alias("all_copies")
        self._totals = materialize(
            self._members.groupBy("clique").agg(*_pruning_columns(), *aggregates)
        )
        self._count, self._n_sets = self._totals.agg(
            F.count("*"), F.zeroifnull(F.sum("n_sets"))
        ).first()

    def links(self) -> DataFrame:
        """Return each ``set`` with its clique's ``root`` and its ``n_links`` to documents of the clique's other sets."""
        members = self._with_totals(
            self._members.select("clique", "set", "copies"), "set"
        )
        return members.select(
            "set", "root", (F.col("all_copies") - F.col("copies")).alias("n_links")
        )

    def tokens(self) -> DataFrame:
        """Return one row per clique (as ``group``) and prefix ``token``, with the clique's pruning statistics."""
        tokens = self._members.select(
            "clique", F.explode("prefix").alias("token")
        ).distinct()
        return (
            self._with_totals(tokens, "token")
            .drop("root", "all_copies")
            .withColumnRenamed("clique", "group")
        )

    def as_groups(self, pairs: DataFrame) -> DataFrame:
        """Expand each clique in the ``one`` and ``other`` columns of the materialized ``pairs`` into its groups."""
        groups = self._members.select("clique", "group").distinct()
        for side, opposite in (("one", "other"), ("other", "one")):
            pairs = salted_join(
                pairs,
                groups.toDF(side, "group"),
                [side],
                opposite,
                "left",
                table_size=self._n_sets,
            )
            pairs = pairs.withColumn(side, F.coalesce("group", side)).select(
                "one", "other"
            )
        return pairs

    def _with_totals(self, df: DataFrame, salt_by: str) -> DataFrame:
        return salted_join(
            df, self._totals, ["clique"], salt_by, table_size=self._count
        )


def _find_candidate_group_pairs(
    members: DataFrame, cliques: _Cliques, threshold: Fraction, group_size: int
) -> DataFrame:
    """Return the group pairs (``one``, ``other``) that share enough prefix tokens and have compatible set sizes.

    A group with multiple sets is also paired with itself, unless it belongs to a clique. To limit skew, groups that
    share a frequent token are bucketed into tiles, and each pair of tiles gets its own join key.
    """
    non_clique_groups = members.where(F.isnull("clique")).groupBy("group")
    group_stats = non_clique_groups.agg(
        *_pruning_columns(),
        F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("token"),
    )
    n_tiles = F.ceil(
        F.pow(2, get_frequency_level("token")) / (group_size * _GROUPS_PER_TILE)
    )
    tile = F.pmod("group", n_tiles)
    partner_tile = F.col("partner")
    join_key = F.xxhash64(
        "token", F.least(tile, partner_tile), F.greatest(tile, partner_tile)
    )
    token_index = (
        group_stats.withColumn("token", F.explode("token"))
        .unionByName(cliques.tokens())
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            join_key.alias("key"),
            (tile - partner_tile).alias("side"),
            "group",
            "n_sets",
            "needed",
            "least",
            "most",
        )
    )

    def passes_size_filter(small_side: str, large_side: str) -> Column:
        return (
            F.col(f"{small_side}.most") * threshold.denominator
            >= F.col(f"{large_side}.least") * threshold.numerator
        )

    # Match opposite sides with a sum. An equality would become part of the join key and force a second shuffle.
    candidate_pairs = (
        token_index.alias("one")
        .join(token_index.alias("other"), "key")
        .where(F.col("one.side") + F.col("other.side") == 0)
        .where(
            F.struct("one.n_sets", "one.group")
            < F.struct("other.n_sets", "other.group")
        )
        .where(passes_size_filter("one", "other") & passes_size_filter("other", "one"))
        .groupBy(F.col("one.group").alias("one"), F.col("other.group").alias("other"))
        .agg(
            (F.count("*") >= F.min(F.least("one.needed", "other.needed"))).alias(
                "qualifies"
            )
        )
        .where("qualifies")
        .drop("qualifies")
    )
    self_pairs = (
        non_clique_groups.count().where(F.col("count") > 1).select("group", "group")
    )
    return cliques.as_groups(materialize(candidate_pairs)).union(self_pairs).distinct()


def _build_group_matrices(
    texts: DataFrame,
    members: DataFrame,
    pairs: DataFrame,
    shingle_words: int,
    levels: Broadcast,
) -> DataFrame:
    """Return each candidate ``group`` with its ``clique`` and ``content``: the token union and members' indices into it.

    Most groups have only one or two texts, so tokenization is batched across groups to amortize the call overhead.
    """
    candidate_groups = pairs.select(
        F.explode(F.array("one", "other")).alias("group")
    ).distinct()
    candidate_members = members.join(candidate_groups, "group", "left_semi").select(
        "doc", "group", "clique", "set", "copies"
    )
    grouped_texts = (
        texts.join(candidate_members.hint("shuffle_hash"), "doc")
        .groupBy("group", "clique")
        .agg(F.collect_set(F.struct("set", "copies", "text")).alias("members"))
    )

    def pack_members(group: pa.StructArray, tokens: list[np.ndarray]) -> dict:
        return pack_group(
            group.field("set").to_pylist(), group.field("copies").to_pylist(), tokens
        )

    def pack_batch(batch: pa.RecordBatch) -> dict:
        chunks = slice_batches(
            [pa.RecordBatch.from_struct_array(batch["members"].flatten())]
        )
        sets = chain.from_iterable(
            token_sets(chunk["text"], shingle_words, levels.value) for chunk in chunks
        )
        contents = [
            pack_members(group.values, list(islice(sets, len(group))))
            for group in batch["members"]
        ]
        return {"group": batch["group"], "clique": batch["clique"], "content": contents}

    return map_batches(
        grouped_texts, pack_batch, f"group bigint, clique bigint, content {GROUP_TYPE}"
    )


def _links(pairs: DataFrame, matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per group pair and linked ``set``, with its component ``root`` and ``n_links`` within that pair."""

    def compare_within_groups(batch: pa.RecordBatch) -> list[dict]:
        return [
            row
            for group in Group.each(batch["content"])
            for row in find_links_within(group, threshold)
        ]

    def compare_between_groups(batch: pa.RecordBatch) -> list[dict]:
        group_pairs = zip(Group.each(batch["left"]), Group.each(batch["right"]))
        return [
            row
            for left, right in group_pairs
            for row in find_links_between(left, right, threshold)
        ]

    multi_set_groups = matrix.where(
        F.isnull("clique") & (F.size("content.sets") > 1)
    ).select("content")
    contents = matrix.select("group", "content")
    paired_contents = (
        pairs.where(F.col("one") != F.col("other"))
        .join(contents.toDF("one", "left"), "one")
        .join(contents.toDF("other", "right"), "other")
        .select("left", "right")
    )
    schema = "set string, root string, n_links bigint"
    return map_batches(multi_set_groups, compare_within_groups, schema).union(
        map_batches(paired_contents, compare_between_groups, schema)
    )
