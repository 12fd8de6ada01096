"""Deduplicate long passages using a sparse suffix array.

A *window* is a run of ``min_words`` words. Its *anchor* is the position of its minimiser, the ``anchor_words``-gram
with the smallest hash (Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017). Equal windows have
their anchors at the same offset, and adjacent windows usually share one, so only the suffixes starting at anchors
(about one in twenty) are needed to find every duplicate window.

Suffixes are bucketed by prefix and sorted. Comparing adjacent suffixes gives their longest common prefix (LCP),
and extending those matches to the left identifies equal windows. Words are compared by 32-bit hash codes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.batches import (
    flat_map_batches,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    make_struct_udf,
)
from deskmetrics.llm.frames import (
    DOC_KEY_TYPE,
    annotate_documents,
    salt,
    text_or_empty,
    select_keyed_texts,
    unique_column_name,
)
from deskmetrics.llm.words import (
    KarpRabin,
    splitmix64_finalize,
    rolling_hashes,
    tokenize_whitespace,
)
from deskmetrics.session import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RESULT_FIELDS = {
    "text": "string",
    "n_words": "bigint",
    "n_repeated_words": "bigint",
    "n_removed_words": "bigint",
    "removed_spans": _SPANS_TYPE,
}
_CODE_BYTES = 4
_SUFFIX_BATCH_SIZE = 16_384


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 12, part_size: int = 512
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence of each.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a run of ``min_words``
    words that also starts earlier, either in the same document or in one with a smaller id (nulls first). Adds
    ``n_words``, ``n_repeated_words`` (including first occurrences), ``n_removed_words`` and ``removed_spans``.
    Each span has a ``start`` and an exclusive ``end``, as code-point offsets into the original text.

    Suffix buckets larger than ``part_size`` are split across tasks. ``anchor_words`` and ``part_size`` affect only
    performance.

    Null and empty texts are returned as empty strings, and long texts are not truncated. Duplicate rows count as
    one document and get identical results. Empty input gives an empty result. Other columns pass through unless
    they share a name with an output column.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words.")
    shared_anchors = _find_shared_anchors(
        materialize(_select_anchors(docs, min_words, anchor_words)), part_size
    )
    suffixes = _build_suffixes(
        select_keyed_texts(docs).join(shared_anchors.hint("shuffle_hash"), "doc"),
        min_words,
    )
    sorted_suffixes = suffixes.repartition("bucket", "part").sortWithinPartitions(
        "bucket", "right", "doc", "position"
    )
    runs = materialize(
        _collect_repeated_runs(_match_windows(sorted_suffixes, min_words))
    )

    result_col_name = unique_column_name(docs, "cut")
    dedup_udf = make_struct_udf(
        lambda batch: _remove_batch_passages(batch, min_words), _RESULT_FIELDS
    )
    annotated = annotate_documents(
        docs,
        runs,
        lambda annotation: {
            result_col_name: dedup_udf(text=text_or_empty(), runs=annotation["runs"])
        },
    )
    return annotated.withColumns(
        {field: F.col(result_col_name)[field] for field in _RESULT_FIELDS}
    ).drop(result_col_name)


def _select_anchors(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return one row per anchor, with its ``bucket`` and ``position``.

    An anchor's windows start between ``nearest`` and ``farthest`` words before it.
    """
    ngrams_per_window = min_words - anchor_words + 1

    def select_batch_anchors(batch: pa.RecordBatch) -> dict:
        words = tokenize_whitespace(batch["text"])
        hashes = rolling_hashes(words.hashes, anchor_words).view(np.int64)
        rolling_min = (hashes >> 32 << 32) | np.arange(len(hashes))
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = words.run_positions(min_words)
        window_anchors = rolling_min[window_starts] & 0xFFFFFFFF
        bounds = np.append(
            np.flatnonzero(run_start_mask(window_anchors)), len(window_anchors)
        )
        anchors = window_anchors[bounds[:-1]]
        return {
            "doc": batch["doc"].take(words.owners[anchors]),
            "bucket": hashes[anchors],
            "position": anchors - words.offsets[words.owners[anchors]],
            "nearest": anchors - window_starts[bounds[1:] - 1],
            "farthest": anchors - window_starts[bounds[:-1]],
        }

    schema = (
        f"doc {DOC_KEY_TYPE}, bucket bigint, position int, nearest int, farthest int"
    )
    return map_batches(select_keyed_texts(docs), select_batch_anchors, schema)


def _find_shared_anchors(anchors: DataFrame, part_size: int) -> DataFrame:
    """Collect each document's ``anchors`` from non-singleton buckets, with their ``bucket_size`` and ``part``."""
    salted = anchors.withColumn("salt", salt(anchors.sparkSession, "doc", "position"))
    buckets = (
        salted.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"), F.collect_set("salt").alias("salts"))
        .where(F.col("bucket_size") > 1)
        .select("bucket", "bucket_size", F.explode("salts").alias("salt"))
    )
    part = F.pmod("salt", F.ceil(F.col("bucket_size") / part_size)).alias("part")
    anchor = F.struct("bucket", "bucket_size", part, "position", "nearest", "farthest")
    shared_anchors = salted.join(buckets, ["bucket", "salt"])
    return materialize(
        shared_anchors.groupBy("doc").agg(F.collect_set(anchor).alias("anchors"))
    )


def _build_suffixes(docs_with_anchors: DataFrame, min_words: int) -> DataFrame:
    """Return one row per anchor, with the word codes of the ``left`` and ``right`` context its windows cover."""

    def extract_suffixes(batch: pa.RecordBatch) -> Iterator[dict]:
        words = tokenize_whitespace(batch["text"])
        codes = np.maximum(words.hashes.astype(np.uint32), 1)
        all_rows = batch["anchors"].value_parent_indices().to_numpy()
        all_anchors = batch["anchors"].flatten()
        for start in range(0, len(all_rows), _SUFFIX_BATCH_SIZE):
            rows, anchors = (
                all_rows[start:][:_SUFFIX_BATCH_SIZE],
                all_anchors[start:][:_SUFFIX_BATCH_SIZE],
            )
            word_indices = words.offsets[rows] + anchors.field("position").to_numpy()
            nearest, farthest = (
                anchors.field(name).to_numpy() for name in ("nearest", "farthest")
            )
            yield {
                "doc": batch["doc"].take(rows),
                "left": _pack_codes(
                    codes[concat_ranges(word_indices - farthest, farthest)], farthest
                ),
                "right": _pack_codes(
                    codes[concat_ranges(word_indices, min_words - nearest)],
                    min_words - nearest,
                ),
            } | {
                name: anchors.field(name)
                for name in ("bucket", "bucket_size", "part", "position")
            }

    schema = f"doc {DOC_KEY_TYPE}, bucket bigint, bucket_size bigint, part int, position int, left binary, right binary"
    return flat_map_batches(docs_with_anchors, extract_suffixes, schema)


def _match_windows(sorted_suffixes: DataFrame, min_words: int) -> DataFrame:
    """Find duplicate windows in each batch of sorted suffixes, as runs from ``first`` to ``last`` inclusive.

    Resolved runs are repeated and have a null ``window``; ``later`` is true if an earlier occurrence exists. If a
    batch holds only part of a bucket, a window's first occurrence in the batch may not be its first globally. Such
    windows are emitted individually, with their hash in ``window`` and a batch-local ``repeated`` flag.
    """

    def match_batch(batch: pa.RecordBatch) -> dict:
        right, n_right = _unpack_codes(batch["right"], min_words)
        left, n_left = _unpack_codes(batch["left"], min_words, flush_right=True)
        position = batch["position"].to_numpy()
        is_repeated, has_earlier = _extend_matches(
            left, n_left, right, n_right, _rank_in_corpus_order(batch["doc"], position)
        )

        buckets = np.cumsum(run_start_mask(batch["bucket"].to_numpy()))
        is_partial = (np.bincount(buckets)[buckets] < batch["bucket_size"].to_numpy())[
            :, None
        ]
        offsets = np.arange(min_words)
        is_unresolved = (
            is_partial
            & ~has_earlier
            & (offsets <= n_left[:, None])
            & (offsets >= min_words - n_right[:, None])
        )
        unresolved_rows, unresolved_offsets = np.nonzero(is_unresolved)
        context_rows, context_indices = np.unique(unresolved_rows, return_inverse=True)
        context_hasher = KarpRabin(
            splitmix64_finalize(
                np.hstack([left[context_rows], right[context_rows]])
                .ravel()
                .astype(np.uint64)
            )
        )
        starts = (2 * context_indices + 1) * min_words - unresolved_offsets
        hashes = context_hasher.of(starts, starts + min_words).view(np.int64)

        resolved_runs = _find_row_runs(has_earlier), _find_row_runs(
            is_repeated & ~has_earlier & ~is_partial
        )
        rows, nearest, farthest = map(
            np.concatenate,
            zip(
                *resolved_runs,
                (unresolved_rows, unresolved_offsets, unresolved_offsets),
            ),
        )
        return {
            "doc": batch["doc"].take(rows),
            "first": position[rows] - farthest,
            "last": position[rows] - nearest,
            "repeated": is_repeated[rows, nearest],
            "later": has_earlier[rows, nearest],
            "window": pa.concat_arrays(
                [pa.nulls(len(rows) - len(hashes), pa.int64()), pa.array(hashes)]
            ),
        }

    schema = f"doc {DOC_KEY_TYPE}, first int, last int, repeated boolean, later boolean, window bigint"
    return materialize(map_batches(sorted_suffixes, match_batch, schema))


def _extend_matches(
    left: np.ndarray,
    n_left: np.ndarray,
    right: np.ndarray,
    n_right: np.ndarray,
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that are repeated and of those with an earlier occurrence.

    Entry ``[suffix, offset]`` refers to the window starting ``offset`` words before the suffix. Sorted suffixes
    with a common prefix are adjacent. Among them, those whose left context also matches, extended one word at a
    time, have the same window.
    """
    n_suffixes, window_size = right.shape
    lcp = np.append(
        0, np.cumprod(right[1:] == right[:-1], axis=1, dtype=np.int8).sum(axis=1)
    )
    left_hashes = np.zeros(n_suffixes, np.uint64)
    is_repeated, has_earlier = np.zeros((2, n_suffixes, window_size), bool)
    for offset in range(n_left.max() + 1):
        if offset:
            left_hashes = splitmix64_finalize(left_hashes + left[:, -offset])
        prefix_groups = np.cumsum(lcp < window_size - offset)
        rows = np.flatnonzero((offset <= n_left) & (window_size - offset <= n_right))
        rows = rows[np.lexsort((ranks[rows], left_hashes[rows], prefix_groups[rows]))]
        is_group_start = run_start_mask(prefix_groups[rows], left_hashes[rows])
        group_ids = np.cumsum(is_group_start) - 1
        is_after_first = ranks[rows] > ranks[rows[is_group_start]][group_ids]
        has_earlier[rows, offset] = is_after_first
        is_repeated[rows, offset] = (
            np.bincount(group_ids, is_after_first)[group_ids] > 0
        )
    return is_repeated, has_earlier


def _collect_repeated_runs(matches: DataFrame) -> DataFrame:
    """Collect the ``runs`` of repeated windows per ``doc``. An unresolved window has at most one row per batch."""
    location = F.struct("doc", "first")
    by_hash = Window.partitionBy("window")
    cross_batch_matches = matches.where(F.col("window").isNotNull()).withColumns(
        {
            "later": location > F.min(location).over(by_hash),
            "repeated": F.col("repeated")
            | (F.max(location).over(by_hash) > F.min(location).over(by_hash)),
        }
    )
    repeated_runs = (
        matches.where(F.col("window").isNull())
        .unionByName(cross_batch_matches)
        .where("repeated")
    )
    return repeated_runs.groupBy("doc").agg(
        F.collect_set(F.struct("first", "last", "later")).alias("runs")
    )


def _remove_batch_passages(batch: pa.RecordBatch, min_words: int) -> dict:
    words = tokenize_whitespace(batch["text"])
    rows = batch["runs"].value_parent_indices().to_numpy()
    runs = batch["runs"].flatten()
    first, last = (
        words.offsets[rows] + runs.field(name).to_numpy() for name in ("first", "last")
    )

    def find_covered_words(run_selector: np.ndarray | slice) -> np.ndarray:
        size = len(words.hashes) + 1
        coverage_deltas = np.bincount(
            first[run_selector], minlength=size
        ) - np.bincount(last[run_selector] + min_words, minlength=size)
        return np.flatnonzero(np.cumsum(coverage_deltas))

    repeated = find_covered_words(slice(None))
    removed = find_covered_words(runs.field("later").to_numpy(zero_copy_only=False))
    span_starts = np.flatnonzero(
        run_start_mask(removed - np.arange(len(removed)), words.owners[removed])
    )
    spans = list(
        zip(
            *words.spans(
                removed[span_starts],
                removed[np.append(span_starts, len(removed))[1:] - 1],
            )
        )
    )
    spans = [
        spans[start:end]
        for start, end in pairwise(np.searchsorted(removed[span_starts], words.offsets))
    ]
    return {
        "text": list(map(_remove_spans, batch["text"].to_pylist(), spans)),
        "n_words": words.counts,
        "n_repeated_words": np.bincount(words.owners[repeated], minlength=len(batch)),
        "n_removed_words": np.bincount(words.owners[removed], minlength=len(batch)),
        "removed_spans": spans,
    }


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    return "".join(
        text[end:start]
        for (_, end), (start, _) in pairwise([(0, 0), *spans, (len(text), 0)])
    )


def _rank_in_corpus_order(docs: pa.StructArray, positions: np.ndarray) -> np.ndarray:
    """Compute dense ranks by document key and position, matching Spark's sort order."""
    ids = docs.field("id").fill_null(np.iinfo(np.int64).min).to_numpy()
    sort_keys = (positions, docs.field("text_hash").to_numpy(), ids)
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(key[order] for key in sort_keys)))
    return ranks


def _find_row_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, first column and last column of each run of true values."""
    rows, columns = np.nonzero(np.diff(mask, prepend=False, append=False))
    return rows[::2], columns[::2], columns[1::2] - 1


def _pack_codes(codes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(sizes_to_offsets(sizes) * _CODE_BYTES)
    return pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(codes)]
    )


def _unpack_codes(
    column: pa.Array, width: int, flush_right: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word codes and each row's unpadded length. Code 0 is reserved for padding."""
    values = column.to_pylist()
    pad_funcs = (value.rjust if flush_right else value.ljust for value in values)
    codes = np.frombuffer(
        b"".join(pad(width * _CODE_BYTES, b"\0") for pad in pad_funcs), np.uint32
    )
    return codes.reshape(-1, width), np.array(
        [len(value) // _CODE_BYTES for value in values]
    )
