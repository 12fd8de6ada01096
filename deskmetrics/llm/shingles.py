"""Represent documents as sets of word shingles, globally ordered with rare shingles first.

Each shingle is encoded as a positive 64-bit *token* holding, from high to low bits, its frequency level, inverted
length class and hash. Sorting numerically puts frequent shingles last and, within a level, longer shingles first,
since they tend to contain rare words. The ordering does not affect results, but reduces the number of candidates.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.batches import (
    to_list_array,
    to_numpy_views,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from deskmetrics.llm.words import KarpRabin, tokenize_whitespace
from deskmetrics.session import materialize

LEVEL_SHIFT = 57

_HASH_BITS = 52
_LENGTH_CLASSES = 1 << (LEVEL_SHIFT - _HASH_BITS)
# The sketch is broadcast with one byte per counter, regardless of corpus size.
_SKETCH_COUNTERS = 1 << 21
_SKETCH_SLICES = 1 << 11


def estimate_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Count shingles in a single-row count-min sketch and return each counter's frequency level.

    Level 0 is within the sketch's noise floor. Level ``n`` exceeds the median count by 2^n to 2^(n+1) occurrences.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_SKETCH_COUNTERS, np.int32)
        for batch in slice_batches(batches):
            np.add.at(
                counters,
                _hash_shingles(batch["text"], width)[0] & (_SKETCH_COUNTERS - 1),
                np.int32(1),
            )
        if counters.any():
            bounds = np.arange(
                0, _SKETCH_COUNTERS + 1, _SKETCH_COUNTERS // _SKETCH_SLICES
            )
            yield pa.record_batch(
                {
                    "slice": np.arange(_SKETCH_SLICES),
                    "counts": to_list_array(counters, bounds),
                }
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_totals = {}
        for batch in batches:
            for slice_id, counts in zip(
                batch["slice"].to_pylist(), to_numpy_views(batch["counts"])
            ):
                slice_totals[slice_id] = slice_totals.get(slice_id, 0) + counts.astype(
                    np.int64
                )
        if slice_totals:
            yield pa.record_batch(
                {"slice": list(slice_totals), "counts": list(slice_totals.values())}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "slice bigint, counts array<int>"
    )
    merged = materialize(
        partial_counts.repartition("slice").mapInArrow(
            merge_counts, "slice bigint, counts array<bigint>"
        )
    ).toArrow()
    counters = np.resize(
        merged.sort_by("slice")["counts"].combine_chunks().flatten().to_numpy(),
        _SKETCH_COUNTERS,
    )
    lower_quartile, median = np.quantile(counters, [0.25, 0.5])
    excess = counters - median
    return np.log2(
        np.where(excess > 8 + 6 * (median - lower_quartile), excess, 1)
    ).astype(np.uint8)


def token_sets(texts: pa.Array, width: int, levels: np.ndarray) -> list[np.ndarray]:
    """Return the sorted, distinct tokens of each text."""
    tokens, offsets = _hash_shingles(texts, width)
    tokens |= levels[tokens & (_SKETCH_COUNTERS - 1)].astype(np.int64) << LEVEL_SHIFT
    sorted_tokens = (np.sort(tokens[start:end]) for start, end in pairwise(offsets))
    return [tokens[run_start_mask(tokens)] for tokens in sorted_tokens]


def get_frequency_level(token_col: str) -> Column:
    return F.shiftright(token_col, LEVEL_SHIFT)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens in text order, without frequency levels, and each text's offset into them."""
    words = tokenize_whitespace(texts, fold_case=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    cumulative_lengths = sizes_to_offsets(words.ends - words.starts)
    inverted_length_class = np.maximum(
        _LENGTH_CLASSES
        - 1
        - (cumulative_lengths[ends] - cumulative_lengths[starts]) * 3 // width,
        0,
    )
    hashes = KarpRabin(words.hashes).of(starts, ends) >> np.uint64(64 - _HASH_BITS)
    return hashes.view(np.int64) | (
        inverted_length_class << _HASH_BITS
    ), sizes_to_offsets(counts)
