"""Token groups (rows of the token-group matrix) and task-local Jaccard similarity joins on them."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from deskmetrics.llm.batches import to_numpy_views

GROUP_TYPE = "struct<sets: array<string>, copies: array<bigint>, sizes: array<int>, union: array<bigint>, cells: array<int>>"

_MATRIX_COLUMNS = 4_096


def pack_group(sets: list[str], copies: list[int], tokens: list[np.ndarray]) -> dict:
    """Build a ``GROUP_TYPE`` value, storing the members' tokens as indices (``cells``) into their sorted ``union``."""
    union, cells = np.unique(np.concatenate(tokens), return_inverse=True)
    sizes = list(map(len, tokens))
    return {
        "sets": sets,
        "copies": copies,
        "sizes": sizes,
        "union": union,
        "cells": cells.astype(np.int32),
    }


class Group:
    def __init__(
        self,
        sets: list[str],
        copies: np.ndarray,
        sizes: np.ndarray,
        union: np.ndarray,
        cells: np.ndarray,
    ):
        self.sets = sets
        self.copies = copies
        self.sizes = sizes.astype(np.int64)
        self.union = union
        self.cells = cells
        self._owners = np.repeat(np.arange(len(sizes)), sizes)

    @classmethod
    def each(cls, column: pa.StructArray) -> Iterator["Group"]:
        numeric_fields = (
            to_numpy_views(column.field(name))
            for name in ("copies", "sizes", "union", "cells")
        )
        return map(cls, column.field("sets").to_pylist(), *numeric_fields)

    def qualifying(self, shared_mask: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of members with enough tokens in ``shared_mask`` to reach the threshold.

        A set's overlap with another group's union is an upper bound on its overlap with any member of that group.
        """
        upper_bounds = np.bincount(
            self._owners[shared_mask[self.cells]], minlength=len(self.sizes)
        )
        return np.flatnonzero(
            upper_bounds * threshold.denominator >= self.sizes * threshold.numerator
        )

    def matrices(
        self, members: np.ndarray, shared_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the incidence matrix of ``members`` by shared tokens, in column chunks of bounded size."""
        is_shared = shared_mask[self.cells]
        rows = self._owners[is_shared]
        columns = (np.cumsum(shared_mask) - 1)[self.cells[is_shared]]
        n_shared = shared_mask.sum()
        for start in range(0, n_shared, _MATRIX_COLUMNS):
            matrix = np.zeros(
                (len(self.sizes), min(n_shared - start, _MATRIX_COLUMNS)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix[members]


def find_links_within(group: Group, threshold: Fraction) -> list[dict]:
    """Find links among a group's members, in the same format as :func:`find_links_between`."""
    members = np.arange(len(group.sets))
    overlaps = np.zeros((len(members), len(members)), np.int64)
    for matrix in group.matrices(members, np.bincount(group.cells) > 1):
        overlaps += (matrix @ matrix.T).astype(np.int64)
    adjacency = np.triu(
        _meets_jaccard_threshold(overlaps, group.sizes, group.sizes, threshold), 1
    )
    return _summarize_links(group.sets, group.copies, *np.nonzero(adjacency))


def find_links_between(left: Group, right: Group, threshold: Fraction) -> list[dict]:
    """Find links (pairs of sets that meet the Jaccard threshold) between two groups.

    Returns one row per linked ``set``, with the minimum set id in its local connected component as ``root`` and its
    link count, including duplicates, as ``n_links``. Exact overlaps are computed only for members that pass the
    upper-bound filter, and only if both groups have any.
    """
    in_right, in_left = (
        np.isin(a.union, b.union, assume_unique=True)
        for a, b in ((left, right), (right, left))
    )
    rows = left.qualifying(in_right, threshold)
    columns = right.qualifying(in_left, threshold)
    if not len(rows) or not len(columns):
        return []
    tiles = zip(left.matrices(rows, in_right), right.matrices(columns, in_left))
    overlaps = sum(
        (left_tile @ right_tile.T).astype(np.int64) for left_tile, right_tile in tiles
    )
    left_idx, right_idx = np.nonzero(
        _meets_jaccard_threshold(
            overlaps, left.sizes[rows], right.sizes[columns], threshold
        )
    )
    copies = np.append(left.copies, right.copies)
    return _summarize_links(
        left.sets + right.sets,
        copies,
        rows[left_idx],
        columns[right_idx] + len(left.sets),
    )


def _meets_jaccard_threshold(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (left_sizes[:, None] + right_sizes - overlaps) * threshold.numerator
    )


def _summarize_links(
    sets: list[str], copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[dict]:
    """Reduce an edge list to one row per linked set, with its connected component's root and its link count."""
    n_links = np.bincount(left, copies[right], len(sets)) + np.bincount(
        right, copies[left], len(sets)
    )
    order = np.argsort(sets)
    roots = np.argsort(order)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[order[roots]]
    linked_idx = np.flatnonzero(n_links)
    return [
        {"set": sets[i], "root": sets[order[roots[i]]], "n_links": int(n_links[i])}
        for i in linked_idx
    ]
