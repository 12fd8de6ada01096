"""Greedy string tiling of two word sequences (Wise, "String similarity via greedy string tiling and running
Karp-Rabin matching", 1993).
"""

from bisect import bisect_left
from collections import defaultdict, deque

import numpy as np

from deskmetrics.llm.batches import sizes_to_offsets
from deskmetrics.llm.words import KarpRabin


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as ``(item_start, text_start, length)``, longest first, with ties broken by leftmost start.

    Tiles never overlap in either sequence and need not appear in the same order in both. Each match length is found
    by binary search over rolling hashes, avoiding pairwise comparison even when a text repeats a single word.
    """
    item_words = _UncoveredWords(item)
    text_words = _UncoveredWords(text)

    def has_no_match(length: int) -> bool:
        return item_words.runs(length).keys().isdisjoint(text_words.runs(length))

    tiles = []
    length = min(len(item), len(text))
    while length >= min_match:
        if has_no_match(length):
            length = (
                min_match
                - 1
                + bisect_left(range(min_match, length), True, key=has_no_match)
            )
            continue
        text_starts_by_hash = text_words.runs(length)
        for item_start, run_hash in sorted(
            (item_start, run_hash)
            for run_hash, starts in item_words.runs(length).items()
            for item_start in starts
        ):
            while text_starts_by_hash[run_hash] and item_words.is_free(
                item_start, length
            ):
                text_start = text_starts_by_hash[run_hash].popleft()
                if text_words.is_free(text_start, length) and np.array_equal(
                    item[item_start:][:length], text[text_start:][:length]
                ):
                    item_words.marked[item_start : item_start + length] = (
                        text_words.marked[text_start : text_start + length]
                    ) = True
                    tiles.append((item_start, text_start, length))
        length = min(length - 1, int((~item_words.marked).sum()))
    return tiles


class _UncoveredWords:
    """Track which words of a sequence are not yet covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._hashes = KarpRabin(words)

    def runs(self, length: int) -> dict[int, deque[int]]:
        """Return the start positions of fully unmarked runs of ``length`` words, grouped by Karp-Rabin hash."""
        marked_prefix_sums = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        starts_by_hash = defaultdict(deque)
        for run_hash, start in zip(
            self._hashes.of(starts, starts + length).tolist(), starts.tolist()
        ):
            starts_by_hash[run_hash].append(start)
        return starts_by_hash

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the run overlaps no existing tile.

        Existing tiles are at least as long as this run, so checking its endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])
