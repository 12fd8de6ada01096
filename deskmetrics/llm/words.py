"""Vectorised word splitting and hashing over the UTF-8 bytes of a text column."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmetrics.llm.batches import sizes_to_offsets, concat_ranges

SENTENCE_END = ord("\n")

_SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_WHITE_SPACE_TRANSLATION = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
_PUNCTUATION_TRANSLATION = bytes(
    (
        SENTENCE_END
        if chr(byte) in ".!?\n"
        else byte if byte > 127 or chr(byte).isalnum() else _SPACE
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has the words from
    ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        _, offsets_buffer, data_buffer = space_terminated.buffers()
        self._text_starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
        padded = (
            data_buffer[: self._text_starts[-1]]
            .to_pybytes()
            .translate(translation_table)
            + b" " * 8
        )
        self.data = np.frombuffer(padded, np.uint8)
        boundaries = np.flatnonzero(
            np.diff((self.data != _SPACE) & (self.data != SENTENCE_END), prepend=False)
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range of ``data``, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64_finalize(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[starts[range_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - chunk_offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            splitmix64_finalize(
                splitmix64_finalize(chunks) + chunk_offsets.astype(np.uint64)
            ),
            sizes_to_offsets(n_extra_chunks)[:-1],
        )
        return splitmix64_finalize(hashes)

    def run_positions(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every word n-gram that lies within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of words ``first`` through ``last``, in code points within their text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [self._text_starts[self.owners[first]], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start


def tokenize_whitespace(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split texts on ASCII whitespace. ``fold_case`` lowercases ASCII letters only."""
    return Words(
        texts,
        _WHITE_SPACE_TRANSLATION.lower() if fold_case else _WHITE_SPACE_TRANSLATION,
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits. Sentence terminators become ``SENTENCE_END``."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Words(lowercased, _PUNCTUATION_TRANSLATION)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every sliding window of ``window_size`` values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    return KarpRabin(hashes).of(
        slice(n_windows), slice(window_size, window_size + n_windows)
    )


class KarpRabin:
    """Polynomial prefix sums modulo 2^64, for hashing any contiguous range of values in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes.view(np.uint64) * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return splitmix64_finalize(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
