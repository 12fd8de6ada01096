"""Tests that byte-level tokenization matches a regex reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmetrics.llm.batches import SLICE_BYTES, slice_batches
from deskmetrics.llm.words import (
    tokenize_alphanumeric,
    rolling_hashes,
    tokenize_whitespace,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb\0é🙂 \n\t\x0b\x1c\xa0", max_size=40), max_size=5))
def test_hashes_match_if_and_only_if_words_match(texts):
    words = tokenize_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    indices = np.arange(len(expected))
    assert list(zip(words.owners, *words.spans(indices, indices))) == [
        (row, *match.span()) for row, match in expected
    ]
    pairs = {
        (match[0], word_hash) for (_, match), word_hash in zip(expected, words.hashes)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    texts = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "x" * 99_999 + "y",
        "x" * 100_000,
    ]
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes)) == 4


def test_fold_case_is_ascii_only_and_alphanumeric_tokenizer_ignores_case_and_punctuation():
    assert (
        len(set(tokenize_whitespace(pa.array(["Ab aB É é"]), fold_case=True).hashes))
        == 3
    )
    assert (
        len(set(tokenize_alphanumeric(pa.array(["«Été», ÉTÉ… été-été!"])).hashes)) == 1
    )


def test_rolling_hashes_depend_on_window_content_not_position():
    hashes = rolling_hashes(
        tokenize_whitespace(pa.array(["a b c a b a"])).hashes, 2
    ).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 0, 4]


def test_slice_batches_keeps_rows_intact():
    texts = ["a" * SLICE_BYTES, None, "b", "c" * 3 * SLICE_BYTES, ""]
    slices = list(slice_batches([pa.record_batch({"text": texts})]))
    assert (
        len(slices) == 2
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )
