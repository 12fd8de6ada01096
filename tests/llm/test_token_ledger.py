import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from deskmetrics.llm.token_ledger import TokenLedger
from deskmetrics.llm.tokenizer import Tokenizer
from deskmetrics.sources.stored import KeyedTable
from tests.helpers import get_parquet_mtimes, collect_sorted_rows, stop
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def load(filename):
    return Tokenizer.load(str(Path(os.environ["TOKENIZER_DIR"], filename)))


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path), [Tokenizer.load()])


def counts(ledger, batch_id=None):
    return collect_sorted_rows(
        ledger.totals(batch_id), "source", "lang", "n_documents", "n_tokens"
    )


def test_vocabulary_formats_match_and_encode_special_tokens_as_text():
    text = f"It's <|endoftext|>\n\n  {generate_text(1, 200)} 🙂 " + "x".join(
        "\n" * size for size in range(254, 260)
    )
    token_ids = Tokenizer.load().encoder()(text)
    assert (
        token_ids == load("byte_bpe_50k.json").encoder()(text)
        and 50256 not in token_ids
    )


def test_encodes_long_whitespace_runs():
    assert len(Tokenizer.load().encoder()(" " * 2_000_000 + "x")) == 2_000_000


def test_incremental_totals_match_full_recompute_after_each_batch(spark, tmp_path):
    tokenizers, rng, corpus = (
        [Tokenizer.load(), load("piece_bpe_32k.model")],
        random.Random(1),
        {},
    )
    encoders = {tokenizer.version: tokenizer.encoder() for tokenizer in tokenizers}
    ledger = TokenLedger(spark, str(tmp_path), tokenizers)
    for batch_id in range(3):
        doc_values = (
            (
                generate_text(rng.random(), 9),
                rng.choice(["de", "en"]),
                rng.choice("abc"),
            )
            for _ in range(15)
        )
        upserts, deletes = dict(zip(rng.sample(range(25), 15), doc_values)), rng.sample(
            range(30), 6
        )
        rows = [(doc_id, *row) for doc_id, row in upserts.items()]
        ledger.commit(
            batch_id, documents(spark, rows), documents(spark, list(zip(deletes)))
        )
        corpus = {
            doc_id: row
            for doc_id, row in (corpus | upserts).items()
            if doc_id not in deletes
        }
        expected = defaultdict(int)
        for text, lang, source in corpus.values():
            for version, encode in encoders.items():
                expected[source, lang, version] += np.array(
                    [1, len(encode(text)), len(text.encode())]
                )
        assert collect_sorted_rows(ledger.totals()) == sorted(
            (*group_key, *sums) for group_key, sums in expected.items()
        )


def test_commit_is_atomic_and_idempotent(spark, ledger, tmp_path, monkeypatch):
    ledger.commit(1, documents(spark, [(1, "one two", "en", "a")]))
    updated_df = documents(spark, [(1, "one two three", "en", "b")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        ledger.commit(3, updated_df)
    assert counts(ledger) == [("a", "en", 1, 2)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        original_upsert = KeyedTable.upsert
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda *args, **kwargs: stop(original_upsert(*args, **kwargs)),
        )
        ledger.commit(3, updated_df)
    assert counts(ledger) == [("b", "en", 1, 3)]
    ledger.commit(3, updated_df)
    mtimes_before = get_parquet_mtimes(tmp_path)
    ledger.commit(3, deletes=updated_df)
    ledger.commit(1, deletes=updated_df)
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert (counts(ledger, 0), counts(ledger, 2), counts(ledger)) == (
        [],
        [("a", "en", 1, 2)],
        [("b", "en", 1, 3)],
    )
    with pytest.raises(ValueError, match="must rise"):
        ledger.commit(2, updated_df)


def test_handles_edge_cases_empty_batches_and_clashing_columns(spark, ledger):
    ledger.commit(1, documents(spark, []))
    assert counts(ledger) == []
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (3, "one two"),
        (3, "one two"),
        (None, "one"),
        (None, "one"),
    ]
    ledger.commit(
        2,
        with_clashing_columns(documents(spark, [*rows, (4, " word" * 400_000, "en")])),
    )
    ledger.commit(3, deletes=documents(spark, [(None,), (99,)]))
    assert counts(ledger) == [(None, None, 5, 4), (None, "en", 1, 400_000)]
