"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch tokenises only its own documents. Their previous counts are subtracted and their new counts are added,
so totals never need a full recompute.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import differs
from deskmetrics.llm.frames import text_or_empty
from deskmetrics.llm.tokenizer import Tokenizer
from deskmetrics.session import materialize
from deskmetrics.sources.stored import BatchTable, KeyedTable

_KEY_COLUMNS = ["doc_id", "tokenizer"]
_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_ENTRY_TYPE = "struct<n_tokens: bigint, n_bytes: bigint, source: string, lang: string>"
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint, n_bytes bigint"


class TokenLedger:
    """Maintains two tables under ``folder``: per-document counts (``new`` and previous ``old``), and the totals.

    A batch commits atomically when its document counts are written; its totals are derived from those and the
    previous totals. Commits are therefore idempotent, and an interrupted batch applies either fully or not at all.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizers: Sequence[Tokenizer]
    ):
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}
        if not self._tokenizers:
            raise ValueError("A ledger needs at least one tokenizer.")
        schema = (
            f"doc_id bigint, tokenizer string, old {_ENTRY_TYPE}, new {_ENTRY_TYPE}"
        )
        self._counts = KeyedTable(
            spark, f"{folder}/document_tokens", schema, _KEY_COLUMNS
        )
        self._totals = BatchTable(spark, f"{folder}/token_totals", _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Apply a batch, unless ``batch_id`` is already committed. New batch ids must be increasing.

        ``upserts`` has the ``doc_id``, ``text``, ``source`` and ``lang`` of new and updated documents, and ``deletes``
        the ``doc_id`` of removed ones. Both retract a document's counts for all tokenizers, including earlier ones.

        Documents are keyed by id. If an id has several rows, a delete takes precedence, then the row with the most
        tokens. Rows with a null id are each counted and can never be updated; deleting an unknown id is a no-op.
        Null and empty texts count as documents with zero tokens, and long texts are not truncated. A null source or
        language forms its own group. Other columns are ignored, and an empty batch leaves the totals unchanged.
        """
        last_batch_id = self._counts.last_batch()
        if last_batch_id is not None:
            self._totals.append(self.totals(), last_batch_id)
            if self._counts.has(batch_id):
                return
            if batch_id < last_batch_id:
                raise ValueError(
                    f"Batch {batch_id} comes after batch {last_batch_id}; batch numbers must rise."
                )
        self._counts.upsert(
            self._differences(upserts, deletes),
            batch_id,
            deleted=F.isnull("new") | F.isnull("doc_id"),
        )
        self._totals.append(self.totals(), batch_id)

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return document, token and byte totals per source, language and tokenizer, latest or as of ``batch_id``."""
        last_batch_id = self._counts.last_batch(batch_id)
        if last_batch_id is None or self._totals.has(last_batch_id):
            return self._totals.read(
                [] if last_batch_id is None else [last_batch_id]
            ).drop("batch")
        signed_entries = F.array_compact(
            F.array(_entry_delta("old", -1), _entry_delta("new", 1))
        )
        deltas = self._counts.changes(last_batch_id).select(
            "tokenizer", F.inline(signed_entries)
        )
        sums = (
            F.sum(name).alias(name) for name in ("n_documents", "n_tokens", "n_bytes")
        )
        return (
            self.totals(last_batch_id - 1)
            .unionByName(deltas)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*sums)
            .where(F.col("n_documents") > 0)
        )

    def _differences(
        self, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return the ``old`` and ``new`` entry for each (document, tokenizer) pair that the batch changes."""
        empty_df = self._counts.read().drop("old").limit(0)
        counts = empty_df if upserts is None else materialize(self._count(upserts))
        deleted_ids = (
            (empty_df if deletes is None else deletes)
            .select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
        )
        with_id = counts.where(F.isnotnull("doc_id"))
        without_id = counts.where(F.isnull("doc_id"))
        new = (
            with_id.groupBy(*_KEY_COLUMNS)
            .agg(F.max("new").alias("new"))
            .join(deleted_ids, "doc_id", "left_anti")
        )
        stored = self._counts.read(
            among=with_id.select("doc_id").union(deleted_ids).distinct()
        )
        joined = stored.select(*_KEY_COLUMNS, F.col("new").alias("old")).join(
            new, _KEY_COLUMNS, "full"
        )
        return joined.where(differs("old", "new")).unionByName(
            without_id, allowMissingColumns=True
        )

    def _count(self, docs: DataFrame) -> DataFrame:
        tokenizers = list(self._tokenizers.values())

        @F.arrow_udf("array<bigint>")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoders = [tokenizer.encoder() for tokenizer in tokenizers]
            for texts in batches:
                counts = [
                    [len(encode(text.as_py())) for encode in encoders] for text in texts
                ]
                yield pa.array(counts, pa.list_(pa.int64()))

        metadata_columns = [
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.col("lang").cast("string"),
        ]
        text = text_or_empty()
        doc_counts = docs.select(
            *metadata_columns,
            F.octet_length(text).alias("size"),
            count_tokens(text).alias("counts"),
        )
        counts_by_version = F.map_from_arrays(F.lit(list(self._tokenizers)), "counts")
        return doc_counts.select(
            "*", F.explode(counts_by_version).alias("tokenizer", "n_tokens")
        ).select(
            "doc_id",
            "tokenizer",
            F.struct("n_tokens", "size", "source", "lang")
            .cast(_ENTRY_TYPE)
            .alias("new"),
        )


def _entry_delta(column_name: str, sign: int) -> Column:
    """Return the delta to a group's totals from adding (``sign=1``) or retracting (``sign=-1``) an entry."""
    entry = F.col(column_name)
    metrics = (
        (sign * entry[metric]).alias(metric) for metric in ("n_tokens", "n_bytes")
    )
    group_keys = (entry[key].alias(key) for key in ("source", "lang"))
    return F.when(
        entry.isNotNull(),
        F.struct(*group_keys, F.lit(sign).alias("n_documents"), *metrics),
    )
