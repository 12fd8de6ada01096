"""Detection of documents that contain benchmark items, even with sentences reordered or lightly edited.

The corpus is scanned once. Its seeds (n-grams of ``min_match`` words) are prefiltered with a bitmap of the benchmark's
seeds, then joined with the benchmark's seeds. Pairs with enough overlap are scored by greedy string tiling. Only
excerpts are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.batches import to_list_array, to_numpy_views, map_batches
from deskmetrics.llm.frames import (
    DOC_KEY_TYPE,
    annotate_documents,
    salted_join,
    select_keyed_texts,
    unique_column_name,
)
from deskmetrics.llm.tiling import find_greedy_tiles
from deskmetrics.llm.words import tokenize_alphanumeric, rolling_hashes
from deskmetrics.session import materialize

# The bitmap is broadcast and capped at 2^27 bits (16 MB). Saturation only sends more false positives to the join.
_MAX_BITMAP_POWER = 27
# A seed in more items than this is boilerplate. Joining on it would pair each matching document with all those items.
_COMMON_SEED_ITEMS = 16
_TILES_TYPE = "array<struct<start: int, end: int, item_word: int, n_words: int>>"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. Words are alphanumeric runs, compared in lowercase. An item has leaked
    if tiles of at least ``min_match`` words cover at least ``min_coverage`` of its words. Each tile has ``start`` and
    exclusive ``end`` code point offsets in the document, its start index in the item (``item_word``), and ``n_words``.

    Documents and items that are null, empty or shorter than ``min_match`` words never match; long ones are not
    truncated. Duplicate rows count once, null ids are reported as null, and empty input produces an empty result.
    Other columns are ignored.
    """
    leaks = _compute_leaks(docs, benchmark, min_coverage, min_match)
    return leaks.select(F.col("doc.id").alias("doc_id"), "item_id", "coverage", "tiles")


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Annotate each row with ``contaminated`` and ``n_items``, the number of items :func:`find_leaks` finds in it.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by smallest id. They are
    null and 0 if there is no leak. Other columns pass through unless overwritten by an output column of the same name.
    """
    top_item_id = F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"]
    leak_stats = (
        _compute_leaks(docs, benchmark, min_coverage, min_match)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            top_item_id.alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )

    def build_columns(leak: Column) -> dict[str, Column]:
        return {
            "contaminated": leak["n_items"].isNotNull(),
            "n_items": F.zeroifnull(leak["n_items"]),
            "item_id": leak["item_id"],
            "coverage": F.zeroifnull(leak["coverage"]),
        }

    return annotate_documents(docs, materialize(leak_stats), build_columns)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds an item. Other rows are returned unchanged."""
    is_clean_col = unique_column_name(docs, "clean")
    contaminated_docs = materialize(
        _compute_leaks(docs, benchmark, min_coverage, min_match)
        .select("doc")
        .distinct()
    )
    return (
        annotate_documents(
            docs, contaminated_docs, lambda leak: {is_clean_col: leak["doc"].isNull()}
        )
        .where(F.col(is_clean_col))
        .drop(is_clean_col)
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = materialize(_hash_benchmark_items(benchmark, min_match))
    n_words = items.agg(F.sum(F.size("item_words") + 1)).first()[0] or 0
    excerpts = materialize(
        _extract_candidate_excerpts(
            docs, _build_seed_bitmap(items, n_words), min_match
        ).dropDuplicates(["doc"])
    )

    doc_seeds = excerpts.select(
        "doc", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    item_seeds = _select_join_seeds(items, n_words, min_coverage, min_match)
    candidates = (
        salted_join(doc_seeds, item_seeds, ["seed"], "doc", table_size=n_words)
        .groupBy("doc", "item", "missing")
        .agg(F.sum("reach").alias("reach"))
        .where(F.col("reach") >= F.col("missing"))
        .select("doc", "item")
    )
    pairs = salted_join(
        candidates, items.drop("seeds"), ["item"], "doc", table_size=n_words
    )
    pairs = pairs.join(excerpts.drop("seeds"), "doc")
    return _compute_tiles(pairs, min_match).where(F.col("coverage") >= min_coverage)


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return each distinct ``item`` with its ordered word hashes (``item_words``) and seed hashes (``seeds``)."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        positions = words.run_positions(min_match)
        seeds = rolling_hashes(words.hashes, min_match)[positions]
        return {
            "item": batch["doc"],
            "item_words": to_list_array(words.hashes.view(np.int64), words.offsets),
            "seeds": to_list_array(
                seeds.view(np.int64), np.searchsorted(positions, words.offsets)
            ),
        }

    texts = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    return map_batches(
        texts,
        hash_batch,
        f"item {DOC_KEY_TYPE}, item_words array<bigint>, seeds array<bigint>",
    )


def _build_seed_bitmap(items: DataFrame, n_words: int) -> np.ndarray:
    """Build a bitmap of the benchmark's seeds, stored in 64-bit cells and indexed by the low bits of each hash."""
    n_cells = 1 << (min(n_words.bit_length() + 10, _MAX_BITMAP_POWER) - 6)
    cells = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftrightunsigned("seed", 6).bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _extract_candidate_excerpts(
    docs: DataFrame, bitmap: np.ndarray, min_match: int
) -> DataFrame:
    """Extract each document's ``seeds`` that match the bitmap, and their ``words`` with ``starts`` and ``ends``.

    Tiles can only occur in these excerpts. The word after each excerpt is kept as a 0 sentinel so no tile spans a gap.
    """
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        cells = broadcast_bitmap.value
        positions = words.run_positions(min_match)
        seeds = rolling_hashes(words.hashes, min_match)[positions].view(np.int64)
        hit_indices = np.flatnonzero(
            (cells[(seeds >> 6) & (len(cells) - 1)] >> (seeds & 63)) & 1
        )
        positions = positions[hit_indices]
        row_indices = np.unique(words.owners[positions])
        bounds = np.append(words.offsets[row_indices], len(words.hashes))

        covered_positions = np.unique(positions[:, None] + np.arange(min_match))
        next_positions = positions + min_match
        excerpt_positions = np.union1d(
            covered_positions,
            next_positions[next_positions < words.offsets[words.owners[positions] + 1]],
        )
        hashes = np.where(
            np.isin(excerpt_positions, covered_positions),
            words.hashes[excerpt_positions].view(np.int64),
            0,
        )
        offsets, (starts, ends) = np.searchsorted(
            excerpt_positions, bounds
        ), words.spans(excerpt_positions, excerpt_positions)
        return {
            "doc": batch["doc"].take(row_indices),
            "seeds": to_list_array(
                seeds[hit_indices], np.searchsorted(positions, bounds)
            ),
            "words": to_list_array(hashes, offsets),
            "starts": to_list_array(starts, offsets),
            "ends": to_list_array(ends, offsets),
        }

    schema = f"doc {DOC_KEY_TYPE}, seeds array<bigint>, words array<bigint>, starts array<int>, ends array<int>"
    return map_batches(select_keyed_texts(docs), extract_excerpts, schema)


def _select_join_seeds(
    items: DataFrame, n_words: int, min_coverage: float, min_match: int
) -> DataFrame:
    """Select the seeds to use as join keys.

    A matching seed covers at most ``reach`` words of its ``item``, which needs ``missing`` words covered to qualify.
    Boilerplate seeds are assumed to match and excluded from the join, unless they alone could make the item a leak.
    """
    required_words = F.floor(F.size("item_words") * min_coverage).alias("needed")
    seeds = items.select(
        "item", required_words, F.posexplode("seeds").alias("position", "seed")
    )
    boilerplate_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item") > _COMMON_SEED_ITEMS).alias("stock")
    )
    seeds = salted_join(seeds, boilerplate_flags, ["seed"], "item", table_size=n_words)
    boilerplate_coverage = (
        seeds.where("stock")
        .select(
            "item",
            "needed",
            F.explode(F.sequence("position", F.col("position") + min_match - 1)).alias(
                "word"
            ),
        )
        .groupBy("item", "needed")
        .agg(F.count_distinct("word").alias("granted"))
        .where(F.col("granted") < F.col("needed"))
    )
    return (
        seeds.join(boilerplate_coverage, ["item", "needed"], "left")
        .where(~F.col("stock") | F.col("granted").isNull())
        .groupBy(
            "seed", "item", (F.col("needed") - F.zeroifnull("granted")).alias("missing")
        )
        .agg((F.count("*") * min_match).alias("reach"))
    )


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_batch(batch: pa.RecordBatch) -> dict:
        coverages, spans = [], []
        columns = (
            to_numpy_views(batch[name])
            for name in ("item_words", "words", "starts", "ends")
        )
        for item_words, doc_words, starts, ends in zip(*columns):
            tiles = find_greedy_tiles(item_words, doc_words, min_match)
            coverages.append(sum(length for _, _, length in tiles) / len(item_words))
            spans.append(
                sorted(
                    (starts[doc_pos], ends[doc_pos + length - 1], item_pos, length)
                    for item_pos, doc_pos, length in tiles
                )
            )
        return {
            "doc": batch["doc"],
            "item_id": batch["item"].field("id"),
            "coverage": coverages,
            "tiles": spans,
        }

    return map_batches(
        pairs,
        tile_batch,
        f"doc {DOC_KEY_TYPE}, item_id bigint, coverage double, tiles {_TILES_TYPE}",
    )
