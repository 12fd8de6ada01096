"""Skew detection: find groups too large for one task and compute range boundaries to split them."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from deskmetrics.functions.columns import evaluate_once

SLICE_ROWS_SETTING = "spark.deskmetrics.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 24

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class HotGroups:
    """A table's oversized groups and the range boundaries that split each into slices of roughly equal size.

    ``cuts`` is a sorted array of boundaries, each a key hash followed by ``cut_width`` order columns.
    ``slice_ranges`` maps each hash to its first and last slice ID. ``has_large_ties`` indicates that more than
    a slice's worth of rows share one sort key and cannot be split. These fields only affect how work is
    distributed: results are the same for any choice of groups and boundaries.
    """

    slice_ranges: Mapping[int, tuple[int, int]] = field(default_factory=dict)
    cuts: Column | None = None
    cut_count: int = 0
    cut_width: int = 0
    has_large_ties: bool = False

    def __bool__(self) -> bool:
        return bool(self.slice_ranges)

    def with_slice(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], slice_col: str
    ) -> DataFrame:
        """Add ``slice_col``: 1 plus the number of boundaries at or before the row in a hot group, otherwise 0.

        Uses a binary search with one projection per step, which keeps the lookup in generated code.
        """
        sort_key = _point(keys, order[: self.cut_width])
        slice_id = F.col(slice_col)
        rows = rows.withColumn(
            "_point", evaluate_once(F.when(self.is_hot(keys), sort_key))
        )
        rows = rows.withColumn(slice_col, F.isnotnull("_point").cast("int"))
        for bit in reversed(range(self.cut_count.bit_length())):
            in_upper_half = F.col("_point") >= F.try_element_at(
                self.cuts, slice_id + (2**bit - 1)
            )
            rows = rows.withColumn(
                slice_col,
                F.when((slice_id > 0) & in_upper_half, slice_id + 2**bit).otherwise(
                    slice_id
                ),
            )
        return rows.withColumn(slice_col, evaluate_once(slice_id)).drop("_point")

    def slices_of(self, keys: Sequence[str]) -> Column:
        """Return an array of all possible slice IDs for a row's group."""
        ranges = F.from_json(
            F.lit(json.dumps(self.slice_ranges)), "map<string, array<int>>"
        )
        slice_range = ranges[_key_hash(keys).cast("string")]
        return F.when(
            self.is_hot(keys), F.sequence(slice_range[0], slice_range[1])
        ).otherwise(F.lit([0]))

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return a predicate that matches rows in hot groups."""
        return _key_hash(keys).isin(*self.slice_ranges)


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_weight: int = 1
) -> HotGroups:
    """Detect groups in ``rows`` that are larger than a quarter of the average shuffle partition.

    Groups below ``spark.deskmetrics.minSliceRows`` are not worth splitting. ``row_weight`` is the number of
    rows that each input row represents. Without ``keys``, the table is a single group that is always split.

    Sizes and boundaries are estimated from at most about ``SAMPLES_PER_SLICE * MAX_SLICES`` sampled rows,
    regardless of table size. ``rows`` is read twice, so it should be a stored table or a checkpoint.
    """
    conf = rows.sparkSession.conf
    num_rows = rows.count()
    min_slice_rows = (
        int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))) if keys else 1
    )
    num_slices = min(
        num_rows * row_weight // min_slice_rows,
        SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
        num_rows // 2,
    )
    if num_slices < 2:
        return HotGroups()

    fraction = min(1.0, SAMPLES_PER_SLICE * num_slices / num_rows)
    samples_per_slice = int(num_rows * fraction / num_slices)
    sort_key = _point(keys, order)
    sample = (
        rows.select(*keys, *order)
        .sample(fraction, seed=0)
        .dropna()
        .select(sort_key, F.to_json(sort_key, _MICROSECOND_TIMESTAMP_OPTIONS))
    )

    boundaries = []
    slice_ranges = {}
    has_large_ties = False
    for key_hash, group in groupby(sorted(sample.collect()), key=lambda row: row[0][0]):
        sort_keys = [key_json for _, key_json in group]
        if group_boundaries := sort_keys[samples_per_slice::samples_per_slice]:
            slice_ranges[key_hash] = (
                len(boundaries) + 1,
                len(boundaries) + len(group_boundaries) + 1,
            )
            boundaries += group_boundaries
            has_large_ties |= max(Counter(sort_keys).values()) > samples_per_slice
    boundaries_col = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(sample.schema[0].dataType)
    )
    return HotGroups(
        slice_ranges, boundaries_col, len(boundaries), len(order), has_large_ties
    )


def hot_groups_from_files(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> HotGroups:
    """Run :func:`find_hot_groups` on distinct rows that were hash-partitioned into files by all their columns.

    Each file is a representative sample of every group, so only as many files are read as the estimate needs.
    """
    file_names = sorted(path.rpartition("/")[2] for path in rows.inputFiles())
    sampled_files = file_names[:: _rows_per_sample(rows.sparkSession)]
    if sampled_files == file_names:
        return find_hot_groups(rows, keys, order)
    sample = rows.where(
        rows.metadataColumn("_metadata")["file_name"].isin(sampled_files)
    )
    return find_hot_groups(
        sample, keys, order, row_weight=len(file_names) // len(sampled_files)
    )


def hot_groups_from_counts(
    counts: DataFrame, keys: Sequence[str], count: str
) -> HotGroups:
    """Run :func:`find_hot_groups` on pre-aggregated row counts. Counts for the same key are summed.

    Counts are stochastically rounded to whole samples so that small groups collectively keep their share of the total.
    """
    row_weight = _rows_per_sample(counts.sparkSession)
    scaled = counts.withColumn(
        count, (F.col(count) / row_weight + F.rand(seed=0)).cast("int")
    )
    return find_hot_groups(
        scaled.select(*keys, F.explode(F.array_repeat(F.lit(0), F.col(count)))),
        keys,
        [],
        row_weight,
    )


def one_partition_per_core(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, so the number of sketches merged in one task does not grow with the data."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _rows_per_sample(spark: SparkSession) -> int:
    """Return the largest sampling interval that still gives the smallest slice ``SAMPLES_PER_SLICE`` samples."""
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        // SAMPLES_PER_SLICE,
        1,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a sort key with positional field names, so boundaries also apply to tables with other column names."""
    parts = [_key_hash(keys), *map(F.col, order)]
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
