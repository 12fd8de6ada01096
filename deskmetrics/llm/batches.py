"""Running NumPy code over the Arrow batches of a DataFrame, a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# Columns by name, or a list of rows.
BatchResult = dict | list[dict]


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], BatchResult], schema: str
) -> DataFrame:
    """Apply ``function`` to slices of ``rows``."""
    return flat_map_batches(rows, lambda batch: [function(batch)], schema)


def flat_map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[BatchResult]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, for a function that hands over a large result in several pieces."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in chain.from_iterable(map(function, slice_batches(batches))):
            build = (
                pa.RecordBatch.from_pydict
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )
            yield build(result, arrow_schema)

    return rows.mapInArrow(apply, struct)


def make_struct_udf(
    function: Callable[[pa.RecordBatch], dict], fields: dict[str, str]
) -> Callable[..., Column]:
    """``function`` as a column function: it takes columns by name and gives a struct of ``fields`` for each row."""
    struct = StructType.fromDDL(
        ", ".join(f"{name} {kind}" for name, kind in fields.items())
    )
    arrow_schema = to_arrow_schema(struct)

    @F.arrow_udf(struct)
    def apply(rows: pa.Array) -> pa.Array:
        results = map(function, slice_batches([pa.RecordBatch.from_struct_array(rows)]))
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(part, arrow_schema).to_struct_array()
                for part in results
            ]
        )

    return lambda **columns: apply(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that have a ``text`` between rows, into slices of about ``SLICE_BYTES`` of it."""
    for batch in filter(len, batches):
        if "text" not in batch.schema.names:
            yield batch
            continue
        filled = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(filled)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before it in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_views(column: pa.Array) -> list[np.ndarray]:
    """A column of lists of numbers, as one NumPy view per row."""
    values = column.flatten().to_numpy()
    offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets)]
