"""Balanced, stable shard assignment using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Slot
counts differ by at most one between shards, and adding or removing a shard reassigns few other slots.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Cap the lookup table size because it is broadcast. Its size depends only on the parameters.
MAX_SLOTS = 2_000_003


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's ``keys`` hash to and its assigned ``shard``, without a shuffle.

    ``shards`` is a shard count or a sequence of shard ids. ``slots`` must be prime, ideally at least 100 times the
    shard count. Keep it fixed when resharding to minimise data movement.

    Every row is assigned, regardless of its text. Rows with equal keys, including nulls, share a shard. Empty input
    gives an empty result. Other columns pass through unless they share a name with an output column.
    """
    lookup = build_lookup_table(df.sparkSession, shards, slots)
    with_slots = df.withColumn(
        "slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    ).drop("shard")
    return with_slots.join(
        F.broadcast(lookup), with_slots["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new ``output_dir`` as Parquet, partitioned by ``shard``.

    Very large shards are written by several tasks. Reads the output back to return each shard's ``n_rows`` and
    ``n_files``.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    written_df = sharded_df.sparkSession.read.schema("slot int, shard int").parquet(
        output_dir
    )
    rows_per_file = written_df.groupBy("shard", "_metadata.file_path").count()
    return rows_per_file.groupBy("shard").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
    )


def build_lookup_table(
    spark: SparkSession, shards: int | Sequence[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the table mapping each ``slot`` to its ``shard``. The mapping is sent to Spark as a single literal."""
    slot_to_shard = F.split(
        F.lit(",".join(map(str, assign_slots(shards, slots)))), ","
    ).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_slots(shards: int | Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return each slot's shard id. In round-robin order, each shard takes the next free slot in its permutation."""
    shard_ids = range(shards) if isinstance(shards, int) else sorted(set(shards))
    if not 0 < len(shard_ids) < slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(
            f"There must be a shard, and slots must be a prime above their number, at most {MAX_SLOTS}."
        )
    slot_to_shard = [None] * slots
    round_robin = cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in permutation if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Generate a shard's slot permutation. The slot count is prime, so any step size visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
