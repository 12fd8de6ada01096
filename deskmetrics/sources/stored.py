"""Parquet tables that are either fully replaced or updated incrementally by batch.

Every write goes to its own version folder (see ``folders``). A partially written batch is therefore
invisible and safe to retry, and replaying a committed batch is a no-op.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from deskmetrics.functions.columns import differs
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.session import checkpoint
from deskmetrics.sources.folders import (
    JsonRecordLog,
    current_batches,
    find_current_version,
    new_version,
)

# A keyed table keeps the bucket count it was created with.
BUCKETS_SETTING = "spark.deskmetrics.keyBuckets"
DEFAULT_BUCKETS = 16


def replace_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    tag: str | None = None,
) -> DataFrame:
    """Write ``df`` as the current version of the table ``<folder>/<name>`` and read it back."""
    version_path = _write_version(df, f"{folder}/{name}", partition_by, tag=tag)
    return (
        df.sparkSession.read.schema(df.schema).parquet(version_path).select(*df.columns)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table that a job has published in ``folder``."""
    version_path = find_current_version(spark, f"{folder}/{name}")
    if version_path is None:
        raise FileNotFoundError(f"{folder}/{name} has no finished version")
    return spark.read.parquet(version_path)


class BatchTable:
    """An append-only table stored as ``<location>/batch=<n>/``, optionally partitioned and sorted within each batch."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def has(self, batch: int) -> bool:
        """Return whether ``batch`` is committed."""
        return self._folder(batch) is not None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in order. This requires a directory listing of the whole table."""
        return sorted(current_batches(self.spark, self.location))

    def append(self, df: DataFrame, batch: int, arranged: bool = False) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed.

        Set ``arranged`` to skip the shuffle if ``df`` is already sorted and each task covers few table partitions.
        """
        if not self.has(batch):
            location = f"{self.location}/batch={batch}"
            _write_version(
                df.select(*self.columns),
                location,
                self.partition_by,
                self.sort_by,
                arranged=arranged,
            )

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read committed rows with a ``batch`` column. If ``batches`` is given, only those are listed and read."""
        if batches is None:
            folders = list(current_batches(self.spark, self.location).values())
        else:
            folders = list(filter(None, map(self._folder, batches)))
        reader = self.spark.read.schema(f"{self.schema}, batch int")
        df = (
            reader.option("basePath", self.location).parquet(*folders)
            if folders
            else reader.parquet().limit(0)
        )
        return df.drop("version")

    def _folder(self, batch: int) -> str | None:
        return find_current_version(self.spark, f"{self.location}/batch={batch}")


class KeyedTable:
    """A merge-on-read table with one current row per key. The cost of upserts and deletes scales with batch size.

    Each batch writes only its changes, and readers take the latest row per key. Rows are sorted within files and
    partitioned on the first key column: by month for a date or timestamp, otherwise by hash bucket. Lookups
    therefore scan only the relevant partitions and key range. Compaction is tiered: every ``compact_every`` batches
    in a tier are merged into one in the next. Each batch's commit record lists the batches that readers need.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        fields = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.columns = fields.names
        self.compact_every = compact_every
        self._changes, self._merged = (
            BatchTable(
                spark,
                f"{location}/{name}",
                f"{schema}, deleted boolean, part int",
                ["part"],
                keys,
            )
            for name in ("changes", "merged")
        )
        self._commits = JsonRecordLog(spark, f"{location}/commits")
        self._by_month = isinstance(
            fields[keys[0]].dataType, DateType | TimestampNTZType
        )
        self._first_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def last_batch(self, last: int | None = None) -> int | None:
        """Return the latest committed batch ID, up to and including ``last`` if given."""
        return self._commit(last)["batch"]

    def has(self, batch: int) -> bool:
        """Return whether ``batch`` is committed."""
        return self.last_batch(batch) == batch

    def check_order(self, batch: int) -> None:
        """Raise ``ValueError`` if ``batch`` is uncommitted but a later batch has already been committed."""
        latest_batch = self.last_batch()
        if latest_batch is not None and batch < latest_batch and not self.has(batch):
            raise ValueError(
                f"Batch {batch} comes after batch {latest_batch}; batch numbers must rise."
            )

    def upsert(self, df: DataFrame, batch: int, deleted: Column | None = None) -> None:
        """Upsert a batch with one row per key, deleting the keys of rows that match the ``deleted`` condition."""
        commit = self._commit()
        if commit["batch"] is not None and batch <= commit["batch"]:
            self.check_order(batch)
            return
        is_deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        self._changes.append(
            df.withColumns({"deleted": is_deleted, "part": self._part(commit)}), batch
        )

        tiers = [*commit["tiers"], []]
        target_level = next(
            level
            for level, tier in enumerate(tiers)
            if len(tier) + 1 < self.compact_every
        )
        if target_level:
            merged = latest_per_key(
                self._versions([[*tiers[0], batch], *tiers[1:target_level]]),
                self.keys,
                ["batch"],
            )
            self._merged.append(
                (
                    merged
                    if any(tiers[target_level:])
                    else merged.where(~F.col("deleted"))
                ),
                batch,
            )
        tiers = [[]] * target_level + [
            [*tiers[target_level], batch],
            *tiers[target_level + 1 : -1],
        ]
        self._commits.append(commit | {"batch": batch, "tiers": tiers})

    def upsert_changed(self, df: DataFrame, batch: int) -> None:
        """Like :meth:`upsert`, but write only new or changed rows."""
        joined = self.with_stored(df.select(*self.columns), batch)
        self.upsert(joined.where(differs(F.struct(*self.columns), "stored")), batch)

    def with_stored(self, df: DataFrame, batch: int) -> DataFrame:
        """Add a ``stored`` struct with each key's row before ``batch``, or null. Expects one row per key."""
        if self.last_batch(batch - 1) is not None:
            df = checkpoint(df)
        stored = self.read(batch - 1, among=df.select(*self.keys))
        return df.join(
            stored.select(*self.keys, F.struct(*self.columns).alias("stored")),
            self.keys,
            "left",
        )

    def read(
        self, last: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of batch ``last``.

        ``among`` restricts the read to matching keys. It must contain the first key column and may contain
        others. It is evaluated twice, so it should be cheap to compute.
        """
        commit = self._commit(last)
        versions = self._versions(commit["tiers"])
        if among is not None and commit["batch"] is not None:
            versions = self._among(versions, among, self._part(commit))
        return (
            latest_per_key(versions, self.keys, ["batch"])
            .where(~F.col("deleted"))
            .select(*self.columns)
        )

    def changes(self, batch: int) -> DataFrame:
        """Return the rows written by ``batch``, each with a ``deleted`` flag."""
        return self._changes.read([batch]).select(*self.columns, "deleted")

    def _commit(self, last: int | None = None) -> dict:
        """Return the latest commit record, up to and including batch ``last`` if given.

        Its ``tiers`` list batch IDs by compaction level, starting with the uncompacted batches.
        """
        commits = (
            commit
            for commit in self._commits.newest_first()
            if last is None or commit["batch"] <= last
        )
        return next(
            commits, {"batch": None, "tiers": [[]], "buckets": self._first_buckets}
        )

    def _part(self, commit: dict) -> Column:
        key = self.keys[0]
        return (
            F.year(key) * 100 + F.month(key)
            if self._by_month
            else F.pmod(F.hash(key), commit["buckets"])
        )

    def _versions(self, tiers: list[list[int]]) -> DataFrame:
        unmerged = self._changes.read(tiers[0])
        return (
            unmerged.unionByName(self._merged.read(chain(*tiers[1:])))
            if any(tiers[1:])
            else unmerged
        )

    def _among(
        self, versions: DataFrame, keys: DataFrame, partition_expr: Column
    ) -> DataFrame:
        """Semi-join ``versions`` with ``keys``, pushing partition and key range filters down to the scan."""
        first_key = self.keys[0]
        bound_exprs = (
            agg_func(first_key).cast("string") for agg_func in (F.min, F.max)
        )
        n_keys, partitions, *bounds = keys.agg(
            F.count("*"), F.collect_set(partition_expr), *bound_exprs
        ).first()
        in_range = F.col(first_key).between(
            *(F.lit(bound).cast(keys.schema[first_key].dataType) for bound in bounds)
        )
        pruned = versions.where(F.col("part").isin(partitions) & in_range)
        return pruned.join(broadcast_if_small(keys, n_keys), keys.columns, "left_semi")


def _write_version(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    tag: str | None = None,
    arranged: bool = False,
) -> str:
    """Write ``df`` as a new version of ``location`` and return its path.

    Rebalancing avoids small files and splits very large partitions across many tasks.
    """
    if partition_by and not arranged:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
    with new_version(df.sparkSession, location, tag) as version_path:
        df.write.partitionBy(*partition_by).parquet(version_path)
    return version_path
