"""Base class and helpers for running and backfilling live tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.deliveries import compute_balanced_cutoffs, split_by_cutoffs
from deskmetrics.sources.desk import SCHEMAS, Desk
from deskmetrics.sources.folders import make_folder
from deskmetrics.sources.stored import BatchTable

# Keep streaming state on disk rather than on the executor heap, unless the session config overrides this.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class LiveTable(ABC):
    """A materialized table that is updated incrementally from a stream.

    Each micro-batch is processed in two steps. The streaming query, :meth:`transform`, writes its output to a log;
    then :meth:`apply` merges that batch of the log into the result as a regular batch job, which can use adaptive
    query execution and skew handling. Both steps are keyed by batch ID, so replaying a batch after a failure
    is idempotent.

    Subclasses define ``name`` (the output folder name) and ``log_schema``. The default source is the journal;
    to use another, set ``source_table`` and set ``arrival`` to its arrival timestamp column.
    """

    name: str
    log_schema: str
    source_table = "ticket_journal"
    arrival = "exported_at"
    unused_columns: tuple[str, ...] = ()

    def __init__(self, desk: Desk, output: str | None = None):
        self.desk = desk
        self.spark = desk.spark
        self.folder = f"{resolve_output_folder(desk.spark, output)}/{self.name}"
        self.log = BatchTable(desk.spark, f"{self.folder}/log", self.log_schema)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query. Its output must have the columns of ``log_schema``."""

    def apply(self, df: DataFrame, batch: int) -> None:
        """Merge one batch of the log into the result. Defaults to a no-op, for tables whose log is the result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Process ``stream``, resuming from any checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return self._start(
            self.transform(stream), trigger or {"processingTime": "0 seconds"}
        )

    def inbox_stream(self) -> DataFrame:
        """Stream source rows from the Parquet files that land anywhere under ``<folder>/inbox``."""
        inbox = f"{self.folder}/inbox"
        make_folder(self.spark, inbox)
        return self.spark.readStream.schema(SCHEMAS[self.source_table]).parquet(
            inbox, recursiveFileLookup=True
        )

    def replay(self, n_batches: int = 3) -> Self:
        """Backfill from the source table by splitting it into ``n_batches`` by arrival time and streaming each in turn.

        Calling this again on the same table resumes an interrupted backfill.
        """
        history = self.desk[self.source_table].drop(*self.unused_columns)
        inbox = BatchTable(self.spark, f"{self.folder}/inbox", history.schema.toDDL())
        query = self.transform(self.inbox_stream())
        for batch, df in enumerate(
            split_by_cutoffs(
                history,
                self.arrival,
                compute_balanced_cutoffs(history, self.arrival, n_batches),
            )
        ):
            inbox.append(df, batch)
            self._start(query, {"availableNow": True}).awaitTermination()
        return self

    def _start(self, query: DataFrame, trigger: dict) -> StreamingQuery:
        writer = (
            query.writeStream.outputMode("update")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with _use_stream_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _process(self, df: DataFrame, batch: int) -> None:
        if self.log.has(batch):
            # Spark commits a batch's state only if its rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            self.log.append(df, batch)
        self.apply(self.log.read([batch]).drop("batch"), batch)


def first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` sends all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. An updated row is new if it has been seen at only one batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).where("_is_new").drop("_is_new")


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STREAM_DEFAULTS`` for config keys that are not already set.

    A query copies the session config when it starts, so the defaults are only needed at startup.
    """
    unset_keys = [key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
