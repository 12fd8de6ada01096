"""Read and write extract pages as files: ``<folder>/run-<run_id>/run-<run_id>-page-<page_no>.json``.

Spark's writers offer no control over file names, and its readers keep the full file listing on the driver. Pages are
therefore written, listed and read on the executors, through Arrow's file systems (a shared mount, HDFS, S3 or GCS).
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.sources.folders import resolve_folder_uri, make_folder

_RUN_FOLDER_TEMPLATE = "run-%d"
_FILE_NAME_TEMPLATE = "run-%d-page-%d.json"
_FILE_PATTERN = r"/run-(0|-?[1-9]\d*)-page-(0|-?[1-9]\d*)\.json$"
_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_READ_OPTIONS = {"pathGlobFilter": "run-*-page-*.json", "recursiveFileLookup": "true"}
_BATCH_BYTES = 1 << 20


def write_page_files(pages: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to its page file under ``folder``.

    Writes are idempotent: each page goes to a temporary file that is renamed once complete, and existing pages
    are skipped. Duplicate rows and failed or retried tasks are therefore safe.
    """
    root_uri = _to_arrow_uri(make_folder(pages.sparkSession, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for run in batch["run"].unique().to_pylist():
                file_system.create_dir(f"{base_path}/{run}")
            for run, name, content in zip(
                batch["run"].to_pylist(), batch["name"].to_pylist(), batch["content"]
            ):
                path = f"{base_path}/{run}/{name}"
                temp_path = f"{base_path}/{run}/.{uuid.uuid4().hex}"
                if not file_system.get_file_info(path).is_file:
                    with file_system.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    file_system.move(temp_path, path)
            yield batch.select(["name"])

    files = pages.select(
        F.format_string(_RUN_FOLDER_TEMPLATE, "run_id").alias("run"),
        F.format_string(_FILE_NAME_TEMPLATE, "run_id", "page_no").alias("name"),
        # Spark's file streams skip zero-byte files, so append a newline to ensure empty pages are still read.
        F.concat_ws("", "body", F.lit("\n")).alias("content"),
    )
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_page_files(runs: DataFrame, folder: str) -> DataFrame:
    """Read ``run_id``, ``page_no`` and ``body`` from the page files of ``runs``, opening only those runs' folders.

    Paths are repartitioned after listing, so that a very large run is read by many tasks.
    """
    spark = runs.sparkSession
    root_uri = _to_arrow_uri(resolve_folder_uri(spark, folder))

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for run in (run for batch in batches for run in batch["run"].to_pylist()):
            files = file_system.get_file_info(
                FileSelector(f"{base_path}/{run}", allow_not_found=True)
            )
            if paths := [
                file.path
                for file in files
                if file.is_file and file.base_name.startswith(f"{run}-")
            ]:
                yield pa.record_batch({"path": paths})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(root_uri)
        files, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with file_system.open_input_file(path) as file:
                files.append({"path": path, "content": file.read()})
            if (
                buffered_bytes := buffered_bytes + len(files[-1]["content"])
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)

    paths = runs.select(
        F.format_string(_RUN_FOLDER_TEMPLATE, "run_id").alias("run")
    ).mapInArrow(list_files, "path string")
    repartitioned_paths = paths.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "path"
    )
    return _files_to_pages(
        repartitioned_paths.mapInArrow(read_files, "path string, content binary")
    )


def stream_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page files of all runs as they arrive, searching ``folder`` recursively."""
    return _files_to_pages(
        spark.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **_READ_OPTIONS)
    )


def _to_arrow_uri(uri: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", uri)


def _files_to_pages(files: DataFrame) -> DataFrame:
    return files.where(F.col("path").rlike(_FILE_PATTERN)).select(
        F.regexp_extract("path", _FILE_PATTERN, 1).try_cast("bigint").alias("run_id"),
        F.regexp_extract("path", _FILE_PATTERN, 2).try_cast("int").alias("page_no"),
        F.col("content").cast("string").alias("body"),
    )
