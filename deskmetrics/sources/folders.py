"""Write-once folders and records on any file system that Spark is configured to access.

Stored data is never overwritten or deleted. Each write goes to a new ``<location>/version=<n>`` and is committed
with a marker file; readers use the latest committed version. Partial writes are therefore invisible, and the
previous version stays readable until the new one is committed. Each location supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


@contextmanager
def new_version(
    spark: SparkSession, location: str, tag: str | None = None
) -> Iterator[str]:
    """Yield a new folder path and commit it as the current version of ``location`` if the block succeeds.

    Previous versions are renamed to ``_superseded-<n>``, which Parquet readers skip, so reading ``location``
    directly returns only one copy of the data.
    """
    previous_versions = _glob_paths(spark, location, "version=*")
    folder = f"{location}/version={max(map(_parse_folder_number, previous_versions), default=0) + 1}"
    yield folder
    for marker in [f"_TAG_{tag}", _FINISHED] if tag else [_FINISHED]:
        file_system, path = _get_filesystem_and_path(spark, f"{folder}/{marker}")
        file_system.create(path, False).close()
    for version in previous_versions:
        _rename(
            spark, version, f"{location}/_superseded-{_parse_folder_number(version)}"
        )


def find_current_version(
    spark: SparkSession, location: str, tag: str | None = None
) -> str | None:
    """Return the latest committed version's folder, or ``None`` if there is none or it lacks the given ``tag``."""
    versions = _list_committed_folders(spark, location, "version=*")
    if versions and (tag is None or _glob_paths(spark, versions[-1], f"_TAG_{tag}")):
        return versions[-1]
    return None


def current_batches(spark: SparkSession, location: str) -> dict[int, str]:
    """Map the ID of each committed ``<location>/batch=<n>`` to its current version folder."""
    return {
        _parse_folder_number(folder.rpartition("/")[0]): folder
        for folder in _list_committed_folders(spark, location, "batch=*/version=*")
    }


class JsonRecordLog:
    """An append-only log of small JSON records, stored as ``<location>/1``, ``2`` and so on.

    Sequence numbers are contiguous, so the latest is found by probing forward from the last one seen,
    which avoids a directory listing.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._seen = 0

    def newest_first(self) -> Iterator[dict]:
        for sequence_number in range(self._count(), 0, -1):
            file_system, path = _get_filesystem_and_path(
                self._spark, f"{self._location}/{sequence_number}"
            )
            stream = file_system.open(path)
            try:
                record = json.loads(stream.readAllBytes())
            finally:
                stream.close()
            yield record

    def append(self, record: dict) -> None:
        """Append a record via a temporary file, so that it gets a sequence number only once fully written."""
        temp_path = f"{self._location}/unfinished-{uuid.uuid4().hex}"
        file_system, path = _get_filesystem_and_path(self._spark, temp_path)
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        _rename(self._spark, temp_path, f"{self._location}/{self._count() + 1}")

    def _count(self) -> int:
        count, step = self._seen, 1
        while step:
            file_system, path = _get_filesystem_and_path(
                self._spark, f"{self._location}/{count + step}"
            )
            count, step = (
                (count + step, step * 2)
                if file_system.exists(path)
                else (count, step // 2)
            )
        self._seen = count
        return count


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist and return its fully qualified URI."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    return resolve_folder_uri(spark, folder)


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, which must exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        raise FileNotFoundError(folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, src)
    if not file_system.rename(path, _get_filesystem_and_path(spark, dst)[1]):
        raise OSError(f"{src} could not be renamed to {dst}")


def _list_committed_folders(
    spark: SparkSession, parent: str, pattern: str
) -> list[str]:
    markers = _glob_paths(spark, parent, f"{pattern}/{_FINISHED}")
    return sorted(
        (marker.rpartition("/")[0] for marker in markers), key=_parse_folder_number
    )


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    file_system, path = _get_filesystem_and_path(spark, f"{parent}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
