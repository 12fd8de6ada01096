"""Helpers for building small desk datasets and comparing results."""

import json
import re
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskmetrics.definitions import build_sql_query
from deskmetrics.operators import ordered, skew
from deskmetrics.operators.joins import BROADCAST_ROWS_SETTING
from deskmetrics.operators.skew import SLICE_ROWS_SETTING
from deskmetrics.sources.desk import SCHEMAS

# Slice even small hot groups and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: 2,
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_entry_ids = count(1)


def guid(number: int, kind: int = 0xA) -> str:
    return f"{kind:08x}-abcd-0000-0000-{number:012x}"


def at(text: str) -> datetime:
    """Parse an ISO timestamp. If only a time is given, the date defaults to Monday, 8 January 2024."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-08 {text}")


def payload(*fragment_ids: str) -> str:
    ids_xml = "".join(
        f"<fragmentId>{fragment_id}</fragmentId>" for fragment_id in fragment_ids
    )
    parameter_xml = f"<JournalEntryParameterBase><FragmentIds>{ids_xml}</FragmentIds></JournalEntryParameterBase>"
    return f"<parameters>{parameter_xml}</parameters>"


def ticket(
    name: str, created: str = "08:00", closed: str | None = None, **columns
) -> dict:
    """Build a ticket row with its type set, using ``name`` as the object id and ``name.upper()`` as the ticket id."""
    timestamps = {"created_at": at(created), "closed_at": closed and at(closed)}
    return {
        "ticket_id": name.upper(),
        "object_id": name,
        "type_ticket": name,
        **timestamps,
        **columns,
    }


def make_entry(
    object_id: str,
    created: str,
    action: int,
    *fragment_ids: str,
    by: str | None = None,
    exported: str | None = None,
) -> dict:
    return {
        "entry_id": next(_entry_ids),
        "object_id": object_id,
        "created_at": at(created),
        "creator_id": by,
        "action_code": action,
        "payload": payload(*fragment_ids) if fragment_ids else None,
        "exported_at": at(exported or created),
    }


def run(
    run_id: int,
    refreshed: str = "2024-08-01",
    query: str = "q",
    start: str = "2024-01-01",
) -> dict:
    date_range = {"range_start": at(start), "range_end": at("2024-07-01")}
    return {
        "run_id": run_id,
        "data_query_id": query,
        "refreshed_at": at(refreshed),
        **date_range,
    }


def pages(
    run_id: int, *bodies: list | str | None, landed: str = "2024-08-01"
) -> list[dict]:
    """Build consecutive page rows for a run. List bodies are serialized as JSON; others are used unchanged."""
    texts = (json.dumps(body) if isinstance(body, list) else body for body in bodies)
    return [
        {"run_id": run_id, "page_no": n, "landed_at": at(landed), "body": text}
        for n, text in enumerate(texts)
    ]


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_desk(folder: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB against the desk dataset in ``folder``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return conn.sql(build_sql_query(query_name)).to_arrow_table()


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""

    def to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
        utc_type = pa.timestamp("us", "UTC")
        table = table.cast(
            pa.schema(
                (f.name, utc_type if getattr(f.type, "tz", None) else f.type)
                for f in table.schema
            )
        )
        scalar_fields = (
            field for field in table.schema if not pa.types.is_nested(field.type)
        )
        sort_keys = [
            (field.name, "ascending")
            for field in scalar_fields
            if not pa.types.is_floating(field.type)
        ]
        return table.sort_by(sort_keys).to_pandas(types_mapper=pd.ArrowDtype)

    actual_pdf = to_sorted_pandas(result_df.toArrow())
    expected_pdf = to_sorted_pandas(expected)
    assert list(actual_pdf.columns) == list(expected_pdf.columns)
    for name, values in actual_pdf.items():
        if pa.types.is_nested(values.dtype.pyarrow_dtype):
            assert values.tolist() == expected_pdf[name].tolist()
            continue
        tolerance = (
            {"rtol": 1e-9, "atol": 1e-12}
            if values.dtype.kind == "f"
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(values, expected_pdf[name], **tolerance)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``, to check which files a job rewrote."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files created by a test with invalid data, to verify that a job does not read them."""
    for path in files:
        path.write_bytes(b"spoilt for the test")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def shuffles_into(table: str, column: str):
    """Yield a list that records, for each write to ``table``, how many planned shuffles include ``column``."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, *args, **kwargs):
        if table in Path(path).parts:
            shuffle_counts.append(
                len(
                    re.findall(
                        rf"\) Exchange\nInput .*\b{column}#", get_query_plan(writer._df)
                    )
                )
            )
        original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield shuffle_counts


@contextmanager
def rows_searched_for_hot_groups():
    """Yield a dict that records the input row count of each ``find_hot_groups`` call, by its first group key."""
    row_counts = {}
    original_find = skew.find_hot_groups

    def find_spy(df, keys, *args, **kwargs):
        row_counts.setdefault(keys[0], []).append(df.count())
        return original_find(df, keys, *args, **kwargs)

    with patch.object(skew, "find_hot_groups", find_spy), patch.object(
        ordered, "find_hot_groups", find_spy
    ):
        yield row_counts


def stop(*_arguments, **_options):
    """Simulate the application being interrupted during the step that this stub replaces."""
    raise InterruptedError


@contextmanager
def settings(spark: SparkSession, values: dict):
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
