"""Load page files into tables.

All loaders share these options. ``page_folder`` points to existing page files; if it is omitted, the desk's
``extract_pages`` are first written to a new version of ``<output>/pages``. ``data_query_id`` selects one saved query,
``first_page`` is the page number at which pagination starts, and ``on_error`` is described in :class:`Extract`.
Errors are logged to the ``<output>/page_errors`` table, with one row per failed or missing page.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import timestamp_ntz_literal, with_utc_zone
from deskmetrics.operators.ordered import build_ordered_groups
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.plans.extract.paging import Extract, FileExtract, OnError
from deskmetrics.plans.extract.records import (
    COLUMN_TO_FIELD,
    ELEMENT_KEYS,
    explode_page_elements,
    build_snapshot_rows,
    typed_column,
)
from deskmetrics.plans.extract.snapshots import RECENCY_ORDER
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.folders import new_version
from deskmetrics.sources.page_files import write_page_files
from deskmetrics.sources.stored import replace_table

logger = logging.getLogger(__name__)


def ticket_activities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: OnError = "stop",
    page_folder: str | None = None,
    data_query_id: str | None = None,
    range_start: datetime | None = None,
    range_end: datetime | None = None,
    first_page: int = 0,
) -> DataFrame:
    """Load the extract's page files into the typed snapshot ``<output>/ticket_activities``.

    The snapshot has one row per record of an open or recently changed ticket, with its run's refresh
    timestamp. The stored table also retains fields outside the typed schema. ``range_start`` and ``range_end``
    select the runs whose windows fall within that range.
    """
    desk = Desk.open(spark, source)
    folder = resolve_output_folder(spark, output)
    runs = _filter_runs(desk, data_query_id, range_start, range_end)
    with open_pages(desk, folder, runs, page_folder, on_error, first_page) as extract:
        return replace_table(
            build_snapshot_rows(extract.kept_pages()), folder, "ticket_activities"
        ).drop("other_fields")


def load_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: OnError = "stop",
    page_folder: str | None = None,
    data_query_id: str | None = None,
    range_start: datetime | None = None,
    range_end: datetime | None = None,
    first_page: int = 0,
) -> DataFrame:
    """Load the files of any paginated extract into a wide table, and return it unpivoted to long format.

    ``<output>/extract`` has one row per array element and one string column per field found in the data.
    ``<output>/extract_fields`` lists each run's fields and ``<output>/load_metrics`` holds its fetch metrics.
    ``range_start`` and ``range_end`` select the runs whose windows fall within that range.
    """
    desk = Desk.open(spark, source)
    folder = resolve_output_folder(spark, output)
    runs = _filter_runs(desk, data_query_id, range_start, range_end)
    with open_pages(desk, folder, runs, page_folder, on_error, first_page) as extract:
        replace_table(extract.metrics(), folder, "load_metrics")
        elements = explode_page_elements(extract.kept_pages())
        run_fields = replace_table(
            compute_field_stats(elements), folder, "extract_fields"
        )

    ordered_fields = (
        run_fields.groupBy("field")
        .agg(F.min(F.struct("run_id", "first")).alias("first"))
        .orderBy("first")
    )
    column_names = _build_column_name_map(
        row["field"] for row in ordered_fields.select("field").collect()
    )

    field_columns = (
        F.col("record")[field].alias(name, metadata={"field": field})
        for field, name in column_names.items()
    )
    return _unpivot_fields(
        replace_table(
            elements.select(*ELEMENT_KEYS, *field_columns), folder, "extract"
        ),
        run_fields,
        column_names,
    )


def load_query_window(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    on_error: OnError = "stop",
    page_folder: str | None = None,
    data_query_id: str | None = None,
    start: datetime = datetime(2024, 6, 15),
    end: datetime = datetime(2024, 9, 15),
    first_page: int = 0,
) -> DataFrame:
    """Evaluate saved queries for any window ``[start, end)`` from the pages of all their runs, without refetching.

    A ticket's latest record is included if it is open or was last changed in the window; there is no fallback to
    older records. Writes all typed fields to ``<output>/query_window`` and returns the main ones.
    """
    desk = Desk.open(spark, source)
    folder = resolve_output_folder(spark, output)
    with open_pages(
        desk,
        folder,
        _filter_runs(desk, data_query_id),
        page_folder,
        on_error,
        first_page,
    ) as extract:
        elements = explode_page_elements(extract.kept_pages())
    refreshed_at = with_utc_zone("refreshed_at").alias("refresh_timestamp_utc")
    records = elements.select(
        "data_query_id",
        *ELEMENT_KEYS,
        *map(typed_column, COLUMN_TO_FIELD),
        refreshed_at,
    )
    records_with_id = records.dropna(subset="id").withColumn("id", F.lower("id"))
    latest_records = latest_per_key(
        records_with_id, ["data_query_id", "id"], RECENCY_ORDER
    )
    changed_at = F.col("last_change_date")
    start_utc = with_utc_zone(timestamp_ntz_literal(start))
    end_utc = with_utc_zone(timestamp_ntz_literal(end))
    result = latest_records.where(
        F.isnull("closed_date") | ((changed_at >= start_utc) & (changed_at < end_utc))
    )
    output_columns = (
        "ticket_number",
        "created_date",
        "last_change_date",
        "closed_date",
        "state_value",
        "refresh_timestamp_utc",
    )
    return replace_table(result, folder, "query_window").select(
        "data_query_id", "id", "run_id", *output_columns
    )


@contextmanager
def open_pages(
    desk: Desk,
    folder: str,
    runs: DataFrame | None = None,
    page_folder: str | None = None,
    on_error: OnError = "stop",
    first_page: int = 0,
) -> Iterator[Extract]:
    """Yield the page files of ``runs``, or of all runs, and meanwhile log their faults in ``<folder>/page_errors``."""
    if page_folder is None:
        pages = desk["extract_pages"]
        with new_version(desk.spark, f"{folder}/pages") as page_folder:
            write_page_files(
                (
                    pages
                    if runs is None
                    else Extract(runs, pages, first_page=first_page).pages
                ),
                page_folder,
            )
    extract = FileExtract(
        desk["extract_runs"] if runs is None else runs,
        page_folder,
        on_error,
        first_page,
    )

    @inheritable_thread_target(desk.spark)
    def log_page_errors(errors: DataFrame) -> None:
        if error_count := replace_table(errors, folder, "page_errors").count():
            logger.warning(
                "Pages not loaded: %d. Each is listed in %s/page_errors",
                error_count,
                folder,
            )

    with ThreadPoolExecutor(1) as pool:
        log_future = pool.submit(log_page_errors, extract.faults())
        yield extract
        log_future.result()


def compute_field_stats(elements: DataFrame, *keys: str) -> DataFrame:
    """Compute each field's first occurrence, record count and null count, grouped by run and any extra ``keys``."""
    page_sort_key = F.shiftleft(F.col("position").cast("bigint"), 32) + F.col("place")
    return (
        elements.select(
            *keys,
            *ELEMENT_KEYS,
            F.posexplode("record").alias("place", "field", "value"),
        )
        .groupBy(*keys, "run_id", "page_no", "field")
        .agg(
            F.min(page_sort_key).alias("place"),
            F.count("*").alias("records"),
            F.count("value").alias("filled"),
        )
        .groupBy(*keys, "run_id", "field")
        .agg(
            F.min(F.struct("page_no", "place")).alias("first"),
            F.sum("records").alias("records"),
            F.sum(F.col("records") - F.col("filled")).alias("null_values"),
        )
    )


def _filter_runs(
    desk: Desk,
    data_query_id: str | None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame | None:
    """Return the runs matching the filters, or ``None`` if no filter is set."""
    if not (data_query_id or start or end):
        return None
    runs = desk["extract_runs"]
    runs = (
        runs.where(F.col("data_query_id") == data_query_id.lower())
        if data_query_id
        else runs
    )
    runs = (
        runs.where(F.col("range_start") >= timestamp_ntz_literal(start))
        if start
        else runs
    )
    return runs.where(F.col("range_end") <= timestamp_ntz_literal(end)) if end else runs


def _unpivot_fields(
    wide_df: DataFrame, run_fields: DataFrame, column_names: dict[str, str]
) -> DataFrame:
    """Unpivot the wide table to one row per element and field, limited to the fields of the element's run."""
    field_index = F.array_position(
        F.lit(list(column_names)).cast("array<string>"), F.col("field")
    )
    field_indexes = run_fields.select(
        "run_id", "field", field_index.cast("int").alias("place")
    )
    value_arrays = wide_df.select(
        *ELEMENT_KEYS,
        F.array(*column_names.values()).cast("array<string>").alias("values"),
    )
    joined = (
        build_ordered_groups(value_arrays, ["run_id"], ["page_no", "position"])
        .join(field_indexes)
        .rows
    )
    return joined.select(
        *ELEMENT_KEYS, "field", F.element_at("values", F.col("place")).alias("value")
    )


def _build_column_name_map(fields: Iterable[str]) -> dict[str, str]:
    """Map fields to unique, sanitized column names. Spark is case-insensitive, so ``Id`` and ``ID`` would collide."""
    used_names = {*ELEMENT_KEYS, "version"}
    column_names = {}
    for field in fields:
        name = re.sub(r"[^A-Za-z0-9]", "_", field).strip("_") or "unnamed"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field] = name
    return column_names
