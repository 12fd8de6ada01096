"""Export the ticket tables as a paginated extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import timestamp_ntz_literal, iso_utc_text
from deskmetrics.operators.ordered import RowNumber, build_ordered_groups
from deskmetrics.periods import DEFAULT_AS_OF, look_back_start
from deskmetrics.plans.extract.records import COLUMN_TO_FIELD, explode_page_elements
from deskmetrics.session import checkpoint, resolve_output_folder
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.folders import new_version
from deskmetrics.sources.page_files import read_page_files, write_page_files

PAGE_SIZE = 10_000

_EXPORT_TIMESTAMP_COLUMNS = {
    "created_date": "created_at",
    "closed_date": "closed_at",
    "last_change_date": "changed_at",
}


def export_ticket_pages(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    since: datetime | None = None,
    page_size: int = PAGE_SIZE,
    run_id: int = 0,
) -> DataFrame:
    """Write the tickets that are open, or last changed in ``[since, as_of)``, as numbered JSON pages.

    ``since`` defaults to the start of the lookback window. Pages are written to ``<output>/exported_pages``
    in ticket id order, followed by an empty page. Returns the records as read back from the files.
    """
    tickets = checkpoint(
        _get_open_or_changed_tickets(
            Desk.open(spark, source), since or look_back_start(as_of), as_of
        )
    )
    page_count = -(-tickets.count() // page_size)
    timestamps = (
        iso_utc_text(column).alias(COLUMN_TO_FIELD[name])
        for name, column in _EXPORT_TIMESTAMP_COLUMNS.items()
    )
    records = F.sort_array(
        F.collect_list(
            F.struct(F.col("ticket_id").alias(COLUMN_TO_FIELD["id"]), *timestamps)
        )
    )
    pages = (
        build_ordered_groups(tickets, [], ["ticket_id"])
        .scan(number=RowNumber())
        .rows.groupBy(
            F.floor((F.col("number") - 1) / page_size).cast("int").alias("page_no")
        )
        .agg(F.to_json(records, {"ignoreNullFields": "false"}).alias("body"))
        .union(spark.range(1, numPartitions=1).select(F.lit(page_count), F.lit("[]")))
    )
    with new_version(
        spark, f"{resolve_output_folder(spark, output)}/exported_pages"
    ) as folder:
        write_page_files(
            pages.withColumn("run_id", F.lit(run_id).cast("bigint")), folder
        )

    columns = ("id", *_EXPORT_TIMESTAMP_COLUMNS)
    exported_pages = read_page_files(
        spark.range(run_id, run_id + 1, numPartitions=1).toDF("run_id"), folder
    )
    records = explode_page_elements(
        exported_pages, [COLUMN_TO_FIELD[name] for name in columns]
    )
    return records.select("page_no", "position", "record.*").toDF(
        "page_no", "position", *columns
    )


def _get_open_or_changed_tickets(
    desk: Desk, start: datetime, end: datetime
) -> DataFrame:
    last_entries = (
        desk["ticket_journal"]
        .groupBy("object_id")
        .agg(F.max("created_at").alias("last_entry_at"))
    )
    changed_at = F.greatest("created_at", "closed_at", "last_entry_at")
    return (
        desk["tickets"]
        .join(last_entries, "object_id", "left")
        .where(
            F.isnull("closed_at")
            | (
                (changed_at >= timestamp_ntz_literal(start))
                & (changed_at < timestamp_ntz_literal(end))
            )
        )
        .select("ticket_id", "created_at", "closed_at", changed_at.alias("changed_at"))
    )
