"""Dimension tables that map GUIDs to display names.

The names are available only in the extract, where each name column has a matching ``_value`` column for its GUID.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.plans.extract.paging import Extract
from deskmetrics.plans.extract.records import build_snapshot_rows
from deskmetrics.session import checkpoint, resolve_output_folder
from deskmetrics.sources.desk import Source
from deskmetrics.sources.stored import replace_table

# Maps each dimension to its display name columns in the snapshot.
DIMENSIONS = {
    "sla": ("sla",),
    "category": ("category",),
    "role": ("recipient_role", "ud_solution_time_escalated_in_role"),
    "user": ("creator", "initiator", "recipient"),
}


def extract_dimensions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the SLA, category, role and user dimension tables to ``<output>/dim_<dimension>``.

    Each row holds a member's most recently refreshed name (ties broken by the smallest name), its first and
    last seen timestamps, and its distinct ticket count.
    """
    members = checkpoint(
        get_dimension_members(Extract.open(spark, source), *DIMENSIONS)
    )
    folder = resolve_output_folder(spark, output)
    tables = (
        replace_table(members.where(F.col("dimension") == name), folder, f"dim_{name}")
        for name in DIMENSIONS
    )
    return reduce(DataFrame.union, tables)


def get_dimension_members(extract: Extract, *dimensions: str) -> DataFrame:
    """Return the rows of :func:`extract_dimensions` for the given dimensions, without writing them."""

    def trim_to_null(column: str) -> Column:
        return F.nullif(F.trim(column), F.lit(""))

    def build_member_struct(dimension: str, column: str) -> Column:
        member_id = F.lower(trim_to_null(f"{column}_value")).alias("member_id")
        return F.struct(
            F.lit(dimension).alias("dimension"),
            member_id,
            trim_to_null(column).alias("name"),
        )

    dimension_columns = [
        (dimension, column)
        for dimension in dimensions
        for column in DIMENSIONS[dimension]
    ]
    source_columns = [
        name for _, column in dimension_columns for name in (column, f"{column}_value")
    ]
    refreshed_at = F.col("refresh_timestamp_utc")
    return (
        build_snapshot_rows(
            extract.kept_pages(with_copies=True), ["id", *source_columns]
        )
        .select(
            F.lower("id").alias("id"),
            refreshed_at,
            F.inline(
                F.array(*(build_member_struct(*pair) for pair in dimension_columns))
            ),
        )
        .dropna(subset="member_id")
        .groupBy("dimension", "member_id")
        .agg(
            F.min(
                F.when(
                    F.isnotnull("name"), F.struct(-F.unix_micros(refreshed_at), "name")
                )
            )["name"].alias("name"),
            F.min(refreshed_at).alias("first_seen"),
            F.max(refreshed_at).alias("last_seen"),
            F.count_distinct("id").alias("tickets"),
        )
    )
