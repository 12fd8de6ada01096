"""A denormalized detail table for looking up individual tickets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.ranking import latest_per_key
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.extract.dimensions import get_dimension_members
from deskmetrics.plans.extract.paging import Extract
from deskmetrics.plans.extract.snapshots import RECENCY_ORDER, get_snapshot_rows_with_id
from deskmetrics.plans.history.roles import participating_roles
from deskmetrics.plans.kpis.facts import build_ticket_facts
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import replace_table

_DESCRIPTION_COLUMNS = ("ticket_number", "initiator_company", "category")
_KPI_COLUMNS = (
    "is_fls_resolution",
    "is_escalated",
    "is_single_contact_resolution",
    "net_turnaround_hours",
)


def ticket_detail_report(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish ``<output>/ticket_details``: each extracted ticket with its KPIs and role names in assignment order.

    A KPI is null for tickets it excludes. Roles with no name in the extract fall back to their id.
    """
    desk = Desk.open(spark, source)
    extract = Extract.open(spark, desk)
    snapshot_rows = get_snapshot_rows_with_id(
        extract.kept_pages(with_copies=True), [*_DESCRIPTION_COLUMNS, "sys_object_id"]
    )
    # Replace null join keys with unique non-matching values to avoid skew: all nulls would hash to one partition.
    object_id = F.coalesce(F.lower("sys_object_id"), F.concat(F.lit("NONE "), "id"))
    details = (
        latest_per_key(snapshot_rows, ["id"], RECENCY_ORDER)
        .join(
            build_ticket_facts(desk, as_of).select(
                F.col("ticket_id").alias("id"), *_KPI_COLUMNS
            ),
            "id",
            "left",
        )
        .withColumn("object_id", object_id)
        .join(_get_ticket_role_names(desk, extract, as_of), "object_id", "left")
        .select(
            "id",
            *_DESCRIPTION_COLUMNS,
            *_KPI_COLUMNS,
            F.coalesce("roles", F.array()).alias("roles")
        )
    )
    return replace_table(
        details, resolve_output_folder(spark, output), "ticket_details"
    )


def _get_ticket_role_names(desk: Desk, extract: Extract, as_of: datetime) -> DataFrame:
    role_names = get_dimension_members(extract, "role").select(
        F.col("member_id").alias("role_id"), "name"
    )
    sorted_roles = F.sort_array(
        F.collect_list(
            F.struct("since", "role_id", F.coalesce("name", "role_id").alias("name"))
        )
    )
    return (
        participating_roles(desk.spark, desk, as_of)
        .dropna(subset="role_id")
        .groupBy("object_id", "role_id")
        .agg(F.min("valid_from").alias("since"))
        .join(broadcast_if_small(role_names), "role_id", "left")
        .groupBy("object_id")
        .agg(sorted_roles["name"].alias("roles"))
    )
