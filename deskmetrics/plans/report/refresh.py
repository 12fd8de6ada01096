"""Entry point for computing and publishing the six report tables."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import timestamp_ntz_literal
from deskmetrics.periods import DEFAULT_AS_OF
from deskmetrics.plans.agents.activity import active_agents
from deskmetrics.plans.business_time.turnaround import ticket_turnaround
from deskmetrics.plans.extract.loading import open_pages
from deskmetrics.plans.extract.records import build_snapshot_rows
from deskmetrics.plans.history.roles import participating_roles
from deskmetrics.plans.kpis.first_level import first_level_resolution
from deskmetrics.plans.kpis.single_contact import single_contact_resolution
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import SCHEMAS, Desk, Source
from deskmetrics.sources.folders import find_current_version
from deskmetrics.sources.stored import read_table, replace_table


class ReportSpec(NamedTuple):
    """A report table definition: its compute function, a SQL control total that consumers can use to verify
    completeness, and the run options it accepts.
    """

    compute: Callable[..., DataFrame]
    control_total: str
    options: tuple[str, ...] = ("as_of",)


def _build_ticket_snapshot(_spark: SparkSession, desk: Desk, folder: str) -> DataFrame:
    with open_pages(desk, folder) as extract:
        return build_snapshot_rows(extract.kept_pages())


REPORTS = {
    "participating_roles": ReportSpec(participating_roles, "count(role_id)"),
    "active_agents": ReportSpec(active_agents, "sum(journal_interactions)"),
    "first_level_resolution": ReportSpec(
        first_level_resolution, "sum(is_escalated)", ("as_of", "ignore_null_defaults")
    ),
    "single_contact_resolution": ReportSpec(
        single_contact_resolution, "sum(is_single_contact_resolution)"
    ),
    "ticket_turnaround": ReportSpec(
        ticket_turnaround,
        "sum(net_turnaround_days)",
        ("as_of", "midnight_is_end_of_day"),
    ),
    "ticket_activities": ReportSpec(
        _build_ticket_snapshot, "count_if(closed_date IS NULL)", ("folder",)
    ),
}


def report_refresh(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    edition: int = 1,
    ignore_null_defaults: bool = False,
    midnight_is_end_of_day: bool = False,
) -> DataFrame:
    """Publish the six report tables for ``as_of`` under ``output`` and return their manifest.

    Input schemas are validated before anything is written. Each table replaces its previous version
    and is tagged with this run's options, so an interrupted run resumes with the missing tables.
    Increment ``edition`` to republish the same date from newer data.
    The extract is loaded as in ``ticket_activities``, with errors logged to ``<output>/page_errors``.
    """
    desk = Desk.open(spark, source)
    desk.check(*(name for name in SCHEMAS if name != "holidays"))
    folder = resolve_output_folder(spark, output)
    tag = f"{as_of:%Y%m%dT%H%M%S%f}_{edition}_{ignore_null_defaults:d}{midnight_is_end_of_day:d}"
    options = {
        "as_of": as_of,
        "folder": folder,
        "ignore_null_defaults": ignore_null_defaults,
        "midnight_is_end_of_day": midnight_is_end_of_day,
    }

    def publish_report(name: str) -> DataFrame:
        if find_current_version(spark, f"{folder}/{name}", tag) is None:
            df = REPORTS[name].compute(
                spark,
                desk,
                **{option: options[option] for option in REPORTS[name].options},
            )
            replace_table(df, folder, name, tag=tag)
        return read_table(spark, folder, name).agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.expr(REPORTS[name].control_total)).alias("control_total"),
            timestamp_ntz_literal(as_of).alias("as_of"),
        )

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish_report), name)
            for name in REPORTS
        ]
    return replace_table(
        reduce(DataFrame.unionByName, (future.result() for future in futures)),
        folder,
        "manifest",
    )
