"""Determine which pages of a run to load, and report page errors.

Pagination starts at the first page and stops at the first missing, failed or empty page. The pages before
the stop page are the run's *kept* pages.
"""

from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.columns import differs, evaluate_once
from deskmetrics.functions.json_pages import (
    element_count,
    classify_page_error,
    page_records,
)
from deskmetrics.operators.joins import broadcast_limit
from deskmetrics.operators.ordered import RunningSum, build_ordered_groups
from deskmetrics.operators.skew import find_hot_groups
from deskmetrics.session import checkpoint
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.page_files import read_page_files

OnError = Literal["stop", "skip", "fail"]

PAGE_KEYS = ["run_id", "page_no"]

# Approximate cost of processing one page relative to an ordinary row.
PAGE_WEIGHT = 100


class PageError(RuntimeError):
    """Raised for a failed or missing page when ``on_error`` is ``"fail"``."""


class Extract:
    """A set of extract runs and their landed pages.

    ``on_error`` controls how a failed or missing page is handled: ``"stop"`` ends the run at that page,
    ``"skip"`` continues until the next empty page, and ``"fail"`` raises :class:`PageError`.
    """

    def __init__(
        self,
        runs: DataFrame,
        pages: DataFrame,
        on_error: OnError = "stop",
        first_page: int = 0,
    ):
        if on_error not in ("stop", "skip", "fail"):
            raise ValueError(
                f"on_error must be 'stop', 'skip' or 'fail', not {on_error!r}"
            )
        self.runs = runs
        self.on_error = on_error
        self.first_page = first_page
        run_count, min_run_id, max_run_id = runs.agg(
            F.count("*"), F.min("run_id"), F.max("run_id")
        ).first()
        self._few_runs = run_count <= broadcast_limit(runs.sparkSession)
        self.pages = pages.where(
            F.col("run_id").between(min_run_id, max_run_id)
            & (F.col("page_no") >= first_page)
        )
        if self._few_runs:
            self.pages = self.pages.join(
                F.broadcast(runs.select("run_id")), "run_id", "left_semi"
            )

    @staticmethod
    def open(
        spark: SparkSession, source: Source, on_error: OnError = "stop"
    ) -> "Extract":
        """Create an extract from all runs and pages of a desk."""
        desk = Desk.open(spark, source)
        return Extract(desk["extract_runs"], desk["extract_pages"], on_error)

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per landed or expected page, with its ``elements`` count, ``error`` and number of ``copies``."""
        expected_page_nos = F.sequence(
            "page_no", F.col("page_no") + F.when(F.col("elements") > 0, 1).otherwise(0)
        )
        expected_pages = (
            self._examined()
            .withColumn("content", F.struct("elements", "error"))
            .select(
                "run_id",
                "content",
                F.posexplode(expected_page_nos).alias("ahead", "page_no"),
            )
            .select(
                *PAGE_KEYS,
                F.when(F.col("ahead") == 0, F.col("content")).alias("content"),
            )
        )
        first_pages = self.runs.select(
            "run_id", F.lit(self.first_page).alias("page_no")
        )
        return checkpoint(
            expected_pages.unionByName(first_pages, allowMissingColumns=True)
            .groupBy(*PAGE_KEYS)
            .agg(F.max("content").alias("content"), F.count("content").alias("copies"))
            .select(
                *PAGE_KEYS,
                F.coalesce("content.elements", F.lit(0)).alias("elements"),
                F.when(F.isnull("content"), "missing")
                .otherwise(F.col("content.error"))
                .alias("error"),
                "copies",
            )
        )

    def kept_pages(self, with_copies: bool = False) -> DataFrame:
        """Return the deduplicated kept pages with their content and run columns.

        Callers that reduce the records by key anyway can set ``with_copies`` to avoid the cost of deduplication.
        """
        if self.on_error == "fail" and (
            first_error := self.faults().orderBy(*PAGE_KEYS).first()
        ):
            raise PageError(first_error["message"])
        return (
            self.mark_kept(self._contents(with_copies)).where("is_kept").drop("is_kept")
        )

    def mark_kept(self, pages: DataFrame) -> DataFrame:
        """Inner join pages to their runs and add ``is_kept``, which is true for pages before the run's stop page."""
        is_stop_page = (F.col("elements") == 0) & (
            F.isnull("error") | (self.on_error != "skip")
        )
        stop_pages = (
            self.manifest.where(is_stop_page)
            .groupBy("run_id")
            .agg(F.min("page_no").alias("stop_page"))
        )
        is_kept = F.isnull("stop_page") | (F.col("page_no") < F.col("stop_page"))
        runs = self.runs.join(stop_pages, "run_id", "left")
        return (
            self.join_runs(pages, runs).withColumn("is_kept", is_kept).drop("stop_page")
        )

    def faults(self) -> DataFrame:
        """Return the failed and missing pages, including those after a run's first error."""
        error_pages = self._with_rows_after().where(F.isnotnull("error"))
        return error_pages.select(
            *PAGE_KEYS, "error", "rows_after", format_error_message()
        )

    def metrics(self) -> DataFrame:
        """Return each run's fetched page and row counts, stop reason and unread row count."""
        reason = (
            F.when(F.isnull("error"), "empty")
            .when(F.col("error") == "missing", "missing")
            .otherwise("failed")
        )
        stop_candidate = F.when(
            F.col("elements") == 0,
            F.struct("page_no", "rows_after", reason.alias("reason")),
        )
        return (
            self._with_rows_after()
            .groupBy("run_id", "refreshed_at")
            .agg(
                F.min(stop_candidate).alias("stop"), F.sum("elements").alias("elements")
            )
            .select(
                "run_id",
                (F.col("stop.page_no") - self.first_page)
                .cast("bigint")
                .alias("pages_fetched"),
                (F.col("elements") - F.col("stop.rows_after")).alias("rows_fetched"),
                F.col("stop.reason").alias("stop_reason"),
                F.col("stop.rows_after").alias("rows_unread"),
                F.col("refreshed_at").alias("executed_at"),
            )
        )

    def join_runs(self, df: DataFrame, run_attributes: DataFrame) -> DataFrame:
        """Join rows derived from pages to a narrow table with at most one row per run."""
        if self._few_runs:
            return df.join(F.broadcast(run_attributes), "run_id")
        skewed_runs = find_hot_groups(self.pages, ["run_id"], ["page_no"], PAGE_WEIGHT)
        return (
            build_ordered_groups(df, ["run_id"], ["page_no"], skewed_runs)
            .join(run_attributes)
            .rows
        )

    def _examined(self) -> DataFrame:
        """Return the pages with their ``elements`` count, or an ``error`` if the body is invalid."""
        pages_with_counts = self.pages.withColumn(
            "elements", evaluate_once(element_count("body"))
        )
        return pages_with_counts.withColumn(
            "error", F.when(F.isnull("elements"), classify_page_error("body"))
        )

    def _contents(self, with_copies: bool) -> DataFrame:
        """Return the page bodies, deduplicated unless ``with_copies`` is set.

        Only duplicate pages are shuffled, unless their keys exceed the broadcast limit.
        """
        pages = self.pages.select(*PAGE_KEYS, "body")
        duplicate_keys = self.manifest.where(F.col("copies") > 1).select(*PAGE_KEYS)
        if with_copies or (duplicate_count := duplicate_keys.count()) == 0:
            return pages
        if duplicate_count > broadcast_limit(pages.sparkSession):
            return pages.dropDuplicates(PAGE_KEYS)
        unique_pages, duplicate_pages = (
            pages.join(F.broadcast(duplicate_keys), PAGE_KEYS, how)
            for how in ("left_anti", "left_semi")
        )
        return unique_pages.union(duplicate_pages.dropDuplicates(PAGE_KEYS))

    def _with_rows_after(self) -> DataFrame:
        """Return the manifest of the known runs with ``rows_after``, the element count of the run's later pages."""
        return (
            build_ordered_groups(
                self.manifest.withColumn("backwards", -F.col("page_no")),
                ["run_id"],
                ["backwards"],
            )
            .join(self.runs)
            .scan(rows_from_here=RunningSum("elements"))
            .rows.withColumn("rows_after", F.col("rows_from_here") - F.col("elements"))
        )


class FileExtract(Extract):
    """An extract backed by the page files in ``folder``, each of which is read and parsed only once.

    Its kept pages have a parsed ``records`` column instead of ``body``.
    """

    def __init__(
        self,
        runs: DataFrame,
        folder: str,
        on_error: OnError = "stop",
        first_page: int = 0,
    ):
        parsed = read_page_files(runs, folder).withColumn(
            "records", evaluate_once(page_records("body"))
        )
        error = F.when(F.isnull("records"), classify_page_error("body")).alias("error")
        pages = checkpoint(
            parsed.select(*PAGE_KEYS, "records", error).where(
                F.col("page_no") >= first_page
            )
        )
        super().__init__(runs, pages, on_error, first_page)
        self.pages = pages

    def _examined(self) -> DataFrame:
        return self.pages.withColumn("elements", F.array_size("records"))

    def _contents(self, with_copies: bool) -> DataFrame:
        return self.pages.drop("error")


def format_error_message() -> Column:
    """Format a page's ``error`` as a log message."""
    return F.format_string(
        "Page %d of run %d was not loaded: %s", "page_no", "run_id", "error"
    ).alias("message")


def page_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    """Return every landed page with its record count and whether it precedes its run's stop page."""
    extract = Extract.open(spark, source)
    landed_pages = extract.manifest.where(differs("error", F.lit("missing")))
    return extract.mark_kept(landed_pages).select(*PAGE_KEYS, "elements", "is_kept")


def page_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return every failed or missing page with the number of records on subsequent pages.

    A load treats a run's first error as the end of the run, so this is the only indication of lost records.
    """
    return Extract.open(spark, source).faults()


def load_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's fetched page and row counts, stop reason and unread row count."""
    return Extract.open(spark, source).metrics()
