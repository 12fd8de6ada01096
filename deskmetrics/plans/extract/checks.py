"""Schema discovery and data quality checks for extract records that would silently load incorrectly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.functions.columns import let
from deskmetrics.functions.json_pages import element_texts, page_records
from deskmetrics.plans.extract.loading import compute_field_stats
from deskmetrics.plans.extract.paging import PAGE_KEYS, Extract
from deskmetrics.plans.extract.records import (
    COLUMN_TO_FIELD,
    ELEMENT_KEYS,
    FIELD_TYPES,
    explode_page_elements,
    typed_column,
)
from deskmetrics.session import checkpoint, resolve_output_folder
from deskmetrics.sources.desk import Source
from deskmetrics.sources.stored import replace_table

IDENTIFYING_FIELDS = ("Id", "Sys-ObjectId")


def discover_fields(spark: SparkSession, source: Source) -> DataFrame:
    """List each saved query's fields in order of first appearance, to help detect schema drift."""
    elements = explode_page_elements(Extract.open(spark, source).kept_pages())
    return (
        compute_field_stats(elements, "data_query_id", "refreshed_at")
        .groupBy("data_query_id", "field")
        .agg(
            F.min(F.struct("refreshed_at", "run_id", "first")).alias("first"),
            F.sum("records").alias("records"),
            F.sum("null_values").alias("null_values"),
        )
        .select(
            "data_query_id",
            "field",
            F.row_number()
            .over(Window.partitionBy("data_query_id").orderBy("first"))
            .alias("ordinal"),
            F.col("first.run_id").alias("first_run_id"),
            "records",
            "null_values",
        )
    )


def validate_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    candidate_fields: Sequence[str] = IDENTIFYING_FIELDS,
) -> DataFrame:
    """Check that each element is a JSON object with any of ``candidate_fields``, and return the first match's value.

    Invalid elements are also written to ``<output>/rejected_records``, with their JSON text and error.
    """

    def is_valid(record: Column) -> Column:
        return record.isNotNull() & F.arrays_overlap(
            F.map_keys(record), F.lit(list(candidate_fields))
        )

    def attach_json_text_if_any_invalid(records: Column) -> Column:
        json_texts = F.when(F.forall(records, is_valid), F.array()).otherwise(
            element_texts("body")
        )
        return F.arrays_zip(records.alias("record"), json_texts.alias("text"))

    record = F.col("element.record")
    json_text = F.col("element.text")
    error = (
        F.when(is_valid(record), None)
        .when(record.isNotNull(), "no_field")
        .when(json_text == "null", "null_record")
        .otherwise("not_object")
    )
    first_present_field = F.coalesce(
        *(
            F.when(F.map_contains_key(record, field), field)
            for field in candidate_fields
        )
    )
    validation_results = checkpoint(
        Extract.open(spark, source)
        .kept_pages()
        .select(
            *PAGE_KEYS,
            F.posexplode(
                let(page_records("body"), attach_json_text_if_any_invalid)
            ).alias("position", "element"),
        )
        .select(
            *ELEMENT_KEYS,
            record[first_present_field].alias("value"),
            error.alias("error"),
            F.when(~is_valid(record), F.array_join(F.map_keys(record), ", ")).alias(
                "available_fields"
            ),
            F.when(~is_valid(record), json_text).alias("json_text"),
        )
    )
    replace_table(
        validation_results.dropna(subset="error").drop("value"),
        resolve_output_folder(spark, output),
        "rejected_records",
    )
    return validation_results.drop("json_text")


def extract_cast_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values, successful casts and failed casts per saved query and non-string field."""
    non_string_fields = {
        name: field
        for name, field in COLUMN_TO_FIELD.items()
        if FIELD_TYPES[field] != "string"
    }

    def count_cast_results(name: str, field: str) -> Column:
        present_count = F.count(F.col("record")[field])
        converted_count = F.count(typed_column(name))
        return F.struct(
            F.lit(field).alias("field"),
            (F.count("*") - present_count).alias("absent"),
            converted_count.alias("converted"),
            (present_count - converted_count).alias("failed"),
        )

    return (
        explode_page_elements(
            Extract.open(spark, source).kept_pages(), list(non_string_fields.values())
        )
        .dropna(subset="record")
        .groupBy("data_query_id")
        .agg(
            F.array(
                *(
                    count_cast_results(name, field)
                    for name, field in non_string_fields.items()
                )
            ).alias("fields")
        )
        .select("data_query_id", F.inline("fields"))
    )
