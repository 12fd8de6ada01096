"""Journal data quality checks: malformed payloads, export lag and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import ROLE_FRAGMENT_BY_ACTION, USER_FRAGMENT_BY_ACTION
from deskmetrics.functions.columns import evaluate_once
from deskmetrics.functions.payloads import extract_fragment_guid, extract_fragment_texts
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.skew import one_partition_per_core
from deskmetrics.plans.history.entries import action_in, fragment_number_for_action
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import Desk, Source
from deskmetrics.sources.stored import replace_table


def payload_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine entries whose role or user cannot be resolved, which would silently distort the KPIs.

    Writes one row per entry and invalid required field to ``<output>/payload_quarantine``, with the raw payload.
    """
    desk = Desk.open(spark, source)
    required_fields = (
        F.struct(
            F.lit(field).alias("needed"),
            fragment_number_for_action(fragment_by_action).alias("number"),
        )
        for field, fragment_by_action in (
            ("role", ROLE_FRAGMENT_BY_ACTION),
            ("user", USER_FRAGMENT_BY_ACTION),
        )
    )
    reason = (
        F.when(F.isnull("payload") | (F.col("payload") == ""), "no_payload")
        .when(F.isnull("fragments"), "bad_xml")
        .when(F.array_size("fragments") < F.col("number"), "no_fragment")
        .when(F.isnull("guid"), "not_guid")
        .when((F.col("needed") == "role") & F.isnull("role_id"), "unknown_role")
    )
    invalid_entries = (
        desk["ticket_journal"]
        .where(action_in(*ROLE_FRAGMENT_BY_ACTION, *USER_FRAGMENT_BY_ACTION))
        .withColumn("fragments", evaluate_once(extract_fragment_texts("payload")))
        .select("*", F.inline(F.array(*required_fields)))
        .dropna(subset="number")
        .withColumn("guid", extract_fragment_guid("fragments", F.col("number")))
        .join(
            broadcast_if_small(desk["support_roles"]),
            F.col("guid") == F.col("role_id"),
            "left",
        )
        .select(
            "entry_id",
            "needed",
            "object_id",
            "action_code",
            reason.alias("reason"),
            "payload",
        )
        .dropna(subset="reason")
        .distinct()
    )
    return replace_table(
        invalid_entries, resolve_output_folder(spark, output), "payload_quarantine"
    ).drop("payload")


def journal_export_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize late-arriving entries per export date, to size the lookback of an incremental refresh."""
    lag = F.col("exported_at") - F.col("created_at")
    return (
        Desk.open(spark, source)["ticket_journal"]
        .select("entry_id", "created_at", "exported_at")
        .distinct()
        .groupBy(
            F.to_date("exported_at").alias("export_date"),
            F.to_date("created_at").alias("created_date"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_if(lag > F.expr("INTERVAL 1 HOUR")).alias("over_one_hour"),
            F.count_if(lag > F.expr("INTERVAL 24 HOURS")).alias("over_one_day"),
            F.min("created_at").alias("oldest_created_at"),
        )
        .groupBy("export_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("entries", "over_one_hour", "over_one_day")
            ),
            F.count_if(F.col("created_date") < F.col("export_date")).alias(
                "earlier_days_touched"
            ),
            F.min("oldest_created_at").alias("oldest_created_at"),
        )
    )


def journal_heavy_hitters(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return the tickets and users that account for at least ``min_share`` of journal rows, with row counts.

    The first pass uses ``freqItems`` to find a bounded candidate set with no false negatives. The
    second pass computes exact counts for the candidates only, so other ids are never shuffled.
    """
    journal = Desk.open(spark, source)["ticket_journal"]
    id_col_by_kind = {"ticket": "object_id", "user": "creator_id"}
    frequent_items = one_partition_per_core(journal).freqItems(
        list(id_col_by_kind.values()), support=min_share / 2
    )
    candidates = (
        frequent_items.toDF(*id_col_by_kind)
        .unpivot([], list(id_col_by_kind), "kind", "ids")
        .select("kind", F.explode("ids").alias("id"))
    )
    return (
        journal.select(*id_col_by_kind.values())
        .toDF(*id_col_by_kind)
        .unpivot([], list(id_col_by_kind), "kind", "id")
        .join(F.broadcast(candidates), ["kind", "id"])
        .groupBy("kind", "id")
        .agg(F.count("*").alias("estimated_rows"))
        .where(F.try_divide("estimated_rows", F.lit(journal.count())) >= min_share)
    )
