"""Import the desk's raw database tables, normalizing mixed-case GUIDs and Windows time zone names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.times import to_local
from deskmetrics.plans.business_time.profiles import LEVEL_KEYS, build_schedule_lookup
from deskmetrics.plans.history.roles import get_role_assignments
from deskmetrics.session import resolve_output_folder
from deskmetrics.sources.desk import Desk, Source, normalize_guids
from deskmetrics.sources.stored import read_table, replace_table

IMPORTED_TABLES = (
    "tickets",
    "ticket_journal",
    "ticket_state",
    "support_roles",
    "desk_config",
    "slas",
    "sla_levels",
    "time_profiles",
    "time_zones",
    "shifts",
)


def source_import(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import the ten KPI input tables to ``output`` and return the tickets enriched from the related tables.

    GUIDs are lowercased and ``iana_id`` is derived from ``zone_id``; other columns are unchanged. Unresolved
    time zones are written to ``<output>/quarantined_zones``. Nothing is written unless every input passes
    schema validation. Use :func:`load_imported_desk` to read the result in other jobs.
    """
    raw_desk = Desk.open(spark, source)
    folder = resolve_output_folder(spark, output)
    raw_desk.check(*IMPORTED_TABLES, optional=["iana_id"])
    tables = {name: normalize_guids(raw_desk[name], name) for name in IMPORTED_TABLES}
    zones = tables["time_zones"].withColumn("iana_id", to_iana_zone("zone_id"))
    tables["time_zones"] = zones.dropna(subset="iana_id")
    tables["quarantined_zones"] = zones.where(F.isnull("iana_id")).drop("iana_id")
    for name, df in tables.items():
        replace_table(df, folder, name)
    return _enrich_tickets(load_imported_desk(spark, folder))


def load_imported_desk(spark: SparkSession, folder: str) -> Desk:
    """Load a desk from the tables that :func:`source_import` wrote to ``folder``."""
    return Desk(
        spark, **{name: read_table(spark, folder, name) for name in IMPORTED_TABLES}
    )


def to_iana_zone(zone_col: str) -> Column:
    """Map a Windows time zone to its default IANA zone using the Unicode CLDR data bundled with Spark.

    IANA names pass through unchanged, and unrecognized names yield null.
    """
    mapped_zone = F.reflect(
        F.lit("com.ibm.icu.util.TimeZone"),
        F.lit("getIDForWindowsID"),
        F.concat_ws("", zone_col),
        F.lit("001"),
    )
    iana_names = F.split(
        F.btrim(
            F.reflect(F.lit("java.time.ZoneId"), F.lit("getAvailableZoneIds")),
            F.lit("[]"),
        ),
        ", ",
    )
    return F.try_element_at(
        F.array_intersect(F.array(mapped_zone, zone_col), iana_names), F.lit(1)
    )


def _enrich_tickets(desk: Desk) -> DataFrame:
    journal = desk["ticket_journal"]
    roles = desk["support_roles"]
    entry_counts = journal.groupBy("object_id").agg(
        F.count_distinct("entry_id").alias("entries")
    )
    known_roles = (
        get_role_assignments(journal)
        .select("object_id", "role_id")
        .distinct()
        .join(roles, "role_id", "left_semi")
    )
    role_types = roles.select(
        F.col("role_id").alias("recipient_role_id"), "support_role_type"
    )
    return (
        desk["tickets"]
        .join(
            desk["ticket_state"].select("object_id", "state_code"), "object_id", "left"
        )
        .join(entry_counts, "object_id", "left")
        .join(
            known_roles.groupBy("object_id").agg(F.count("*").alias("known_roles")),
            "object_id",
            "left",
        )
        .join(role_types, "recipient_role_id", "left")
        .join(build_schedule_lookup(desk), LEVEL_KEYS, "left")
        .select(
            "ticket_id",
            "object_id",
            "recipient_role_id",
            "state_code",
            "support_role_type",
            "profile_id",
            to_local("created_at", "zone").alias("created_local"),
            *(F.zeroifnull(name).alias(name) for name in ("entries", "known_roles")),
        )
    )
