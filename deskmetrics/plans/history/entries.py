"""Parse journal entries to extract the roles, users and tickets they reference."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.codes import (
    HANDLING_ACTIONS,
    PARTICIPANT_ACTIONS,
    ROLE_FRAGMENT_BY_ACTION,
    USER_FRAGMENT_BY_ACTION,
)
from deskmetrics.functions.columns import evaluate_once
from deskmetrics.functions.payloads import extract_fragment_guid, extract_fragment_texts
from deskmetrics.sources.desk import Desk, Source


def action_in(*codes: int) -> Column:
    """Return a predicate that matches entries whose ``action_code`` is in ``codes``."""
    return F.expr(f"action_code IN ({', '.join(map(str, codes))})")


def fragment_number_for_action(fragment_by_action: Mapping[int, int]) -> Column:
    """Map the entry's action code to its fragment number, or null if it is not in ``fragment_by_action``."""
    return F.expr(
        f"CASE action_code {' '.join(f'WHEN {code} THEN {n}' for code, n in fragment_by_action.items())} END"
    )


def with_role_and_user(entries: DataFrame) -> DataFrame:
    """Add the assigned ``role_id`` and the participating ``user_id`` to each entry.

    Either is null if it does not apply to the action or the payload cannot be parsed. Each payload is
    parsed once, and only for actions whose payload references a role or user.
    """
    fragments = F.when(
        action_in(*ROLE_FRAGMENT_BY_ACTION, *USER_FRAGMENT_BY_ACTION),
        extract_fragment_texts("payload"),
    )
    payload_role_id = extract_fragment_guid(
        "_fragments", fragment_number_for_action(ROLE_FRAGMENT_BY_ACTION)
    )
    payload_user_id = extract_fragment_guid(
        "_fragments", fragment_number_for_action(USER_FRAGMENT_BY_ACTION)
    )
    user_id = F.when(action_in(*HANDLING_ACTIONS), F.col("creator_id")).otherwise(
        payload_user_id
    )
    return (
        entries.withColumn("_fragments", evaluate_once(fragments))
        .withColumns({"role_id": payload_role_id, "user_id": user_id})
        .drop("_fragments", "payload")
    )


def journal_fragments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fragment count and the first two fragments as GUIDs for each entry with a payload.

    Malformed XML yields zero fragments, and a fragment that is not a valid GUID yields null.
    """
    entries = Desk.open(spark, source)["ticket_journal"].where(F.isnotnull("payload"))
    return (
        entries.select(
            "entry_id",
            evaluate_once(extract_fragment_texts("payload")).alias("fragments"),
        )
        .select(
            "entry_id",
            F.coalesce(F.array_size("fragments"), F.lit(0)).alias("fragment_count"),
            extract_fragment_guid("fragments", 1).alias("fragment_1"),
            extract_fragment_guid("fragments", 2).alias("fragment_2"),
        )
        .distinct()
    )


def participating_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct users who handled each ticket or had it forwarded to them.

    A null ``user_id`` represents entries with an unknown user.
    """
    entries = Desk.open(spark, source)["ticket_journal"].where(
        action_in(*PARTICIPANT_ACTIONS)
    )
    return with_role_and_user(entries).select("object_id", "user_id").distinct()
