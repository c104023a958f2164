"""Deduplication, filtering and source-to-target mappings for access grants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from snapferry.fleet.schema import NORMAL, READ_ONLY
from snapferry.functions.values import lenient_flag, map_codes, strict_flag
from snapferry.operators.references import flag_valid_refs, filter_valid_refs
from snapferry.operators.relational import map_columns
from snapferry.operators.survivors import latest_per_key

GRANT_KEY = ("user_id", "unit_id")

# Source access level -> target permission. Any other level defaults to normal access.
ACCESS_LEVELS = {0: READ_ONLY, 1: NORMAL}

# The columns that a sync overwrites.
SYNCED_COLUMNS = (*GRANT_KEY, "permission", "send_sms_alarm", "send_email_alarm")


def map_permission(grants: DataFrame, column: str = "access_level") -> Column:
    return map_codes(grants, column, ACCESS_LEVELS, default=NORMAL).cast("smallint")


def map_to_grants(
    grants: DataFrame, parse_flag: Callable[[DataFrame, str], Column] = lenient_flag
) -> DataFrame:
    """Map source rows to the grant schema, without timestamps. By default, parse flags leniently, as a sync does."""
    return map_columns(
        grants,
        {
            "id": "seq_key",
            "user_id": "user_id",
            "unit_id": "unit_id",
            "permission": map_permission(grants),
            "send_sms_alarm": parse_flag(grants, "send_sms_alarm"),
            "send_email_alarm": parse_flag(grants, "send_email_alarm"),
        },
    )


def build_migrated_grants(grants: DataFrame) -> DataFrame:
    """Map every grant for the migration, including orphans and duplicate (user, device) pairs."""
    return map_to_grants(grants, strict_flag)


def get_latest_grants(grants: DataFrame) -> DataFrame:
    """Return the latest grant per (user, device) pair, with the pair's source row count in `copies`."""
    return latest_per_key(
        map_to_grants(grants).dropna(subset=list(GRANT_KEY)), GRANT_KEY, "id"
    )


def build_synced_grants(
    grants: DataFrame, user_ids: DataFrame, unit_ids: DataFrame
) -> DataFrame:
    """Return the grants to sync: the latest for each pair whose user and device both exist.

    All rows of a pair share the same foreign keys, so it is safe to deduplicate before the joins.
    """
    return filter_valid_refs(
        get_latest_grants(grants), {"user_id": user_ids, "unit_id": unit_ids}
    )


def flag_cascade_deletes(
    target_grants: DataFrame, user_ids: DataFrame, unit_ids: DataFrame
) -> DataFrame:
    """Add `cascaded` to stored grants: whether their user or their device is gone."""
    flagged_df = flag_valid_refs(
        flag_valid_refs(target_grants, "user_id", user_ids, "_has_user"),
        "unit_id",
        unit_ids,
        "_has_unit",
    )
    return flagged_df.withColumn(
        "cascaded", ~(col("_has_user") & col("_has_unit"))
    ).drop("_has_user", "_has_unit")
