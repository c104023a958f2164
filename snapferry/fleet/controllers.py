"""Source-to-target mappings for devices, including the columns inherited from their manager."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from snapferry.fleet.schema import CONTROLLER
from snapferry.functions.text import split_tags
from snapferry.functions.values import (
    empty_to_null,
    coalesce_timestamps,
    lenient_flag,
    strict_flag,
)
from snapferry.operators.references import flag_matching_keys, nullify_dangling_refs
from snapferry.operators.relational import lookup_join, map_columns

# Target column -> source column. Copied columns are unchanged; optional columns convert 0 and '' to null.
COPIED_COLUMNS = {
    "unit_id": "unit_id",
    "sim_card_no": "sim_card_no",
    "system_id": "system_id",
    "status": "production_status",
    "date_created": "date_created",
    "date_last_updated": "date_last_update",
}
OPTIONAL_COLUMNS = {
    "serial_no": "serial_no",
    "owner_id": "acc_manager_id",
    "firmware_version": "firmware_version",
    "model_type": "controller_model",
    "timezone_id": "linux_time_zone_id",
    "creator": "site_location",
    "bar_code": "barcode",
    "po_number": "cust_po",
    "spare_parts": "serials",
    "notes": "notes",
}
DIRECT_COLUMNS = {**COPIED_COLUMNS, **OPTIONAL_COLUMNS}

# The target's field constraints, under the corresponding source column names.
SOURCE_FIELDS = tuple(
    CONTROLLER[target].renamed(source) for target, source in DIRECT_COLUMNS.items()
)

# The columns that a sync overwrites.
SYNCED_COLUMNS = tuple(
    CONTROLLER.columns_except("unit_id", "date_created", "date_last_updated")
)


def join_manager(
    controllers: DataFrame, users: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Left join `columns` from each device's manager account; they are null if there is no match."""
    join_keys = {"acc_manager_id": "user_id", **{column: column for column in within}}
    salt_columns = [CONTROLLER.key] if CONTROLLER.key in controllers.columns else []
    return lookup_join(
        controllers,
        users.select(*within, "user_id", *columns),
        join_keys,
        spread_by=salt_columns,
    )


def _common_column_mapping(joined_df: DataFrame) -> dict[str, Column | str]:
    """Return the column mapping shared by the migration and the sync."""
    optional_columns = {
        **OPTIONAL_COLUMNS,
        "company_id": "company_id",
        "billing_email": "email",
    }
    return {
        **COPIED_COLUMNS,
        **{
            target: empty_to_null(joined_df, source)
            for target, source in optional_columns.items()
        },
        "tags": split_tags(col("suburb")),
    }


def build_migrated_controllers(controllers: DataFrame, users: DataFrame) -> DataFrame:
    """Map every device for the migration, keeping dangling owner and company references."""
    joined_df = join_manager(controllers, users, "company_id", "email")
    return map_columns(
        joined_df,
        {
            **_common_column_mapping(joined_df),
            "activated": strict_flag(joined_df, "activated"),
        },
    )


def build_synced_controllers(
    controllers: DataFrame,
    users: DataFrame,
    user_ids: DataFrame,
    company_ids: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Map every device for a sync, nulling owner and company references that are not in the given ids.

    A manager missing from `user_ids` still provides the device's company and billing email. If `now` is given, null
    timestamps are filled. Both reference checks depend only on the manager, so they run on the narrow account rows
    and the wide device rows go through a single join.
    """
    managers = nullify_dangling_refs(
        users.select("user_id", "company_id", "email"), "company_id", company_ids
    )
    managers = flag_matching_keys(managers, "user_id", user_ids, "survives")
    joined_df = join_manager(controllers, managers, "company_id", "email", "survives")
    mapping = {
        **_common_column_mapping(joined_df),
        "owner_id": when(col("survives"), empty_to_null(joined_df, "acc_manager_id")),
        "activated": lenient_flag(joined_df, "activated"),
    }
    if now is not None:
        mapping["date_created"] = coalesce_timestamps("date_created", now=now)
        mapping["date_last_updated"] = coalesce_timestamps("date_last_update", now=now)
    return map_columns(joined_df, mapping)
