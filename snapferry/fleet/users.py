"""Deduplicate user accounts by email and map them to the target schema.

Functions that take a `within` argument process each group of those columns (for example, each poll) independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from snapferry.fleet.schema import DEFAULT_PHONE
from snapferry.functions.text import (
    blank_to_default,
    first_non_empty,
    has_text,
    normalize_key,
)
from snapferry.functions.values import (
    empty_to_default,
    empty_to_null,
    coalesce_timestamps,
    lenient_flag,
    strict_flag,
)
from snapferry.operators.relational import lookup_join, map_columns
from snapferry.operators.survivors import top_n_per_key

# Values of user_type_id that map to a role.
SUPER_USER, MANAGER = 22, 24

# Source columns, in addition to user_id, that determine which accounts survive deduplication.
DEDUP_COLUMNS = ("email", "activated", "user_type_id")

# Columns that a sync overwrites. The application owns the rest.
SYNCED_COLUMNS = (
    "company_id",
    "email",
    "mobile",
    "name",
    "password_hash",
    "roles",
    "managed_company_ids",
    "activated",
    "last_login_time",
)

# Columns initialized by the migration and maintained by the application afterwards.
APPLICATION_COLUMNS = (
    "email_verified",
    "mobile_verified",
    "avatar",
    "mfa_enabled",
    "linked_providers",
)


def with_email_key(users: DataFrame) -> DataFrame:
    """Filter to accounts with a non-blank email and add its lowercased, trimmed form as email_key."""
    return users.filter(has_text(col("email"))).withColumn(
        "email_key", normalize_key(col("email"))
    )


def dedup_priority_columns(users: DataFrame) -> dict[str, Column]:
    """Return the ranking expressions for accounts that share an email, in priority order. Higher values rank first."""
    return {
        "activated": lenient_flag(users, "activated"),
        "type": col("user_type_id").eqNullSafe(MANAGER),
        "id": col("user_id"),
    }


def deduplicate_users(users: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the source row that a sync keeps for each email, with email_key added."""
    order_by = [priority.desc() for priority in dedup_priority_columns(users).values()]
    return top_n_per_key(with_email_key(users), ["email_key", *within], order_by)


def get_survivor_ids(users: DataFrame) -> DataFrame:
    return deduplicate_users(users).select("user_id")


def with_drop_reasons(users: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the dropped_as and survivor_id columns; both are null for accounts that survive deduplication.

    dropped_as is the drop reason, 'no_email' or 'duplicate'. survivor_id is the account kept in place of a duplicate.
    """
    survivors = deduplicate_users(users, within).select(
        *within, "email_key", col("user_id").alias("survivor_id")
    )
    joined = lookup_join(
        users.withColumn("email_key", normalize_key(col("email"))),
        survivors,
        ["email_key", *within],
    )
    is_duplicate = col("survivor_id") != col("user_id")
    return joined.withColumns(
        {
            "dropped_as": when(col("survivor_id").isNull(), "no_email").when(
                is_duplicate, "duplicate"
            ),
            "survivor_id": when(is_duplicate, col("survivor_id")),
        }
    )


def role_columns(users: DataFrame) -> dict[str, Column]:
    """Return expressions for an account's roles (from the first matching rule) and the companies it can manage."""
    is_super = col("user_type_id").eqNullSafe(SUPER_USER)
    is_manager = col("user_type_id").eqNullSafe(MANAGER)
    is_owner = strict_flag(users, "production")
    roles = (
        when(is_super, lit(["super"]))
        .when(is_owner, lit(["manager", "owner"]))
        .when(is_manager, lit(["manager"]))
        .otherwise(lit(["operator"]))
    )
    managed_company_ids = when(
        ~is_super & (is_owner | is_manager), array("company_id")
    ).otherwise(array())
    return {"roles": roles, "managed_company_ids": managed_company_ids}


def _common_column_mapping(users: DataFrame) -> dict[str, Column | str]:
    """Return the column mapping shared by the migration and the sync."""
    return {
        "user_id": "user_id",
        "company_id": "company_id",
        "email": "email",
        "name": first_non_empty(col("user_name"), col("name"), col("email")),
        **role_columns(users),
        "last_login_time": "last_login_time",
    }


def get_migrated_user_ids(users: DataFrame) -> DataFrame:
    return users.filter(col("email").isNotNull()).select("user_id")


def build_migrated_users(users: DataFrame) -> DataFrame:
    """Build migration rows for every account with a non-null email, including blank and duplicate emails."""
    return map_columns(
        users.filter(col("email").isNotNull()),
        {
            **_common_column_mapping(users),
            "email_verified": strict_flag(users, "activated"),
            "mobile": empty_to_default(users, "mobile", DEFAULT_PHONE),
            "mobile_verified": strict_flag(users, "is_phone_verified"),
            "password_hash": empty_to_default(users, "password_hash", ""),
            "avatar": empty_to_null(users, "logo"),
            "activated": strict_flag(users, "activated"),
            "mfa_enabled": strict_flag(users, "requires_two_factor_auth"),
            "created_at": "date_created",
            "updated_at": "last_update_date",
        },
    )


def sync_column_mapping(users: DataFrame) -> dict[str, Column | str]:
    """Return the sync's source-to-target mapping for the primary key and `SYNCED_COLUMNS`."""
    return {
        **_common_column_mapping(users),
        "mobile": blank_to_default(col("mobile"), DEFAULT_PHONE),
        "password_hash": "password_hash",
        "activated": lenient_flag(users, "activated"),
    }


def build_synced_users(
    users: DataFrame, now: datetime | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Build sync rows for the deduplicated accounts. If `now` is given, add initial timestamps for new accounts."""
    mapping = {**{column: column for column in within}, **sync_column_mapping(users)}
    if now is not None:
        mapping["created_at"] = coalesce_timestamps("date_created", now=now)
        mapping["updated_at"] = coalesce_timestamps(
            "last_update_date", "date_created", now=now
        )
    return map_columns(deduplicate_users(users, within), mapping)
