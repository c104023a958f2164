"""Detect constraint violations that cause a sync to be rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapferry.fleet import controllers, users
from snapferry.fleet.schema import CONTROLLER, USER
from snapferry.operators.relational import map_columns, union_all
from snapferry.operators.rules import (
    violates_any_rule,
    build_value_rules,
    find_value_violations,
)

# Directly mapped device columns that have a constraint, keyed by target name. Mapping does not affect their validity.
_CONSTRAINED_COLUMNS = {
    target: source
    for target, source in controllers.DIRECT_COLUMNS.items()
    if build_value_rules([CONTROLLER[target]])
}

# Source columns, in addition to the keys, that `find_sync_violations` requires.
CHECKED_DEVICE_COLUMNS = (
    "acc_manager_id",
    *(source for source in _CONSTRAINED_COLUMNS.values() if source != CONTROLLER.key),
)
CHECKED_ACCOUNT_COLUMNS = (
    *users.DEDUP_COLUMNS,
    *(
        "company_id",
        "mobile",
        "user_name",
        "name",
        "password_hash",
        "production",
        "last_login_time",
    ),
)


def flag_invalid_survivors(accounts: DataFrame) -> DataFrame:
    """Return each deduplicated account's ID and a violation flag. Validates first so only narrow rows are shuffled."""
    mapped = map_columns(
        accounts,
        {**users.sync_column_mapping(accounts), "user_type_id": "user_type_id"},
    )
    is_invalid = violates_any_rule(
        build_value_rules(USER[column] for column in users.SYNCED_COLUMNS)
    )
    return users.deduplicate_users(mapped.withColumn("bad", is_invalid)).select(
        "user_id", "bad"
    )


def flag_invalid_devices(devices: DataFrame) -> DataFrame:
    """Return each device's ID and whether any of its directly mapped columns violates a constraint."""
    is_invalid = violates_any_rule(
        build_value_rules(CONTROLLER[column] for column in _CONSTRAINED_COLUMNS)
    )
    return map_columns(devices, _CONSTRAINED_COLUMNS).select(
        "unit_id", is_invalid.alias("bad")
    )


def find_sync_violations(
    accounts: DataFrame, devices: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per mapped value that violates a not-null, length or range constraint of the target.

    Accounts dropped by deduplication are not validated, but their email can still fail as a device's billing email.
    Only the few accounts with such an email are joined to devices; direct device columns are validated without a shuffle.
    """
    billing_field = CONTROLLER["billing_email"]
    invalid_accounts = accounts.withColumnRenamed("email", billing_field.name).filter(
        violates_any_rule(build_value_rules([billing_field]))
    )
    checks = (
        (USER, users.SYNCED_COLUMNS, users.build_synced_users(accounts, within=within)),
        (
            CONTROLLER,
            _CONSTRAINED_COLUMNS,
            map_columns(
                devices,
                {**{column: column for column in within}, **_CONSTRAINED_COLUMNS},
            ),
        ),
        (
            CONTROLLER,
            [billing_field.name],
            controllers.join_manager(
                devices, invalid_accounts, billing_field.name, within=within
            ),
        ),
    )
    return union_all(
        find_value_violations(
            df,
            build_value_rules(spec[column] for column in columns),
            *within,
            lit(spec.name).alias("table_name"),
            col(spec.key).alias("row_key"),
        )
        for spec, columns, df in checks
    )
