"""Dry-run reports of what the next sync would change in the target. They reuse its mappings and write nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count_if,
    expr,
    sort_array,
)

from snapferry.fleet import controllers, grants, users
from snapferry.fleet.schema import (
    ASSIGNMENT,
    COMPANY,
    CONTROLLER,
    SOURCE_TABLES,
    SRC_CONTROLLER,
    SRC_USER,
    USER,
)
from snapferry.fleet.violations import find_sync_violations
from snapferry.functions.values import lenient_flag
from snapferry.operators.changes import changed_columns, side_by_side
from snapferry.operators.references import flag_valid_refs, filter_valid_refs
from snapferry.operators.relational import union_with_label, lookup_join, union_all
from snapferry.reports.sync_rules import access_from_source, get_retained_grants
from snapferry.sources.parquet import Tables, read_table, read_tables
from snapferry.spec import TableSpec


def sync_blockers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every value that would cause the sync to be rejected. An empty result means it would commit."""
    return find_sync_violations(*read_tables(spark, tables, SRC_USER, SRC_CONTROLLER))


def user_change_set(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return user inserts, deletes and updates, excluding no-op updates, with the roles gained or lost."""
    source_users, target_users = read_tables(spark, tables, SRC_USER, USER)

    def diff_roles(side: str, other_side: str) -> Column:
        roles, other_roles = (
            coalesce(f"{name}.roles", array()) for name in (side, other_side)
        )
        return sort_array(array_compact(array_except(roles, other_roles)))

    return (
        side_by_side(target_users, users.build_synced_users(source_users), "user_id")
        .select(
            "user_id",
            expr(
                "CASE WHEN NOT in_before THEN 'insert' WHEN NOT in_after THEN 'delete' ELSE 'update' END AS action"
            ),
            changed_columns(sorted(users.SYNCED_COLUMNS)).alias("changed_columns"),
            diff_roles("after", "before").alias("roles_gained"),
            diff_roles("before", "after").alias("roles_lost"),
        )
        .filter("action != 'update' OR size(changed_columns) > 0")
    )


def grant_change_set(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify each pending grant change as a cascade delete, stale delete, reinsert, insert or update."""
    source_users, devices, source_grants, target_grants = read_tables(
        spark, tables, *SOURCE_TABLES, ASSIGNMENT
    )
    parent_ids = users.get_survivor_ids(source_users), devices.select("unit_id")
    action_expr = """
        CASE WHEN NOT in_before THEN 'insert'
             WHEN cascaded THEN IF(in_after, 'reinsert', 'cascade')
             WHEN NOT in_after THEN 'stale'
             WHEN size(changed_columns) > 0 THEN 'update' END AS action"""
    key_exprs = (
        f"IF(in_after, after.{column}, before.{column}) AS {column}"
        for column in grants.GRANT_KEY
    )
    return (
        side_by_side(
            grants.flag_cascade_deletes(target_grants, *parent_ids),
            grants.build_synced_grants(source_grants, *parent_ids),
            "id",
        )
        .withColumn("changed_columns", changed_columns(sorted(grants.SYNCED_COLUMNS)))
        .selectExpr("id", action_expr, *key_exprs, "changed_columns")
        .filter("action IS NOT NULL")
    )


def unique_key_clashes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return incoming rows whose email or user-device pair already exists under a different primary key.

    These conflicts break a row-by-row upsert. `stored_stays` is true when the existing key is also synced, so
    deleting stale rows first would not resolve the conflict.
    """
    source_users, devices, source_grants = read_tables(spark, tables, *SOURCE_TABLES)

    def find_conflicts(spec: TableSpec, incoming: DataFrame) -> DataFrame:
        (unique_columns,) = spec.unique
        existing = read_table(spark, tables, spec).selectExpr(
            *unique_columns, f"{spec.key} AS stored_key"
        )
        matched = lookup_join(
            existing,
            incoming.selectExpr(*unique_columns, f"{spec.key} AS incoming_key"),
            unique_columns,
            "inner",
        )
        conflicts = matched.filter("incoming_key != stored_key").select(
            "incoming_key", "stored_key"
        )
        return flag_valid_refs(
            conflicts, "stored_key", incoming.select(spec.key), "stored_stays"
        )

    return union_with_label(
        "table_name",
        {
            USER.name: find_conflicts(USER, users.deduplicate_users(source_users)),
            ASSIGNMENT.name: find_conflicts(
                ASSIGNMENT, get_retained_grants(source_users, devices, source_grants)
            ),
        },
    )


def _expected_controllers(spark: SparkSession, tables: Tables) -> DataFrame:
    devices, source_users, companies = read_tables(
        spark, tables, SRC_CONTROLLER, SRC_USER, COMPANY
    )
    company_ids = companies.select("company_id")
    return controllers.build_synced_controllers(
        devices, source_users, users.get_survivor_ids(source_users), company_ids
    )


def controller_column_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count, per column, the target devices whose value the next sync would fill, clear or replace."""
    joined = side_by_side(
        read_table(spark, tables, CONTROLLER),
        _expected_controllers(spark, tables),
        "unit_id",
        "inner",
    )
    drift_exprs = ", ".join(
        f"""named_struct(
            'column_name', '{name}',
            'compared', count(*),
            'filled', count_if(before.{name} IS NULL AND after.{name} IS NOT NULL),
            'cleared', count_if(before.{name} IS NOT NULL AND after.{name} IS NULL),
            'replaced', count_if(before.{name} != after.{name}))"""
        for name in controllers.SYNCED_COLUMNS
    )
    return (
        joined.selectExpr(f"array({drift_exprs}) AS drift")
        .selectExpr("inline(drift)")
        .withColumn(
            "drift_share", expr("try_divide(filled + cleared + replaced, compared)")
        )
    )


def access_change_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return user-device pairs whose effective access would be gained, lost, raised or lowered."""
    target_users, devices, target_grants = read_tables(
        spark, tables, USER, CONTROLLER, ASSIGNMENT
    )
    parents = {"user_id": target_users, "unit_id": devices}
    current_access = filter_valid_refs(
        target_grants,
        {key: df.filter("activated").select(key) for key, df in parents.items()},
    )
    sides = {"before": current_access, "after": access_from_source(spark, tables)}
    change_kind_expr = """
        CASE WHEN permission_before IS NULL THEN 'gained'
             WHEN permission_after IS NULL THEN 'lost'
             WHEN permission_after > permission_before THEN 'raised'
             ELSE 'lowered' END"""
    return (
        union_all(
            df.select(*grants.GRANT_KEY, col("permission").alias(side))
            for side, df in sides.items()
        )
        .groupBy(*grants.GRANT_KEY)
        .agg(*(F.max(side).alias(f"permission_{side}") for side in sides))
        .filter("NOT permission_before <=> permission_after")
        .withColumn("change_kind", expr(change_kind_expr))
    )


def alarm_coverage_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count each active device's alarm recipients before and after the sync, and flag devices that lose them all."""
    source_users, devices, source_grants, target_users, target_grants = read_tables(
        spark, tables, *SOURCE_TABLES, USER, ASSIGNMENT
    )
    sides = {
        "before": (target_grants, target_users),
        "after": (
            grants.get_latest_grants(source_grants),
            users.build_synced_users(source_users),
        ),
    }
    subscriptions = union_all(
        filter_valid_refs(
            side_grants.filter("send_sms_alarm OR send_email_alarm"),
            {"user_id": side_users.filter("activated").select("user_id")},
        ).selectExpr(
            "unit_id",
            f"send_sms_alarm AS sms_{side}",
            f"send_email_alarm AS email_{side}",
        )
        for side, (side_grants, side_users) in sides.items()
    )
    channels = subscriptions.columns[1:]
    recipient_counts = subscriptions.groupBy("unit_id").agg(
        *(count_if(channel).alias(channel) for channel in channels)
    )
    return (
        devices.filter(lenient_flag(devices, "activated"))
        .select("unit_id")
        .join(recipient_counts, "unit_id", "left")
        .fillna(0, channels)
        .withColumn(
            "goes_silent",
            expr("sms_before + email_before > 0 AND sms_after + email_after = 0"),
        )
    )


def company_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile users, devices and grants per company by counting stored rows, expected rows and shared keys."""
    source_users, _, source_grants = read_tables(spark, tables, *SOURCE_TABLES)
    target_users, target_devices, target_grants = read_tables(
        spark, tables, USER, CONTROLLER, ASSIGNMENT
    )
    retained_grants = filter_valid_refs(
        grants.get_latest_grants(source_grants),
        {"user_id": users.get_survivor_ids(source_users)},
    )

    def get_keys_by_company(
        side_users: DataFrame,
        side_devices: DataFrame,
        side_grants: DataFrame,
        join_type: str,
    ) -> DataFrame:
        grants_with_company = lookup_join(
            side_grants,
            side_devices.select("unit_id", "company_id"),
            "unit_id",
            join_type,
        )
        table_dfs = (
            (USER, side_users),
            (CONTROLLER, side_devices),
            (ASSIGNMENT, grants_with_company),
        )
        keys_by_table = {
            spec.name: df.selectExpr("company_id", f"{spec.key} AS row_key")
            for spec, df in table_dfs
        }
        return union_with_label("table_name", keys_by_table)

    sides = {
        "stored": get_keys_by_company(
            target_users, target_devices, target_grants, "left"
        ),
        "expected": get_keys_by_company(
            users.deduplicate_users(source_users),
            _expected_controllers(spark, tables),
            retained_grants,
            "inner",
        ),
    }
    return (
        union_with_label("side", sides)
        .groupBy("table_name", "company_id", "row_key")
        .agg(*(F.max(col("side") == side).alias(side) for side in sides))
        .groupBy("table_name", "company_id")
        .agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(expected) AS expected_rows"),
            expr("count_if(stored AND expected) AS shared_keys"),
            expr("every(stored AND expected) AS in_step"),
        )
    )
