"""Reports on which snapshot rows the sync rules keep or drop, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from snapferry.fleet.companies import filter_company_accounts
from snapferry.fleet.controllers import join_manager
from snapferry.fleet.grants import (
    GRANT_KEY,
    map_to_grants,
    get_latest_grants,
    build_synced_grants,
)
from snapferry.fleet.schema import (
    ASSIGNMENT,
    COMPANY,
    IDENTITY,
    MFA_FACTOR,
    SOURCE_TABLES,
    SRC_ASSIGNMENT,
    SRC_CONTROLLER,
    SRC_USER,
)
from snapferry.fleet.users import (
    dedup_priority_columns,
    get_survivor_ids,
    build_synced_users,
    with_email_key,
    with_drop_reasons,
)
from snapferry.functions.text import has_text
from snapferry.functions.values import lenient_flag, strict_flag
from snapferry.operators.numbering import next_id
from snapferry.operators.references import (
    flag_valid_refs,
    flag_matching_keys,
    filter_valid_refs,
)
from snapferry.operators.relational import (
    union_with_label,
    matching_labels,
    lookup_join,
    union_all,
)
from snapferry.sources.parquet import Tables, read_table, read_tables


def get_retained_grants(
    users: DataFrame, devices: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the grants retained by a sync of these three source tables."""
    return build_synced_grants(
        grants, get_survivor_ids(users), devices.select("unit_id")
    )


def access_from_source(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the active devices each active user can access under the sync rules, using only source data."""
    users, devices, grants = read_tables(spark, tables, *SOURCE_TABLES)
    active_users = (
        build_synced_users(users)
        .filter("activated")
        .selectExpr("user_id", "name AS user_name", "email AS user_email")
    )
    active_devices = devices.filter(lenient_flag(devices, "activated")).select(
        "unit_id", "system_id", "sim_card_no"
    )
    access = lookup_join(
        lookup_join(get_latest_grants(grants), active_devices, "unit_id", "inner"),
        active_users,
        "user_id",
        "inner",
    )
    return access.select(
        "user_id",
        "user_name",
        "user_email",
        "unit_id",
        "system_id",
        "sim_card_no",
        "permission",
    )


def sync_row_funnel(spark: SparkSession, tables: Tables) -> DataFrame:
    """Break down each source table's row count into skipped, duplicate and kept rows."""
    users, devices, grants = read_tables(spark, tables, *SOURCE_TABLES)

    def count_outcomes(source: DataFrame, retained: DataFrame) -> DataFrame:
        """Count rows by outcome. `copies` in `retained` is the number of source rows each kept row represents."""
        combined = source.selectExpr("bigint(NULL) AS copies").union(
            retained.select("copies")
        )
        return combined.selectExpr(
            "count_if(copies IS NULL) AS source_rows",
            "count_if(copies IS NULL) - coalesce(sum(copies), 0) AS skipped",
            "coalesce(sum(copies), 0) - count(copies) AS duplicates",
            "count(copies) AS kept",
        )

    return union_with_label(
        "table_name",
        {
            SRC_USER.name: count_outcomes(
                users,
                with_email_key(users)
                .groupBy("email_key")
                .agg(count("*").alias("copies")),
            ),
            SRC_CONTROLLER.name: count_outcomes(
                devices, devices.selectExpr("1L AS copies")
            ),
            SRC_ASSIGNMENT.name: count_outcomes(
                grants, get_retained_grants(users, devices, grants)
            ),
        },
    )


def next_free_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the next serial ID for companies and grants, both now and after the next load."""
    users, devices, grants, companies, target_grants = read_tables(
        spark, tables, *SOURCE_TABLES, COMPANY, ASSIGNMENT
    )
    ids_by_table = {
        COMPANY.name: [
            companies.selectExpr("company_id AS stored", "company_id AS loaded"),
            filter_company_accounts(users).selectExpr("company_id AS loaded"),
        ],
        ASSIGNMENT.name: [
            target_grants.selectExpr("id AS stored"),
            get_retained_grants(users, devices, grants).selectExpr("id AS loaded"),
        ],
    }
    agg_exprs = next_id("stored").alias("next_id"), next_id("loaded").alias(
        "next_id_after_load"
    )
    return union_with_label(
        "table_name",
        {name: union_all(dfs).agg(*agg_exprs) for name, dfs in ids_by_table.items()},
    )


def duplicate_email_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each account dropped as a duplicate, with the surviving account and the deciding priority rule."""
    users = with_email_key(read_table(spark, tables, SRC_USER))
    priorities = dedup_priority_columns(users)
    rank = struct(*(priority.alias(name) for name, priority in priorities.items()))
    ranked = users.select("user_id", "email", "email_key", rank.alias("rank"))
    email_groups = ranked.groupBy("email_key").agg(
        F.max("rank").alias("best"), count("*").alias("group_size")
    )
    reason = coalesce(
        *(when(col(f"best.{name}") != col(f"rank.{name}"), name) for name in priorities)
    )
    duplicates = lookup_join(
        ranked, email_groups.filter("group_size > 1"), "email_key", "inner"
    ).filter("user_id != best.id")
    survivor_id = col("best.id").alias("survivor_id")
    return duplicates.select(
        "user_id",
        "email",
        "email_key",
        survivor_id,
        "group_size",
        reason.alias("reason"),
    )


def duplicate_grant_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the retained grant for each duplicated user-device pair, flagging conflicting or lost settings."""
    grants = map_to_grants(read_table(spark, tables, SRC_ASSIGNMENT)).dropna(
        subset=list(GRANT_KEY)
    )
    return (
        grants.groupBy(*GRANT_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("max(id) AS kept_id"),
            expr("max_by(permission, id) AS kept_permission"),
            expr("min(permission) != max(permission) AS permission_conflict"),
            expr("any(send_sms_alarm) AND NOT max_by(send_sms_alarm, id) AS sms_lost"),
            expr(
                "any(send_email_alarm) AND NOT max_by(send_email_alarm, id) AS email_lost"
            ),
        )
        .filter("row_count > 1")
    )


def ownerless_controllers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return devices that the sync leaves without an owner or a company, with the reason."""
    devices, users, companies = read_tables(
        spark, tables, SRC_CONTROLLER, SRC_USER, COMPANY
    )
    managers = flag_valid_refs(
        with_drop_reasons(users),
        "company_id",
        companies.select("company_id"),
        "company_known",
    )
    with_manager = join_manager(
        devices, managers, "company_id", "company_known", "dropped_as", "survivor_id"
    )
    no_manager = col("company_known").isNull()
    owner_reason = (
        when(expr("coalesce(acc_manager_id, 0) = 0"), "unset")
        .when(no_manager, "unknown")
        .otherwise(col("dropped_as"))
    )
    company_reason = (
        when(no_manager, "no_manager")
        .when(expr("coalesce(company_id, 0) = 0"), "unset")
        .when(~col("company_known"), "unknown")
    )
    return with_manager.select(
        "unit_id",
        "acc_manager_id",
        owner_reason.alias("owner_reason"),
        company_reason.alias("company_reason"),
        when(owner_reason == "duplicate", col("survivor_id")).alias("survivor_id"),
    ).filter("owner_reason IS NOT NULL OR company_reason IS NOT NULL")


def grants_lost_to_dedup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the access lost through user deduplication, as grants to add to the surviving account."""
    users, devices, grants = read_tables(spark, tables, *SOURCE_TABLES)
    duplicates = (
        with_drop_reasons(users)
        .filter("survivor_id IS NOT NULL")
        .select("user_id", "survivor_id")
    )
    dropped_grants = (
        lookup_join(map_to_grants(grants), duplicates, "user_id", "inner")
        .groupBy("survivor_id", "unit_id")
        .agg(
            count("*").alias("grant_count"),
            F.max("id").alias("latest_id"),
            max_by("user_id", "id").alias("from_user_id"),
            max_by("permission", "id").alias("permission"),
        )
    )
    existing_pairs = grants.selectExpr("user_id AS survivor_id", "unit_id").distinct()
    missing_grants = lookup_join(
        dropped_grants, existing_pairs, ["survivor_id", "unit_id"], "left_anti"
    )
    return filter_valid_refs(missing_grants, {"unit_id": devices.select("unit_id")})


def lost_login_methods(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return third-party logins and MFA factors the next sync would delete, with any user they could be moved to."""
    users, identities, factors = read_tables(
        spark, tables, SRC_USER, IDENTITY, MFA_FACTOR
    )
    login_methods = union_with_label(
        "kind",
        {
            "identity": identities.selectExpr(
                "id", "user_id", "provider AS method_name"
            ),
            "factor": factors.selectExpr("id", "user_id", "factor_type AS method_name"),
        },
    )
    user_outcomes = with_drop_reasons(users).selectExpr(
        "user_id", "coalesce(dropped_as, 'kept') AS reason", "survivor_id"
    )
    return (
        lookup_join(login_methods, user_outcomes, "user_id")
        .fillna("not_in_source", ["reason"])
        .filter("reason != 'kept'")
    )


def migrate_sync_differences(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return source rows that the migration and the sync handle differently, ignoring timestamps."""
    users, devices, grants = read_tables(spark, tables, *SOURCE_TABLES)

    def explode_differences(
        df: DataFrame, key: str, differences: dict[str, Column]
    ) -> DataFrame:
        return df.select(
            col(key).alias("row_key"),
            explode(matching_labels(differences)).alias("difference"),
        )

    is_retained = col("kept")
    mobile = col("mobile")
    flagged_users = flag_matching_keys(
        users, "user_id", get_survivor_ids(users), "kept"
    )
    user_differences = {
        "dropped": ~is_retained & col("email").isNotNull(),
        "mobile": is_retained & (mobile != "") & ~has_text(mobile),
        "password_hash": is_retained & col("password_hash").isNull(),
    }

    company_ids = read_table(spark, tables, COMPANY).select("company_id")
    managers = flag_valid_refs(
        flagged_users, "company_id", company_ids, "company_known"
    )
    with_manager = join_manager(
        devices, managers, "kept", "company_id", "company_known"
    )
    device_differences = {
        "owner_id": expr("acc_manager_id != 0 AND kept IS NOT TRUE"),
        "company_id": expr("company_id != 0 AND NOT company_known"),
    }

    flagged_grants = flag_matching_keys(
        grants,
        "seq_key",
        get_retained_grants(users, devices, grants).select("id"),
        "kept",
    )
    flag_mismatch = lenient_flag(grants, "send_email_alarm") != strict_flag(
        grants, "send_email_alarm"
    )
    grant_differences = {
        "dropped": ~is_retained,
        "send_email_alarm": is_retained & flag_mismatch,
    }

    return union_with_label(
        "table_name",
        {
            SRC_USER.name: explode_differences(
                flagged_users, "user_id", user_differences
            ),
            SRC_CONTROLLER.name: explode_differences(
                with_manager, "unit_id", device_differences
            ),
            SRC_ASSIGNMENT.name: explode_differences(
                flagged_grants, "seq_key", grant_differences
            ),
        },
    )
