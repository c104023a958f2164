"""Audit reports on the current state of the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    sha2,
)

from snapferry.fleet.schema import (
    ASSIGNMENT,
    CONTROLLER,
    IDENTITY,
    MFA_FACTOR,
    SRC_CONTROLLER,
    TARGET_TABLES,
    USER,
)
from snapferry.operators.changes import side_by_side
from snapferry.operators.relational import (
    union_with_label,
    matching_labels,
    lookup_join,
    union_all,
)
from snapferry.operators.rules import count_violations_by_rule
from snapferry.operators.survivors import top_n_per_key
from snapferry.sources.parquet import Tables, read_table, read_tables


def target_rule_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the rows that violate each constraint on the six target tables.

    Parquet does not enforce constraints, so run this check on tables written by other tools. It includes
    the company manager foreign key, even when that constraint is disabled.
    """
    target_dfs = {spec.name: read_table(spark, tables, spec) for spec in TARGET_TABLES}
    primary_keys = {
        spec.name: target_dfs[spec.name].select(spec.key).distinct()
        for spec in TARGET_TABLES
    }
    audits = {
        spec.name: count_violations_by_rule(
            spec.fully_enforced(), target_dfs[spec.name], primary_keys
        )
        for spec in TARGET_TABLES
    }
    return union_with_label("table_name", audits)


def user_access_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the devices each user can access through grants, ownership and managed companies.

    Managed devices are pre-aggregated per company to avoid a many-to-many join between a large company's
    managers and its devices. The total is the managed devices plus those granted or owned outside those companies.
    """
    users, devices, grants = read_tables(spark, tables, USER, CONTROLLER, ASSIGNMENT)
    access_by_type = {
        "granted": lookup_join(
            grants, devices.select("unit_id", "company_id"), "unit_id", "inner"
        ),
        "owned": devices.filter("owner_id IS NOT NULL").selectExpr(
            "owner_id AS user_id", "unit_id", "company_id"
        ),
    }
    direct_access = (
        union_with_label("way", access_by_type)
        .groupBy("user_id", "company_id", "unit_id")
        .agg(
            *(
                F.max(col("way") == access_type).alias(access_type)
                for access_type in access_by_type
            )
        )
    )
    fleet_sizes = devices.groupBy("company_id").agg(count("*").alias("fleet_size"))
    managed_companies = users.selectExpr(
        "user_id", "explode(array_distinct(managed_company_ids)) AS company_id"
    )
    counts = (
        union_all(
            [
                direct_access,
                lookup_join(managed_companies, fleet_sizes, "company_id", "inner"),
            ]
        )
        .groupBy("user_id", "company_id")
        .agg(
            count_if("granted").alias("granted"),
            count_if("owned").alias("owned"),
            count("unit_id").alias("held"),
            F.max("fleet_size").alias("managed"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("granted").alias("granted_units"),
            F.sum("owned").alias("owned_units"),
            F.sum("managed").alias("managed_units"),
            F.sum(coalesce("managed", "held")).alias("total_units"),
        )
    )
    is_super = array_contains("roles", "super").eqNullSafe(True).alias("is_super")
    return (
        users.join(counts, "user_id", "left")
        .select(*counts.columns, is_super)
        .fillna(0)
    )


def login_method_consistency(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return users whose login flags, which the sync never updates, disagree with their identities and MFA factors."""
    users, identities, factors = read_tables(spark, tables, USER, IDENTITY, MFA_FACTOR)
    linked_providers = users.selectExpr(
        "user_id", "explode(linked_providers) AS provider", "true AS listed"
    )
    identity_providers = identities.selectExpr("user_id", "provider", "false AS listed")
    provider_flags = (
        union_all([linked_providers.filter("provider IS NOT NULL"), identity_providers])
        .groupBy("user_id", "provider")
        .agg(expr("NOT any(listed) AS unlisted"), expr("every(listed) AS unbacked"))
    )
    usable_factors = factors.filter("is_enabled AND is_verified").select(
        "user_id", "is_primary"
    )
    login_stats = (
        union_all([provider_flags, usable_factors])
        .groupBy("user_id")
        .agg(
            F.max("unlisted").alias("unlisted"),
            F.max("unbacked").alias("unbacked"),
            count("is_primary").alias("usable"),
            count_if("is_primary").alias("primaries"),
        )
    )
    problems = {
        "provider_unlisted": col("unlisted"),
        "provider_unbacked": col("unbacked"),
        "factor_missing": expr("mfa_enabled AND coalesce(usable, 0) = 0"),
        "factor_unused": expr("NOT mfa_enabled AND usable > 0"),
        "primary_count": expr("usable > 0 AND primaries != 1"),
    }
    return users.join(login_stats, "user_id", "left").select(
        "user_id", explode(matching_labels(problems)).alias("problem")
    )


def verification_sample(
    spark: SparkSession, tables: Tables, per_company: int = 5
) -> DataFrame:
    """Return a sample of target devices, stratified by company, for manual verification against the source.

    It selects the rows with the smallest SHA-256 digests of the unit ID, so any tool can reproduce the sample.
    """
    target_devices, source_devices = read_tables(
        spark, tables, CONTROLLER, SRC_CONTROLLER
    )
    id_columns = ("unit_id", "sim_card_no", "system_id")
    digest = sha2(col("unit_id").cast("string"), 256)
    sampled_devices = top_n_per_key(
        target_devices.select("company_id", *id_columns),
        ["company_id"],
        [digest, "unit_id"],
        per_company,
    )
    group_sizes = target_devices.groupBy(col("company_id").alias("group_id")).agg(
        count("*").alias("group_size")
    )
    sample = sampled_devices.join(group_sizes, expr("company_id <=> group_id"))
    return side_by_side(
        sample, source_devices.select(*id_columns), "unit_id", "left"
    ).selectExpr(
        "unit_id",
        "company_id",
        "group_size",
        "in_after AS in_source",
        "(before.sim_card_no = after.sim_card_no AND before.system_id = after.system_id) IS TRUE AS identifiers_match",
    )
