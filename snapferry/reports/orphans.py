"""Reports on orphaned rows (broken foreign keys) and the details needed to repair them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_if, expr, lit

from snapferry.fleet.companies import build_migrated_companies
from snapferry.fleet.controllers import build_migrated_controllers, join_manager
from snapferry.fleet.grants import build_migrated_grants
from snapferry.fleet.schema import (
    COMPANY,
    IDENTITY,
    MFA_FACTOR,
    SOURCE_TABLES,
    SRC_CONTROLLER,
    SRC_USER,
    USER,
)
from snapferry.fleet.users import get_migrated_user_ids
from snapferry.functions.values import lenient_flag, strict_flag
from snapferry.operators.numbering import add_row_numbers
from snapferry.operators.references import (
    flag_valid_refs,
    filter_valid_refs,
    count_orphans,
    orphans,
)
from snapferry.operators.relational import union_with_label, with_child_counts
from snapferry.runtime import ScratchDir, run_concurrently, materialize_parquet
from snapferry.sources.parquet import Tables, read_table, read_tables


def check_foreign_keys(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count orphans for all seven foreign keys, assuming a migration that preserves the application's login tables."""
    users, devices, grants = read_tables(spark, tables, *SOURCE_TABLES)
    target_companies, identities, factors = read_tables(
        spark, tables, COMPANY, IDENTITY, MFA_FACTOR
    )
    user_ids = get_migrated_user_ids(users)
    companies = build_migrated_companies(users, target_companies)
    manager_counts = devices.groupBy("acc_manager_id").agg(count("*").alias("units"))
    device_refs = join_manager(manager_counts, users, "company_id").selectExpr(
        "nullif(acc_manager_id, 0) AS owner_id",
        "nullif(company_id, 0) AS company_id",
        "units",
    )
    orphan_counts = {
        "company.manager_id": count_orphans(companies, "manager_id", user_ids),
        "identity.user_id": count_orphans(identities, "user_id", user_ids),
        "factor.user_id": count_orphans(factors, "user_id", user_ids),
        "controller.owner_id": count_orphans(
            device_refs, "owner_id", user_ids, weight="units"
        ),
        "controller.company_id": count_orphans(
            device_refs, "company_id", companies.select("company_id"), weight="units"
        ),
        "assignment.user_id": count_orphans(grants, "user_id", user_ids),
        "assignment.unit_id": count_orphans(
            grants, "unit_id", devices.select("unit_id")
        ),
    }
    pass_condition = (
        "orphan_rows = 0 AND (null_rows = 0 OR reference_name NOT LIKE 'assignment.%')"
    )
    return union_with_label("reference_name", orphan_counts).withColumn(
        "passed", expr(pass_condition)
    )


def controller_orphans(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Return devices whose owner or company would not be loaded by a migration.

    Each of the two reports is written to its own directory, sorted by `line_no`, under `output` if provided.
    """
    devices, users, target_companies = read_tables(
        spark, tables, SRC_CONTROLLER, SRC_USER, COMPANY
    )
    owner_refs = devices.selectExpr("unit_id", "acc_manager_id AS missing_id").filter(
        "missing_id != 0"
    )
    company_refs = build_migrated_controllers(devices, users).selectExpr(
        "unit_id", "company_id AS missing_id"
    )
    company_ids = build_migrated_companies(users, target_companies).select("company_id")
    reports = {
        "owner": orphans(
            owner_refs, "missing_id", get_migrated_user_ids(users), required=False
        ),
        "company": orphans(company_refs, "missing_id", company_ids, required=False),
    }
    return _union_ordered_reports(spark, reports, "unit_id", output)


def assignment_orphans(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Return grants whose user or device would not be loaded by a migration, with null IDs sorted last.

    Each of the two reports is written to its own directory, sorted by `line_no`, under `output` if provided.
    """
    users, devices, grants = read_tables(spark, tables, *SOURCE_TABLES)
    migrated_grants = build_migrated_grants(grants)
    reports = {
        entity: orphans(
            migrated_grants.selectExpr("id", f"{entity}_id AS missing_id"),
            "missing_id",
            parent_ids,
            required=True,
        )
        for entity, parent_ids in (
            ("user", get_migrated_user_ids(users)),
            ("unit", devices.select("unit_id")),
        )
    }
    return _union_ordered_reports(spark, reports, "id", output)


def _union_ordered_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], key: str, output: str | None
) -> DataFrame:
    output = output or ScratchDir(spark, "orphans").path

    def write_report(name: str) -> tuple[str, DataFrame]:
        numbered = add_row_numbers(
            reports[name], [asc_nulls_last("missing_id"), key], "line_no"
        )
        return name, materialize_parquet(numbered, f"{output}/reference_name={name}")

    return union_with_label(
        "reference_name",
        dict(
            run_concurrently(spark, (partial(write_report, name) for name in reports))
        ),
    )


def company_manager_orphans(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return companies whose manager is not a user. The manager foreign key can be enforced once none remain."""
    companies, users = read_tables(spark, tables, COMPANY, USER)
    return orphans(
        companies.select("company_id", "manager_id"),
        "manager_id",
        users.select("user_id"),
        required=False,
    )


def missing_companies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return companies that have users but no company account. Each needs a manually maintained row."""
    users, devices, target_companies = read_tables(
        spark, tables, SRC_USER, SRC_CONTROLLER, COMPANY
    )
    members = with_child_counts(
        users.filter("company_id != 0"),
        "user_id",
        {"units": devices.select("acc_manager_id")},
    )
    company_stats = members.groupBy("company_id").agg(
        count("*").alias("user_count"),
        count_if(lenient_flag(members, "activated")).alias("active_users"),
        F.sum("units").alias("unit_count"),
        F.max(strict_flag(members, "production")).alias("founded"),
    )
    missing = company_stats.filter("NOT founded").drop("founded")
    return flag_valid_refs(
        missing, "company_id", target_companies.select("company_id"), "hand_kept"
    )


def lookup_listed_managers(
    spark: SparkSession, tables: Tables, listed: DataFrame | None = None
) -> DataFrame:
    """Return the listed managers' source devices, joined to their source accounts, for manual repair.

    `listed` is a single-column DataFrame of user IDs, of any size. It defaults to managers missing from the target.
    """
    devices, users = read_tables(spark, tables, SRC_CONTROLLER, SRC_USER)
    devices = devices.select("unit_id", "acc_manager_id", "system_id", "site_location")
    if listed is None:
        manager_ids = (
            devices.select("acc_manager_id").filter("acc_manager_id != 0").distinct()
        )
        listed = orphans(
            manager_ids,
            "acc_manager_id",
            read_table(spark, tables, USER).select("user_id"),
            required=False,
        )
    else:
        listed = listed.distinct()
    manager_columns = ("in_source", "email", "user_name", "company_id", "activated")
    matched_devices = filter_valid_refs(devices, {"acc_manager_id": listed})
    return join_manager(
        matched_devices, users.withColumn("in_source", lit(True)), *manager_columns
    ).fillna(False, ["in_source"])
