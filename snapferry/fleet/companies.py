"""Company mappings. The source has no company table, so companies are derived from production-flagged accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapferry.fleet.schema import DEFAULT_LOGO
from snapferry.functions.values import empty_to_default, empty_to_null, strict_flag
from snapferry.operators.relational import map_columns
from snapferry.operators.survivors import top_n_per_key


def filter_company_accounts(users: DataFrame) -> DataFrame:
    """Return the accounts that represent a company, regardless of email or active status."""
    return users.filter(strict_flag(users, "production"))


def select_primary_accounts(users: DataFrame) -> DataFrame:
    """Return the company account with the lowest user_id for each company."""
    return top_n_per_key(filter_company_accounts(users), ["company_id"], ["user_id"])


def map_to_companies(users: DataFrame) -> DataFrame:
    """Map accounts to the company table schema."""
    return map_columns(
        users,
        {
            "company_id": "company_id",
            "company_name": "user_name",
            "manager_id": "user_id",
            "jw_code": empty_to_null(users, "jw_code"),
            "description": "user_name",
            "phone": empty_to_null(users, "mobile"),
            "email": empty_to_null(users, "email"),
            "company_logo": empty_to_default(users, "logo", DEFAULT_LOGO),
            "activated": lit(True),
            "created_at": "date_created",
            "updated_at": "last_update_date",
        },
    )


def build_migrated_companies(
    users: DataFrame, manual_companies: DataFrame | None = None
) -> DataFrame:
    """Build each company from its primary account (origin 'source'), or else from a manual entry (origin 'manual')."""
    companies = map_to_companies(filter_company_accounts(users)).withColumn(
        "origin", lit("source")
    )
    if manual_companies is not None:
        companies = companies.unionByName(
            manual_companies.withColumn("origin", lit("manual"))
        )
    return top_n_per_key(
        companies,
        ["company_id"],
        [col("origin") != "source", "manager_id", "company_name"],
    )
