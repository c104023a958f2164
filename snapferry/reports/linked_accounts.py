"""Reports on accounts and companies that are linked directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
)

from snapferry.fleet.controllers import join_manager
from snapferry.fleet.schema import SOURCE_TABLES, SRC_USER, USER
from snapferry.fleet.users import SUPER_USER, deduplicate_users
from snapferry.functions.text import normalize_key, phone_key
from snapferry.operators.graph import (
    connected_components,
    resolve_chains,
    compute_tree_heights,
)
from snapferry.operators.relational import lookup_join
from snapferry.operators.rules import find_duplicate_values
from snapferry.operators.similarity import find_one_edit_pairs
from snapferry.runtime import ScratchDir
from snapferry.sources.parquet import Tables, read_table, read_tables


def _with_component(
    df: DataFrame, node_column: str, edges_df: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column`, the smallest node in each row's connected component, which may be the row's own node."""
    components_df = connected_components(edges_df).toDF(node_column, output_column)
    return df.join(components_df, node_column, "left").withColumn(
        output_column, coalesce(output_column, node_column)
    )


def email_handover_order(spark: SparkSession, tables: Tables) -> DataFrame:
    """Order the users whose new email is still held by another account into update batches, and flag cycles.

    Applying the batches in `wave` order never stores a duplicate email. No order resolves a cycle (`in_ring`), such as
    a swap. If several accounts hold an email, the user depends on all of them and `blocker_id` is the lowest id.
    """
    source_df, stored_df = read_tables(spark, tables, SRC_USER, USER)
    holders_df = stored_df.selectExpr("user_id AS blocker_id", "email")
    edges_df = lookup_join(
        holders_df,
        deduplicate_users(source_df).select("user_id", "email"),
        "email",
        "inner",
    )
    edges_df = ScratchDir(spark, "handovers").save(
        edges_df.filter("blocker_id != user_id").select("blocker_id", "user_id")
    )
    heights_df = compute_tree_heights(edges_df)
    blocked_users = edges_df.join(
        heights_df.toDF("blocker_id", "height"), "blocker_id"
    ).groupBy("user_id")
    blocked_users = blocked_users.agg(
        expr("min(blocker_id) AS blocker_id"),
        expr("min(blocker_id) FILTER (WHERE height IS NULL) AS next_in_ring"),
    )
    chain_ends_df = resolve_chains(
        blocked_users.selectExpr("user_id", "coalesce(next_in_ring, blocker_id)")
    )
    return (
        blocked_users.join(heights_df.toDF("user_id", "wave"), "user_id")
        .join(
            chain_ends_df.selectExpr("node AS user_id", "chain_end AS chain_id"),
            "user_id",
        )
        .selectExpr(
            "user_id",
            "blocker_id",
            "int(wave) AS wave",
            "wave IS NULL AS in_ring",
            "chain_id",
        )
    )


def duplicate_account_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign every account to a cluster based on shared emails and phone numbers.

    Each account is linked only to the first account with the same value, so a common value adds one edge per
    account rather than one per pair.
    """
    accounts_df = read_table(spark, tables, SRC_USER).select(
        "user_id",
        nullif(normalize_key(col("email")), lit("")).alias("email"),
        phone_key(col("mobile")).alias("phone"),
    )
    contacts_df = accounts_df.unpivot(
        "user_id", ["email", "phone"], "kind", "value"
    ).filter("value IS NOT NULL")
    duplicates_df = find_duplicate_values(
        contacts_df, ["kind", "value"], "user_id"
    ).select("kind", "value", "first_key")
    edges_df = lookup_join(
        contacts_df, duplicates_df, ["kind", "value"], "inner"
    ).select("user_id", "first_key")
    clustered_df = _with_component(accounts_df, "user_id", edges_df, "cluster_id")
    sizes_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("email").alias("email_count")
    )
    return lookup_join(
        clustered_df.select("user_id", "cluster_id"), sizes_df, "cluster_id", "inner"
    )


def cutover_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign every company to a group. No regular user's grant crosses groups, so each can be migrated separately."""
    users_df, devices_df, grants_df = read_tables(spark, tables, *SOURCE_TABLES)
    members_df = users_df.filter("company_id != 0")
    regular_users_df = members_df.filter(
        ~col("user_type_id").eqNullSafe(SUPER_USER)
    ).select("user_id", "company_id")
    fleets_df = join_manager(devices_df, members_df, "company_id").selectExpr(
        "unit_id", "company_id AS fleet_id"
    )
    edges_df = lookup_join(
        lookup_join(grants_df, regular_users_df, "user_id", "inner"),
        fleets_df,
        "unit_id",
        "inner",
    )
    companies_df = _with_component(
        members_df.groupBy("company_id").count(),
        "company_id",
        edges_df.select("company_id", "fleet_id"),
        "group_id",
    )
    sizes_df = companies_df.groupBy("group_id").agg(
        count("*").alias("group_companies"), F.sum("count").alias("group_users")
    )
    return lookup_join(
        companies_df.select("company_id", "group_id"), sizes_df, "group_id", "inner"
    )


def near_duplicate_emails(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the pairs of accounts that remain after deduplication and whose emails are one edit apart."""
    accounts_df = deduplicate_users(read_table(spark, tables, SRC_USER)).selectExpr(
        "user_id", "email_key AS email", "company_id"
    )
    return find_one_edit_pairs(accounts_df, "user_id", "email").selectExpr(
        "user_id_a",
        "user_id_b",
        "email_a",
        "email_b",
        "(company_id_a = company_id_b AND company_id_a != 0) IS TRUE AS same_company",
    )
