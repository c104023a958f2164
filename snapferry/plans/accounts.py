"""Merge duplicate target accounts that share an email address.

A sync would delete the duplicates along with their grants and logins. Merging first reassigns those records
to the surviving account.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from snapferry.fleet.schema import ASSIGNMENT, TARGET_TABLES, USER, get_user_id_column
from snapferry.fleet.users import with_drop_reasons
from snapferry.functions.values import utc_timestamp_literal
from snapferry.operators.relational import union_with_label, lookup_join
from snapferry.runtime import ScratchDir, run_concurrently
from snapferry.sources.store import Draft, TableStore
from snapferry.spec import TableSpec

MOVED, DELETED = "moved", "deleted"


def merge_accounts(
    target: TableStore, source_users_df: DataFrame, now: datetime
) -> DataFrame:
    """Deduplicate accounts by email using the sync's survivorship rules, and reassign references to the survivor.

    User types come from `source_users_df` because the target does not store them. If a reassigned grant conflicts with
    others for the same device, the latest is kept. All tables are published together, and the job is idempotent.

    Returns the deleted or reassigned rows: table_name, row_key, action, old_user_id and kept_user_id.
    """
    scratch = ScratchDir(target.spark, "merged-accounts")
    with target.draft() as draft:
        user_types_df = source_users_df.select("user_id", "user_type_id")
        accounts_df = with_drop_reasons(
            draft.read(USER)
            .select("user_id", "email", "activated")
            .join(user_types_df, "user_id", "left")
        )
        # Also map survivors to themselves, since their own grants can be superseded by reassigned ones.
        id_mapping_df = accounts_df.filter("survivor_id IS NOT NULL").selectExpr(
            "explode(array(user_id, survivor_id)) AS old_user_id",
            "survivor_id AS kept_user_id",
        )
        merge_table = partial(
            _merge_table, draft, scratch.save(id_mapping_df.distinct()), now, scratch
        )
        change_dfs = run_concurrently(
            target.spark, [partial(merge_table, spec) for spec in TARGET_TABLES]
        )
        if draft.manifest != draft.base.manifest:
            draft.publish()
    return union_with_label(
        "table_name",
        {spec.name: df for spec, df in zip(TARGET_TABLES, change_dfs, strict=True)},
    )


def _merge_table(
    draft: Draft,
    id_mapping_df: DataFrame,
    now: datetime,
    scratch: ScratchDir,
    spec: TableSpec,
) -> DataFrame:
    """Compute a table's changes from its key columns alone, and rewrite the table only if there are any."""
    existing_df = draft.base.read(spec)
    user_id_column = get_user_id_column(spec)
    changes_df, metrics = scratch.save_measured(
        _compute_merge_changes(existing_df, spec, id_mapping_df), rows=count("*")
    )
    if metrics["rows"]:
        updates = {user_id_column: coalesce("kept_user_id", user_id_column)}
        if spec.stamp:
            updates[spec.stamp] = when(
                col("action") == MOVED, utc_timestamp_literal(now)
            ).otherwise(col(spec.stamp))
        retained_df = existing_df.join(changes_df, spec.key, "left").filter(
            f"action IS DISTINCT FROM '{DELETED}'"
        )
        draft.replace(spec, retained_df.withColumns(updates))
    return changes_df.selectExpr(
        f"string({spec.key}) AS row_key", "action", "old_user_id", "kept_user_id"
    )


def _compute_merge_changes(
    existing_df: DataFrame, spec: TableSpec, id_mapping_df: DataFrame
) -> DataFrame:
    mapped_df = lookup_join(
        existing_df.withColumn("old_user_id", col(get_user_id_column(spec))),
        id_mapping_df,
        "old_user_id",
        "inner",
    )
    is_reassigned = col("old_user_id") != col("kept_user_id")
    should_delete = is_reassigned if spec is USER else lit(False)
    if spec is ASSIGNMENT:
        grant_key = ["kept_user_id", "unit_id"]
        latest_df = mapped_df.groupBy(*grant_key).agg(
            when(bool_or(is_reassigned), F.max("id")).alias("latest_id")
        )
        mapped_df = lookup_join(mapped_df, latest_df, grant_key)
        should_delete = col("id") < col("latest_id")
    action = when(should_delete, DELETED).when(is_reassigned, MOVED).alias("action")
    return mapped_df.select(spec.key, action, "old_user_id", "kept_user_id").filter(
        "action IS NOT NULL"
    )
