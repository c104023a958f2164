"""Back up and restore application-written data, which the reset in a new migration would otherwise delete."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from snapferry.fleet.schema import LOGIN_TABLES, TARGET_TABLES, USER
from snapferry.fleet.users import APPLICATION_COLUMNS
from snapferry.functions.values import utc_timestamp_literal
from snapferry.operators.merge import find_new_rows
from snapferry.operators.quarantine import quarantine_of
from snapferry.operators.references import (
    MissingKeys,
    find_dangling,
    drop_dangling,
    count_references,
)
from snapferry.operators.rules import ORPHAN, format_rule_label
from snapferry.runtime import ScratchDir, run_concurrently
from snapferry.sources.snapshot import land_snapshot, open_snapshot
from snapferry.sources.store import Draft, TableStore
from snapferry.spec import TableSpec

log = logging.getLogger(__name__)

RESTORED_TABLES = (USER, *LOGIN_TABLES)
LAST_RESTORE_NOTE = "last_restore"


@dataclass(frozen=True)
class RestoreCounts:
    """Counts of a table's backup rows by outcome: `restored`, `already_stored` or `set_aside` (quarantined)."""

    restored: int
    already_stored: int
    set_aside: int


def back_up(target: TableStore, folder: str) -> dict[str, int]:
    """Copy the current version of all six tables to a new folder and return their row counts.

    The backup is marked complete after the last table is written. It shares no files with the target, and
    `init_from_parquet` can initialize a target from it.
    """
    return land_snapshot(target.spark, target.current().read, TARGET_TABLES, folder)


def get_restore_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine spec for backup rows. The migration's quarantine is separate and unaffected by restores."""
    return replace(quarantine_of(spec), name=f"unrestored_{spec.name}")


def restore(folder: str, target: TableStore, now: datetime) -> dict[str, RestoreCounts]:
    """Restore the stored users' `APPLICATION_COLUMNS`, logins and MFA factors from a complete backup.

    Users are matched by id, and their update timestamp is set only if a value changes. Logins and MFA factors keep
    their ids; those already in the target are unchanged. Rows whose user is missing from the target are quarantined.
    All changes are published atomically, and the restore is idempotent. Returns the counts by table name.
    """
    backup = open_snapshot(target.spark, folder, RESTORED_TABLES)
    with target.draft() as draft, ScratchDir(target.spark, "restore") as scratch:
        stored_ids = draft.keys(USER).withColumn("flag", lit(False))
        ref_counts = count_references(
            stored_ids,
            {name: df.select("user_id") for name, df in backup.items()},
            scratch,
        )

        def restore_table(spec: TableSpec) -> tuple[str, RestoreCounts]:
            backup_df = backup[spec.name]
            reasons = lit([format_rule_label(ORPHAN, "user_id")])
            orphans_df = find_dangling(
                backup_df, {"user_id": ref_counts.missing}
            ).withColumn("reasons", reasons)
            quarantined = draft.replace(get_restore_quarantine_spec(spec), orphans_df)
            if spec is USER:
                restored = _restore_users(draft, backup_df, now, scratch)
            else:
                restored = _restore_logins(draft, spec, backup_df, ref_counts.missing)
            return spec.name, RestoreCounts(
                restored,
                ref_counts.rows[spec.name] - restored - quarantined,
                quarantined,
            )

        outcomes = dict(
            run_concurrently(
                target.spark, [partial(restore_table, spec) for spec in RESTORED_TABLES]
            )
        )
        draft.publish(
            {
                LAST_RESTORE_NOTE: {
                    name: asdict(outcome) for name, outcome in outcomes.items()
                }
            }
        )
    log.info("restored from %s: %s", folder, outcomes)
    return outcomes


def _restore_users(
    draft: Draft, backup_df: DataFrame, now: datetime, scratch: ScratchDir
) -> int:
    """Find changed users by comparing only the application columns, and rewrite the table only if there are any."""
    stored_df = draft.base.read(USER)
    app_struct = struct(*APPLICATION_COLUMNS)
    joined_df = backup_df.select("user_id", app_struct.alias("saved")).join(
        stored_df.select("user_id", app_struct.alias("own")), "user_id"
    )
    changes_df, metrics = scratch.save_measured(
        joined_df.filter("NOT saved <=> own").drop("own"), rows=count("*")
    )
    if metrics["rows"]:
        values = {
            **{column: col("saved")[column] for column in APPLICATION_COLUMNS},
            USER.stamp: utc_timestamp_literal(now),
        }
        is_changed = col("saved").isNotNull()
        columns = {
            column: when(is_changed, value).otherwise(col(column))
            for column, value in values.items()
        }
        draft.replace(
            USER, stored_df.join(changes_df, "user_id", "left").withColumns(columns)
        )
    return metrics["rows"]


def _restore_logins(
    draft: Draft, spec: TableSpec, backup_df: DataFrame, missing_keys: MissingKeys
) -> int:
    valid_df = drop_dangling(backup_df, {"user_id": missing_keys})
    return draft.append(spec, find_new_rows(draft.base.read(spec), valid_df, spec.key))
