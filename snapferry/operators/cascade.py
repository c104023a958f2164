"""Cascading deletes along foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from snapferry.functions.values import utc_timestamp_literal
from snapferry.operators.references import flag_valid_refs
from snapferry.runtime import ScratchDir
from snapferry.spec import OnDelete, TableSpec


@dataclass(frozen=True)
class DeleteResult:
    """The result of a delete for one table.

    `remaining` has the table's columns plus `touched`, which is true if a foreign key was set to null.
    `deleted` has the primary key and `deleted_with`: the parent table the delete cascaded from, or null.
    """

    remaining: DataFrame
    deleted: DataFrame


def set_null_on_delete(
    df: DataFrame, spec: TableSpec, deleted_keys: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Apply ON DELETE SET NULL, updating the timestamp of the affected rows and marking them `touched`.

    `deleted_keys` maps table names to their deleted keys. References that were already dangling are left unchanged.
    """
    df = df.withColumn("touched", lit(False))
    for fk in spec.enforced_keys:
        if fk.on_delete is OnDelete.SET_NULL and fk.parent in deleted_keys:
            parent_deleted = col("_hit")
            updates = {
                fk.column: when(~parent_deleted, col(fk.column)),
                "touched": col("touched") | parent_deleted,
            }
            if spec.stamp:
                updates[spec.stamp] = when(
                    parent_deleted, utc_timestamp_literal(now)
                ).otherwise(col(spec.stamp))
            df = (
                flag_valid_refs(df, fk.column, deleted_keys[fk.parent], "_hit")
                .withColumns(updates)
                .drop("_hit")
            )
    return df


def cascade_delete(
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    keys_to_delete: Mapping[str, DataFrame],
    now: datetime,
    scratch: ScratchDir,
) -> dict[str, DeleteResult]:
    """Delete `keys_to_delete` (distinct keys by table name) and cascade to dependent rows at any depth.

    `specs` must list parents before their children. A parent's deleted keys are materialized before its children use
    them, so they are computed only once and Spark can tell whether to broadcast them instead of shuffling the children.
    """
    return cascade_delete_subset(
        specs, lambda spec, _: tables[spec.name], keys_to_delete, now, scratch
    )


def cascade_delete_subset(
    specs: Sequence[TableSpec],
    load_rows: Callable[[TableSpec, Mapping[str, DataFrame]], DataFrame],
    keys_to_delete: Mapping[str, DataFrame],
    now: datetime,
    scratch: ScratchDir,
) -> dict[str, DeleteResult]:
    """Like `cascade_delete`, but operate on a subset of each table.

    `load_rows` takes a table spec and the keys being deleted, by column name. It must return at least the rows that
    contain any of those keys.
    """
    parents = {fk.parent for spec in specs for fk in spec.enforced_keys}
    deleted_keys: dict[str, DataFrame] = {}
    results = {}
    for spec in specs:
        parent_keys = {
            fk.column: deleted_keys[fk.parent]
            for fk in spec.enforced_keys
            if fk.parent in deleted_keys
        }
        df = load_rows(
            spec,
            (
                {**parent_keys, spec.key: keys_to_delete[spec.name]}
                if spec.name in keys_to_delete
                else parent_keys
            ),
        )
        marked = _mark_deleted(df, spec, keys_to_delete.get(spec.name), deleted_keys)
        deleted = marked.filter("_deleted").select(spec.key, "deleted_with")
        if spec.name in parents:
            deleted = scratch.save(deleted)
            deleted_keys[spec.name] = deleted.select(spec.key)
            remaining = df.join(deleted, spec.key, "left_anti")
        else:
            remaining = marked.filter("NOT _deleted")
        remaining = set_null_on_delete(
            remaining.select(*spec.columns), spec, deleted_keys, now
        )
        results[spec.name] = DeleteResult(remaining, deleted)
    return results


def _mark_deleted(
    df: DataFrame,
    spec: TableSpec,
    keys_to_delete: DataFrame | None,
    deleted_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Add `_deleted` and `deleted_with`. A direct delete takes precedence, then the foreign keys in declaration order."""
    causes = [] if keys_to_delete is None else [(spec.key, keys_to_delete, None)]
    for fk in spec.enforced_keys:
        if fk.on_delete is OnDelete.CASCADE and fk.parent in deleted_keys:
            causes.append((fk.column, deleted_keys[fk.parent], fk.parent))

    df = df.selectExpr("*", "false AS _deleted", "string(NULL) AS deleted_with")
    for column, keys, parent in causes:
        first_cause = when(expr("_hit AND NOT _deleted"), lit(parent)).otherwise(
            col("deleted_with")
        )
        updates = {"_deleted": expr("_deleted OR _hit"), "deleted_with": first_cause}
        df = flag_valid_refs(df, column, keys, "_hit").withColumns(updates).drop("_hit")
    return df
