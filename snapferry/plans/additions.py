"""Append rows and generate their primary keys, as the application's own inserts do."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from snapferry.fleet.grants import GRANT_KEY
from snapferry.fleet.schema import ASSIGNMENT, MFA_FACTOR
from snapferry.operators.merge import apply_defaults
from snapferry.operators.numbering import assign_keys
from snapferry.operators.references import filter_valid_refs
from snapferry.operators.rules import violates_any_rule, build_value_rules
from snapferry.plans.migrate import parent_keys
from snapferry.plans.target import Refused
from snapferry.sources.store import TableStore
from snapferry.spec import TableSpec


def add_grants(target: TableStore, grants_df: DataFrame, now: datetime) -> DataFrame:
    """Grant devices to users. IDs continue from the current maximum, ordered by user and device."""
    return append_missing_rows(target, ASSIGNMENT, grants_df, GRANT_KEY, now)


def add_factors(target: TableStore, factors_df: DataFrame, now: datetime) -> DataFrame:
    """Add MFA factors, skipping types that a user already has. IDs are random UUIDs."""
    return append_missing_rows(
        target, MFA_FACTOR, factors_df, ("user_id", "factor_type"), now
    )


def append_missing_rows(
    target: TableStore,
    spec: TableSpec,
    incoming_df: DataFrame,
    natural_key: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Append one row for each `natural_key` value not yet in the table, and return the new rows.

    New rows get generated keys, and defaults for columns missing from `incoming_df`. Rows with a missing parent
    are skipped; any value rule violation rejects the whole batch. The operation is idempotent.
    """
    with target.draft() as draft:
        existing_df = draft.read(spec)
        parents = parent_keys(draft, spec)
        new_df = incoming_df.dropDuplicates(list(natural_key)).join(
            existing_df.select(*natural_key), list(natural_key), "left_anti"
        )
        new_df = filter_valid_refs(
            new_df, {fk.column: parents[fk.parent] for fk in spec.enforced_keys}
        )
        first_id = draft.next_id(spec) if spec.is_serial else None
        inserts_df = apply_defaults(
            assign_keys(new_df, existing_df, spec, natural_key, first_id), spec, now
        )
        if invalid_count := inserts_df.filter(
            violates_any_rule(build_value_rules(spec.fields))
        ).count():
            raise Refused(f"{invalid_count} new rows break a rule of {spec.name}")
        draft.append(spec, inserts_df)
        if draft.manifest != draft.base.manifest:
            draft.publish()
    return inserts_df
