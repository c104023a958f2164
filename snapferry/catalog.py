"""Registry of the reports and dry runs that can be run by name. Each returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from snapferry.plans import rehearsals
from snapferry.reports import (
    linked_accounts,
    models,
    orphans,
    poll_history,
    preflight,
    sizing,
    sync_preview,
    sync_rules,
    target_review,
)
from snapferry.streaming import replays

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


REPORTS = _index_by_name(
    preflight.check_required_values,
    preflight.check_value_limits,
    preflight.check_unique_keys,
    preflight.flag_and_code_audit,
    preflight.source_column_profile,
    preflight.snapshot_totals,
    preflight.company_candidate_conflicts,
    preflight.company_tag_counts,
    orphans.check_foreign_keys,
    orphans.controller_orphans,
    orphans.assignment_orphans,
    orphans.company_manager_orphans,
    orphans.missing_companies,
    orphans.lookup_listed_managers,
    sync_rules.access_from_source,
    sync_rules.sync_row_funnel,
    sync_rules.next_free_ids,
    sync_rules.duplicate_email_report,
    sync_rules.duplicate_grant_conflicts,
    sync_rules.ownerless_controllers,
    sync_rules.grants_lost_to_dedup,
    sync_rules.lost_login_methods,
    sync_rules.migrate_sync_differences,
    sync_preview.sync_blockers,
    sync_preview.user_change_set,
    sync_preview.grant_change_set,
    sync_preview.unique_key_clashes,
    sync_preview.controller_column_drift,
    sync_preview.access_change_report,
    sync_preview.alarm_coverage_changes,
    sync_preview.company_reconciliation,
    target_review.target_rule_audit,
    target_review.user_access_summary,
    target_review.login_method_consistency,
    target_review.verification_sample,
    poll_history.controller_owner_history,
    poll_history.mass_delete_guard,
    poll_history.cursor_missed_changes,
    poll_history.returning_users,
    linked_accounts.email_handover_order,
    linked_accounts.duplicate_account_clusters,
    linked_accounts.cutover_groups,
    linked_accounts.near_duplicate_emails,
    sizing.approx_poll_cardinality,
    sizing.approx_fanout_quantiles,
    sizing.hot_reference_keys,
    models.access_level_model,
    models.duplicate_account_model,
)

DRY_RUNS = _index_by_name(
    rehearsals.reset_target,
    rehearsals.user_full_info,
    rehearsals.controller_user_permissions,
    rehearsals.user_controllers,
    rehearsals.migrate_users,
    rehearsals.migrate_companies,
    rehearsals.migrate_controllers,
    rehearsals.migrate_assignments,
    rehearsals.top_up_companies,
    rehearsals.migrate_all,
    rehearsals.migrate_resume,
    rehearsals.restore_application_data,
    rehearsals.migrate_then_sync,
    rehearsals.sync_users,
    rehearsals.sync_controllers,
    rehearsals.sync_assignments,
    rehearsals.sync_all,
    rehearsals.sync_with_manager_key,
    rehearsals.sync_delete_limit,
    rehearsals.merge_duplicate_accounts,
    rehearsals.cascade_deletes,
    rehearsals.erase_departed_users,
    rehearsals.clear_deleted_references,
    rehearsals.assign_grant_ids,
    replays.continuous_sync,
    replays.sync_run_log,
    replays.sync_status,
    replays.sync_with_stuck_poll,
    replays.stream_poll_landing,
    replays.stream_poll_violations,
    replays.stream_skipped_grants,
    replays.stream_grant_changes,
    replays.stream_controller_quarantine,
    replays.stream_last_seen_controllers,
)
