"""Report tests on small inputs with hand-computed expected results. All accounts are synthetic."""

import pytest

from snapferry.catalog import REPORTS
from tests.support import assert_result, make_df
from tests.worlds import ALL_TABLES, NOW, account, device, grant, add_poll_metadata


def make_user_row(user_id, **overrides):
    return {
        "user_id": user_id,
        "company_id": 1,
        "email": f"u{user_id}@example.com",
        "activated": True,
        **overrides,
    }


def make_device_row(unit_id, **overrides):
    return {"unit_id": unit_id, "activated": True, **overrides}


def make_grant_row(grant_id, user_id, unit_id, **overrides):
    defaults = {"permission": 50, "send_sms_alarm": False, "send_email_alarm": False}
    return {
        "id": grant_id,
        "user_id": user_id,
        "unit_id": unit_id,
        **defaults,
        **overrides,
    }


@pytest.fixture
def report(spark):
    """Return a function that runs a report on records keyed by table name. Omitted tables are empty."""

    def run_report(name, **records_by_table):
        return REPORTS[name](
            spark,
            {
                spec.name: make_df(spark, spec, records_by_table.get(spec.name, []))
                for spec in ALL_TABLES
            },
        )

    return run_report


def test_access_report_deduplicates_users_by_activation_then_type_then_id(report):
    duplicate_users = [
        account(1, email="a"),
        account(2, email="A", activated=0, user_type_id=24),
        account(3, email="b", user_type_id=24),
        account(4, email=" b"),
        account(5, email="c", user_type_id=22),
        account(6, email="C"),
    ]
    assert_result(
        report(
            "access_change_report",
            src_user=duplicate_users,
            src_controller=[device(10)],
            src_assignment=[grant(user_id, user_id, 10) for user_id in range(1, 7)],
        ),
        "user_id bigint, unit_id bigint, permission_before smallint, permission_after smallint, change_kind string",
        [(user_id, 10, None, 50, "gained") for user_id in (1, 3, 6)],
    )


def test_access_report_compares_against_highest_existing_permission(report):
    existing_grants = {1: (10, 0), 2: (11, 0), 3: (11, 100), 4: (12, 0), 5: (13, 50)}
    result_df = report(
        "access_change_report",
        src_user=[account(1)],
        src_controller=[device(10), device(11), device(12, activated=0), device(13)],
        src_assignment=[grant(unit_id, 1, unit_id) for unit_id in range(10, 14)],
        tgt_user=[make_user_row(1)],
        tgt_controller=[make_device_row(unit_id) for unit_id in range(10, 14)],
        tgt_assignment=[
            make_grant_row(grant_id, 1, unit_id, permission=permission)
            for grant_id, (unit_id, permission) in existing_grants.items()
        ],
    )
    assert sorted(result_df.collect()) == [
        (1, 10, 0, 50, "raised"),
        (1, 11, 100, 50, "lowered"),
        (1, 12, 0, None, "lost"),
    ]


def test_device_loses_alarm_coverage_when_last_recipient_is_deactivated(report):
    assert_result(
        report(
            "alarm_coverage_changes",
            src_user=[account(1, activated=0), account(2)],
            src_controller=[
                device(10),
                device(11),
                device(12),
                device(13, activated=0),
            ],
            src_assignment=[
                grant(1, 1, 10, send_sms_alarm=1),
                grant(2, 2, 11, send_sms_alarm=1),
                grant(3, 2, 11, send_email_alarm="true"),
                grant(4, 2, 12, send_email_alarm="yes"),
            ],
            tgt_user=[make_user_row(1)],
            tgt_assignment=[
                make_grant_row(unit_id, 1, unit_id, send_sms_alarm=True)
                for unit_id in (10, 11, 13)
            ],
        ),
        "unit_id long, sms_before long, email_before long, sms_after long, email_after long, goes_silent boolean",
        [(10, 1, 0, 0, 0, True), (11, 1, 0, 0, 1, False), (12, 0, 0, 0, 0, False)],
    )


def test_company_reconciliation_requires_matching_source_and_target_keys(report):
    assert_result(
        report(
            "company_reconciliation",
            src_user=[account(1), account(2, company_id=2)],
            src_controller=[device(10, acc_manager_id=1), device(11, acc_manager_id=2)],
            src_assignment=[grant(1, 1, 10)],
            tgt_user=[make_user_row(1), make_user_row(3, company_id=2)],
            tgt_company=[{"company_id": 1}],
            tgt_controller=[make_device_row(10, company_id=1)],
            tgt_assignment=[make_grant_row(1, 1, 99)],
        ),
        "table_name string, company_id long, stored_rows long, expected_rows long, shared_keys long, in_step boolean",
        [
            ("tgt_user", 1, 1, 1, 1, True),
            ("tgt_user", 2, 1, 1, 0, False),
            ("tgt_controller", 1, 1, 1, 1, True),
            ("tgt_controller", None, 0, 1, 0, False),
            ("tgt_assignment", 1, 0, 1, 0, False),
            ("tgt_assignment", None, 1, 0, 0, False),
        ],
    )


def test_grant_change_set_classifies_each_action(report):
    existing_grants = [(1, 1, 10), (2, 9, 10), (3, 1, 11), (4, 9, 11)]
    assert_result(
        report(
            "grant_change_set",
            src_user=[account(1)],
            src_controller=[device(unit_id) for unit_id in range(10, 14)],
            src_assignment=[
                grant(1, 1, 10),
                grant(4, 1, 11),
                grant(5, 1, 12, access_level=0),
                grant(6, 1, 13),
            ],
            tgt_assignment=[
                *(make_grant_row(*row) for row in existing_grants),
                make_grant_row(5, 1, 12, send_sms_alarm=None),
            ],
        ),
        "id bigint, action string, user_id bigint, unit_id bigint, changed_columns array<string>",
        [
            (2, "cascade", 9, 10, []),
            (3, "stale", 1, 11, []),
            (4, "reinsert", 1, 11, ["user_id"]),
            (5, "update", 1, 12, ["permission", "send_sms_alarm"]),
            (6, "insert", 1, 13, []),
        ],
    )


def test_returning_users_reports_drop_reason_from_first_poll_of_gap(report):
    all_users = [account(user_id) for user_id in (1, 2, 3)]
    second_poll_users = [
        account(2, email=" "),
        account(3),
        account(4, email="U3@example.com"),
    ]
    assert_result(
        report(
            "returning_users",
            poll_user=add_poll_metadata(1, all_users)
            + add_poll_metadata(2, second_poll_users)
            + add_poll_metadata(5, [account(3)] * 2)
            + add_poll_metadata(9, all_users),
            tgt_identity=[{"id": "a", "user_id": 1}, {"id": "b", "user_id": 1}],
            tgt_mfa_factor=[{"id": "c", "user_id": 3}],
        ),
        "user_id bigint, left_poll int, back_poll int, reason string, identity_count bigint, factor_count bigint",
        [
            (1, 2, 9, "absent", 2, 0),
            (2, 2, 9, "no_email", 0, 0),
            (3, 2, 5, "duplicate", 0, 1),
        ],
    )


def test_device_with_multiple_access_paths_counts_once_in_total(report):
    assert_result(
        report(
            "user_access_summary",
            tgt_user=[
                make_user_row(1, managed_company_ids=[5, 5, None]),
                make_user_row(2, roles=["super"]),
            ],
            tgt_controller=[
                make_device_row(10, owner_id=1, company_id=5),
                make_device_row(11, company_id=5),
                make_device_row(12),
                make_device_row(13),
            ],
            tgt_assignment=[
                make_grant_row(1, 1, 10),
                make_grant_row(2, 1, 12),
                make_grant_row(3, 1, 99),
            ],
        ),
        "user_id long, granted_units long, owned_units long, managed_units long, total_units long, is_super boolean",
        [(1, 2, 1, 2, 3, False), (2, 0, 0, 0, 0, True)],
    )


def test_sync_blockers_only_reports_values_that_would_be_written(report):
    dropped_duplicate = account(
        1, email=" " * 100 + "u2@example.com", password_hash=None
    )
    assert_result(
        report(
            "sync_blockers",
            src_user=[
                dropped_duplicate,
                account(2),
                account(3, company_id=None, user_name="x" * 100 + "  "),
            ],
            src_controller=[device(10, acc_manager_id=1), device(11, serial_no=2**31)],
        ),
        "table_name string, row_key bigint, column_name string, rule string, measured bigint, allowed bigint",
        [
            ("tgt_user", 3, "company_id", "required", None, None),
            ("tgt_controller", 10, "billing_email", "length", 114, 100),
            ("tgt_controller", 11, "serial_no", "range", 2**31, 2**31 - 1),
        ],
    )


def test_email_handover_is_blocked_by_every_current_holder(report):
    new_emails = {1: "a", 3: "b", 5: "c", 7: "d"}
    current_emails = {2: "a", 3: "a", 4: "b", 6: "c", 7: "c", 5: "d"}
    assert_result(
        report(
            "email_handover_order",
            src_user=[
                account(user_id, email=email) for user_id, email in new_emails.items()
            ],
            tgt_user=[
                make_user_row(user_id, email=email)
                for user_id, email in current_emails.items()
            ],
        ),
        "user_id bigint, blocker_id bigint, wave int, in_ring boolean, chain_id bigint",
        [
            (1, 2, 2, False, 2),
            (3, 4, 1, False, 4),
            (5, 6, None, True, 5),
            (7, 5, None, True, 5),
        ],
    )
