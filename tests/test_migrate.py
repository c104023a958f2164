"""Tests for migration output, validation and persisted state. All accounts are synthetic."""

import pytest

from snapferry.fleet.schema import ASSIGNMENT, TARGET_TABLES
from snapferry.fleet.views import VIEWS
from snapferry.plans.target import reset, create_scratch_target
from snapferry.reports.target_review import target_rule_audit
from snapferry.sources.store import Draft, TableStore
from tests.support import collect_target_state, table
from tests.worlds import NOW, account, device, grant

ACCOUNTS = [
    account(1, production=1, user_name="First"),
    account(2, company_id=30),
    account(3, email=None, company_id=4, production=1, user_name="Ghost"),
]
DEVICES = [
    device(unit_id, acc_manager_id=manager_id)
    for unit_id, manager_id in {10: 1, 11: 9, 12: 3, 13: 2}.items()
]
GRANTS = [grant(5, 1, 10), grant(6, 1, 10), grant(7, 1, 11), grant(8, None, 10)]


@pytest.fixture
def target(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_reset_produces_same_state_for_populated_missing_or_empty_target(
    spark, dataset, target
):
    populated_target = create_scratch_target(spark, dataset("dirty"))
    for store in (populated_target, target, target):
        reset(store)
        version = store.current()
        assert [version.read(spec).schema for spec in TARGET_TABLES] == [
            spec.schema for spec in TARGET_TABLES
        ]
        assert not any(collect_target_state(version.read).values())
        assert version.manifest.views == VIEWS


def test_failed_reset_leaves_target_unchanged(spark, dataset, monkeypatch):
    store = create_scratch_target(spark, dataset("dirty"))
    original_replace = Draft.replace

    def fail_on_grants(draft, spec, df):
        if spec is ASSIGNMENT:
            raise OSError("disk full")
        return original_replace(draft, spec, df)

    initial_manifest = store.current().manifest
    monkeypatch.setattr(Draft, "replace", fail_on_grants)
    with pytest.raises(OSError, match="disk full"):
        reset(store)
    assert store.current().manifest == initial_manifest
