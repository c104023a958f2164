"""Tests for re-syncing into a small existing target. All accounts are synthetic."""

from datetime import timedelta

import pytest
from snapferry.plans.accounts import merge_accounts
from snapferry.plans.additions import add_factors, add_grants
from snapferry.plans.prune import prune
from snapferry.plans.target import (
    Refused,
    enforce_manager_key,
    register_catalog_views,
    reset,
    create_scratch_target,
)
from tests.support import table
from tests.worlds import NOW, account, device, grant

LATER = NOW + timedelta(minutes=2)
ACCOUNTS = [account(1, production=1, user_name="Firm"), account(2), account(3)]
DEVICES = [device(10, acc_manager_id=1), device(11, acc_manager_id=2)]
GRANTS = [grant(1, 1, 10), grant(2, 2, 10), grant(3, 3, 11)]


def test_enforce_manager_key_rejects_orphaned_references(spark, dataset):
    with pytest.raises(Refused, match="not a user"):
        enforce_manager_key(create_scratch_target(spark, dataset("sf0.01")))
