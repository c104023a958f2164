"""Tests for pre-migration backup and post-migration restore. All accounts and logins are synthetic."""

import json
from datetime import datetime

import pytest

from snapferry.cli import main
from snapferry.fleet.schema import IDENTITY
from snapferry.plans import backup
from snapferry.plans.additions import add_factors
from snapferry.plans.backup import back_up, restore, get_restore_quarantine_spec
from snapferry.plans.target import create_scratch_target
from snapferry.sources import snapshot
from snapferry.sources.snapshot import UnreadableSnapshot
from tests.support import collect_target_state, table
from tests.worlds import NOW, account, write_dataset

EARLIER = datetime(2020, 1, 1)
MIGRATION_DEFAULTS = {
    "email_verified": True,
    "mobile_verified": False,
    "mfa_enabled": False,
    "linked_providers": [],
}
SEED_TABLES = {
    "src_user": [
        account(n, last_update_date=EARLIER, logo="old.png" if n == 1 else None)
        for n in (1, 2, 3)
    ],
    "tgt_user": [
        {
            "user_id": 1,
            "name": "Renamed",
            "email_verified": None,
            "mfa_enabled": True,
            "linked_providers": ["b", "a"],
        },
        {"user_id": 2, **MIGRATION_DEFAULTS},
        {"user_id": 9, **MIGRATION_DEFAULTS},
    ],
    "tgt_identity": [
        {"id": name, "user_id": n, "provider": "b"}
        for name, n in (("i", 1), ("j", 3), ("k", 9))
    ],
    "tgt_mfa_factor": [{"id": "f", "user_id": 1, "updated_at": EARLIER}],
}


def crash(*_args, **_kwargs):
    raise OSError("power cut")


def test_target_is_reset_only_after_backup_completes(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_dataset(tmp_path / "world", SEED_TABLES)
    target = create_scratch_target(spark, data_dir)
    initial_state = collect_target_state(target.current().read)
    migrate_args = ["migrate", "--snapshot", data_dir, "--target", target.root]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(snapshot, "write_measured", crash)
        main([*migrate_args, "--backup", str(tmp_path / "broken")], spark)
    assert target.current().number == 1
    with pytest.raises(UnreadableSnapshot, match="never completed"):
        restore(str(tmp_path / "broken"), target, NOW)

    assert main([*migrate_args, "--backup", str(tmp_path / "backup")], spark) == 0
    assert (
        collect_target_state(
            create_scratch_target(spark, str(tmp_path / "backup")).current().read
        )
        == initial_state
    )
    assert (
        main(
            ["restore", "--backup", str(tmp_path / "backup"), "--target", target.root],
            spark,
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)[IDENTITY.name] == {
        "restored": 2,
        "already_stored": 0,
        "set_aside": 1,
    }
