import json

import pytest

from snapferry.cli import main
from snapferry.sources.store import TableStore
from snapferry.streaming.waivers import SkipLog
from tests.worlds import account, write_dataset


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_cutover_end_to_end(spark, run, dataset, tmp_path, caplog):
    data_dir = dataset("sf0.01")
    path_args = ("--snapshot", data_dir, "--target", tmp_path / "target")
    migrate_args = (
        "migrate",
        *path_args,
        "--hand-kept",
        f"{data_dir}/tgt_company.parquet",
    )

    assert run(*migrate_args, "--violations", tmp_path / "violations") == 1
    assert "the step 'controllers' was refused" in caplog.text
    assert not spark.read.parquet(str(tmp_path / "violations")).isEmpty()
    assert run(*migrate_args, "--resume") == 0
    assert run("--now", "2025-07-01T02:00:00+02:00", "sync", *path_args) == 0

    assert (
        run(
            "report",
            "user_change_set",
            "--tables",
            data_dir,
            *path_args[2:],
            "--output",
            tmp_path / "changes",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "changes")).isEmpty()
    assert (
        run("read", "user_full_info", *path_args[2:], "--output", tmp_path / "users")
        == 0
    )
    timestamps_df = (
        spark.read.parquet(str(tmp_path / "users"))
        .selectExpr("string(updated_at)")
        .distinct()
    )
    assert [row[0] for row in timestamps_df.collect()] == ["2025-07-01 00:00:00"]


def test_rejected_sync_exits_with_error(spark, run, dataset, tmp_path):
    assert run("adopt", "--tables", dataset("dirty"), "--target", tmp_path) == 0
    assert run("sync", "--snapshot", dataset("spoiled"), "--target", tmp_path) == 1
    assert TableStore(spark, str(tmp_path)).current().number == 1


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
@pytest.mark.parametrize("command", [("sync", "--snapshot"), ("adopt", "--tables")])
def test_rejects_tables_with_duplicate_or_null_keys(
    run, tmp_path, caplog, command, keys
):
    devices = [{"unit_id": key} for key in keys]
    data_dir = write_dataset(
        tmp_path / "tables", {"src_controller": devices, "tgt_controller": devices}
    )
    assert run(*command, data_dir, "--target", tmp_path / "target") == 1
    assert f"rows with the key {keys[1]}" in caplog.text


def test_serve_processes_polls_and_status_reports_them(run, dataset, tmp_path, capsys):
    target_dir, inbox_dir, state_dir = (
        tmp_path / name for name in ("target", "inbox", "state")
    )
    assert run("reset", "--target", target_dir) == 0
    assert run("poll", "--snapshot", dataset("dirty"), "--inbox", inbox_dir) == 0
    path_args = ("--inbox", inbox_dir, "--target", target_dir, "--state", state_dir)
    assert run("serve", *path_args, "--feed", "grant-changes", "--once") == 0
    assert run("status", "--state", state_dir) == 0
    assert json.loads(capsys.readouterr().out)["sync_count"] == 1
    assert run("read", "grant_changes", "--target", state_dir / "feeds") == 0
    assert "insert" in capsys.readouterr().out


def test_later_commands_refresh_catalog_views_without_views_option(
    spark, run, dataset, tmp_path
):
    target_args = ("--target", tmp_path / "target")
    assert (
        run("adopt", "--tables", dataset("dirty"), *target_args, "--views-in", "served")
        == 0
    )
    initial_count = spark.table("served.user_full_info").count()
    assert (
        run(
            "merge-accounts",
            "--snapshot",
            dataset("dirty"),
            *target_args,
            "--output",
            tmp_path / "merged",
        )
        == 0
    )
    assert spark.table("served.user_full_info").count() < initial_count
    retained_user_id = spark.table("served.user_full_info").first().user_id
    assert (
        run(
            "prune",
            "--snapshot",
            write_dataset(
                tmp_path / "snapshot", {"src_user": [account(retained_user_id)]}
            ),
            *target_args,
        )
        == 0
    )
    assert [row.user_id for row in spark.table("served.user_full_info").collect()] == [
        retained_user_id
    ]
    assert run("reset", *target_args) == 0
    assert spark.table("served.user_full_info").isEmpty()


def test_give_up_records_polls_and_files_in_skip_log(spark, run, tmp_path):
    assert run("give-up", "--state", tmp_path, "--poll", 0) == 0
    assert (
        run(
            "give-up",
            "--state",
            tmp_path,
            "--file",
            "file:///inbox/poll_user.parquet/a%20b.parquet",
        )
        == 0
    )
    skip_log = SkipLog(spark, str(tmp_path / "waivers"))
    assert (skip_log.polls(), skip_log.files()) == (
        {0},
        ["/inbox/poll_user.parquet/a%20b.parquet"],
    )


def test_manager_lookup_handles_duplicate_ids(spark, run, dataset, tmp_path):
    (tmp_path / "ids.txt").write_text("3\n3\n999\n")
    path_args = (
        "--tables",
        dataset("tidy"),
        "--ids",
        tmp_path / "ids.txt",
        "--output",
        tmp_path / "found",
    )
    assert run("report", "lookup_listed_managers", *path_args) == 0
    assert sorted(
        row.unit_id for row in spark.read.parquet(str(tmp_path / "found")).collect()
    ) == [3, 15]


def test_usage_errors_are_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "migrate",
                "--snapshot",
                "tables",
                "--target-db",
                "database.json",
                "--resume",
            ]
        )
    assert "--set-aside" in capsys.readouterr().err
