"""Tests for late-arriving data, restarts and failure recovery in the streaming services. All accounts are synthetic."""

import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from snapferry.crosscheck import build_crosscheck_sql
from snapferry.fleet.polls import Poll
from snapferry.fleet.schema import (
    POLL_ASSIGNMENT,
    POLL_CONTROLLER,
    POLL_TABLES,
    POLL_USER,
    USER,
)
from snapferry.plans.target import reset, create_scratch_target
from snapferry.sources.files import Journal
from snapferry.sources.snapshot import UnreadableSnapshot
from snapferry.sources.store import Draft, TableStore
from snapferry.streaming import feeds as feed_module
from snapferry.streaming import replays
from snapferry.streaming.devices import ControllerQuarantine, LastSeenControllers
from snapferry.streaming.feeds import GrantChanges, PollViolations, SkippedGrants
from snapferry.streaming.inbox import Inbox
from snapferry.streaming.landing import Landing
from snapferry.streaming.notices import Notice
from snapferry.streaming.run_log import RunLog
from snapferry.streaming.service import PollService
from snapferry.streaming.sync import PollSync, into_store
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    make_df,
    make_source_tables,
)
from tests.worlds import (
    NOW,
    POLL_NUMBERS,
    account,
    device,
    dirty_world,
    grant,
    add_poll_metadata,
    write_rows,
    write_dataset,
)


@pytest.fixture
def target(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "target"))
    reset(store)
    return store


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def run_log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "log"))


def crash(*_args, **_kwargs):
    raise OSError("power cut")


def build_poll_notice(tables, poll_no):
    rows = {
        spec: [row for row in tables[spec.name] if row["poll_no"] == poll_no]
        for spec in POLL_TABLES
    }
    poll = Poll(
        poll_no, max(row["polled_at"] for records in rows.values() for row in records)
    )
    return Notice(
        poll,
        {
            spec.name: len({row[spec.key] for row in records})
            for spec, records in rows.items()
        },
    )


def test_results_are_independent_of_arrival_order_batching_and_restarts(
    spark, dataset, tmp_path, inbox, run_log
):
    tables = dirty_world()
    target = create_scratch_target(spark, dataset("dirty"))
    feed_store = TableStore(spark, str(tmp_path / "feeds"))
    for poll_number in POLL_NUMBERS:
        inbox.announce(build_poll_notice(tables, poll_number))

    # The first delivery completes only the first three polls. The second contains duplicate and out-of-order rows.
    deliveries = [
        (lambda poll_no, key: poll_no <= 4 or key % 2 == 0 or poll_no == 20, 4),
        (lambda poll_no, key: poll_no in (0, 7), 7),
        (lambda poll_no, key: key % 2 == 1, 20),
    ]
    for index, (row_filter, expected_last_poll) in enumerate(deliveries):
        for spec in POLL_TABLES:
            rows = [
                row
                for row in tables[spec.name]
                if row_filter(row["poll_no"], row[spec.key])
            ]
            for part in (0, 1):
                write_rows(
                    tmp_path / f"inbox/{spec.name}.parquet/{index}-{part}.parquet",
                    spec,
                    rows[part::2],
                )
        consumers = [PollSync(into_store(target), run_log, raise_errors=True)]
        consumers += [
            feed_cls(feed_store)
            for feed_cls in (
                PollViolations,
                SkippedGrants,
                GrantChanges,
                ControllerQuarantine,
            )
        ]
        service = PollService(
            inbox, str(tmp_path / "landing"), consumers, files_per_batch=1
        )
        service.run_once()
        LastSeenControllers(feed_store).catch_up(inbox.folder, files_per_batch=1)
        assert {consumer.last_poll() for consumer in consumers} == {expected_last_poll}

    results = {
        replays.continuous_sync: target.current().view("controller_user_permissions"),
        replays.sync_run_log: run_log.attempts(),
        replays.sync_status: run_log.status_history(),
        replays.stream_poll_violations: PollViolations(feed_store).read(),
        replays.stream_skipped_grants: SkippedGrants(feed_store).read(),
        replays.stream_grant_changes: GrantChanges(feed_store).read(),
        replays.stream_controller_quarantine: ControllerQuarantine(
            feed_store
        ).overview(),
        replays.stream_last_seen_controllers: LastSeenControllers(feed_store).read(),
    }
    conn = connect_duckdb(dataset("dirty"))
    for replay, rows in results.items():
        assert to_multiset(rows) == to_multiset(
            conn.sql(build_crosscheck_sql(replay)).fetchall()
        ), replay.__name__
    for spec in POLL_TABLES:
        assert to_multiset(service.landing.read(spec)) == to_multiset(
            conn.sql(f"SELECT DISTINCT * FROM {spec.name}").fetchall()
        )


def test_sync_run_log_persists_devices_and_grants(spark, tmp_path, monkeypatch):
    rows = {
        "poll_user": [account(1)],
        "poll_controller": [device(10)],
        "poll_assignment": [grant(5, 1, 10)],
    }
    data_dir = write_dataset(
        tmp_path,
        {name: add_poll_metadata(1, records) for name, records in rows.items()},
    )
    targets = []
    monkeypatch.setattr(
        replays,
        "into_store",
        lambda target: targets.append(target) or into_store(target),
    )
    assert replays.sync_run_log(spark, data_dir).first().status == "ok"
    assert to_multiset(
        targets[0].current().view("user_controllers").select("user_id", "unit_id")
    ) == to_multiset([(1, 10)])


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    batch_df = make_df(
        spark,
        POLL_USER,
        add_poll_metadata(1, [account(1), account(1), account(2)])
        + add_poll_metadata(2, [account(1)]),
    )
    landing = Landing(spark, str(tmp_path), [POLL_USER])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Journal, "append", crash)
        landing.land_batch(POLL_USER, batch_df, 0)
    for _ in range(2):
        landing.land_batch(POLL_USER, batch_df, 0)
    assert to_multiset(landing.read(POLL_USER)) == to_multiset(batch_df.distinct())
    assert to_multiset(landing.received()) == to_multiset(
        [("poll_user", 1, 3), ("poll_user", 2, 1)]
    )
    assert sorted(path.name for path in (tmp_path / "poll_user").glob("*/")) == [
        "poll_no=1",
        "poll_no=2",
    ]


def test_feed_crash_before_publish_produces_no_duplicates(
    spark, tmp_path, inbox, monkeypatch
):
    feed = GrantChanges(TableStore(spark, str(tmp_path / "feeds")))
    service = PollService(inbox, str(tmp_path / "landing"), [feed])
    inbox.deliver(make_source_tables(spark, grants=[grant(1, 1, 1)]), NOW)
    inbox.deliver(make_source_tables(spark), NOW)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Draft, "publish", crash)
        service.run_once()
    for _ in range(2):
        service.run_once()
    assert to_multiset(feed.read().select("poll_no", "change_kind")) == to_multiset(
        [(1, "insert"), (2, "delete")]
    )


def test_poll_is_applied_and_logged_exactly_once_after_crash_between_publish_and_log(
    spark, tmp_path, inbox, target, run_log, monkeypatch
):
    service = PollService(
        inbox, str(tmp_path / "landing"), [PollSync(into_store(target), run_log)]
    )
    inbox.deliver(make_source_tables(spark, [account(1), account(2)]), NOW)
    service.run_once()
    inbox.deliver(make_source_tables(spark, [account(1)]), NOW + timedelta(minutes=2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RunLog, "finished", crash)
        service.run_once()
    published_version = target.current().number

    service.run_once()
    assert target.current().number == published_version
    assert to_multiset(
        run_log.attempts().select("poll_no", "users_deleted")
    ) == to_multiset([(1, 0), (2, 1)])
    assert run_log.status_history().count() == 4


def test_rows_from_interrupted_delivery_are_not_applied(
    spark, tmp_path, inbox, target, run_log, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Inbox, "announce", crash)
        inbox.deliver(make_source_tables(spark, [account(1)]), NOW)
    inbox.deliver(make_source_tables(spark, [account(2)]), NOW)
    all_arrived_inbox = Inbox(spark, inbox.folder, all_arrived=True)
    PollService(
        all_arrived_inbox,
        str(tmp_path / "landing"),
        [PollSync(into_store(target), run_log)],
    ).run_once()
    assert (
        set(collect_by_key(run_log.attempts()))
        == set(collect_by_key(target.current().read(USER)))
        == {2}
    )


def test_rejects_export_with_missing_table(spark, tmp_path, target, run_log):
    for spec in (POLL_CONTROLLER, POLL_ASSIGNMENT):
        write_rows(tmp_path / f"export/{spec.name}.parquet", spec, [])
    export = Inbox(spark, str(tmp_path / "export"), all_arrived=True)
    with pytest.raises(UnreadableSnapshot, match="lacks poll_user"):
        PollService(
            export, str(tmp_path / "landing"), [PollSync(into_store(target), run_log)]
        ).run_once()


def test_service_starts_immediately_and_stops_gracefully(
    spark, tmp_path, inbox, target, run_log
):
    for user_id in (1, 2):
        inbox.deliver(make_source_tables(spark, [account(user_id)]), NOW)
    sync_started = threading.Event()

    def apply_after_stop_requested(source, poll):
        sync_started.set()
        assert service.stopping.wait(60)
        return into_store(target)(source, poll)

    service = PollService(
        inbox,
        str(tmp_path / "landing"),
        [PollSync(apply_after_stop_requested, run_log)],
    )
    query = service.start()
    try:
        assert sync_started.wait(60)
        assert RunLog(spark, str(tmp_path / "log")).status()["is_running"]
    finally:
        service.stop()
    assert not query.isActive
    assert to_multiset(run_log.attempts().select("poll_no", "status")) == to_multiset(
        [(1, "ok")]
    )


def test_drop_applied_retains_latest_poll_for_change_detection(
    spark, tmp_path, inbox, target
):
    feed = GrantChanges(target)
    service = PollService(inbox, str(tmp_path / "landing"), [feed], drop_applied=True)
    for unit_id in (1, 2, 3):
        inbox.deliver(make_source_tables(spark, grants=[grant(1, 1, unit_id)]), NOW)
        service.run_once()
    assert to_multiset(feed.read().select("poll_no", "change_kind")) == to_multiset(
        [(1, "insert"), (2, "update"), (3, "update")]
    )
    assert set(collect_by_key(service.landing.read(POLL_ASSIGNMENT))) == {3}


def test_landing_zone_rejects_schema_change(tmp_path, inbox, target):
    PollService(inbox, str(tmp_path / "landing"), [SkippedGrants(target)]).run_once()
    with pytest.raises(ValueError, match="other columns"):
        PollService(inbox, str(tmp_path / "landing"), [GrantChanges(target)]).run_once()


def test_incomplete_poll_is_reported_and_can_be_skipped(
    spark, tmp_path, inbox, target, run_log
):
    write_rows(
        tmp_path / "inbox/poll_user.parquet/part.parquet",
        POLL_USER,
        add_poll_metadata(1, [account(1)]),
    )
    inbox.announce(
        Notice(
            Poll(1, NOW), {"poll_user": 3, "poll_controller": 0, "poll_assignment": 0}
        )
    )
    inbox.deliver(make_source_tables(spark, [account(2)]), NOW)
    service = PollService(
        inbox, str(tmp_path / "landing"), [PollSync(into_store(target), run_log)]
    )
    service.run_once()
    status = run_log.status()
    assert (status["held_up"]["awaited_poll"], status["held_up"]["missing_rows"]) == (
        1,
        {"poll_user": 2},
    )
    assert status["sync_count"] == 0

    service.waivers.give_up_poll(1)
    service.run_once()
    assert run_log.status()["held_up"] is None
    assert to_multiset(
        run_log.attempts().select("poll_no", "error_message")
    ) == to_multiset([(1, "the poll was given up"), (2, None)])
    assert set(collect_by_key(target.current().read(USER))) == {2}


def test_corrupt_file_is_reported_and_can_be_skipped(
    spark, tmp_path, inbox, target, run_log
):
    inbox.deliver(make_source_tables(spark, [account(1)]), NOW)
    # This file is intentionally corrupt.
    (corrupt_file := tmp_path / "inbox/poll_user.parquet/cut off.parquet").write_bytes(
        b"not a Parquet file"
    )
    service = PollService(
        inbox, str(tmp_path / "landing"), [PollSync(into_store(target), run_log)]
    )
    with pytest.raises(StreamingQueryException):
        service.run_once()
    status = run_log.status()
    assert (
        "cut%20off.parquet"
        in status["held_up"]["landing_error"]
        == status["last_error_message"]
    )
    assert len(status["last_error_message"]) < 1000

    service.waivers.give_up_file(str(corrupt_file))
    service.run_once()
    assert [
        run_log.status()[field]
        for field in ("held_up", "last_error_message", "sync_count")
    ] == [None, None, 1]


def test_last_seen_batch_reads_only_its_own_poll_partitions(tmp_path, target):
    def ingest_file(name, poll_no, unit_ids):
        rows = add_poll_metadata(
            poll_no, [{"unit_id": unit_id} for unit_id in unit_ids]
        )
        write_rows(
            tmp_path / f"inbox/poll_controller.parquet/{name}.parquet",
            POLL_CONTROLLER,
            rows,
        )
        LastSeenControllers(target).catch_up(str(tmp_path / "inbox"))

    ingest_file("first", 1, [7])
    ingest_file("second", 2, [7])
    (first_poll_file,) = (
        tmp_path / "target/sightings/poll_controller/poll_no=1"
    ).rglob("*.parquet")
    first_poll_file.write_bytes(b"corrupted on purpose, so that opening it fails")
    ingest_file("third", 2, [7, 8])
    assert to_multiset(
        LastSeenControllers(target).read().select("unit_id", "polls_seen")
    ) == to_multiset([(7, 2), (8, 1)])


def test_feed_compacts_output_directories(spark, tmp_path, inbox, target, monkeypatch):
    monkeypatch.setattr(feed_module, "PARTS_PER_JOIN", 2)
    monkeypatch.setattr(GrantChanges, "polls_at_once", 1)
    rows = [
        row
        for poll_no in range(1, 6)
        for row in add_poll_metadata(poll_no, [grant(1, 1, poll_no)])
    ]
    write_rows(tmp_path / "inbox/poll_assignment.parquet", POLL_ASSIGNMENT, rows)
    feed = GrantChanges(target)
    PollService(
        Inbox(spark, inbox.folder, all_arrived=True), str(tmp_path / "landing"), [feed]
    ).run_once()
    assert set(collect_by_key(feed.read())) == {1, 2, 3, 4, 5}
    assert len(target.current().paths(feed.output.name)) == 2
