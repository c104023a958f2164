"""Tests for externally populated inboxes: flag type drift, streamed notices and stalled polls. All data is synthetic."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import DoubleType

from snapferry.cli import main
from snapferry.fleet.schema import (
    ASSIGNMENT,
    BIGINT,
    BOOLEAN,
    CONTROLLER,
    POLL_TABLES,
    POLL_USER,
    SYNC_NOTICE,
    TEXT,
    USER,
)
from snapferry.plans.target import reset
from snapferry.sources.store import TableStore
from snapferry.streaming.deadlines import PollTimeouts
from snapferry.streaming.inbox import Inbox
from snapferry.streaming.landing import Landing
from snapferry.streaming.run_log import RunLog
from snapferry.streaming.service import PollService
from snapferry.streaming.sync import PollSync, into_store
from tests.support import to_multiset, collect_by_key
from tests.worlds import NOW, account, device, grant, add_poll_metadata, write_rows


class ServiceHarness:
    """Test harness with an inbox, a target and a run log. Each run uses a new service with a test-controlled clock."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.target = TableStore(spark, str(base_dir / "target"))
        self.run_log = RunLog(spark, str(base_dir / "log"))
        reset(self.target)

    def deliver(self, name, spec, records):
        write_rows(
            self.folder / f"inbox/{spec.name}.parquet/{name}.parquet", spec, records
        )

    def announce(self, name, *notices):
        """Write sync notices, each given as a poll number followed by row counts for the three tables."""
        records = [
            {
                **dict(zip(SYNC_NOTICE.columns[3:], row_counts, strict=True)),
                **add_poll_metadata(poll_no, [{"notice_id": notice_id}])[0],
            }
            for notice_id, (poll_no, *row_counts) in enumerate(notices)
        ]
        self.deliver(name, SYNC_NOTICE, records)

    def service(self, timeout_minutes=None, elapsed_minutes=0):
        clock = lambda: NOW + timedelta(minutes=elapsed_minutes)
        state_dir = str(self.folder / "deadlines")
        return PollService(
            Inbox(self.spark, str(self.folder / "inbox")),
            str(self.folder / "landing"),
            [PollSync(into_store(self.target), self.run_log, raise_errors=True)],
            deadlines=timeout_minutes
            and PollTimeouts(
                self.spark, state_dir, timedelta(minutes=timeout_minutes), clock
            ),
        )

    def outcomes(self):
        return sorted(
            map(tuple, self.run_log.attempts().select("poll_no", "status").collect())
        )


@pytest.fixture
def site(spark, tmp_path):
    return ServiceHarness(spark, tmp_path)


def with_flag_type(spec, flag_type):
    return replace(
        spec,
        fields=tuple(
            replace(field, type=flag_type) if field.is_flag else field
            for field in spec.fields
        ),
    )


def crash(*_args):
    raise OSError("power cut")


def test_polls_with_mixed_flag_types_are_ingested_in_one_batch_and_synced(site):
    flag_encodings = {
        1: (BOOLEAN, True, False),
        2: (BIGINT, 1, 2),
        3: (TEXT, "true", "TRUE"),
    }
    for poll_no, (flag_type, true_value, false_value) in flag_encodings.items():
        # The active account wins deduplication by email, even though the other has the larger id.
        accounts = [
            account(1, activated=true_value, production=true_value),
            account(2, email="U1@example.com", activated=false_value),
        ]
        grants = [
            grant(5, 1, 10, send_sms_alarm=false_value, send_email_alarm=true_value)
        ]
        for spec, records in zip(
            POLL_TABLES, (accounts, [device(10, activated=None)], grants), strict=True
        ):
            site.deliver(
                f"part [{poll_no}]",
                with_flag_type(spec, flag_type),
                add_poll_metadata(poll_no, records),
            )
    site.announce("all", *((poll_no, 2, 1, 1) for poll_no in flag_encodings))
    service = site.service()
    service.run_once()

    assert service.landing.batch_count(POLL_USER) == 1
    for poll_no, (flag_type, *_) in flag_encodings.items():
        version = site.target.version(poll_no + 1)
        roles = ["operator"] if flag_type == TEXT else ["manager", "owner"]
        assert to_multiset(
            version.read(USER).select("user_id", "activated", "roles")
        ) == to_multiset([(1, True, roles)])
        assert to_multiset(version.read(CONTROLLER).select("activated")) == to_multiset(
            [(False,)]
        )
        assert to_multiset(
            version.read(ASSIGNMENT).select("send_sms_alarm", "send_email_alarm")
        ) == to_multiset([(False, True)])


def test_landing_deduplicates_rows_across_flag_types_and_directories(spark, site):
    site.deliver(
        "a/deep",
        with_flag_type(POLL_USER, TEXT),
        add_poll_metadata(7, [account(1, activated="1"), account(2, activated="yes")]),
    )
    site.deliver(
        "b",
        with_flag_type(POLL_USER, DoubleType()),
        add_poll_metadata(7, [account(1, activated=1.0)]),
    )
    site.deliver(
        "poll_no=7/c",
        POLL_USER.only(*POLL_USER.columns[1:]),
        add_poll_metadata(7, [account(1), account(3)]),
    )
    landing = Landing(spark, str(site.folder / "landing"), [POLL_USER])
    landing.catch_up(str(site.folder / "inbox"))
    landed_df = landing.read(POLL_USER).select("poll_no", "user_id", "activated")
    assert to_multiset(landed_df) == to_multiset([(7, 1, 1), (7, 2, 0), (7, 3, 1)])


def test_file_with_missing_column_is_reported_without_timing_out_polls(site):
    site.deliver(
        "narrow",
        POLL_USER.only(*POLL_USER.columns_except("email")),
        add_poll_metadata(1, [account(1)]),
    )
    site.announce("first", (1, 1, 0, 0))
    for elapsed_minutes in (0, 60):
        with pytest.raises(StreamingQueryException):
            site.service(10, elapsed_minutes).run_once()
    assert site.run_log.status()["held_up"]["landing_error"].endswith(
        "narrow.parquet lacks the columns email"
    )
    assert site.outcomes() == []


def test_rejects_notice_with_null_row_count(site):
    site.deliver("first", POLL_USER, add_poll_metadata(1, [account(1)]))
    site.announce("first", (1, 1, 0, 0), (1, None, 0, 0))
    with pytest.raises(StreamingQueryException):
        site.service().run_once()
    assert "sync_notice has nulls" in site.run_log.status()["held_up"]["landing_error"]
    assert site.outcomes() == []


def test_stalled_poll_times_out_across_restarts_and_late_rows_are_ignored(
    site, monkeypatch
):
    site.deliver(
        "first",
        POLL_USER,
        [
            *add_poll_metadata(1, [account(1), account(1), account(1)]),
            *add_poll_metadata(2, [account(2)]),
        ],
    )
    for name in ("first", "repeated"):
        site.announce(name, (1, 1, 0, 0), (1, 1, 1, 0), (2, 1, 0, 0))
    for timeout_minutes, elapsed_minutes in ((None, -600), (10, 0), (10, 9)):
        site.service(timeout_minutes, elapsed_minutes).run_once()
        blocked_status = site.run_log.status()["held_up"]
        assert (blocked_status["awaited_poll"], blocked_status["missing_rows"]) == (
            1,
            {"poll_user": 1, "poll_controller": 1},
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RunLog, "timed_out", crash)
        site.service(10, 11).run_once()
    site.deliver("late", POLL_USER, add_poll_metadata(1, [account(3)]))
    site.deliver("late", POLL_TABLES[1], add_poll_metadata(1, [device(10)]))
    for elapsed_minutes in (12, 13):
        site.service(10, elapsed_minutes).run_once()

    assert site.outcomes() == [(1, "timed_out"), (2, "ok")]
    assert (
        set(collect_by_key(site.target.current().read(USER))) == {2}
        and site.target.current().number == 2
    )
    transitions_df = site.run_log.turns().select(
        "poll_no", "phase", "status", "rows_missing", "sync_count", "last_error_poll"
    )
    expected = [
        (1, "waiting", None, 2, 0, None),
        (1, "ended", "timed_out", 2, 0, 1),
        (2, "ended", "ok", 0, 1, None),
    ]
    assert to_multiset(transitions_df) == to_multiset(expected)
    assert site.run_log.status()["held_up"] is None


def test_cli_applies_wait_limit(spark, site):
    site.announce("first", (1, 1, 0, 0))
    path_args = [
        "--inbox",
        str(site.folder / "inbox"),
        "--target",
        site.target.root,
        "--state",
        str(site.folder),
    ]
    for _ in range(2):
        assert main(["serve", *path_args, "--once", "--wait-limit", "0"], spark) == 0
    assert (
        RunLog(spark, str(site.folder / "run_log")).attempts().first().status
        == "timed_out"
    )


def test_timeouts_are_tracked_per_poll_and_ignore_completed_polls(spark, tmp_path):
    def check_timeouts(elapsed_minutes, incomplete_polls, on_timeout=None):
        timed_out_polls = []
        clock = lambda: NOW + timedelta(minutes=elapsed_minutes)
        PollTimeouts(spark, str(tmp_path), timedelta(minutes=10), clock).watch(
            incomplete_polls, on_timeout or timed_out_polls.append
        )
        return timed_out_polls

    assert check_timeouts(0, [1, 2]) == check_timeouts(8, [2, 3]) == []
    with pytest.raises(StreamingQueryException, match="power cut"):
        check_timeouts(11, [2, 3], crash)
    assert check_timeouts(12, [2, 3]) == [2]
    assert check_timeouts(19, [3]) == [3]


@pytest.mark.parametrize("dies", [True, False])
def test_status_reports_stream_termination_state(site, monkeypatch, dies):
    service = site.service()
    monkeypatch.setattr(
        service, "_tick", lambda _batch_df, batch_id: dies and batch_id == 2 and crash()
    )
    assert site.run_log.status()["stream"] is None
    query = service.start("200 milliseconds")
    try:
        assert site.run_log.status()["stream"]["state"] == "alive"
        deadline = time.monotonic() + 60
        while dies and site.run_log.status()["stream"]["state"] == "alive":
            assert time.monotonic() < deadline
            time.sleep(0.1)
        assert query.isActive != dies
    finally:
        service.stop()
    stream_status = RunLog(site.spark, str(site.folder / "log")).status()["stream"]
    assert stream_status["state"] == ("died" if dies else "stopped")
    assert (
        "OSError: power cut" in stream_status["cause"]
        if dies
        else stream_status["cause"] is None
    )
