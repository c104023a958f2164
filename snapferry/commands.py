"""Handlers for the CLI subcommands. A rejected job raises `Refused`."""

from __future__ import annotations

import json
import signal
import threading
from argparse import Namespace
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapferry.catalog import DRY_RUNS, REPORTS
from snapferry.fleet.schema import (
    POLL_TABLES,
    SOURCE_TABLES,
    SRC_CONTROLLER,
    SRC_USER,
    TARGET_BY_NAME,
    TARGET_TABLES,
)
from snapferry.operators.quarantine import quarantine_of
from snapferry.plans import accounts, additions, backup, database
from snapferry.plans import target as targets
from snapferry.plans.migrate import FAILED, STEPS, Migration
from snapferry.plans.prune import erase_users, partition_by_user
from snapferry.plans.prune import prune as prune_target
from snapferry.plans.resume import load_repairs, resume
from snapferry.plans.sync import sync as sync_target
from snapferry.plans.target import Refused
from snapferry.reports.preflight import snapshot_totals
from snapferry.runtime import ScratchDir, utc_now
from snapferry.sources.jdbc import Database, read_database_table
from snapferry.sources.parquet import has_table
from snapferry.sources.snapshot import open_snapshot, validate_primary_keys
from snapferry.sources.store import TableStore
from snapferry.spec import TableSpec
from snapferry.streaming.deadlines import PollTimeouts
from snapferry.streaming.devices import ControllerQuarantine
from snapferry.streaming.feeds import GrantChanges, PollViolations, SkippedGrants
from snapferry.streaming.inbox import Inbox
from snapferry.streaming.run_log import RunLog
from snapferry.streaming.service import PollService, Service
from snapferry.streaming.sync import (
    DatabaseSync,
    PollSync,
    make_database_applier,
    into_store,
)
from snapferry.streaming.waivers import SkipLog

FEEDS = {
    "violations": PollViolations,
    "skipped-grants": SkippedGrants,
    "grant-changes": GrantChanges,
    "controller-quarantine": ControllerQuarantine,
}


def reset(spark: SparkSession, options: Namespace) -> None:
    """Drop the target's tables and views and recreate them empty."""
    if options.target_db:
        database.reset_database(spark, Database.from_file(options.target_db))
    else:
        targets.reset(_open_store(spark, options))


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Initialize a target from six existing Parquet tables, without copying or modifying them."""
    validate_primary_keys(
        open_snapshot(spark, options.tables, TARGET_TABLES), TARGET_TABLES
    )
    targets.init_from_parquet(_open_store(spark, options), options.tables)


def extract(spark: SparkSession, options: Namespace) -> None:
    """Read the source database once and write it as a snapshot."""
    database.extract_source(
        spark, Database.from_file(options.source_db), options.snapshot
    )


def verify(spark: SparkSession, options: Namespace) -> None:
    """Check that every value in a snapshot matches the source database."""
    source_db = Database.from_file(options.source_db)
    source = {
        spec.name: read_database_table(spark, source_db, spec) for spec in SOURCE_TABLES
    }
    totals = snapshot_totals(
        spark, source, open_snapshot(spark, options.snapshot, SOURCE_TABLES)
    ).collect()
    if mismatched_tables := sorted(
        row.table_name for row in totals if not row.landed_equal
    ):
        raise Refused(
            f"the snapshot differs from the database in {', '.join(mismatched_tables)}"
        )


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Reset the target and load users, companies, devices and grants, stopping at the first failed step."""
    steps = {step.name: step for step in STEPS}
    manual_companies = (
        spark.read.parquet(options.hand_kept) if options.hand_kept else None
    )
    quarantine_store = (
        TableStore(spark, options.set_aside) if options.set_aside else None
    )
    with _source(
        spark, options, steps[options.step].reads if options.step else SOURCE_TABLES
    ) as source:
        if options.backup:
            back_up(spark, options)
        if not options.step and not options.resume:
            reset(spark, options)
        with _open_target(spark, options, quarantine_store) as target:
            migration = Migration(
                source, target, _resolve_now(options), manual_companies
            )
            if options.step:
                outcomes = [migration.load(steps[options.step])]
            else:
                outcomes = [] if options.resume else migration.load_all()
            if options.resume or quarantine_store:
                outcomes = resume(migration)
            if quarantine_store and options.target:
                targets.copy_tables(
                    target.current(),
                    [quarantine_of(step.table) for step in STEPS],
                    quarantine_store,
                )
            failed = next(
                (outcome for outcome in outcomes if outcome.status == FAILED), None
            )
            if failed:
                _write_or_show(
                    target.current().read(steps[failed.step_name].report),
                    options.violations,
                )
    if failed:
        raise Refused(f"the step '{failed.step_name}' was refused: {failed.violations}")


def back_up(spark: SparkSession, options: Namespace) -> None:
    """Copy the target's six tables to a new directory."""
    with _open_target(spark, options) as target:
        backup.back_up(target, options.backup)


def restore(spark: SparkSession, options: Namespace) -> None:
    """Restore logins, factors and application columns from a backup after a new migration. Print the counts as JSON."""
    with _open_target(spark, options) as target:
        outcomes = backup.restore(options.backup, target, _resolve_now(options))
        if options.set_aside:
            quarantine_specs = [
                backup.get_restore_quarantine_spec(spec)
                for spec in backup.RESTORED_TABLES
            ]
            targets.copy_tables(
                target.current(), quarantine_specs, TableStore(spark, options.set_aside)
            )
    print(
        json.dumps(
            {name: asdict(outcome) for name, outcome in outcomes.items()}, indent=2
        )
    )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Upsert corrected rows into a table and remove them from its quarantine."""
    with _open_target(spark, options) as target:
        load_repairs(
            target,
            TARGET_BY_NAME[options.table],
            spark.read.parquet(options.rows),
            _resolve_now(options),
        )


def sync(spark: SparkSession, options: Namespace) -> None:
    """Apply one full snapshot to the target, atomically across all tables."""
    sync_kwargs = {
        "max_delete_share": options.max_delete_share,
        "manager_key": options.manager_key,
    }
    with _source(spark, options) as source:
        if options.target_db:
            outcome = database.sync_database(
                source,
                Database.from_file(options.target_db),
                _resolve_now(options),
                **sync_kwargs,
            )
        else:
            outcome = sync_target(
                source,
                _open_store(spark, options),
                _resolve_now(options),
                **sync_kwargs,
            )
    if outcome.breaks_rules:
        raise Refused(f"{outcome.error}; the report sync_blockers names the rows")
    if not outcome.committed:
        raise Refused(
            f"{outcome.error}; the reports user_change_set and grant_change_set show what would go"
        )


def serve(spark: SparkSession, options: Namespace) -> None:
    """Sync immediately and then on an interval. On SIGTERM or SIGINT, finish the current run and exit."""
    run_log = RunLog(spark, f"{options.state}/run_log")
    if options.target_db:
        applier = make_database_applier(
            Database.from_file(options.target_db), options.max_delete_share
        )
    else:
        applier = into_store(
            _open_store(spark, options), options.max_delete_share, shadow=options.shadow
        )

    if options.source_db:
        service = DatabaseSync(
            spark, Database.from_file(options.source_db), applier, run_log
        )
    else:
        feed_store = TableStore(spark, f"{options.state}/feeds", options.keep_versions)
        consumers = [
            PollSync(applier, run_log),
            *(FEEDS[name](feed_store) for name in options.feed),
        ]
        inbox = Inbox(spark, options.inbox, all_arrived=options.all_arrived)
        timeout = options.wait_limit
        service = PollService(
            inbox,
            f"{options.state}/landing",
            consumers,
            drop_applied=options.drop_applied,
            waivers=_open_waivers(spark, options),
            deadlines=(
                None
                if timeout is None
                else PollTimeouts(spark, f"{options.state}/deadlines", timeout)
            ),
        )

    if options.once or options.all_arrived:
        service.run_once()
    else:
        _serve_until_signalled(service, options.interval)


def status(spark: SparkSession, options: Namespace) -> None:
    """Print the service's health as JSON."""
    print(json.dumps(RunLog(spark, f"{options.state}/run_log").status(), indent=2))


def give_up(spark: SparkSession, options: Namespace) -> None:
    """Skip a permanently incomplete poll or an unreadable file so that the service can continue."""
    if options.file:
        _open_waivers(spark, options).give_up_file(options.file)
    else:
        _open_waivers(spark, options).give_up_poll(options.poll)


def poll(spark: SparkSession, options: Namespace) -> None:
    """Write one full snapshot of the source to an inbox."""
    with _source(spark, options) as source:
        Inbox(spark, options.inbox).deliver(source, _resolve_now(options))


def prune(spark: SparkSession, options: Namespace) -> None:
    """Delete users and devices that are no longer in the source, cascading to dependent rows."""
    with _source(spark, options, [SRC_USER, SRC_CONTROLLER]) as source, _open_target(
        spark, options
    ) as target:
        prune_target(source, target, _resolve_now(options))


def erase(spark: SparkSession, options: Namespace) -> None:
    """Delete the listed users with their grants, logins and factors, and set the owner of their devices to null."""
    with _open_target(spark, options) as target:
        erase_users(_read_user_ids(spark, options), target, _resolve_now(options))


def partition(spark: SparkSession, options: Namespace) -> None:
    """Partition the target's tables by user, so that deleting a few users rewrites only their partitions."""
    partition_by_user(_open_store(spark, options), options.count)


def merge_accounts(spark: SparkSession, options: Namespace) -> None:
    """Merge target accounts that share an email into one, reassigning their companies, devices, grants and logins."""
    with _source(spark, options, [SRC_USER]) as source:
        _write_or_show(
            accounts.merge_accounts(
                _open_store(spark, options),
                source[SRC_USER.name],
                _resolve_now(options),
            ),
            options.output,
        )


def enforce_manager_key(spark: SparkSession, options: Namespace) -> None:
    """Enable the foreign key from company managers to users, so that deleting a manager cascades to the company."""
    targets.enforce_manager_key(_open_store(spark, options))


def add_grants(spark: SparkSession, options: Namespace) -> None:
    """Append grants that do not have ids yet."""
    with _open_target(spark, options) as target:
        additions.add_grants(
            target, spark.read.parquet(options.rows), _resolve_now(options)
        )


def add_factors(spark: SparkSession, options: Namespace) -> None:
    """Append authentication factors that do not have ids yet."""
    with _open_target(spark, options) as target:
        additions.add_factors(
            target, spark.read.parquet(options.rows), _resolve_now(options)
        )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a read-only report over the tables in the given directories and target."""
    tables: dict[str, DataFrame] = {}
    for directory in options.tables:
        known_specs = (*SOURCE_TABLES, *POLL_TABLES, *TARGET_TABLES)
        tables |= open_snapshot(
            spark,
            directory,
            [spec for spec in known_specs if has_table(spark, directory, spec)],
        )
    if options.target:
        version = TableStore(spark, options.target).current()
        tables |= {spec.name: version.read(spec) for spec in TARGET_TABLES}
    report_kwargs = {"listed": _read_user_ids(spark, options)} if options.ids else {}
    _write_or_show(
        REPORTS[options.name](spark, tables, **report_kwargs), options.output
    )


def rehearse(spark: SparkSession, options: Namespace) -> None:
    """Dry-run a job against a temporary target and show the result."""
    _write_or_show(DRY_RUNS[options.name](spark, options.tables), options.output)


def read(spark: SparkSession, options: Namespace) -> None:
    """Read a target table or view, violation report, quarantine table or feed from a store."""
    version = TableStore(spark, options.target).current()
    is_view = options.name in version.manifest.views
    _write_or_show(
        (
            targets.read_view(version, options.name)
            if is_view
            else version.table(options.name)
        ),
        options.output,
    )


def _resolve_now(options: Namespace) -> datetime:
    return options.now or utc_now()


@contextmanager
def _source(
    spark: SparkSession, options: Namespace, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> Iterator[dict[str, DataFrame]]:
    with ScratchDir(spark, "snapshot") as scratch:
        if options.snapshot:
            source = open_snapshot(spark, options.snapshot, specs)
        else:
            source = database.extract_source(
                spark, Database.from_file(options.source_db), scratch.path, specs
            )
        validate_primary_keys(source, specs)
        yield source


def _open_store(spark: SparkSession, options: Namespace) -> TableStore:
    store = TableStore(spark, options.target, options.keep_versions)
    if options.views_in:
        targets.register_catalog_views(store, options.views_in)
    return store


def _read_user_ids(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.csv(options.ids, "user_id bigint", mode="FAILFAST")


def _open_waivers(spark: SparkSession, options: Namespace) -> SkipLog:
    return SkipLog(spark, f"{options.state}/waivers")


def _open_target(
    spark: SparkSession, options: Namespace, quarantine_store: TableStore | None = None
) -> AbstractContextManager[TableStore]:
    if options.target_db:
        return database.live_target(
            spark, Database.from_file(options.target_db), quarantine_store
        )
    return nullcontext(_open_store(spark, options))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _serve_until_signalled(service: Service, interval: str) -> None:
    shutdown_event = threading.Event()
    for signum in (signal.SIGTERM, signal.SIGINT):
        signal.signal(signum, lambda *_: shutdown_event.set())
    query = service.start(interval)
    while query.isActive and not shutdown_event.wait(1):
        pass
    service.stop()
    query.awaitTermination()
