"""The command line. It exits with 0 on success, 1 if a job was refused or broke off, and 2 on wrong usage."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from snapferry import commands
from snapferry.catalog import DRY_RUNS, REPORTS
from snapferry.fleet.schema import TARGET_BY_NAME
from snapferry.plans.migrate import STEPS
from snapferry.plans.target import Refused
from snapferry.session import build_session
from snapferry.sources.snapshot import UnreadableSnapshot
from snapferry.sources.store import ConcurrentRun
from snapferry.streaming.service import DEFAULT_INTERVAL

log = logging.getLogger("snapferry")

_LOCATION_OPTIONS = {
    "--snapshot": "a folder with the source tables as Parquet",
    "--source-db": "a JSON file that describes the source database",
    "--inbox": "the folder to which polls are delivered",
    "--target": "the folder of the target's table store",
    "--target-db": "a JSON file that describes the target database",
    "--tables": "a folder with one Parquet file or folder per table",
    "--state": "the folder in which the service keeps its log and progress",
    "--backup": "the folder of a backup",
    "--ids": "a text file of user ids",
    "--rows": "Parquet data with some of the table's columns",
}
SOURCE = ("--snapshot", "--source-db")
TARGET = ("--target", "--target-db")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if problem := _find_option_conflict(options):
        parser.error(problem)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    # A local JVM inherits this. JDBC reads and writes times without a zone in the JVM's own zone.
    os.environ["TZ"] = "UTC"
    try:
        options.run(spark or build_session(options.master, dict(options.conf)), options)
    except (Refused, UnreadableSnapshot, ConcurrentRun) as error:
        log.error("%s", error)
        return 1
    return 0


def _find_option_conflict(options: Namespace) -> str | None:
    """What is wrong with a combination of options, if anything."""
    if options.resume and options.target_db and not options.set_aside:
        return "--resume with --target-db needs --set-aside, since the database has no room for refused rows"
    if options.run is commands.migrate and options.step and options.set_aside:
        return "--step sets no rows aside"
    if (
        options.run is commands.serve
        and options.source_db
        and (options.feed or options.all_arrived)
    ):
        return "--feed and --all-arrived need --inbox"
    if (
        options.run is commands.serve
        and options.wait_limit is not None
        and (options.source_db or options.all_arrived)
    ):
        return "--wait-limit needs an --inbox with notices"
    if (
        options.run is commands.migrate
        and options.backup
        and (options.step or options.resume)
    ):
        return "--backup goes with the reset, which --step and --resume leave out"
    if options.run is commands.restore and options.target_db and not options.set_aside:
        return "--target-db needs --set-aside, since the database has no room for rows without a user"
    if options.run is commands.serve and options.target_db and options.shadow:
        return "--shadow needs --target"
    if (
        options.run is commands.report
        and options.ids
        and options.name != "lookup_listed_managers"
    ):
        return "only lookup_listed_managers takes --ids"
    return None


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="snapferry",
        description="Migrate and sync users, companies, devices and grants.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--now",
        type=_utc_time,
        help="a fixed time for a single job, in place of the clock",
    )
    parser.set_defaults(resume=False, views_in=None, keep_versions=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *places: Sequence[str]
    ) -> ArgumentParser:
        """Add a command that needs exactly one option of each group in `places`."""
        added = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for alternatives in places:
            group = added.add_mutually_exclusive_group(required=True)
            for name in alternatives:
                group.add_argument(name, metavar="PATH", help=_LOCATION_OPTIONS[name])
        if (
            any("--target" in alternatives for alternatives in places)
            and run is not commands.read
        ):
            added.add_argument(
                "--views-in",
                metavar="DATABASE",
                help="keep the views in this catalog database",
            )
        return added

    command(commands.reset, TARGET)
    command(commands.adopt, ["--tables"], ["--target"])
    command(commands.extract, ["--source-db"], ["--snapshot"])
    command(commands.verify, ["--source-db"], ["--snapshot"])

    migrate = command(commands.migrate, SOURCE, TARGET)
    migrate.add_argument(
        "--hand-kept",
        metavar="PATH",
        help="Parquet data with companies that the source lacks",
    )
    migrate.add_argument(
        "--violations",
        metavar="PATH",
        help="a new folder for a refused step's whole report",
    )
    mode = migrate.add_mutually_exclusive_group()
    mode.add_argument(
        "--step",
        choices=[step.name for step in STEPS],
        help="run only this load, without a reset",
    )
    mode.add_argument(
        "--resume",
        action="store_true",
        help="finish a stopped migration, setting bad rows aside",
    )
    migrate.add_argument(
        "--set-aside",
        metavar="PATH",
        help="resume at once, and copy the refused rows to this store",
    )
    migrate.add_argument(
        "--backup",
        metavar="PATH",
        help="a new folder to back the target up to before the reset",
    )
    command(commands.back_up, TARGET, ["--backup"])
    restore = command(commands.restore, ["--backup"], TARGET)
    restore.add_argument(
        "--set-aside",
        metavar="PATH",
        help="copy the rows whose user is gone to this store",
    )

    sync = command(commands.sync, SOURCE, TARGET)
    sync.add_argument(
        "--manager-key",
        action="store_true",
        help="in this run, delete companies with their managers",
    )
    serve = command(commands.serve, ["--inbox", "--source-db"], TARGET, ["--state"])
    serve.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="the time between runs (default: %(default)s)",
    )
    serve.add_argument(
        "--wait-limit",
        type=_seconds,
        metavar="SECONDS",
        help="give up polls incomplete for so long",
    )
    serve.add_argument(
        "--feed",
        action="append",
        default=[],
        choices=commands.FEEDS,
        help="also keep this feed",
    )
    serve.add_argument(
        "--shadow",
        action="store_true",
        help="only log how syncs would fare, using a new --target",
    )
    serve.add_argument(
        "--keep-versions",
        type=int,
        help="remove this run's own table versions beyond these",
    )
    serve.add_argument(
        "--drop-applied",
        action="store_true",
        help="remove the polls this run has landed and applied",
    )
    serve.add_argument("--once", action="store_true", help="run once and exit")
    serve.add_argument(
        "--all-arrived",
        action="store_true",
        help="run once over a finished export without notices",
    )
    for syncing in (sync, serve):
        syncing.add_argument(
            "--max-delete-share",
            type=float,
            default=1.0,
            help="refuse a sync that deletes more of a table than this",
        )

    repair = command(commands.repair, ["--rows"], TARGET)
    repair.add_argument("table", choices=TARGET_BY_NAME)
    command(commands.status, ["--state"])
    given_up = command(commands.give_up, ["--state"]).add_mutually_exclusive_group(
        required=True
    )
    given_up.add_argument(
        "--poll",
        type=int,
        metavar="NUMBER",
        help="the poll that the status shows as awaited",
    )
    given_up.add_argument(
        "--file", metavar="PATH", help="the file that the status shows as unreadable"
    )
    merge = command(commands.merge_accounts, SOURCE, ["--target"])
    command(commands.poll, SOURCE, ["--inbox"])
    command(commands.prune, SOURCE, TARGET)
    command(commands.erase, ["--ids"], TARGET)
    partition = command(commands.partition, ["--target"])
    partition.add_argument(
        "--count",
        type=int,
        help="the partitions of each table; by default as its size suggests",
    )
    command(commands.enforce_manager_key, ["--target"])
    command(commands.add_grants, ["--rows"], TARGET)
    command(commands.add_factors, ["--rows"], TARGET)

    report = command(commands.report)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--tables",
        action="append",
        default=[],
        metavar="PATH",
        help=_LOCATION_OPTIONS["--tables"],
    )
    report.add_argument("--target", metavar="PATH", help=_LOCATION_OPTIONS["--target"])
    report.add_argument(
        "--ids",
        metavar="PATH",
        help="for lookup_listed_managers: a text file of user ids",
    )
    rehearse = command(commands.rehearse, ["--tables"])
    rehearse.add_argument(
        "name", choices=DRY_RUNS, metavar="NAME", help=", ".join(DRY_RUNS)
    )
    read = command(commands.read, ["--target"])
    read.add_argument("name", metavar="NAME", help="a table or view of the store")
    for reading in (report, rehearse, read, merge):
        reading.add_argument(
            "--output",
            metavar="PATH",
            help="a new folder for all rows; else the first are shown",
        )
    return parser
