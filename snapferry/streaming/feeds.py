"""Poll consumers that derive rows from each poll and append them to a stored table."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapferry.fleet.polls import Poll, project_poll_spec
from snapferry.fleet.schema import (
    BIGINT,
    POLL_ASSIGNMENT,
    POLL_CONTROLLER,
    POLL_NO,
    POLL_USER,
    SRC_ASSIGNMENT,
    TEXT,
)
from snapferry.fleet.users import DEDUP_COLUMNS, with_drop_reasons
from snapferry.fleet.violations import (
    CHECKED_ACCOUNT_COLUMNS,
    CHECKED_DEVICE_COLUMNS,
    find_sync_violations,
)
from snapferry.operators.changes import snapshot_changes
from snapferry.operators.relational import lookup_join
from snapferry.sources.store import Draft, TableStore
from snapferry.spec import Field, TableSpec
from snapferry.streaming.landing import Landing
from snapferry.streaming.service import PollConsumer

POLL_PARTITION_COLUMNS = ("poll_no",)
PARTS_PER_JOIN = 16


class Feed(PollConsumer):
    """An append-only table built incrementally from polls.

    Rows and progress are committed atomically, so a restart neither loses nor duplicates rows. When there is
    a backlog, a single job processes multiple polls, with the poll number included in every key.
    """

    tables: Sequence[TableSpec]
    output: TableSpec
    polls_at_once = 100

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def find(self, landing: Landing, numbers: Sequence[int]) -> DataFrame:
        """Return the rows to append for the given poll numbers."""

    def last_poll(self) -> int | None:
        return self.store.current().manifest.notes.get(self.output.name)

    def consume(self, landing: Landing, polls: Sequence[Poll]) -> None:
        with self.store.draft() as draft:
            self.write(draft, landing, [poll.number for poll in polls])
            draft.publish({self.output.name: polls[-1].number})

    def write(self, draft: Draft, landing: Landing, numbers: Sequence[int]) -> None:
        """Append the rows as a new part directory, using tiered compaction to keep the number of parts low."""
        if draft.append(self.output, self.find(landing, numbers)):
            counter_key = f"{self.output.name}_parts"
            part_count = draft.manifest.notes[counter_key] = (
                draft.manifest.notes.get(counter_key, 0) + 1
            )
            while part_count % PARTS_PER_JOIN == 0:
                draft.join_last_parts(self.output, PARTS_PER_JOIN)
                part_count //= PARTS_PER_JOIN

    def read(self) -> DataFrame:
        return self.store.current().read_or_empty(self.output)


class PollViolations(Feed):
    """Constraint violations that roll back a poll's sync. A poll commits if and only if it has no rows here."""

    tables = (
        project_poll_spec(POLL_USER, *CHECKED_ACCOUNT_COLUMNS),
        project_poll_spec(POLL_CONTROLLER, *CHECKED_DEVICE_COLUMNS),
    )
    output = TableSpec(
        "poll_violations",
        "row_key",
        (
            POLL_NO,
            Field("table_name", TEXT),
            Field("row_key", BIGINT),
            Field("column_name", TEXT),
            Field("rule", TEXT),
        ),
    )

    def find(self, landing: Landing, numbers: Sequence[int]) -> DataFrame:
        accounts_df, devices_df = (landing.read(spec, numbers) for spec in self.tables)
        return find_sync_violations(
            accounts_df, devices_df, within=POLL_PARTITION_COLUMNS
        )


class SkippedGrants(Feed):
    """Grants skipped by each poll's sync, with the reason. Each grant is validated against its own poll only."""

    tables = (
        project_poll_spec(POLL_USER, *DEDUP_COLUMNS),
        project_poll_spec(POLL_CONTROLLER),
        project_poll_spec(POLL_ASSIGNMENT, "user_id", "unit_id"),
    )
    output = TableSpec(
        "skipped_grants",
        "seq_key",
        (
            POLL_NO,
            *(SRC_ASSIGNMENT[column] for column in ("seq_key", "user_id", "unit_id")),
            Field("user_reason", TEXT),
            Field("unit_reason", TEXT),
        ),
    )

    def find(self, landing: Landing, numbers: Sequence[int]) -> DataFrame:
        accounts_df, devices_df, grants_df = (
            landing.read(spec, numbers) for spec in self.tables
        )
        user_lookup_df = with_drop_reasons(
            accounts_df, POLL_PARTITION_COLUMNS
        ).selectExpr("poll_no", "user_id", "dropped_as", "true AS user_known")
        unit_lookup_df = devices_df.selectExpr(
            "poll_no", "unit_id", "true AS unit_known"
        )
        joined_df = lookup_join(
            lookup_join(grants_df, user_lookup_df, ["user_id", "poll_no"]),
            unit_lookup_df,
            ["unit_id", "poll_no"],
        )
        return joined_df.selectExpr(
            "*",
            "CASE WHEN user_id IS NULL THEN 'unset' WHEN user_known THEN dropped_as ELSE 'unknown' END AS user_reason",
            "CASE WHEN unit_id IS NULL THEN 'unset' WHEN unit_known IS NULL THEN 'unknown' END AS unit_reason",
        ).filter("user_reason IS NOT NULL OR unit_reason IS NOT NULL")


class GrantChanges(Feed):
    """Change feed of grant inserts, updates and deletes. Replaying it up to a poll rebuilds that poll's snapshot."""

    tables = (POLL_ASSIGNMENT,)
    output = TableSpec(
        "grant_changes",
        "seq_key",
        (
            POLL_NO,
            SRC_ASSIGNMENT["seq_key"],
            Field("change_kind", TEXT),
            *SRC_ASSIGNMENT.fields[1:],
        ),
    )

    def find(self, landing: Landing, numbers: Sequence[int]) -> DataFrame:
        previous_poll = self.last_poll()
        polls_to_compare = (
            list(numbers) if previous_poll is None else [previous_poll, *numbers]
        )
        snapshots_df = landing.read(POLL_ASSIGNMENT, polls_to_compare)
        changes_df = snapshot_changes(
            snapshots_df,
            "poll_no",
            polls_to_compare,
            "seq_key",
            SRC_ASSIGNMENT.columns_except("seq_key"),
        )
        return changes_df.filter(col("poll_no") >= numbers[0])
