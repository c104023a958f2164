"""Two alternatives to the all-or-nothing sync that track polled devices despite invalid rows or incomplete polls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every, lag, lit, max_by

from snapferry.fleet.controllers import SOURCE_FIELDS
from snapferry.fleet.polls import find_poll_numbers, project_poll_spec
from snapferry.fleet.schema import (
    BIGINT,
    INT,
    POLL_CONTROLLER,
    POLLED_AT,
    SRC_CONTROLLER,
)
from snapferry.operators.changes import with_neighbours
from snapferry.operators.quarantine import quarantine_of
from snapferry.operators.relational import union_all
from snapferry.operators.rules import (
    violates_any_rule,
    violated_rule_labels,
    build_value_rules,
)
from snapferry.operators.survivors import top_n_per_key
from snapferry.runtime import run_concurrently
from snapferry.sources.store import Draft, TableStore
from snapferry.spec import Field, TableSpec
from snapferry.streaming.feeds import Feed
from snapferry.streaming.landing import Landing

RULES = build_value_rules(SOURCE_FIELDS)
MERGED_BATCHES_NOTE = "merged_sighting_batches"


class ControllerQuarantine(Feed):
    """Keeps devices in sync even when a poll contains invalid rows.

    Valid rows are upserted. Invalid rows are quarantined with their failure reasons and leave the stored row
    unchanged. Devices missing from a poll are deleted. Each stored row keeps the number of its source poll.
    """

    tables = (POLL_CONTROLLER,)
    output = quarantine_of(POLL_CONTROLLER)
    held = TableSpec("good_controllers", POLL_CONTROLLER.key, POLL_CONTROLLER.fields)

    def find(self, landing: Landing, poll_numbers: Sequence[int]) -> DataFrame:
        invalid_df = landing.read(POLL_CONTROLLER, poll_numbers).filter(
            violates_any_rule(RULES)
        )
        return invalid_df.withColumn("reasons", violated_rule_labels(RULES))

    def write(
        self, draft: Draft, landing: Landing, poll_numbers: Sequence[int]
    ) -> None:
        merged_df = self._last_good(
            draft.read_or_empty(self.held),
            landing.read(POLL_CONTROLLER, poll_numbers),
            poll_numbers,
        )
        write_quarantine = partial(super().write, draft, landing, poll_numbers)
        run_concurrently(
            self.store.spark,
            [write_quarantine, partial(draft.replace, self.held, merged_df)],
        )

    def overview(self) -> DataFrame:
        """Return the stored poll number, main attributes and quarantine count for each device in the latest poll."""
        version = self.store.current()
        last_poll = lit(version.manifest.notes.get(self.output.name))
        stats_df = (
            version.read_or_empty(self.output)
            .groupBy("unit_id")
            .agg(
                count("*").alias("bad_polls"),
                (F.max("poll_no") == last_poll).alias("bad_now"),
            )
        )
        devices_df = (
            version.read_or_empty(self.held)
            .join(stats_df, "unit_id", "full")
            .filter("poll_no IS NOT NULL OR bad_now")
        )
        columns = ("serial_no", "sim_card_no", "firmware_version", "serials")
        return devices_df.selectExpr(
            "unit_id",
            "poll_no AS stored_poll",
            *columns,
            "coalesce(bad_polls, 0) AS bad_polls",
        )

    @staticmethod
    def _last_good(
        stored_df: DataFrame, polled_df: DataFrame, poll_numbers: Sequence[int]
    ) -> DataFrame:
        """Merge several polls in one shuffle, keeping each device's latest valid row unless a later poll omits it."""
        base_step = poll_numbers[0] - 1
        history_df = union_all(
            [
                stored_df.withColumn("step", lit(base_step)),
                polled_df.withColumn("step", col("poll_no")),
            ]
        )
        latest_first_window = Window.partitionBy("unit_id").orderBy(desc("step"))
        has_no_gap = (
            lag("step").over(latest_first_window).eqNullSafe(col("next_snapshot"))
        )
        candidates_df = (
            with_neighbours(history_df, "step", [base_step, *poll_numbers])
            .withColumn("stays", has_no_gap)
            .withColumn("stays", every("stays").over(latest_first_window))
            .filter(col("stays") & ~violates_any_rule(RULES))
        )
        return top_n_per_key(candidates_df, ["unit_id"], [desc("step")])


class LastSeenControllers:
    """Upserts each device's latest values and never deletes a device.

    Polls do not need to be complete, so rows are merged as they arrive. They are first landed in `sightings`,
    deduplicated by device and poll so that redelivered rows count once. The result is committed atomically with
    the number of landed batches it includes.
    """

    values = ("acc_manager_id", "firmware_version", "production_status", "activated")
    sightings = project_poll_spec(POLL_CONTROLLER, *values)
    output = TableSpec(
        "last_seen_controllers",
        "unit_id",
        (
            SRC_CONTROLLER["unit_id"],
            Field("first_poll", INT),
            Field("last_poll", INT),
            Field("polls_seen", BIGINT),
            POLLED_AT.renamed("last_seen_at"),
            *(SRC_CONTROLLER[column] for column in values),
        ),
    )

    def __init__(self, store: TableStore):
        self.store = store
        self.landing = Landing(store.spark, f"{store.root}/sightings", [self.sightings])

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Merge all device rows that have arrived in `inbox_dir` since the last call."""
        self.landing.catch_up(inbox_dir, files_per_batch)
        with self.store.draft() as draft:
            notes = draft.manifest.notes
            pending_batches = range(
                notes.get(MERGED_BATCHES_NOTE, 0),
                self.landing.batch_count(self.sightings),
            )
            new_df = self.landing.read_batches(self.sightings, pending_batches)
            if poll_numbers := find_poll_numbers(new_df):
                draft.replace(
                    self.output, self._merged(draft.read_or_empty(self.output), new_df)
                )
                latest_poll = max(
                    poll_numbers[-1], notes.get(self.output.name, poll_numbers[-1])
                )
                draft.publish(
                    {
                        self.output.name: latest_poll,
                        MERGED_BATCHES_NOTE: pending_batches.stop,
                    }
                )

    def read(self) -> DataFrame:
        """Return every device ever seen. `vanished` is true if it has not appeared in the latest poll so far."""
        version = self.store.current()
        latest_poll = lit(version.manifest.notes.get(self.output.name))
        return version.read_or_empty(self.output).withColumn(
            "vanished", col("last_poll") < latest_poll
        )

    def _merged(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        updates_df = new_df.selectExpr(
            "unit_id",
            "poll_no AS first_poll",
            "poll_no AS last_poll",
            "1L AS polls_seen",
            "polled_at AS last_seen_at",
            *self.values,
        )
        return (
            stored_df.unionByName(updates_df)
            .groupBy("unit_id")
            .agg(
                F.min("first_poll").alias("first_poll"),
                F.max("last_poll").alias("last_poll"),
                F.sum("polls_seen").alias("polls_seen"),
                *(
                    max_by(column, "last_poll").alias(column)
                    for column in ("last_seen_at", *self.values)
                ),
            )
        )
