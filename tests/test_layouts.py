"""Test that bucketing, partitioning and footer statistics save work without changing results. All data is synthetic."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapferry.cli import main
from snapferry.fleet.schema import ASSIGNMENT, SOURCE_TABLES, TARGET_TABLES
from snapferry.operators.numbering import next_id
from snapferry.plans.additions import add_factors, add_grants
from snapferry.plans.prune import partition_by_user, prune
from snapferry.plans.target import reset, create_scratch_target
from snapferry.sources.layouts import BucketLayout
from snapferry.sources.parquet import read_statistics
from snapferry.sources.snapshot import open_snapshot
from snapferry.sources.store import TableStore
from tests.support import (
    get_physical_plan,
    make_source_tables,
    collect_target_state,
    table,
)
from tests.worlds import NOW, account, device, grant

USER_IDS = range(1, 41)


def build_source_for_users(session, user_ids):
    devices = [device(n, acc_manager_id=n) for n in USER_IDS]
    grants = [grant(n, n, n) for n in USER_IDS]
    return make_source_tables(session, map(account, user_ids), devices, grants)


def list_parquet_files(paths):
    return [
        file
        for path in paths
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    ]


def get_shuffle_keys(df):
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def corrupt_files(paths):
    """Corrupt the Parquet files so that any read fails, and return a function that restores them."""
    original_contents = {file: file.read_bytes() for file in list_parquet_files(paths)}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"spoiled")
    return lambda: [
        file.write_bytes(content) for file, content in original_contents.items()
    ]


def get_other_partition_paths(version, spec, user_id):
    """Return the paths of all partitions except the one containing this user's rows."""
    partitions = version.partitions(spec)
    (user_partition,) = partitions.count_rows(
        table(version.store.spark, f"{partitions.column} bigint", [(user_id,)])
    )
    return [
        path
        for path in version.paths(spec.name)
        if not path.endswith(f"={user_partition}")
    ]


@pytest.mark.parametrize(
    ("tasks", "rows", "present", "count"),
    [
        (200, 10, None, 4),
        (200, 3e7, None, 100),
        (200, 1e9, 4, 2000),
        (200, 1e9, 1200, 1200),
        (7, 10, 2000, 7),
    ],
)
def test_bucket_count_aligns_with_shuffle_partitions(
    spark, tasks, rows, present, count
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    assert (
        BucketLayout.for_rows(
            session, "id", rows, present and BucketLayout("id", present)
        ).count
        == count
    )


def test_partitioning_does_not_change_prune_result(spark, dataset):
    source = open_snapshot(spark, dataset("dirty"), SOURCE_TABLES)
    unpartitioned = create_scratch_target(spark, dataset("dirty"))
    partitioned = create_scratch_target(spark, dataset("dirty"))
    partition_by_user(partitioned, 16)
    for store in (unpartitioned, partitioned):
        prune(source, store, NOW, [spec.fully_enforced() for spec in TARGET_TABLES])
    assert collect_target_state(partitioned.current().read) == collect_target_state(
        unpartitioned.current().read
    )


@pytest.mark.parametrize(
    ("ids", "statistics", "expected"),
    [
        ([3, 2**40], True, 2**40 + 1),
        ([-7, -9], True, -6),
        ([], True, 1),
        ([5], False, 6),
    ],
)
def test_next_id_uses_footer_statistics_when_available(
    spark, tmp_path, ids, statistics, expected
):
    path = str(tmp_path / "grants.parquet")
    pq.write_table(
        pa.table({"id": pa.array(ids, pa.int64())}), path, write_statistics=statistics
    )
    assert "PushedAggregation: [MAX(id)]" in get_physical_plan(
        read_statistics(spark, "id bigint", [path]).agg(next_id("id"))
    )
    with TableStore(spark, str(tmp_path / "store")).draft() as draft:
        draft.link(ASSIGNMENT, path)
        assert draft.next_id(ASSIGNMENT) == expected
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
