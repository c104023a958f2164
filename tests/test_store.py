from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType

from snapferry.fleet.schema import SOURCE_TABLES, SRC_ASSIGNMENT, SRC_USER
from snapferry.runtime import ScratchDir, run_concurrently, get_shared_dir
from snapferry.sources.files import Journal
from snapferry.sources.layouts import PartitionLayout
from snapferry.sources.snapshot import UnreadableSnapshot, land_snapshot, open_snapshot
from snapferry.sources.store import ConcurrentRun, TableStore
from snapferry.spec import Field, GeneratedDefault, TableSpec
from tests.support import make_df

SERIAL_ID = Field("id", LongType(), default=GeneratedDefault.SERIAL)
LEFT, RIGHT = (TableSpec(name, "id", (SERIAL_ID,)) for name in ("left", "right"))


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.draft() as draft:
        draft.replace(LEFT, spark.range(3))
        draft.replace(RIGHT, spark.range(0))
        draft.publish({"run": 1})
    return store


def sizes(version):
    return [version.read(spec).count() for spec in (LEFT, RIGHT)]


def test_publish_is_atomic_and_old_versions_stay_readable(spark, store):
    old_version = store.current()
    with store.draft() as draft:
        assert draft.append(LEFT, spark.range(10, 12)) == 2
        draft.replace(RIGHT, spark.range(4))
        assert sizes(store.current()) == [3, 0]
        draft.publish({"run": 2})
    new_version = TableStore(spark, store.root).current()
    assert (sizes(old_version), old_version.manifest.next_ids) == (
        [3, 0],
        {"left": 3, "right": 1},
    )
    assert (sizes(new_version), new_version.manifest.next_ids) == (
        [5, 4],
        {"left": 12, "right": 4},
    )
    assert new_version.manifest.notes == {"run": 2}


def test_failed_run_is_rolled_back(spark, store, tmp_path):
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(Exception, match="midway"), store.draft() as draft:
        draft.replace(LEFT, spark.range(9))
        draft.replace(
            RIGHT,
            spark.range(9).selectExpr("IF(id = 5, raise_error('midway'), id) AS id"),
        )
    assert sizes(store.current()) == [3, 0]
    assert {
        path for path in tmp_path.rglob("*.parquet") if "_temporary" not in path.parts
    } == files_before


def test_second_concurrent_publish_is_rejected(spark, store):
    with store.draft() as slow_draft, store.draft() as fast_draft:
        slow_draft.replace(LEFT, spark.range(1))
        fast_draft.replace(LEFT, spark.range(2))
        fast_draft.publish()
        with pytest.raises(ConcurrentRun):
            slow_draft.publish()
    assert sizes(store.current()) == [2, 0]


def test_writer_deletes_only_its_own_directories_unreferenced_by_retained_versions(
    spark, store, tmp_path
):
    writer = TableStore(spark, store.root, keep_versions=2)
    for spec, row_count in [(RIGHT, 7), (LEFT, 4), (LEFT, 5), (LEFT, 6)]:
        with writer.draft() as draft:
            draft.replace(spec, spark.range(row_count))
            draft.publish()
    assert [sizes(store.version(version_no)) for version_no in (1, 4, 5)] == [
        [3, 0],
        [5, 7],
        [6, 7],
    ]
    assert sorted(
        int(path.name[:10]) for path in (tmp_path / "a store" / "data").iterdir()
    ) == [1, 2, 4, 5]


def test_referenced_partition_does_not_block_cleanup_of_other_tables_from_same_run(
    spark, store
):
    writer = TableStore(spark, store.root, keep_versions=1)
    with writer.draft() as first_draft:
        first_draft.replace(LEFT, spark.range(5))
        first_draft.replace(RIGHT, spark.range(9), PartitionLayout("id", 3))
        first_draft.publish()
    with writer.draft() as second_draft:
        second_draft.replace(LEFT, spark.range(6))
        second_draft.publish()
    assert sizes(store.current()) == [6, 9]
    assert not Path(first_draft.paths(LEFT.name)[0].removeprefix("file:")).exists()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="no table left"):
        TableStore(spark, str(tmp_path)).current().read(LEFT)


def test_reopened_journal_finds_last_entry_at_any_length(spark, tmp_path):
    for entry_no in range(1, 20):
        Journal(spark, str(tmp_path)).append({"number": entry_no})
        assert Journal(spark, str(tmp_path)).last_number() == entry_no
    assert Journal(spark, str(tmp_path)).read("number int").count() == 19


def test_snapshot_is_incomplete_until_all_tables_are_written(spark, tmp_path):
    def read_table(spec):
        if spec is SRC_ASSIGNMENT:
            raise OSError("connection lost")
        return make_df(spark, spec, [])

    with pytest.raises(OSError, match="connection lost"):
        land_snapshot(spark, read_table, SOURCE_TABLES, str(tmp_path))
    with pytest.raises(UnreadableSnapshot, match="never completed"):
        open_snapshot(spark, str(tmp_path), [SRC_USER])
    with pytest.raises(FileExistsError):
        land_snapshot(spark, read_table, [SRC_USER], str(tmp_path))


def test_unreadable_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_snapshot(spark, str(tmp_path), [SRC_USER])
    (tmp_path / "src_user.parquet").mkdir()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        open_snapshot(spark, str(tmp_path), [SRC_USER])
    pq.write_table(
        pa.table({"user_id": [1]}), tmp_path / "src_user.parquet" / "part.parquet"
    )
    with pytest.raises(UnreadableSnapshot, match="lacks the columns company_id"):
        open_snapshot(spark, str(tmp_path), [SRC_USER])


def test_scratch_dir_is_created_under_shared_dir_and_removes_only_itself(spark):
    shared_path = Path(get_shared_dir(spark).removeprefix("file:"))
    with ScratchDir(spark, "test") as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        scratch_path = Path(scratch.path.removeprefix("file:"))
        assert scratch_path.is_relative_to(shared_path)
    assert shared_path.exists()
    assert not scratch_path.exists()


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            run_concurrently(
                spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
            )
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
