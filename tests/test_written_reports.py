"""Tests for reports that also write their results to disk."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from snapferry.reports.orphans import assignment_orphans, controller_orphans
from snapferry.reports.poll_history import controller_owner_history
from tests.support import to_multiset


@pytest.mark.parametrize("report", [assignment_orphans, controller_orphans])
def test_orphan_reports_are_written_in_line_order(
    uncoalesced, dataset, tmp_path, report
):
    report(uncoalesced, dataset("sf0.01"), output=str(tmp_path))
    output_dirs = list(tmp_path.iterdir())
    assert len(output_dirs) == 2
    for output_dir in output_dirs:
        parts = [
            pq.ParquetFile(path).read() for path in sorted(output_dir.glob("*.parquet"))
        ]
        line_numbers = [
            line_no for part in parts for line_no in part["line_no"].to_pylist()
        ]
        assert line_numbers == list(range(1, max(line_numbers) + 1))


def test_owner_history_writes_output_and_fails_if_path_exists(spark, dataset, tmp_path):
    output_path = str(tmp_path / "history")
    history_df = controller_owner_history(spark, dataset("dirty"), output_path)
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(history_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        controller_owner_history(spark, dataset("dirty"), output_path)
