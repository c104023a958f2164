"""Tests that compare approximate sizing reports against exact counts."""

import math
from bisect import bisect_left, bisect_right

import pytest

from snapferry.fleet.schema import POLL_ASSIGNMENT
from snapferry.reports.sizing import (
    PARENT_COLUMNS,
    approx_fanout_quantiles,
    approx_poll_cardinality,
    hot_reference_keys,
)
from tests.support import to_multiset, collect_by_key, connect_duckdb, make_df
from tests.worlds import grant, add_poll_metadata


@pytest.fixture(params=["sf0.01", "dirty", "empty"])
def folder(request, dataset):
    return dataset(request.param)


def test_poll_cardinalities_are_within_five_percent(spark, folder):
    grants = (
        connect_duckdb(folder)
        .sql("SELECT poll_no, user_id, unit_id FROM poll_assignment")
        .fetchall()
    )
    estimates = collect_by_key(approx_poll_cardinality(spark, folder))
    assert set(estimates) == {row[0] for row in grants}
    cumulative_pairs = set()
    for current_poll_no, row in sorted(estimates.items()):
        poll_pairs = [pair for poll_no, *pair in grants if poll_no == current_poll_no]
        distinct_pairs = {tuple(pair) for pair in poll_pairs if None not in pair}
        cumulative_pairs |= distinct_pairs
        user_ids, unit_ids = (
            set(column) - {None} for column in zip(*poll_pairs, strict=True)
        )
        assert row.row_count == len(poll_pairs)
        assert row[2:] == pytest.approx(
            tuple(map(len, (user_ids, unit_ids, distinct_pairs, cumulative_pairs))),
            rel=0.05,
            abs=2,
        )


def test_poll_with_only_null_ids_has_zero_cardinality(spark):
    rows = (
        add_poll_metadata(1, [grant(1, None, None)])
        + add_poll_metadata(2, [grant(1, 0, 0)] * 2)
        + add_poll_metadata(3, [grant(1, 0, None)])
    )
    estimates_df = approx_poll_cardinality(
        spark, {POLL_ASSIGNMENT.name: make_df(spark, POLL_ASSIGNMENT, rows)}
    )
    assert to_multiset(estimates_df) == to_multiset(
        [(1, 1, 0, 0, 0, 0), (2, 2, 1, 1, 1, 1), (3, 1, 1, 0, 0, 1)]
    )


def test_fanout_quantiles_are_within_rank_error_tolerance(spark, folder):
    quantiles = approx_fanout_quantiles(spark, folder).collect()
    for spec, _, column in PARENT_COLUMNS:
        sql = f"SELECT count(*) FROM {spec.name} WHERE {column} <> 0 GROUP BY {column} ORDER BY 1"
        counts = [count for (count,) in connect_duckdb(folder).sql(sql).fetchall()]
        rows = sorted(
            row[1:] for row in quantiles if row.column_name == f"{spec.name}.{column}"
        )
        assert [row[0] for row in rows] == ([500, 900, 990, 1000] if counts else [])
        for per_mille, parent_count, fanout in rows:
            tolerance = 0 if per_mille == 1000 else math.ceil(parent_count / 1000)
            expected_rank = math.ceil(parent_count * per_mille / 1000)
            assert parent_count == len(counts)
            assert fanout in counts
            assert (
                bisect_left(counts, fanout) + 1 - tolerance
                <= expected_rank
                <= bisect_right(counts, fanout) + tolerance
            )


def test_hot_keys_include_all_frequent_values_and_no_rare_ones(spark, folder):
    hot_key_rows = hot_reference_keys(spark, folder).collect()
    for _, spec, column in PARENT_COLUMNS:
        sql = f"SELECT {column}, count(*) FROM {spec.name} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(connect_duckdb(folder).sql(sql).fetchall())
        total = sum(counts.values())
        estimates_by_key = {
            row.key_value: row
            for row in hot_key_rows
            if row.column_name == f"{spec.name}.{column}"
        }
        assert {
            value for value, count in counts.items() if 100 * count >= total
        } <= set(estimates_by_key)
        for value, row in estimates_by_key.items():
            assert 200 * counts[value] >= total == row.total_rows
            assert 200 * abs(row.estimated_rows - counts[value]) <= total
