"""Tests that salted joins and Bloom filters match plain joins while balancing partitions and reducing shuffle size."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from snapferry.fleet.controllers import join_manager
from snapferry.fleet.schema import ASSIGNMENT, CONTROLLER, USER
from snapferry.operators import bloom, references
from snapferry.operators.bloom import BloomFilter
from snapferry.operators.merge import apply_defaults
from snapferry.operators.references import (
    MissingKeys,
    find_dangling,
    drop_dangling,
    flag_dangling,
)
from snapferry.operators.relational import lookup_join
from snapferry.plans.rehearsals import sync_all, user_controllers
from snapferry.plans.target import read_view, reset
from snapferry.runtime import ScratchDir, clone_session
from snapferry.sources.store import TableStore
from tests.support import assert_matches_sql, to_multiset, get_physical_plan, table
from tests.worlds import NOW

pytestmark = pytest.mark.filterwarnings("ignore:.*hot keys")

ROWS, TASKS = 30_000, 16
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 1, id)"


@pytest.fixture(scope="module")
def rigid(uncoalesced):
    """Return a session with adaptive query execution (AQE) and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    return clone_session(uncoalesced, settings)


def compute_skew_ratio(df):
    """Return the ratio of the largest partition's row count to the mean row count per partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS
    return max(partition_sizes) * TASKS / ROWS


@pytest.mark.parametrize("manager", [SKEWED_KEY_EXPR, "IF(id % 3 = 0, NULL, id)"])
def test_skewed_manager_join_has_balanced_partitions_without_aqe(rigid, manager):
    devices_df = rigid.range(ROWS).selectExpr(
        "id AS unit_id", f"{manager} AS acc_manager_id"
    )
    users_df = rigid.range(ROWS).selectExpr("id AS user_id", "id AS company_id")
    assert (
        compute_skew_ratio(
            devices_df.join(
                users_df, devices_df.acc_manager_id == users_df.user_id, "left"
            )
        )
        > 5
    )
    assert compute_skew_ratio(join_manager(devices_df, users_df, "company_id")) < 1.6


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rigid, how):
    records = [
        *((1, "a", n) for n in range(40)),
        *[(2, "a", 0)] * 30,
        *[(None, "a", 1)] * 20,
        (1, "b", 2),
        (3, "a", 3),
    ]
    df = table(rigid, "key int, part string, value int", records)
    lookup_keys = [(1, "a"), (1, "a"), (3, "a"), (None, "a"), (2**40, "a")]
    lookup_df = table(
        rigid,
        "key bigint, part string, name int",
        ((*key, name) for name, key in enumerate(lookup_keys)),
    )
    joined_df = lookup_join(df, lookup_df, ["key", "part"], how)
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, ["key", "part"], how)
    )
    assert lookup_join(df.limit(0), lookup_df, ["key", "part"], how).isEmpty()


def test_grant_views_have_balanced_partitions_without_aqe(rigid, tmp_path):
    target = TableStore(rigid, str(tmp_path))
    reset(target)
    exprs_by_table = {
        USER: ["id AS user_id"],
        CONTROLLER: ["id AS unit_id", "true AS activated"],
        ASSIGNMENT: [
            "id",
            f"{SKEWED_KEY_EXPR} AS user_id",
            "IF(id % 3 = 1, 1, id) AS unit_id",
        ],
    }
    with target.draft() as draft:
        for spec, exprs in exprs_by_table.items():
            draft.replace(
                spec, apply_defaults(rigid.range(ROWS).selectExpr(*exprs), spec, NOW)
            )
        draft.publish()
    for name in ("controller_user_permissions", "user_controllers"):
        unsalted_df, salted_df = target.current().view(name), read_view(
            target.current(), name
        )
        assert compute_skew_ratio(unsalted_df) > 5 > 1.6 > compute_skew_ratio(salted_df)
        assert all(
            "_salt" in exchange
            for exchange in re.findall(
                r"Exchange hashpartitioning.*", get_physical_plan(salted_df)
            )
        )
        assert (
            salted_df.columns == unsalted_df.columns
            and salted_df.exceptAll(unsalted_df).isEmpty()
        )


@pytest.mark.parametrize("query", [sync_all, user_controllers])
def test_jobs_match_sql_without_aqe(rigid, dataset, query):
    assert_matches_sql(query, rigid, dataset("dirty"))


@pytest.mark.parametrize(
    ("max_blocks", "most_foreign"), [(bloom.MAX_BLOCKS, 0.01), (20, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most_foreign
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    bloom_filter = BloomFilter.of(
        spark.range(0, 100_000, 10), 10_000, ScratchDir(spark, "bloom")
    )
    flagged_df = bloom_filter.flag_suspects(
        spark.range(100_000).selectExpr("int(id) AS id"), "id", "suspect"
    )
    positive_rates = dict(
        flagged_df.groupBy(expr("id % 10 = 0")).agg(expr("avg(int(suspect))")).collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] <= most_foreign
    assert (
        bloom_filter.blocks.count() <= max_blocks
        and "Exchange hashpartitioning" not in get_physical_plan(flagged_df)
    )


def test_only_bloom_filter_matches_are_shuffled(uncoalesced, monkeypatch, capsys):
    monkeypatch.setattr(references, "BROADCAST_KEYS", 100)
    scratch = ScratchDir(uncoalesced, "bloom")
    df = uncoalesced.range(ROWS).selectExpr("id", "nullif(id, 7) a", "id % 1000 b")
    missing_keys = {
        "a": MissingKeys.of(uncoalesced.range(0, ROWS, 100), ROWS // 100, scratch),
        "b": MissingKeys.of(uncoalesced.range(1, 3), 2, scratch),
    }
    dangling_ids = {
        n for n in range(ROWS) if n % 100 == 0 or n % 1000 in (1, 2) or n == 7
    }
    assert missing_keys["a"].screen and not missing_keys["b"].screen
    assert to_multiset(find_dangling(df, missing_keys).select("id")) == to_multiset(
        zip(dangling_ids)
    )
    flagged_df = flag_dangling(df, "id", missing_keys, "gone")
    assert to_multiset(flagged_df.select("id", "gone")) == to_multiset(
        (n, n in dangling_ids) for n in range(ROWS)
    )

    valid_df = drop_dangling(df, missing_keys)
    assert sorted(row.id for row in valid_df.collect()) == sorted(
        set(range(ROWS)) - dangling_ids
    )
    valid_df.explain("formatted")
    plan = capsys.readouterr().out
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]
    assert (
        shuffle_row_counts and max(shuffle_row_counts) < len(dangling_ids) + 0.01 * ROWS
    )
