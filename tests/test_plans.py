"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from snapferry.fleet.controllers import build_synced_controllers
from snapferry.fleet.grants import flag_cascade_deletes, build_synced_grants
from snapferry.fleet.schema import (
    ASSIGNMENT,
    SOURCE_TABLES,
    SRC_ASSIGNMENT,
    SRC_CONTROLLER,
    SRC_USER,
)
from snapferry.fleet.users import get_survivor_ids, deduplicate_users, with_drop_reasons
from snapferry.operators import references
from snapferry.operators.relational import lookup_join
from snapferry.plans.rehearsals import sync_assignments
from snapferry.reports.sync_rules import access_from_source
from snapferry.sources.snapshot import open_snapshot
from tests.support import assert_matches_sql, get_physical_plan
from tests.worlds import NOW

ROW_COUNT = 60_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 1, id)"


def get_final_plan(df):
    """Evaluate every column and return the final adaptive query execution (AQE) plan."""
    checksum_df = df.agg(F.max(xxhash64(*df.columns)))
    checksum_df.collect()
    return get_physical_plan(checksum_df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with lowered size thresholds, so kilobytes of data are planned like gigabytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    return session


def generate_table_df(session, spec, **values):
    values = {spec.key: "id", **values}
    columns = (
        expr(values.get(field.name, "NULL")).cast(field.type).alias(field.name)
        for field in spec.fields
    )
    return session.range(ROW_COUNT).select(*columns)


def test_lookup_uses_skew_join_between_aggregations_on_join_key(large):
    df = large.range(ROW_COUNT).selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "xxhash64(id) AS value"
    )
    min_df = df.groupBy("key").agg(F.min("value").alias("lowest"))
    above_min_counts_df = (
        lookup_join(df, min_df, "key")
        .groupBy("key")
        .agg(expr("count_if(value > lowest) AS above"))
    )
    assert "skew=true" in get_final_plan(above_min_counts_df)


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    df = session.range(0, ROW_COUNT, numPartitions=4).selectExpr(
        f"{SKEWED_KEY_EXPR} AS key", "xxhash64(id) AS value"
    )
    assert "skew=true" in get_final_plan(
        lookup_join(df, session.range(ROW_COUNT).selectExpr("id AS key", "id"), "key")
    )


def test_sync_uses_skew_joins_for_hot_user_device_manager_and_email_keys(large):
    users_df = generate_table_df(
        large,
        SRC_USER,
        email=f"concat({SKEWED_KEY_EXPR}, '@example.com')",
        company_id="id",
    )
    devices_df = generate_table_df(
        large,
        SRC_CONTROLLER,
        acc_manager_id=SKEWED_KEY_EXPR,
        system_id="md5(string(id))",
    )
    parent_dfs = large.range(ROW_COUNT), large.range(ROW_COUNT)
    skewed_key_exprs = {"user_id": SKEWED_KEY_EXPR, "unit_id": "IF(id % 3 = 1, 1, id)"}
    cases = {
        "email": (with_drop_reasons(users_df), 1),
        "manager": (
            build_synced_controllers(
                devices_df, users_df, get_survivor_ids(users_df), large.range(ROW_COUNT)
            ),
            1,
        ),
        "source grants": (
            build_synced_grants(
                generate_table_df(large, SRC_ASSIGNMENT, **skewed_key_exprs),
                *parent_dfs,
            ),
            2,
        ),
        "stored grants": (
            flag_cascade_deletes(
                generate_table_df(large, ASSIGNMENT, **skewed_key_exprs), *parent_dfs
            ),
            2,
        ),
    }
    for name, (df, expected_skew_joins) in cases.items():
        assert get_final_plan(df).count("skew=true") == expected_skew_joins, name


def test_deduplication_applies_partial_window_limit_before_shuffle(large):
    plan = get_physical_plan(
        deduplicate_users(generate_table_df(large, SRC_USER, email="id"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, dataset):
    plan = get_physical_plan(access_from_source(spark, dataset("dirty")))
    assert "EqualNullSafe(activated,1)" in plan
    assert not re.search("password_hash|notes", plan)


def test_shuffle_fallback_matches_sql_when_missing_keys_exceed_broadcast_limit(
    uncoalesced, dataset, monkeypatch
):
    monkeypatch.setattr(references, "BROADCAST_KEYS", 0)
    assert_matches_sql(sync_assignments, uncoalesced, dataset("dirty"))


def test_inner_lookup_pushes_down_not_null_filter_on_join_key(spark, dataset):
    source = open_snapshot(spark, dataset("dirty"), SOURCE_TABLES)
    joined_df = lookup_join(
        source[SRC_ASSIGNMENT.name], spark.range(9).toDF("unit_id"), "unit_id", "inner"
    )
    assert "IsNotNull(unit_id)" in get_physical_plan(joined_df)


def test_lookup_warns_when_skew_join_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    with pytest.warns(UserWarning, match="hot keys"):
        lookup_join(session.range(1), session.range(1), "id")
