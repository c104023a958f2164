"""Operator tests using standalone tables that are independent of the data model."""

import random
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from snapferry.operators.cascade import cascade_delete
from snapferry.operators.merge import (
    ROW_RETAINED_SQL,
    apply_defaults,
    insert_if_absent,
    merge_snapshot,
)
from snapferry.operators.numbering import assign_keys, add_row_numbers
from snapferry.operators.references import (
    filter_valid_refs,
    nullify_dangling_refs,
    count_orphans,
    orphans,
)
from snapferry.operators.relational import lookup_join, map_columns
from snapferry.operators.rules import (
    prepare_for_validation,
    count_violations_by_rule,
    find_table_violations,
)
from snapferry.operators.survivors import top_n_per_key, latest_per_key
from snapferry.runtime import ScratchDir
from snapferry.spec import Field, ForeignKey, GeneratedDefault, OnDelete, TableSpec
from tests.support import to_multiset, collect_by_key, table

THEN = datetime(2020, 1, 1)
NOW = datetime(2025, 1, 1)
ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

BOOK = TableSpec(
    "book",
    key="id",
    fields=(
        Field("id", ID, required=True, default=GeneratedDefault.SERIAL),
        Field("title", TEXT, required=True, max_length=3),
        Field("shelf_id", ID, bounds=(0, 99)),
        Field("note", TEXT, default="none"),
        Field("changed", TIME, default=GeneratedDefault.NOW),
    ),
    unique=(("title",),),
    foreign_keys=(ForeignKey("shelf_id", "shelf", OnDelete.CASCADE),),
    stamp="changed",
)
BOOKS = "id bigint, title string, shelf_id bigint, note string, changed timestamp_ntz"


def keys(spark, *values):
    return table(spark, "key bigint", [(value,) for value in values])


@pytest.fixture
def faulty_books(spark):
    rows = [
        (1, "abc   ", 1),
        (2, "abc\t", None),
        (3, None, 100),
        (4, "x", 1),
        (5, "x", 1),
        (6, "x", 7),
        (7, "X", 1),
    ]
    return apply_defaults(
        table(spark, "id bigint, title string, shelf_id bigint", rows), BOOK, NOW
    )


def test_map_columns_can_swap_column_names(spark):
    swapped_df = map_columns(
        table(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a", "c": col("a") + 10}
    )
    assert swapped_df.first().asDict() == {"a": 2, "b": 1, "c": 11}


def test_lookup_join_preserves_column_order_and_does_not_match_null_keys(spark):
    df = table(
        spark, "name string, ref int", [("hit", 1), ("miss", 2), ("unset", None)]
    )
    joined_df = lookup_join(
        df,
        table(spark, "id int, label string", [(1, "one"), (None, "null")]),
        {"ref": "id"},
    )
    assert to_multiset(joined_df) == to_multiset(
        [("hit", 1, "one"), ("miss", 2, None), ("unset", None, None)]
    )


def test_deduplication_preserves_nulls_in_retained_rows(spark):
    df = table(
        spark,
        "key int, seq int, value int",
        [(1, 1, 10), (1, 2, None), (None, 3, 30), (None, 4, 40)],
    )
    assert to_multiset(top_n_per_key(df, ["key"], [desc("seq")])) == to_multiset(
        [(1, 2, None), (None, 4, 40)]
    )
    assert to_multiset(latest_per_key(df, ["key"], "seq")) == to_multiset(
        [(1, 2, None, 2), (None, 4, 40, 2)]
    )


def test_dangling_references_can_be_dropped_nullified_listed_or_counted(spark):
    child_df = table(spark, "id int, ref bigint", [(1, 0), (2, 9), (3, None), (4, 9)])
    parent_df = keys(spark, 0, 5)
    assert to_multiset(filter_valid_refs(child_df, {"ref": parent_df})) == to_multiset(
        [(1, 0)]
    )
    assert to_multiset(
        nullify_dangling_refs(child_df, "ref", parent_df)
    ) == to_multiset([(1, 0), (2, None), (3, None), (4, None)])
    assert set(collect_by_key(orphans(child_df, "ref", parent_df, required=False))) == {
        2,
        4,
    }
    assert set(collect_by_key(orphans(child_df, "ref", parent_df, required=True))) == {
        2,
        3,
        4,
    }
    assert tuple(count_orphans(child_df, "ref", parent_df).first()) == (4, 1, 2, 1)


def test_all_constraint_violations_are_reported(spark, faulty_books):
    prepared_df = prepare_for_validation(BOOK, faulty_books)
    assert to_multiset(
        find_table_violations(
            BOOK, prepared_df, faulty_books, {"shelf": keys(spark, 1)}
        )
    ) == to_multiset(
        [
            ("length", "title", None, 2, 4, 3),
            ("required", "title", None, 3, None, None),
            ("range", "shelf_id", None, 3, 100, 99),
            ("unique", "title", None, 6, 3, None),
            ("orphan", "shelf_id", 100, 3, None, None),
            ("orphan", "shelf_id", 7, 6, None, None),
        ]
    )


def test_violation_counts_include_rules_with_no_violations(spark, faulty_books):
    assert to_multiset(
        count_violations_by_rule(BOOK, faulty_books, {"shelf": keys(spark, 1)})
    ) == to_multiset(
        [
            ("required", "id", 0),
            ("required", "title", 1),
            ("length", "title", 1),
            ("range", "shelf_id", 1),
            ("unique", "id", 0),
            ("unique", "title", 3),
            ("orphan", "shelf_id", 2),
        ]
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    assert to_multiset(
        apply_defaults(table(spark, "id bigint", [(1,)]), BOOK, NOW)
    ) == to_multiset([(1, None, None, "none", NOW)])
    assert (
        apply_defaults(table(spark, "id bigint, note string", [(1, None)]), BOOK, NOW)
        .first()
        .note
        is None
    )
    with pytest.raises(ValueError, match="generated key"):
        apply_defaults(table(spark, "title string", []), BOOK, NOW)


def test_insert_if_absent_preserves_existing_rows(spark):
    existing_df, incoming_df = (
        table(spark, "id int, v string", rows)
        for rows in ([(1, "old")], [(1, "new"), (2, "new")])
    )
    assert to_multiset(insert_if_absent(existing_df, incoming_df, "id")) == to_multiset(
        [(1, "old"), (2, "new")]
    )


def test_merge_classifies_all_five_actions_and_applies_column_update_rules(spark):
    existing_df = table(
        spark, BOOKS, [(key, "old", key, "kept", THEN) for key in (1, 2, 3, 4)]
    )
    schema = "id bigint, title string, shelf_id bigint, changed timestamp_ntz"
    incoming_df = table(spark, schema, [(key, None, 50, THEN) for key in (1, 3, 5)])
    merged_df = merge_snapshot(
        existing_df,
        incoming_df,
        BOOK,
        NOW,
        overwrite=["title"],
        cascaded=col("shelf_id") > 2,
    )
    actions = {key: row.action for key, row in collect_by_key(merged_df).items()}
    assert actions == {
        1: "update",
        2: "stale",
        3: "reinsert",
        4: "cascade",
        5: "insert",
    }
    assert to_multiset(
        merged_df.filter(ROW_RETAINED_SQL).drop("action")
    ) == to_multiset(
        [
            (1, None, 1, "kept", NOW),
            (3, None, 50, "none", THEN),
            (5, None, 50, "none", THEN),
        ]
    )


def test_deletes_cascade_transitively_and_preserve_existing_orphans(spark):
    def make_child_spec(name, parent, on_delete):
        fields = (Field("id", ID), Field("ref", ID), Field("changed", TIME))
        return TableSpec(
            name,
            "id",
            fields,
            foreign_keys=(ForeignKey("ref", parent, on_delete),),
            stamp="changed",
        )

    specs = [
        make_child_spec("shelf", "room", OnDelete.CASCADE),
        make_child_spec("book", "shelf", OnDelete.CASCADE),
        make_child_spec("page", "book", OnDelete.CASCADE),
        make_child_spec("mark", "page", OnDelete.SET_NULL),
    ]
    df = table(
        spark,
        "id bigint, ref bigint, changed timestamp_ntz",
        [(1, 1, THEN), (2, 2, THEN), (3, 9, THEN)],
    )
    with ScratchDir(spark, "test") as scratch:
        results = cascade_delete(
            specs,
            {spec.name: df for spec in specs},
            {"shelf": keys(spark, 1)},
            NOW,
            scratch,
        )
        assert to_multiset(results["shelf"].deleted) == to_multiset([(1, None)])
        assert to_multiset(results["page"].deleted) == to_multiset([(1, "book")])
        assert to_multiset(results["mark"].remaining) == to_multiset(
            [(1, None, NOW, True), (2, 2, THEN, False), (3, 9, THEN, False)]
        )


def test_row_numbers_are_consecutive_across_partitions(uncoalesced):
    df = uncoalesced.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 7) AS bucket"
    )
    numbered_df = add_row_numbers(
        df, [asc_nulls_last("bucket"), "id"], "line", first=2**40
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    expected_ids = sorted(range(5000), key=lambda n: (7 if n % 3 == 0 else n % 7, n))
    assert [(row.id, row.line) for row in numbered_df.collect()] == [
        (n, 2**40 + offset) for offset, n in enumerate(expected_ids)
    ]


def test_serial_keys_start_after_max_existing_key(spark):
    new_df = table(spark, "title string", [("b",), ("a",)])
    assert to_multiset(
        assign_keys(new_df, table(spark, "id bigint", [(7,), (3,)]), BOOK, ["title"])
    ) == to_multiset([("a", 8), ("b", 9)])
    assert to_multiset(
        assign_keys(new_df, table(spark, "id bigint", []), BOOK, ["title"])
    ) == to_multiset([("a", 1), ("b", 2)])


def test_uuid_keys_are_unique_and_stable_across_reads(spark):
    spec = TableSpec(
        "token", "key", (Field("key", TEXT, default=GeneratedDefault.UUID),)
    )
    keyed_df = assign_keys(spark.range(200), table(spark, "key string", []), spec, [])
    first_read = collect_by_key(keyed_df, "key")
    assert first_read == collect_by_key(keyed_df.repartition(3), "key")
    assert all(str(uuid.UUID(key, version=4)) == key for key in first_read)
