from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from snapferry.functions.text import (
    WHITE_SPACE,
    blank_to_default,
    first_non_empty,
    has_text,
    normalize_key,
    phone_key,
    split_tags,
)
from snapferry.functions.values import (
    empty_to_default,
    empty_to_null,
    coalesce_timestamps,
    lenient_flag,
    map_codes,
    strict_flag,
    utc_timestamp_literal,
)
from tests.support import table


def evaluate_expression(spark, data_type, values, build_expr):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(build_expr(df, "value")).collect()]


@pytest.mark.parametrize(
    ("data_type", "values", "strict", "lenient"),
    [
        ("int", [1, 0, 2, -1, None], [1], [1]),
        ("boolean", [True, False, None], [True], [True]),
        (
            "string",
            ["1", "true", "TRUE", "yes", " 1", "0", "", None],
            [],
            ["1", "true"],
        ),
    ],
)
def test_flags_are_parsed_by_column_type_and_never_null(
    spark, data_type, values, strict, lenient
):
    assert evaluate_expression(spark, data_type, values, strict_flag) == [
        value in strict for value in values
    ]
    assert evaluate_expression(spark, data_type, values, lenient_flag) == [
        value in lenient for value in values
    ]


def test_empty_string_and_zero_are_empty_but_whitespace_is_not(spark):
    assert evaluate_expression(
        spark, "string", ["", " ", "0", None], empty_to_null
    ) == [None, " ", "0", None]
    assert evaluate_expression(spark, "bigint", [0, -1, None], empty_to_null) == [
        None,
        -1,
        None,
    ]
    assert evaluate_expression(
        spark, "string", ["", " ", None], lambda *args: empty_to_default(*args, "x")
    ) == ["x", " ", "x"]


def test_map_codes_defaults_unknown_codes_and_rejects_string_columns(spark):
    def map_levels(df, column):
        return map_codes(df, column, {0: "low", 1: "high"}, "other")

    assert evaluate_expression(spark, "int", [0, 1, 7, None], map_levels) == [
        "low",
        "high",
        "other",
        "other",
    ]
    with pytest.raises(TypeError, match="integer codes"):
        evaluate_expression(spark, "string", ["0"], map_levels)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(WHITE_SPACE + ",,,aZ0İΣß]^\\\x85\N{ZERO WIDTH SPACE}", max_size=12),
        min_size=30,
    )
)
def test_text_functions_match_python_reference(spark, texts):
    text_col = col("text")
    df = table(spark, "text string", [(text,) for text in texts])
    actual = df.select(
        normalize_key(text_col),
        has_text(text_col),
        blank_to_default(text_col, "-"),
        split_tags(text_col),
    ).collect()
    for text, row in zip(texts, actual, strict=True):
        is_non_blank = bool((text or "").strip(WHITE_SPACE))
        tags = [token.strip(WHITE_SPACE) for token in (text or "").split(",")]
        key = (text or "").lower().strip(WHITE_SPACE)
        assert tuple(row) == (
            key,
            is_non_blank,
            text if is_non_blank else "-",
            [tag for tag in tags if tag],
        )


def test_split_tags_supports_custom_separator(spark):
    assert evaluate_expression(
        spark, "string", [" a,b ]]c"], lambda _, name: split_tags(col(name), "]")
    ) == [["a,b", "c"]]


def test_first_non_empty_returns_last_fallback_even_if_empty(spark):
    df = table(
        spark,
        "a string, b string, c string",
        [(" ", "b", "c"), ("", "b", "c"), (None, "", "")],
    )
    assert [
        row[0] for row in df.select(first_non_empty(*map(col, "abc"))).collect()
    ] == [" ", "b", ""]


def test_phone_key_is_null_for_placeholders(spark):
    # These phone numbers are synthetic.
    phones = ["+1 (555) 010-0199", "00000001", "000 000 0000", "5550101", "n/a", None]
    keys = evaluate_expression(
        spark, "string", phones, lambda _, name: phone_key(col(name))
    )
    assert keys == ["15550100199", "00000001", None, None, None, None]


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    tz_aware_time = datetime(2024, 3, 10, 4, 30, 0, 1, timezone(timedelta(hours=2)))
    df = table(session, "missing timestamp_ntz", [(None,)])
    assert set(
        df.select(
            coalesce_timestamps("missing", now=dst_gap_time),
            utc_timestamp_literal(tz_aware_time),
        ).first()
    ) == {dst_gap_time}
