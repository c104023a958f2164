"""Small statistical models that score rows for manual review. None of them modifies the target."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, desc, expr, lit, pmod, when, xxhash64

from snapferry.fleet.schema import SRC_ASSIGNMENT, SRC_USER
from snapferry.functions.text import first_non_empty, has_text, normalize_key, phone_key
from snapferry.functions.values import empty_to_null
from snapferry.operators.linkage import Blocks, estimate_match_probabilities
from snapferry.operators.numbering import add_row_numbers
from snapferry.operators.rates import fit_rate_model
from snapferry.operators.relational import matching_labels, lookup_join
from snapferry.runtime import ScratchDir
from snapferry.sources.parquet import Tables, read_tables

log = logging.getLogger(__name__)

# One in this many labelled grants is held out of training to measure the test error.
HOLDOUT_MODULUS = 5

# Fields compared between two accounts, in the bit order of the agreement pattern.
MATCH_FIELDS = ("name", "phone", "company", "device")


def access_level_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict the probability that each grant is meant to be read-only.

    Grants with an unknown access level default to normal access; those with a high probability should be
    reviewed. The mean squared error on the holdout set is logged and saved next to the scores, for both the
    model and the baseline (the raw read-only rate per user type and SMS alarm flag).
    """
    grants_df, users_df = read_tables(spark, tables, SRC_ASSIGNMENT, SRC_USER)
    split_sql = f"CASE WHEN label IS NULL THEN 'unknown' WHEN seq_key % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    examples_df = (
        lookup_join(
            grants_df,
            users_df.select("user_id", "user_type_id", "company_id"),
            "user_id",
        )
        .withColumn("label", expr("CASE access_level WHEN 0 THEN 1 WHEN 1 THEN 0 END"))
        .withColumn("split_name", expr(split_sql))
    )
    model = fit_rate_model(
        examples_df.filter("split_name = 'train'"),
        "label",
        cell_columns=["user_type_id", "send_sms_alarm"],
        effect_columns=["send_email_alarm", "company_id"],
        validates=pmod(xxhash64("seq_key"), lit(HOLDOUT_MODULUS)) == 0,
    )
    scratch = ScratchDir(spark, "access-levels")
    holdout_filter = "FILTER (WHERE split_name = 'test')"
    scores_df = scratch.save(
        model.score(examples_df).select(
            "seq_key", "label", "split_name", "probability", "baseline"
        )
    )
    metrics = scores_df.selectExpr(
        f"count(*) {holdout_filter} AS test_rows",
        f"avg(power(probability - label, 2)) {holdout_filter} AS model_error",
        f"avg(power(baseline - label, 2)) {holdout_filter} AS baseline_error",
    ).first()
    log.info("access level model: %s", metrics.asDict())
    scratch.create_record("errors.json", metrics.asDict())
    return scores_df.selectExpr(
        "seq_key", "label", "split_name", "probability AS read_only_probability"
    )


def duplicate_account_model(
    spark: SparkSession, tables: Tables, min_probability: float = 0.01
) -> DataFrame:
    """Rank groups of possible duplicate accounts with different emails for review, returning one row per member.

    Accounts that share an email serve as labelled matches. Counts over all pairs estimate how often agreement on name,
    phone, company and device indicates the same person. A group holds all accounts that agree on `agrees_on`, so
    equally likely candidates appear together. Every pair with a match probability of at least `min_probability`
    appears in a group that reports that probability.
    """
    users_df, grants_df = read_tables(spark, tables, SRC_USER, SRC_ASSIGNMENT)
    email = col("email")
    name = first_non_empty(col("user_name"), col("name"))
    accounts_df = users_df.select(
        col("user_id").alias("id"),
        when(has_text(email), xxhash64(normalize_key(email))).alias("entity"),
        when(has_text(name), xxhash64(normalize_key(name))).alias("name"),
        phone_key(col("mobile")).alias("phone"),
        empty_to_null(users_df, "company_id").alias("company"),
    )
    user_devices_df = grants_df.filter("unit_id != 0").selectExpr(
        "user_id AS id", "unit_id AS item"
    )
    blocks = Blocks(accounts_df, MATCH_FIELDS[:-1], user_devices_df)
    groups_df = blocks.groups(
        estimate_match_probabilities(blocks.pair_counts(), len(MATCH_FIELDS)),
        min_probability,
    )
    sort_order = [
        desc("probability"),
        bit_count("pattern").desc(),
        "size",
        "first_id",
        "block",
    ]
    agrees_on = matching_labels(
        {
            field: expr(f"getbit(pattern, {bit}) = 1")
            for bit, field in enumerate(MATCH_FIELDS)
        }
    )
    return blocks.members_of(
        add_row_numbers(groups_df, sort_order, "review_rank")
    ).select(
        "review_rank",
        col("id").alias("user_id"),
        col("size").alias("group_size"),
        agrees_on.alias("agrees_on"),
        col("probability").alias("match_probability"),
    )
