"""Evaluate the trained models on held-out data. All names, emails and phone numbers are synthetic."""

import logging
import random
from collections import defaultdict
from itertools import combinations, groupby
from operator import itemgetter
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from snapferry.fleet.schema import SRC_ASSIGNMENT, SRC_USER
from snapferry.operators.linkage import Blocks, estimate_match_probabilities
from snapferry.reports.models import access_level_model, duplicate_account_model
from snapferry.sources.parquet import read_table
from tests.support import collect_by_key, connect_duckdb, make_source_tables, table
from tests.worlds import account, grant


def test_access_level_model_beats_baseline_on_held_out_grants(spark, dataset, caplog):
    data_dir = dataset("sf0.01")
    with caplog.at_level(logging.INFO, "snapferry"):
        scores = collect_by_key(access_level_model(spark, data_dir))
    sql = "SELECT seq_key, (user_type_id, send_sms_alarm) FROM src_assignment LEFT JOIN src_user USING (user_id)"
    segment_by_key = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    train_labels = defaultdict(list)
    for key, row in scores.items():
        if row.split_name == "train":
            train_labels[segment_by_key[key]].append(row.label)
            train_labels["overall"].append(row.label)
    test_rows = [row for row in scores.values() if row.split_name == "test"]
    baseline_error = fmean(
        (
            fmean(train_labels[segment_by_key[row.seq_key]] or train_labels["overall"])
            - row.label
        )
        ** 2
        for row in test_rows
    )
    model_error = fmean(
        (row.read_only_probability - row.label) ** 2 for row in test_rows
    )

    assert scores.keys() == segment_by_key.keys()
    assert model_error < 0.97 * baseline_error
    expected_metrics = {
        "test_rows": len(test_rows),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert caplog.records[-1].args == pytest.approx(expected_metrics)


def test_held_out_labels_do_not_leak_into_predictions(spark, dataset):
    tables = {
        spec.name: read_table(spark, dataset("dirty"), spec)
        for spec in (SRC_USER, SRC_ASSIGNMENT)
    }
    flipped_label = expr(
        "IF(seq_key % 5 = 0 AND access_level IN (0, 1), 1 - access_level, access_level)"
    )
    flipped_tables = {
        **tables,
        "src_assignment": tables["src_assignment"].withColumn(
            "access_level", flipped_label
        ),
    }
    before, after = (
        dict(
            access_level_model(spark, source)
            .select("seq_key", "read_only_probability")
            .collect()
        )
        for source in (tables, flipped_tables)
    )
    assert before == after
    assert all(0 <= probability <= 1 for probability in before.values())


@pytest.mark.parametrize("levels", [[], [None, 7], [0, 0, None], [1, 1, None]])
def test_every_grant_is_scored_even_without_usable_labels(spark, levels):
    grants = [
        grant(key, None, None, access_level=level)
        for key, level in enumerate(levels, 1)
    ]
    scores = access_level_model(
        spark, make_source_tables(spark, grants=grants)
    ).collect()
    assert [0 <= row.read_only_probability <= 1 for row in scores] == [True] * len(
        levels
    )


@pytest.mark.parametrize(
    ("companies", "odd_rate", "usual_rate"), [(20, 0.3, 0.01), (1000, 1, 0)]
)
def test_outlier_company_does_not_make_model_overshoot(
    spark, caplog, companies, odd_rate, usual_rate
):
    rng = random.Random(3)
    user_ids = [rng.randrange(companies) for _ in range(50_000)]
    levels = [
        int(rng.random() >= (usual_rate if user_id else odd_rate))
        for user_id in user_ids
    ]
    grants = [
        grant(key, user_ids[key], 1, access_level=level)
        for key, level in enumerate(levels)
    ]
    accounts = [account(user_id, company_id=user_id) for user_id in range(companies)]
    with caplog.at_level(logging.INFO, "snapferry"):
        scores = access_level_model(
            spark, make_source_tables(spark, accounts, grants=grants)
        ).collect()
    metrics = caplog.records[-1].args
    assert metrics["model_error"] <= metrics["baseline_error"]
    assert all(0 <= row.read_only_probability <= 1 for row in scores)
    outlier_scores = [
        row.read_only_probability for row in scores if not user_ids[row.seq_key]
    ]
    assert outlier_scores == pytest.approx([odd_rate] * len(outlier_scores), abs=0.05)


def test_pair_counts_match_brute_force_and_groups_cover_all_candidate_pairs(spark):
    rng = random.Random(2)
    entities = [None, *range(25)]
    records = {
        n: (rng.choice(entities), rng.choice([None, 1, 2]), rng.randrange(9))
        for n in range(-5, 70)
    }
    record_items = [
        (rng.randrange(-5, 80), rng.choice([None, 0, 1, rng.randrange(60)]))
        for _ in range(200)
    ]
    blocks = Blocks(
        table(
            spark,
            "id bigint, entity bigint, colour int, size int",
            [(n, *values) for n, values in records.items()],
        ),
        ["colour", "size"],
        table(spark, "id bigint, item bigint", record_items),
    )
    groups = defaultdict(set)
    for row in blocks.members_of(
        blocks.groups([pattern / 8 for pattern in range(8)], 0)
    ).collect():
        groups[row.block, row.pattern].add(row.id)

    expected_counts = defaultdict(lambda: (0, 0))
    for (a, (entity_a, *values_a)), (b, (entity_b, *values_b)) in combinations(
        records.items(), 2
    ):
        agreement_mask = sum(
            (x is not None and x == y) << bit
            for bit, (x, y) in enumerate(zip(values_a, values_b, strict=True))
        )
        shared_items = {
            item
            for record_id, item in record_items
            if record_id == a and item is not None and (b, item) in record_items
        }
        patterns = [agreement_mask] * bool(agreement_mask) + [agreement_mask | 4] * len(
            shared_items
        )
        for pattern in patterns if None not in (entity_a, entity_b) else []:
            expected_counts[pattern] = (
                expected_counts[pattern][0] + (entity_a == entity_b),
                expected_counts[pattern][1] + 1,
            )
        if patterns and (entity_a is None or entity_a != entity_b):
            assert (
                max(
                    pattern
                    for (_, pattern), members in groups.items()
                    if {a, b} <= members
                )
                == patterns[-1]
            )
    assert blocks.pair_counts() == expected_counts


def test_match_probability_is_monotonic_in_field_agreement():
    neither, first_only, second_only, both = estimate_match_probabilities(
        {1: (9, 9), 3: (0, 100)}, bits=2
    )
    assert neither == second_only == 0
    assert first_only == both == 0.9


def test_duplicate_accounts_with_different_emails_rank_first(spark):
    rng = random.Random(4)
    accounts, grants, held_out_pairs = [], [], set()
    for person_id in range(400):
        attributes = {
            "user_name": f"Name {rng.randrange(150)}",
            "company_id": rng.choice([1, rng.randrange(40)]),
        }
        accounts.append(account(person_id, **attributes))
        grants += [
            grant(len(grants) + n, person_id, rng.randrange(1, 900)) for n in range(3)
        ]
        if person_id < 100:
            # Half of the duplicate pairs share an email and serve as known matches; the other half is held out.
            email = (
                f"U{person_id}@example.com"
                if person_id % 2
                else rng.choice([None, f"other{person_id}@example.com"])
            )
            accounts.append(account(1000 + person_id, email=email, **attributes))
            grants.append(grant(len(grants), 1000 + person_id, grants[-1]["unit_id"]))
            if not person_id % 2:
                held_out_pairs.add((person_id, 1000 + person_id))

    duplicate_cluster = (2000, 2001, 2002, 2003)
    accounts += [
        account(user_id, user_name="Four Times") for user_id in duplicate_cluster
    ]
    grants += [grant(9000 + user_id, user_id, 5000) for user_id in duplicate_cluster]

    rows = sorted(
        duplicate_account_model(
            spark, make_source_tables(spark, accounts, grants=grants)
        ).collect()
    )
    groups_by_rank = {
        rank: tuple(row.user_id for row in members)
        for rank, members in groupby(rows, itemgetter(0))
    }
    top_groups = set(list(groups_by_rank.values())[: len(held_out_pairs)])
    assert list(groups_by_rank) == list(range(1, len(groups_by_rank) + 1))
    assert len(held_out_pairs & top_groups) >= 0.9 * len(held_out_pairs)
    assert duplicate_cluster in {
        groups_by_rank[row.review_rank]
        for row in rows
        if row.match_probability == rows[0].match_probability
    }
    assert rows[0].agrees_on == ["name", "company", "device"]
    assert not any(
        (person_id, 1000 + person_id) in groups_by_rank.values()
        for person_id in range(1, 100, 2)
    )


@pytest.mark.parametrize("name", ["dirty", "empty"])
def test_duplicate_ranking_handles_dirty_and_empty_data(spark, dataset, name):
    ranked_rows = sorted(duplicate_account_model(spark, dataset(name)).collect())
    probabilities = [row.match_probability for row in ranked_rows]
    assert probabilities == sorted(probabilities, reverse=True)
    assert len({(row.review_rank, row.user_id) for row in ranked_rows}) == len(
        ranked_rows
    )
    assert bool(ranked_rows) == (name == "dirty")
