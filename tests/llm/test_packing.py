import os
import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from snapferry.llm.cutting_stock import (
    best_fit_decreasing,
    count_pieces,
    plan_sequences,
    solve_lp_relaxation,
)
from snapferry.llm.packing import (
    CAPACITY,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from snapferry.llm.queries import packed_documents, read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import to_multiset, collect_by_key, table


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40
    )
)
def test_plan_meets_demand_exactly(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assert count_pieces(plan, len(counts)).tolist() == [0, *counts]
    assert all(
        sum(pattern) <= len(counts) and amount > 0 for pattern, amount in plan.items()
    )


def random_histograms(count, max_pieces, max_distinct_lengths):
    """Yield random length histograms, each with its nonzero demands and all feasible patterns as counts per length."""
    rng = random.Random(21)
    for _ in range(count):
        demand = np.zeros(61, np.int64)
        lengths = sorted(rng.sample(range(8, 45), rng.randint(3, max_distinct_lengths)))
        demand[lengths] = [
            rng.randint(max_pieces // 10 + 1, max_pieces) for _ in lengths
        ]
        patterns = np.array(
            list(product(*(range(60 // length + 1) for length in lengths)))
        )[1:]
        yield demand, demand[lengths], patterns[patterns @ lengths <= 60]


def solve_lp_exactly(demand, patterns):
    """Return the LP's optimal value by solving its dual with the simplex method and Bland's rule."""
    tableau = np.block([[patterns, np.eye(len(patterns)), np.ones((len(patterns), 1))]])
    reduced_costs = np.append(demand, np.zeros(len(patterns) + 1))
    basis = len(demand) + np.arange(len(patterns))
    while (reduced_costs > 1e-6).any():
        column = np.argmax(reduced_costs > 1e-6)
        rows = np.flatnonzero(tableau[:, column] > 1e-9)
        row = min(
            rows,
            key=lambda row: (
                round(tableau[row, -1] / tableau[row, column], 9),
                basis[row],
            ),
        )
        pivot = tableau[row] / tableau[row, column]
        tableau -= np.outer(tableau[:, column], pivot)
        tableau[row], reduced_costs, basis[row] = (
            pivot,
            reduced_costs - reduced_costs[column] * pivot,
            column,
        )
    return -reduced_costs[-1]


def test_weight_updates_bring_cover_close_to_lp_optimum():
    gaps = []
    for demand, nonzero_demand, patterns in random_histograms(40, 100_000, 7):
        (cover, _, lower_bound), optimum = solve_lp_relaxation(
            demand
        ), solve_lp_exactly(nonzero_demand, patterns)
        assert lower_bound - 1e-6 <= optimum <= cover.total() + 1e-6
        gaps.append(
            [
                plan.total() / optimum - 1
                for plan in (cover, solve_lp_relaxation(demand, rate=0)[0])
            ]
        )
    weighted_gap, unweighted_gap = np.max(gaps, axis=0)
    assert weighted_gap < 0.005 and unweighted_gap > 0.1


def test_rounded_plan_is_within_one_sequence_of_optimal():
    for demand, nonzero_demand, patterns in random_histograms(40, 5, 4):
        min_sequences, states = 0, {tuple(nonzero_demand)}
        while (0,) * len(nonzero_demand) not in states:
            states = {
                tuple(remaining)
                for state in states
                for remaining in np.maximum(state - patterns, 0).tolist()
            }
            min_sequences += 1
        assert min_sequences <= plan_sequences(demand).total() <= min_sequences + 1


def test_plan_is_optimal_on_best_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12000]
    assert (plan_sequences(demand).total(), best_fit_decreasing(demand).total()) == (
        9000,
        11000,
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_all_tokens_of_edge_case_rows(uncoalesced, name):
    rng = random.Random(16)
    noise = ["".join(rng.choices("aJ's \ň\u0085ΣΣ1.", k=40)) for _ in range(60)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a<|endoftext|>b",
                "a " * 511,
                "a " * 512,
                generate_prose(rng, 700),
                *noise,
            ]
        )
    ]
    rows += [(None, "no id"), rows[-1]]
    docs_df = table(uncoalesced, "doc_id bigint, text string", rows).withColumn(
        "length", lit("mine")
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_path(name), 512).withColumn(
            "rank", lit("mine")
        ),
        512,
    )
    pieces = packed_df.collect()
    sequences = collect_by_key(assemble_sequences(packed_df))

    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        reference_pieces(rows, tokenizer_path(name), 512)
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in pieces
    )
    assert max(len(row.ids) for row in sequences.values()) == 4 * 512


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = table(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, CAPACITY + 1)]
    )
    assert pack_pieces(pieces_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df)


def test_corpus_sequence_count_is_near_lower_bound(spark, dataset):
    rows = (
        read_corpus_table(spark, dataset("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = packed_documents(spark, dataset("sf0.001")).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, tokenizer_path(), CAPACITY)
    ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert (
        len({row.sequence_id for row in actual})
        <= sum(row.length for row in actual) // CAPACITY + 2
    )
