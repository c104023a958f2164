import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from snapferry.llm.cells import CellIndex, generate_synthetic_pairs, share_a_cell
from snapferry.llm.queries import embedding_duplicates
from snapferry.llm.vectors import find_similar_vectors
from tests.llm.support import components
from tests.support import assert_matches_sql, to_multiset, table


@pytest.mark.parametrize(
    ("cells", "most_probes"), [(75, 6), (300, 6), (1200, 8), (1_000_000, 33)]
)
def test_probe_count_stays_low_and_recall_high_as_cell_count_grows(cells, most_probes):
    index = CellIndex.with_recall(64, cells, threshold=0.9, recall=0.99)
    left, right = generate_synthetic_pairs(np.random.default_rng(7), 3000, 64, 0.9)
    np.testing.assert_allclose((left * right).sum(axis=1), 0.9)
    assert index.probes <= most_probes
    assert share_a_cell(index.cells(left), index.cells(right)).mean() > 0.98
    assert (
        share_a_cell(index.cells(left[1:]), index.cells(left[:-1])).mean()
        < 10 * index.probes**2 / cells
    )


@pytest.mark.parametrize("recall", [0.99, 1])
def test_links_match_brute_force(uncoalesced, recall):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(900, 24)) * np.linspace(4, 1, 24)
    neighbours = centres[rng.integers(0, 60, 500)] + rng.normal(
        size=(500, 24)
    ) * rng.uniform(0, 1.5, (500, 1))
    vectors = rng.permutation(
        np.vstack([centres, neighbours, np.tile(centres[0], (700, 1))])
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    df = table(
        uncoalesced,
        "vec_id bigint, embedding array<float>",
        enumerate(vectors.tolist()),
    )
    expected = [
        (n, int(adjacency[n].sum()), component_id, component_id == n)
        for n, component_id in component_ids.items()
    ]
    assert to_multiset(
        find_similar_vectors(df, tile_rows=600, recall=recall)
    ) == to_multiset(expected)
    assert to_multiset(
        find_similar_vectors(df, tile_rows=600, recall=recall, cells=28)
    ) == to_multiset(expected)


def make_near_threshold_pairs(spark, count):
    """Build a DataFrame where rows 2n and 2n + 1 have cosine similarity just above 0.9 and are far from all others."""
    pairs = np.stack(
        generate_synthetic_pairs(np.random.default_rng(9), count, 64, 0.900001), axis=1
    )
    return table(
        spark,
        "vec_id bigint, embedding array<double>",
        enumerate(pairs.reshape(-1, 64).tolist()),
    )


@pytest.mark.parametrize("count", [50, 1500])
def test_finds_all_links_with_single_or_multiple_tiles(spark, count):
    actual = find_similar_vectors(
        make_near_threshold_pairs(spark, count), tile_rows=120
    )
    assert to_multiset(actual) == to_multiset(
        (n, 1, n - n % 2, n % 2 == 0) for n in range(2 * count)
    )


def test_index_results_are_independent_of_unrelated_rows_and_tile_size(spark):
    df = make_near_threshold_pairs(spark, 1500)
    subset_result = find_similar_vectors(df.filter("vec_id < 1600"), cells=300)
    filtered_full_result = find_similar_vectors(df, tile_rows=60, cells=300).filter(
        "vec_id < 1600"
    )
    assert to_multiset(subset_result) == to_multiset(filtered_full_result)
    assert subset_result.filter("n_links = 1").count() > 0.98 * 1600


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1e200, 1e200]),
        (11, [1e-200, 1e-200]),
        (11, [1e-200, 1e-200]),
    ]
    df = table(spark, "vec_id bigint, embedding array<double>", rows).withColumn(
        "tile", lit("mine")
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None]
    ]
    assert to_multiset(find_similar_vectors(df)) == to_multiset(
        [*singletons, (10, 2, 10, True), *[(11, 2, 10, False)] * 2]
    )
    assert find_similar_vectors(df.limit(0)).isEmpty()


def test_cosine_threshold_is_exact_and_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9 - 1e-9, -3.0, -3.0, -1.0]),
    ]
    actual = find_similar_vectors(
        table(spark, "vec_id bigint, embedding array<double>", rows)
    )
    assert to_multiset(actual) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_large_duplicate_group_is_compared_once(spark):
    embedding_expr = "CASE id WHEN 0 THEN array(1D, 0.1D) WHEN 1 THEN array(0D, 1D) ELSE array(1D, 0D) END AS embedding"
    actual = find_similar_vectors(
        spark.range(300_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert to_multiset(
        actual.groupBy("n_links", "component_id").count()
    ) == to_multiset([(299_998, 0, 299_999), (0, 1, 1)])


def test_embedding_duplicates_matches_sql(spark, dataset):
    assert_matches_sql(embedding_duplicates, spark, dataset("sf0.01"))
