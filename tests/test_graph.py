import random
from itertools import combinations, pairwise

import pytest

from snapferry.operators.graph import (
    connected_components,
    resolve_chains,
    compute_tree_heights,
)
from snapferry.operators.similarity import find_one_edit_pairs
from tests.support import to_multiset, table


def reference_components(edges):
    """Return (node, smallest node in its component) pairs using label propagation, omitting the smallest nodes."""
    edges = [edge for edge in edges if None not in edge]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    ]


def build_test_edges():
    rng = random.Random(7)
    shuffled_path = list(pairwise(rng.sample(range(1000, 1200), 200)))
    star_edges = [(2**40, leaf) for leaf in range(-50, 0)]
    sparse_edges = [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)
    ]
    return [
        *pairwise(range(100)),
        *shuffled_path,
        *star_edges,
        *sparse_edges,
        (1, 0),
        (700, 700),
        (None, 5),
        (800, None),
    ]


@pytest.mark.parametrize("edges_per_merge", [1, 10_000])
def test_connected_components_do_not_depend_on_edges_per_merge(spark, edges_per_merge):
    edges = build_test_edges()
    assert to_multiset(
        connected_components(table(spark, "a bigint, b bigint", edges), edges_per_merge)
    ) == to_multiset(reference_components(edges))


def test_connected_components_span_partitions(uncoalesced):
    edges = build_test_edges()
    assert to_multiset(
        connected_components(table(uncoalesced, "a bigint, b bigint", edges))
    ) == to_multiset(reference_components(edges))


@pytest.mark.parametrize(
    ("chains", "rings"), [((1, 2, 3, 70), (2, 5)), ((1,), (33,)), ((), ())]
)
def test_resolves_chains_and_cycles_of_any_length(spark, chains, rings):
    nodes = iter(random.Random(3).sample(range(-100, 400), 500))
    expected = []
    for length in chains:
        path = [next(nodes) for _ in range(length + 1)]
        expected += [
            (a, b, length - index, path[-1])
            for index, (a, b) in enumerate(pairwise(path))
        ]
    for length in rings:
        cycle = [next(nodes) for _ in range(length)]
        expected += [(a, b, None, min(cycle)) for a, b in pairwise([*cycle, cycle[0]])]
    assert to_multiset(
        resolve_chains(
            table(spark, "a bigint, b bigint", [row[:2] for row in expected])
        )
    ) == to_multiset(expected)


def test_computes_heights_of_standalone_trees_and_trees_attached_to_cycles(spark):
    path = list(pairwise(range(100, 120)))
    branching_tree = [(21, 22), (20, 22), (19, 20)]
    cycle_with_tail = [(1, 2), (2, 3), (3, 1), (4, 3), (5, 4)]
    heights_df = compute_tree_heights(
        table(
            spark,
            "child bigint, parent bigint",
            path + branching_tree + cycle_with_tail,
        )
    )
    other_heights = {19: 0, 20: 1, 21: 0, 22: 2, 1: None, 2: None, 3: None, 4: 1, 5: 0}
    assert dict(heights_df.collect()) == {
        **{100 + height: height for height in range(20)},
        **other_heights,
    }


def is_one_deletion_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(11)
    texts = {
        "".join(rng.choices("ab\N{GRINNING FACE}", k=rng.randrange(7)))
        for _ in range(250)
    }
    texts = sorted(texts | {"q" * 600, "q" * 601, "q" * 600 + "z", "qz", "zq"})
    pairs_df = find_one_edit_pairs(
        table(spark, "id bigint, text string", enumerate(texts)), "id", "text"
    )
    expected = [
        (a, b) for a, b in combinations(texts, 2) if is_one_deletion_apart(a, b)
    ]
    assert to_multiset(pairs_df.select("text_a", "text_b")) == to_multiset(expected)
