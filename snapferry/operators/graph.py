"""Graph algorithms for components, chains and trees, using a number of passes logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, nullif

from snapferry.operators.relational import lookup_join, union_all
from snapferry.runtime import ScratchDir

# Number of edges a task merges in memory at once; this needs about 200 MB.
EDGES_PER_MERGE = 2_000_000


def connected_components(
    links: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label nodes with the minimum node id of their connected component, returning node and component.

    `links` has two columns of integer node ids. Direction and duplicates do not matter, and edges with a null
    endpoint are ignored. The minimum node of each component is omitted from the result, as are isolated nodes.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until each component is a star. Each step is a pre-aggregated minimum and a
    splittable join, so a high-degree node's neighbours never end up in a single task. Between steps, each task
    merges its own edges locally, which eliminates most passes.
    """
    scratch = ScratchDir(links.sparkSession, "components")
    edges = _orient_edges(links.toDF("a", "b"), "a", "b")
    while True:
        edges = scratch.save(_merge_within_tasks(edges.distinct(), edges_per_merge))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(scratch.save(_large_star(edges)))


def _orient_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    return links.filter(f"{src} != {dst}").selectExpr(
        f"bigint(greatest({src}, {dst})) AS high", f"bigint(least({src}, {dst})) AS low"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return lookup_join(edges, _find_min_neighbours(edges), {"low": "node"}).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return lookup_join(
        edges, _find_min_neighbours(edges), {"high": "node"}, "inner"
    ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points AND degree > 1").isEmpty()


def _merge_within_tasks(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    """Replace each bounded chunk of edges with stars that have the same connectivity.

    The helpers are nested so that they are serialized with the tasks; executors do not need this package installed.
    """

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("high", "low")
                for batch in batches
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        is_leaf = parent != np.arange(len(nodes))
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_merge):
                chunk.append(batch.slice(start, edges_per_merge))
                num_edges += chunk[-1].num_rows
                if num_edges >= edges_per_merge:
                    yield build_stars(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield build_stars(chunk)

    return edges.mapInArrow(merge_partition, "high bigint, low bigint")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain, returning node, successor, steps and chain_end.

    `links` has two columns, a node and its successor, each of them unique, so the links form simple
    chains and cycles. In a chain, chain_end is the first successor with no outgoing link, and steps is
    the distance to it. In a cycle, steps is null and chain_end is the cycle's minimum node.

    Uses pointer jumping: each pass doubles the lookahead of the unfinished nodes, and only those are rewritten.
    Once a pass neither finishes a node nor lowers any node's minimum, the rest have traversed their entire cycle.
    """
    scratch = ScratchDir(links.sparkSession, "chains")
    active = scratch.save(links.toDF("node", "successor")).selectExpr(
        "*", "successor AS reached", "1L AS steps", "node AS smallest", "false AS ended"
    )
    finished = active.limit(0)
    while True:
        next_hops = active.union(finished).selectExpr(
            "node AS reached", "struct(reached, steps, smallest, ended) AS next"
        )
        advanced = active.join(next_hops, "reached", "left").selectExpr(
            "node",
            "successor",
            "coalesce(next.reached, reached) AS reached",
            "steps + coalesce(next.steps, 0) AS steps",
            "least(smallest, next.smallest) AS smallest",
            "next.ended IS NOT FALSE AS ended",
            "next.smallest < smallest AS improved",
        )
        advanced, counts = scratch.save_measured(
            advanced,
            changed=expr("count_if(ended OR improved)"),
            left=expr("count_if(NOT ended)"),
        )
        finished = finished.union(advanced.filter("ended").drop("improved"))
        active = advanced.filter("NOT ended").drop("improved")
        if not counts["changed"] or not counts["left"]:
            chains = finished.selectExpr(
                "node", "successor", "steps", "reached AS chain_end"
            )
            return union_all(
                [
                    chains,
                    active.selectExpr("node", "successor", "smallest AS chain_end"),
                ]
            )


def compute_tree_heights(links: DataFrame) -> DataFrame:
    """Return node and height (the longest path down to a leaf) for each linked node. Height is null in a cycle.

    `links` has two columns, a node and its parent, with at most one parent per node. Each pass doubles the distance over
    which heights propagate to ancestors. Once a pass resolves no more nodes, the remaining ones are in cycles.
    """
    scratch = ScratchDir(links.sparkSession, "heights")
    endpoints = links.toDF("child", "parent").selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, ancestor)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("ancestor").alias("ancestor"), lit(0).cast("bigint").alias("height")
    )
    distance, prev_unresolved = 1, None
    while True:
        nodes, counts = scratch.save_measured(
            nodes, unsettled=count_if(col("height") == distance - 1)
        )
        if counts["unsettled"] in (0, prev_unresolved):
            return nodes.select(
                "node", nullif("height", lit(distance - 1)).alias("height")
            )
        propagated = nodes.groupBy(col("ancestor").alias("node")).agg(
            (F.max("height") + distance).alias("told")
        )
        advanced = lookup_join(
            nodes, nodes.selectExpr("node", "ancestor AS above"), {"ancestor": "node"}
        )
        nodes = advanced.join(propagated, "node", "left").selectExpr(
            "node", "above AS ancestor", "nvl(told, height) AS height"
        )
        distance = 2 * distance
        prev_unresolved = counts["unsettled"]
