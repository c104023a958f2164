"""The trunk of a suffix tree: the high-frequency contexts that precede too many tokens for a single task.

These contexts are few enough to broadcast. Their successors are unbounded, so they stay in a DataFrame of node,
token and count. Trunk contexts are chosen from a sample, which only affects partitioning: every count is computed
over all tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lit, pmod

from snapferry.llm.branches import SuccessorCounts, TreeSettings
from snapferry.llm.token_blocks import TokenBlock, extend_context_keys, map_token_blocks
from snapferry.llm.words import find_indices
from snapferry.runtime import ScratchDir

ROOT = 0

_MIN_SAMPLE_HITS = 32
_LARGEST_BRANCHES_PER_GROUP = 4


def compute_sample_rate(settings: TreeSettings) -> float:
    """Return the fraction of tokens to sample to reliably detect any context that would fill much of a group."""
    return min(
        _MIN_SAMPLE_HITS * _LARGEST_BRANCHES_PER_GROUP / settings.group_tokens, 1
    )


@dataclass(frozen=True)
class Trunk:
    """The trunk nodes, ordered by depth from the root. A token's stem is the deepest node matching its context.

    Each stem's tokens fill about `widths` groups, so the stems are assigned consecutive ranges of groups.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    widths: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.widths))

    @property
    def n_groups(self) -> int:
        return int(self._bounds[-1]) + 1

    def nodes_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the node index for each context key, or -1 if it is not in the trunk."""
        return self._index.get_indexer(keys)

    def stems(self, block: TokenBlock, positions: np.ndarray) -> np.ndarray:
        stems = np.full(len(positions), ROOT, np.int32)
        keys = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        for depth in range(1, self.depths[-1] + 1):
            keys = extend_context_keys(keys, block.before(positions, depth))
            nodes = self.nodes_of(keys)
            matched = np.flatnonzero(nodes > ROOT)
            positions = positions[matched]
            keys = keys[matched]
            active = active[matched]
            stems[active] = nodes[matched]
        return stems

    def suffixes(self, nodes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0, return the indices of the nodes at least that deep and their suffixes at that depth."""
        nodes, depths, levels = nodes.astype(np.int64), self.depths[nodes], []
        for depth in range(depths.max(initial=0), -1, -1):
            indices = np.flatnonzero(depths >= depth)
            levels.insert(0, (indices, nodes[indices]))
            nodes[indices] = self.parents[levels[0][1]]
        return levels

    def groups(self, stems: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a group within its stem's range."""
        return (
            self._bounds[stems] + self.widths[stems] * ((hashes & 0xFFFFFFFF) / 2**32)
        ).astype(np.int32)

    def nodes_for(self, groups: range) -> np.ndarray:
        """Return the stems whose ranges overlap these groups, along with their suffixes."""
        stems = np.flatnonzero(
            (self._bounds[:-1] < groups.stop) & (self._bounds[1:] >= groups.start)
        )
        return np.unique(np.concatenate([nodes for _, nodes in self.suffixes(stems)]))

    def entries(self, stems: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the lookup keys of all counts needed to predict these tokens after these stems."""
        return np.concatenate(
            [tokens[indices] ^ nodes for indices, nodes in self.suffixes(stems)]
        )


class Predictions(NamedTuple):
    """Per-token results: whether the token was seen in training, and its probability at selected trunk nodes.

    `left_out` is the leave-one-out probability at the stem, and `gain` is the log of its ratio to the parent's.
    """

    known: np.ndarray
    at_root: np.ndarray
    at_longest_retained: np.ndarray
    at_stem: np.ndarray
    left_out: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class TrunkModel:
    """Per-node statistics: total successors (`totals`), distinct successors (`kinds`) and pruning mask (`retained`)."""

    trunk: Trunk
    totals: np.ndarray
    kinds: np.ndarray
    retained: np.ndarray
    settings: TreeSettings

    def predict(
        self, stems: np.ndarray, tokens: np.ndarray, counts: pa.Table
    ) -> Predictions:
        """Compute token probabilities. `counts` has entry and count for the tokens' `Trunk.entries` seen in training."""
        row_indices = find_indices(
            counts["entry"].to_numpy(), self.trunk.entries(stems, tokens)
        )
        levels = self.trunk.suffixes(stems)
        entry_counts = np.append(counts["count"].to_numpy(), 0)[row_indices]
        root_counts, *counts_by_level = np.split(
            entry_counts,
            np.cumsum([len(indices) for indices, _ in levels[:-1]], dtype=np.int64),
        )
        denominator = self.totals[ROOT] + self.kinds[ROOT] + 1
        root_probs = (root_counts + 1) / denominator
        left_out_probs = np.maximum(root_counts, 1) / denominator
        retained_probs = root_probs.copy()
        stem_probs = root_probs.copy()
        gain = np.zeros(len(stems))
        for (indices, nodes), level_counts in zip(
            levels[1:], counts_by_level, strict=True
        ):
            successors = SuccessorCounts(
                level_counts,
                self.totals[nodes],
                self.kinds[nodes],
                self.settings.discount,
            )
            parent_probs = left_out_probs[indices]
            stem_probs[indices], left_out_probs[indices] = successors.smoothed(
                stem_probs[indices]
            ), successors.one_left_out().smoothed(parent_probs)
            gain[indices] = np.log(left_out_probs[indices] / parent_probs)
            retained = indices[self.retained[nodes]]
            retained_probs[retained] = stem_probs[retained]
        return Predictions(
            root_counts > 0,
            root_probs,
            retained_probs,
            stem_probs,
            left_out_probs,
            gain,
        )


def find_trunk(blocks: DataFrame, settings: TreeSettings) -> Trunk:
    """Select the root and up to `max_trunk` contexts. A suffix is at least as frequent as its context, so it is included too."""
    sample = blocks.select(inline("sample"))
    n_sampled = sample.where("depth = 1").count()
    frequent = (
        sample.groupBy("key", "parent", "depth")
        .count()
        .where(col("count") >= _MIN_SAMPLE_HITS)
    )
    max_nodes = min(
        settings.max_trunk, settings.max_depth * n_sampled // _MIN_SAMPLE_HITS
    )
    nodes = (
        frequent.orderBy(desc("count"), "depth", "key")
        .limit(max_nodes)
        .toArrow()
        .sort_by("depth")
    )
    keys, parents, depths, hits = (
        np.append(0, column.to_numpy()) for column in nodes.columns
    )
    parents = find_indices(keys, parents)
    stem_hits = np.append(n_sampled, hits[1:]) - np.bincount(parents, hits, len(keys))
    return Trunk(
        keys,
        parents,
        depths,
        stem_hits / compute_sample_rate(settings) / settings.group_tokens,
    )


def fit_trunk(
    blocks: DataFrame, trunk: Trunk, settings: TreeSettings, scratch: ScratchDir
) -> tuple[TrunkModel, DataFrame]:
    """Count each node's successors and prune by divergence. Return the model and counts (node, token, count, entry)."""
    broadcast = blocks.sparkSession.sparkContext.broadcast
    block_counts = map_token_blocks(
        blocks,
        partial(_count_block, broadcast(trunk)),
        "node long, token long, count long",
    )
    counts = scratch.save(
        block_counts.groupBy("node", "token").agg(F.sum("count").alias("count"))
    )
    counts = counts.withColumn("entry", col("token").bitwiseXOR(col("node")))

    totals, distinct_counts = _to_node_arrays(
        counts.groupBy("node").agg(F.sum("count"), count("*")), trunk
    )
    unpruned = TrunkModel(
        trunk, totals, distinct_counts, totals >= settings.min_count, settings
    )
    shard = pmod(
        "token", lit(max(math.ceil(distinct_counts.sum() / settings.group_tokens), 1))
    ).alias("shard")
    shards = counts.select(shard, "node", "entry", "count").groupBy("shard")
    shard_gains = shards.applyInArrow(
        _make_gain_fn(broadcast(unpruned)), "node long, gain double"
    )
    (gains,) = _to_node_arrays(shard_gains.groupBy("node").sum("gain"), trunk)
    return (
        replace(unpruned, retained=unpruned.retained & (gains >= settings.min_gain)),
        counts,
    )


def _count_block(shared: Broadcast[Trunk], _: int, block: TokenBlock) -> pa.RecordBatch:
    trunk = shared.value
    train_positions = np.flatnonzero(np.repeat(block.learned, block.sizes))
    codes = block.codes[train_positions]
    pairs = [
        nodes << 32 | codes[indices]
        for indices, nodes in trunk.suffixes(trunk.stems(block, train_positions))
    ]
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return pa.record_batch(
        {"node": pairs >> 32, "token": block.words[pairs & 0xFFFFFFFF], "count": counts}
    )


def _make_gain_fn(model: Broadcast[TrunkModel]) -> Callable[[pa.Table], pa.Table]:
    def compute_gains(counts: pa.Table) -> pa.Table:
        """Compute a shard's contribution to each node's count-weighted divergence, given all counts for its tokens."""
        nodes, entries, entry_counts = (
            counts[name].to_numpy() for name in ("node", "entry", "count")
        )
        node_gains = np.bincount(
            nodes,
            entry_counts * model.value.predict(nodes, entries ^ nodes, counts).gain,
        )
        return pa.table(
            {"node": np.flatnonzero(node_gains), "gain": node_gains[node_gains != 0]}
        )

    return compute_gains


def _to_node_arrays(aggregates: DataFrame, trunk: Trunk) -> Iterator[np.ndarray]:
    """Collect each value column as a dense array indexed by node. The first column holds the node index."""
    nodes, *columns = (column.to_numpy() for column in aggregates.toArrow().columns)
    return (np.bincount(nodes, values, len(trunk.keys)) for values in columns)
