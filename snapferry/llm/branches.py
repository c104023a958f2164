"""Smoothing and pruning for the contexts of a suffix tree.

A branch is a subtree: a context outside the trunk (the broadcast top of the tree) plus all longer contexts that have
it as a suffix. Few tokens follow a branch, so a single task can count, prune and score it. Its only dependency on the
rest of the tree is the probability of those tokens given the stem, the context that the branch extends.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from snapferry.llm.token_blocks import NO_WORD, extend_context_keys


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree settings. A context of up to `max_depth` tokens is a candidate if it occurs at least `min_count` times.

    It is retained if its count times its Kullback-Leibler divergence from its parent is at least `min_gain` nats. The
    divergence is a leave-one-out estimate, so memorizing the training tokens yields no gain.

    Three settings only affect performance. A task holds about `group_tokens` tokens at once, and up to `max_trunk`
    contexts are broadcast so that their tokens can be distributed across tasks. Tokens are shuffled in up to `passes`
    sequential batches: more passes use less disk but take longer.
    """

    max_depth: int = 4
    min_count: int = 4
    min_gain: float = 3.0
    discount: float = 0.9
    group_tokens: int = 500_000
    max_trunk: int = 4_000_000
    passes: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.max_depth, self.min_count, self.group_tokens, self.passes) < 1
            or not 0 < self.discount <= 1
        ):
            raise ValueError(
                "depth, counts and passes must be positive, and the discount above 0 and at most 1"
            )


class SuccessorCounts(NamedTuple):
    """Per token: its count after its context, and that context's total and distinct (`kinds`) successor counts."""

    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    discount: float

    def smoothed(self, parent_probs: np.ndarray) -> np.ndarray:
        """Return probabilities smoothed by absolute discounting. Contexts with no counts back off to `parent_probs`."""
        mass = (
            np.maximum(self.counts - self.discount, 0)
            + self.discount * self.kinds * parent_probs
        )
        return np.divide(
            mass, self.totals, out=parent_probs.copy(), where=self.totals > 0
        )

    def one_left_out(self) -> SuccessorCounts:
        """Return leave-one-out counts, with one occurrence of each observed token removed."""
        seen = self.counts > 0
        return SuccessorCounts(
            self.counts - seen,
            self.totals - seen,
            self.kinds - (self.counts == 1),
            self.discount,
        )


class ContextLevel(NamedTuple):
    """Token positions (`at`) with a context of a given length, their context IDs (`nodes`) and n-gram IDs (`entries`).

    Each n-gram (context plus token) has a smoothed probability (`plain`) and a leave-one-out probability (`left_out`).
    """

    at: np.ndarray
    nodes: np.ndarray
    entries: np.ndarray
    plain: np.ndarray
    left_out: np.ndarray

    def deeper(
        self, words: np.ndarray, train_mask: np.ndarray, settings: TreeSettings
    ) -> tuple[ContextLevel, np.ndarray]:
        """Extend contexts by one word. Return the level of those that meet `min_count` and a mask of the retained ones."""
        extendable = np.flatnonzero(words[self.at] != NO_WORD)
        positions = self.at[extendable]
        nodes, _ = pd.factorize(
            extend_context_keys(self.nodes[extendable], words[positions])
        )
        totals = np.bincount(nodes, train_mask[positions])
        frequent = np.flatnonzero(totals[nodes] >= settings.min_count)
        positions = positions[frequent]
        nodes = nodes[frequent]
        parent_entries = self.entries[extendable[frequent]]

        entries, representative_indices = factorize(
            extend_context_keys(nodes, parent_entries)
        )
        entry_nodes = nodes[representative_indices]
        parent_entries = parent_entries[representative_indices]
        counts = np.bincount(entries, train_mask[positions])
        parent_loo_probs = self.left_out[parent_entries]
        successors = SuccessorCounts(
            counts,
            totals[entry_nodes],
            np.bincount(entry_nodes, counts > 0)[entry_nodes],
            settings.discount,
        )
        probs = successors.smoothed(self.plain[parent_entries])
        loo_probs = successors.one_left_out().smoothed(parent_loo_probs)
        gains = np.bincount(entry_nodes, counts * np.log(loo_probs / parent_loo_probs))
        return (
            ContextLevel(positions, nodes, entries, probs, loo_probs),
            gains >= settings.min_gain,
        )


def predict_from_longest_context(
    stems: ContextLevel,
    trunk_probs: np.ndarray,
    context_words: Iterable[np.ndarray],
    train_mask: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Return each token's probability given the longest retained context in its branch, falling back to `trunk_probs`.

    The input must include every token that follows these branches; only those in `train_mask` are counted.
    `context_words` yields, for each token, the word before its stem, then the word before that, and so on.
    """
    level, probs = stems, trunk_probs.copy()
    for preceding_words in context_words:
        level, is_retained = level.deeper(preceding_words, train_mask, settings)
        retained_indices = np.flatnonzero(is_retained[level.nodes])
        probs[level.at[retained_indices]] = level.plain[level.entries[retained_indices]]
    return probs


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, and the index of one occurrence of each distinct value."""
    codes, distinct = pd.factorize(values)
    representative_indices = np.empty(len(distinct), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return codes, representative_indices
