"""Gradient-boosted decision trees for binary classification (Friedman, 2001), with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Each tree takes a Newton step on the logistic loss. `rate` is the learning rate, `penalty` the L2 leaf penalty."""

    trees: int = 70
    depth: int = 6
    rate: float = 0.3
    penalty: float = 1.0
    bins: int = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in heap order. A sample goes right if its feature exceeds the threshold in `cuts`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of `samples`."""
        log_odds = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(len(thresholds).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[row_indices, features[nodes]] > thresholds[nodes])
                )
            log_odds += leaf_values[nodes - len(thresholds)]
        return log_odds


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the ensemble; requires at least one sample. Split ties go to the first feature, then the lowest threshold."""
    edges = np.stack([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margins, trees = np.zeros(len(samples)), []
    for _ in range(settings.trees):
        probs = sigmoid(margins)
        features, bins, leaf_values, leaf_indices = _grow_tree(
            binned, labels - probs, probs * (1 - probs), settings
        )
        margins += leaf_values[leaf_indices]
        trees.append((features, edges[features, bins], leaf_values))
    return BoostedTrees(*map(np.stack, zip(*trees, strict=True)))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999).

    A weak prior pulls them toward 1 and 0, so the margins stay essentially unchanged with few or no samples.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Start at zero, where the curvature is largest, so that Newton steps undershoot rather than overshoot.
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) + prior - weights
        )
    return weights


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, where a false positive costs 1. Ties go to the one nearest the Bayes optimum."""
    thresholds = np.linspace(0.05, 0.95, 91)
    predictions = probabilities >= thresholds[:, None]
    costs = false_negative_cost * (~predictions & labels).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort([abs(thresholds - 1 / (1 + false_negative_cost)), costs])[0]
        ]
    )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper bin edges, midway between observed values. The last edge and any unused edges are infinite."""
    distinct = np.unique(values)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= num_bins:
        quantiles = np.quantile(
            values, np.arange(1, num_bins) / num_bins, method="lower"
        )
        edges = np.unique(edges.take(np.searchsorted(distinct, quantiles), mode="clip"))
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level-wise from histograms. Return its split features and bins, leaf values and each sample's leaf."""
    nodes, sample_indices, features, bins = (
        np.zeros(len(residuals), np.int64),
        np.arange(len(residuals)),
        [],
        [],
    )

    def leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + settings.penalty)

    for level in range(settings.depth):
        bin_indices, size = binned + nodes * settings.bins, settings.bins << level
        histograms = np.array(
            [
                [np.bincount(row, weights, size) for row in bin_indices]
                for weights in (residuals, hessians)
            ]
        )
        left_sums = histograms.reshape(2, len(binned), -1, settings.bins).cumsum(axis=3)
        gains = leaf_score(*left_sums) + leaf_score(*(left_sums[..., -1:] - left_sums))
        split_feature, split_bin = np.divmod(
            gains.swapaxes(0, 1).reshape(1 << level, -1).argmax(axis=1), settings.bins
        )
        nodes = 2 * nodes + (
            binned[split_feature[nodes], sample_indices] > split_bin[nodes]
        )
        features.append(split_feature)
        bins.append(split_bin)
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 1 << settings.depth)
        for weights in (residuals, hessians)
    )
    leaf_values = settings.rate * residual_sum / (hessian_sum + settings.penalty)
    return np.concatenate(features), np.concatenate(bins), leaf_values, nodes
