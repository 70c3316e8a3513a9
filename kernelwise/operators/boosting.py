"""Gradient-boosted trees on the softmax loss, for arrays of bounded size.

One tree a round serves all classes: its leaves hold a step for each.  Splits are
searched over binned features; boosting stops when the log loss of a stratified holdout no longer improves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
#: Least weight of the rows in a leaf.
LEAST_LEAF = 3
#: Boosting also ends when the fitted rows' log loss is below this: later trees would change next to nothing.
SETTLED = 0.01


def softmax_rows(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def stratified_holdout(labels: np.ndarray, share: float, rng: np.random.Generator) -> np.ndarray:
    """Marks ``share`` of each class's rows; classes with one row keep it for fitting."""
    held = np.zeros(len(labels), bool)
    for c in np.unique(labels):
        own = rng.permutation(np.flatnonzero(labels == c))
        held[own[: min(int(np.ceil(len(own) * share)), len(own) - 1)]] = True
    return held


def mean_log_loss(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    p = softmax_rows(margins)[np.arange(len(labels)), labels]
    return float(np.average(-np.log(np.maximum(p, 1e-15)), weights=weights))


@dataclass
class Tree:
    """Nodes in order of level.  A row goes to node ``child`` or, with a bin above ``cut``, to the one after; leaves have no child."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray  # 0 for leaves
    steps: np.ndarray  # nodes x classes

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        row, node = np.arange(len(bins)), np.zeros(len(bins), np.int64)
        while (inner := self.child[node] > 0).any():
            node = np.where(inner, self.child[node] + (bins[row, self.feature[node]] > self.cut[node]), node)
        return node


@dataclass
class BoostedTrees:
    edges: list[np.ndarray]  # of each feature's bins
    start: np.ndarray  # margins before the first tree
    trees: list[Tree]

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], 1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        bins, margins = self.binned(x), np.tile(self.start, (len(x), 1))
        for tree in self.trees:
            margins += tree.steps[tree.leaves(bins)]
        return softmax_rows(margins)


def grow_tree(bins: np.ndarray, slopes: np.ndarray, weights: np.ndarray, depth: int, ridge: float) -> tuple[Tree, np.ndarray]:
    """The tree that fits the slopes best, without steps yet, and the leaf of each row."""
    d = bins.shape[1]
    feature, cut, child = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    leaf, first, rows = np.zeros(len(bins), np.int64), 0, np.arange(len(bins))
    parts = np.concatenate([slopes, weights[:, None]], 1)
    cells = bins + np.arange(d) * BINS
    gain = lambda s: (s[..., :-1] ** 2).sum(-1) / (s[..., -1] + ridge)
    for _ in range(depth):
        width = len(child[-1])
        place = ((leaf[rows] - first)[:, None] * (d * BINS) + cells[rows]).ravel()
        sums = np.stack([np.bincount(place, np.repeat(p, d), width * d * BINS) for p in parts[rows].T], -1)
        left = sums.reshape(width, d, BINS, -1).cumsum(2)
        right = left[:, :, -1:, :] - left
        gains = gain(left) + gain(right) - gain(left[:, :, -1:, :])
        gains[np.minimum(left[..., -1], right[..., -1]) < LEAST_LEAF] = 0
        gains = gains.reshape(width, -1)
        best = gains.argmax(1)
        split = gains[np.arange(width), best] > 1e-9
        if not split.any():
            break
        feature[-1], cut[-1] = best // BINS, best % BINS
        child[-1] = np.where(split, first + width + 2 * (np.cumsum(split) - 1), 0)
        rows = rows[split[leaf[rows] - first]]
        own = leaf[rows] - first
        leaf[rows] = child[-1][own] + (bins[rows, feature[-1][own]] > cut[-1][own])
        first += width
        for part in (feature, cut, child):
            part.append(np.zeros(2 * split.sum(), np.int64))
    return Tree(*map(np.concatenate, (feature, cut, child)), np.zeros(0)), leaf


def fit_boosted_trees(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_classes: int, *, rounds: int = 1000, patience: int = 50,
    depth: int = 3, learning_rate: float = 0.1, subsample: float = 0.9, ridge: float = 5.0, seed: int = 42,
) -> BoostedTrees:
    """Boost until the log loss of a stratified 10% holdout has not improved for ``patience`` rounds; the best round's trees stay.

    ``patience`` of 0 fits all rows for exactly ``rounds`` rounds.
    """
    rng = np.random.default_rng(seed)
    held = stratified_holdout(labels, 0.1, rng) if patience else np.zeros(len(labels), bool)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x[~held].T]
    shares = np.bincount(labels[~held], weights[~held], n_classes) + 1e-3
    model = BoostedTrees(edges, np.log(shares / shares.sum()), [])
    bins = model.binned(x)
    margins = np.tile(model.start, (len(x), 1))
    truth = np.eye(n_classes)[labels]
    fit = np.flatnonzero(~held)
    best, best_loss = 0, np.inf
    for round_no in range(1, rounds + 1):
        own = fit[rng.random(len(fit)) < subsample]
        p = softmax_rows(margins[own])
        slopes, curves = (truth[own] - p) * weights[own, None], p * (1 - p) * weights[own, None]
        tree, leaf = grow_tree(bins[own], slopes, weights[own], depth, ridge)
        by_leaf = lambda v: np.stack([np.bincount(leaf, c, len(tree.child)) for c in v.T], 1)
        tree.steps = learning_rate * by_leaf(slopes) / (by_leaf(curves) + ridge / n_classes)
        margins += tree.steps[tree.leaves(bins)]
        model.trees.append(tree)
        if patience and held.any():
            loss = mean_log_loss(margins[held], labels[held], weights[held])
            if loss < best_loss - 1e-6:
                best, best_loss = round_no, loss
            elif round_no - best >= patience:
                break
        else:
            best = round_no
        if mean_log_loss(margins[fit], labels[fit], weights[fit]) < SETTLED:
            break
    model.trees = model.trees[:best]
    return model
