"""A feed-forward network with rectified units and a softmax output, for arrays of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kernelwise.operators.boosting import softmax_rows, stratified_holdout


@dataclass
class Network:
    """Weights and offsets of each layer."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    def activations(self, x: np.ndarray) -> list[np.ndarray]:
        found = [x]
        for i, (w, b) in enumerate(self.layers):
            x = x @ w + b
            found.append(np.maximum(x, 0) if i < len(self.layers) - 1 else x)
        return found

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax_rows(self.activations(x.astype(np.float32))[-1].astype(np.float64))


class Adam:
    """Adaptive steps for a list of arrays."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.means, self.squares = ([np.zeros_like(a) for a in arrays] for _ in range(2))

    def move(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for array, slope, mean, square in zip(self.arrays, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            array -= scale * mean / (np.sqrt(square) + 1e-8)


def train_epoch(network: Network, adam: Adam, x: np.ndarray, labels: np.ndarray, weights: np.ndarray, rng: np.random.Generator,
                batch: int = 128, ridge: float = 1e-4) -> None:
    """One pass over the rows in random batches, by cross-entropy."""
    for own in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
        found = network.activations(x[own])
        slope = softmax_rows(found[-1])
        slope[np.arange(len(own)), labels[own]] -= 1
        slope *= weights[own, None] / len(own)
        slopes = []
        for (w, _), before in zip(reversed(network.layers), reversed(found[:-1])):
            slopes += [slope.sum(0), before.T @ slope + ridge * w]
            slope = (slope @ w.T) * (before > 0)
        adam.move(slopes[::-1])


def fit_network(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_classes: int, *, hidden: tuple[int, ...] = (512, 256), rate: float = 1e-3,
    epochs: int = 200, patience: int = 10, seed: int = 42,
) -> Network:
    """Train until accuracy on a stratified 10% has not improved for ``patience`` epochs; the best epoch's weights stay."""
    rng = np.random.default_rng(seed)
    x, weights = x.astype(np.float32), weights.astype(np.float32)
    sizes = [x.shape[1], *hidden, n_classes]
    layers = [
        (rng.normal(0, np.sqrt(2 / a), (a, b)).astype(np.float32), np.zeros(b, np.float32)) for a, b in zip(sizes, sizes[1:])
    ]
    network, held = Network(layers), stratified_holdout(labels, 0.1, rng)
    adam = Adam([array for layer in layers for array in layer], rate)
    best, best_epoch, kept = -1.0, 0, layers
    for epoch in range(epochs):
        train_epoch(network, adam, x[~held], labels[~held], weights[~held], rng)
        hits = (network.probabilities(x[held]).argmax(1) == labels[held]).mean() if held.any() else 0.0
        if hits > best:
            best, best_epoch, kept = hits, epoch, [(w.copy(), b.copy()) for w, b in layers]
        elif epoch - best_epoch >= patience:
            break
    return Network(kept)


def adapt_network(network: Network, x: np.ndarray, labels: np.ndarray, rate: float = 2e-4, seed: int = 42) -> Network:
    """A copy of the network after one more epoch on other rows."""
    copy = Network([(w.copy(), b.copy()) for w, b in network.layers])
    adam = Adam([array for layer in copy.layers for array in layer], rate)
    train_epoch(copy, adam, x.astype(np.float32), labels, np.ones(len(x), np.float32), np.random.default_rng(seed))
    return copy
