"""A linear-chain conditional random field with two states, over many sequences.

Each node has features; their weighted sum is its log-odds for state 1, and
three weights tie neighbouring states. Messages are passed along all
sequences of a batch at once, so a batch costs as many array steps as its
longest sequence has nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 120
RATE = 0.15
RIDGE = 1e-3


def _messages(odds: np.ndarray, bounds: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages to each node, as ratios of state 1 to state 0."""
    (e01, e10, e11), n = np.exp(tie), len(odds)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    most = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(most), "left")
    forward, backward = np.empty(n), np.ones(n)
    for t in range(most):
        at = starts[:active[t]] + t
        forward[at] = odds[at]
        if t:
            before = forward[at - 1]
            forward[at] *= (e01 + e11 * before) / (1 + e10 * before)
    for t in range(most - 1, 0, -1):
        at = starts[:active[t]] + t
        after = odds[at] * backward[at]
        backward[at - 1] = (e10 + e11 * after) / (1 + e01 * after)
    return forward, backward


@dataclass
class Chain:
    """Weights of the node features and of the pairs of states 0-1, 1-0 and 1-1."""

    nodes: np.ndarray
    tie: np.ndarray

    def _odds(self, features: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(features @ self.nodes, -30, 30))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of state 1 at each node; sequence i has the nodes bounds[i]:bounds[i + 1]."""
        forward, backward = _messages(self._odds(features), bounds, self.tie)
        both = forward * backward
        return both / (1 + both)

    @staticmethod
    def fit(features: np.ndarray, bounds: np.ndarray, states: np.ndarray,
            weights: np.ndarray | None = None) -> Chain:
        """Maximum likelihood by gradient steps. ``weights`` counts a node (and
        the pair it ends) more or less than once."""
        weights = np.ones(len(states)) if weights is None else weights
        chain = Chain(np.zeros(features.shape[1]), np.zeros(3))
        inner = np.ones(len(states), bool)
        inner[bounds[:-1][np.diff(bounds) > 0]] = False
        second = np.flatnonzero(inner)
        first, total = second - 1, max(1.0, weights.sum())
        seen = [weights[second] @ ((states[first] == a) & (states[second] == b))
                for a, b in ((0, 1), (1, 0), (1, 1))]
        mean, square = np.zeros(len(chain.nodes) + 3), np.zeros(len(chain.nodes) + 3)
        for step in range(1, STEPS + 1):
            odds = chain._odds(features)
            forward, backward = _messages(odds, bounds, chain.tie)
            both = forward * backward
            node = features.T @ (weights * (states - both / (1 + both)))
            e01, e10, e11 = np.exp(chain.tie)
            a, b = forward[first], odds[second] * backward[second]
            pairs = np.stack([e01 * b, e10 * a, e11 * a * b])
            tie = np.array(seen) - (pairs / (1 + pairs.sum(0))) @ weights[second]
            slope = np.concatenate([node, tie]) / total
            slope -= RIDGE * np.concatenate([chain.nodes, chain.tie])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            chain = Chain(chain.nodes + move[:-3], chain.tie + move[-3:])
        return chain


def calibrate(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (0 or more) and level of the logistic curve from a figure to the chance of label 1."""
    x, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2),
                             x.T @ (labels - p) - 1e-2 * w)
    return max(float(w[0]), 0.0), float(w[1])
