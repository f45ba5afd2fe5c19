"""Gradient-boosted classification trees in NumPy, with monotonic constraints.

Meant for a bounded training sample of a few columns. A trained model is a set
of flat node arrays, so that scoring a batch takes one array step per level of
a tree and no loop over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orrery.functions import ship_by_value


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees: a row goes from node i to ``child[i]``, or the next one if its feature is over the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                # Leaves are their own child behind an infinite threshold.
                node = self.child[node] + (x[rows, self.feature[node]] > self.threshold[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _best_split(g: np.ndarray, h: np.ndarray, signs: np.ndarray, low: float, high: float, l2: float, least: float):
    """Gain, feature, bin and the sides' values for the best split of one node; ``g`` and ``h`` are sums by feature and bin."""
    gl, hl = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
    gr, hr = g.sum(axis=1)[:, None] - gl, h.sum(axis=1)[:, None] - hl
    left, right = np.clip(-gl / (hl + l2), low, high), np.clip(-gr / (hr + l2), low, high)
    whole = np.clip(-g[0].sum() / (h[0].sum() + l2), low, high)

    def loss(value, gs, hs):
        return gs * value + 0.5 * (hs + l2) * value**2

    gain = loss(whole, g[0].sum(), h[0].sum()) - loss(left, gl, hl) - loss(right, gr, hr)
    allowed = (hl >= least) & (hr >= least) & (signs[:, None] * (right - left) >= 0)
    gain = np.where(allowed, gain, -np.inf)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    return gain[f, b], f, b, left[f, b], right[f, b]


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    rounds: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 32,
    l2: float = 1.0,
    least: float = 2.0,
) -> Trees:
    """Fit to labels 0 and 1. ``monotone`` has 1, -1 or 0 per feature: the score may only rise, only fall, or do either."""
    signs = np.array(monotone)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    raw = np.full(len(x), base)
    feature, threshold, child, value, roots = [], [], [], [], []

    def add(v: float) -> int:
        feature.append(0)
        threshold.append(np.inf)
        child.append(len(child))
        value.append(v)
        return len(value) - 1

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-raw))
        g, h = p - y, p * (1 - p)
        roots.append(add(0.0))
        open_nodes = [(roots[-1], np.arange(len(x)), -np.inf, np.inf)]
        for _ in range(depth):
            following = []
            for node, rows, low, high in open_nodes:
                sums = [
                    np.stack([np.bincount(binned[rows, f], w[rows], minlength=bins) for f in range(x.shape[1])])
                    for w in (g, h)
                ]
                gain, f, b, left, right = _best_split(*sums, signs, low, high, l2, least)
                if gain < 1e-6 or b >= len(cuts[f]):
                    continue
                feature[node], threshold[node] = f, cuts[f][b]
                child[node] = add(left)
                add(right)
                # Values below keep to their side of the middle, so the constraint holds for the whole tree.
                middle = (left + right) / 2
                bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
                sides = bounds.get(int(signs[f]), ((low, high), (low, high)))
                over = binned[rows, f] > b
                following += [(child[node] + k, rows[over == k], *sides[k]) for k in (0, 1)]
            open_nodes = following
        trees = Trees(*map(np.array, (feature, threshold, child, value)), np.array(roots[-1:]), depth, 0.0)
        p = trees.score(x)
        step = np.log(p / (1 - p))
        raw += rate * step
        for i in range(roots[-1], len(value)):
            value[i] *= rate
    return Trees(*map(np.array, (feature, threshold, child, value)), np.array(roots), depth, base)


ship_by_value(__name__)
