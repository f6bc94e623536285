"""Links between rows that lie in one task."""

from __future__ import annotations

import numpy as np


def smallest_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 linked by pairs (a, b): each node's smallest connected node."""
    label = np.arange(n)
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, up := label[label]):
            label = up
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return label
