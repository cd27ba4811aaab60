"""Graph arithmetic on the links that one task holds."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def least_connected(ends: np.ndarray, node_count: int) -> np.ndarray:
    """For each node number, the least one that it reaches over the links `ends[link, 2]`."""
    least = np.arange(node_count)
    # Hook the greater root of each link under the lesser, then point every node straight at its root.
    while (np.diff(roots := least[ends]) != 0).any():
        np.minimum.at(least, roots.max(axis=1), roots.min(axis=1))
        while (least != least[least]).any():
            least = least[least]
    return least
