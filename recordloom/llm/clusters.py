"""Map-side union-find that reduces a task's edges to one per row before the shuffle."""

import numpy as np


class UnionFind:
    """Disjoint sets over the rows of a task, with vectorised unions."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing rows `left[i]` and `right[i]`, for every i."""
        while (unmerged := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[unmerged]]
            right = self._roots[right[unmerged]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return, for each row, the minimum value in its set."""
        min_values = values.copy()
        np.minimum.at(min_values, self._roots, values)
        return min_values[self._roots]
