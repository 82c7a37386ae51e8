"""A k-d tree over feature space, used both to partition rows across a cluster and to search within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class Box:
    """A k-d tree node. Leaves hold point indices in ``members``; other nodes split on ``axis`` into two ``halves``."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray | None = None
    axis: int = 0
    cut: float = 0.0
    halves: tuple["Box", ...] = ()

    @classmethod
    def around(cls, points: np.ndarray, indices: np.ndarray, leaf_size: int) -> "Box":
        """Split on the highest-variance axis until a node has at most ``leaf_size`` points, or only identical ones."""
        node_points = points[indices]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(indices) <= leaf_size or (low == high).all():
            return cls(low, high, indices)
        axis = int(np.argmax(np.where(low < high, node_points.var(axis=0), -1)))
        coords = node_points[:, axis].copy()
        del node_points
        threshold = min(np.median(coords), coords[coords < high[axis]].max())
        children = tuple(
            cls.around(points, indices[mask], leaf_size)
            for mask in (coords <= threshold, coords > threshold)
        )
        return cls(low, high, None, axis, threshold, children)

    def stretch(self, low: np.ndarray, high: np.ndarray) -> None:
        """Expand the bounding boxes to their split planes, so that they also cover unseen points."""
        self.low, self.high = low, high
        if self.halves:
            axis_mask = np.arange(len(low)) == self.axis
            self.halves[0].stretch(low, np.where(axis_mask, self.cut, high))
            self.halves[1].stretch(np.where(axis_mask, self.cut, low), high)

    def leaves(self) -> Iterator["Box"]:
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()

    def homes(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple["Box", np.ndarray]]:
        """Route the points at ``indices`` down the tree, and yield each leaf reached with its point indices."""
        if not len(indices):
            return
        if not self.halves:
            yield self, indices
            return
        goes_right = points[indices, self.axis] > self.cut
        yield from self.halves[0].homes(points, indices[~goes_right])
        yield from self.halves[1].homes(points, indices[goes_right])

    def in_reach(
        self, points: np.ndarray, indices: np.ndarray, radii: np.ndarray, p: int
    ) -> Iterator[tuple["Box", np.ndarray]]:
        """Yield each leaf with the indices of the points whose search radius overlaps it.

        ``radii`` are distances raised to the power ``p``. The caller may shrink them between leaves.
        """
        indices = indices[self._powered_gaps(points[indices], p) <= radii[indices]]
        if len(indices) and not self.halves:
            yield self, indices
        for child in self.halves if len(indices) else ():
            yield from child.in_reach(points, indices, radii, p)

    def _powered_gaps(self, points: np.ndarray, p: int) -> np.ndarray:
        return (
            np.maximum(np.maximum(self.low - points, points - self.high), 0) ** p
        ).sum(axis=1)
