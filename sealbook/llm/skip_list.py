"""An indexable skip list that maps the rank of a text unit to its code point offset.

There is one node before each unit. Each level holds a random subset of the nodes in the level below,
and every link stores two widths: the number of units and of code points it spans (Pugh, "A skip
list cookbook", 1990). Levels are stored as arrays so that searches can be vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# On average, one in this many nodes is promoted to the next level.
_STRIDE = 4


@dataclass(frozen=True)
class SkipListLevel:
    """Each node's two forward-link widths, and its index in the level below (``down``)."""

    units: np.ndarray
    points: np.ndarray
    down: np.ndarray


class SkipList:
    """A skip list over units with the given code point ``widths``. The seed affects only layout."""

    def __init__(self, widths: np.ndarray, seed: int = 0) -> None:
        # The last node's link spans a sentinel unit past the end, so no search ever follows it.
        points = np.append(widths, 0).astype(np.int64)
        self.size = len(widths)
        self.lanes = [
            SkipListLevel(np.ones_like(points), points, np.arange(len(points)))
        ]
        rng = np.random.default_rng(seed)
        while len((lower_level := self.lanes[-1]).units) > _STRIDE:
            promoted = rng.integers(_STRIDE, size=len(lower_level.units)) == 0
            promoted[0] = True
            down = np.flatnonzero(promoted)
            spans = (
                np.add.reduceat(width, down)
                for width in (lower_level.units, lower_level.points)
            )
            self.lanes.append(SkipListLevel(*spans, down))

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return, for each rank ``r``, the number of code points in the first ``r`` units."""
        if np.any((ranks < 0) | (ranks > self.size)):
            raise IndexError(f"ranks must be from 0 to {self.size}")
        node, units, points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[node[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[node[active]]
                points[active] += level.points[node[active]]
                node[active] += 1
            node = level.down[node]
        return points
