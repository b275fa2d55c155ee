"""Largest inner products within a window, found through a cover tree.

Every vector gets one more component that brings all norms to the largest one, M, and a
query gets a zero there. The inner product with a query q is then (|q|^2 + M^2 - d^2) / 2
for the distance d between the two, so a node's covering radius, the distance from its
centre to its farthest vector, bounds the products of everything below it from both sides.
"""

import io

import numpy as np

# Nodes with more vectors than this are split into nodes of half the radius.
LEAF = 32
CHUNK = 512


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.maximum(found, 0)


def _cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres, as row numbers, such that each point is within ``radius`` of one; and each point's centre."""
    centres, owner = [], np.empty(len(points), dtype=np.int64)
    for start in range(0, len(points), CHUNK):
        chunk = points[start : start + CHUNK]
        free = np.ones(len(chunk), dtype=bool)
        if centres:
            apart = _squared(chunk, points[centres])
            near = apart.argmin(1)
            free = apart[np.arange(len(chunk)), near] > radius**2
            owner[start : start + len(chunk)] = near
        left = np.flatnonzero(free)
        close = _squared(chunk[left], chunk[left]) <= radius**2
        np.fill_diagonal(close, True)
        open_ = np.ones(len(left), dtype=bool)
        for i in range(len(left)):
            if open_[i]:
                taken = close[i] & open_
                owner[start + left[taken]] = len(centres)
                centres.append(start + int(left[i]))
                open_ &= ~taken
    return np.array(centres), owner


class CoverTree:
    """``vectors`` holds the rows in tree order and ``order`` their old places.

    Node i covers rows ``first[i]:last[i]``, within ``radius[i]`` of ``centre[i]``; its parent
    is ``parent[i]``. Nodes are listed level by level, from ``level[j]`` up to ``level[j + 1]``.
    """

    FIELDS = ("vectors", "order", "centre", "radius", "first", "last", "parent", "leaf", "level", "norm")

    def __init__(self, **arrays):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CoverTree":
        squares = (vectors * vectors).sum(1)
        norm = squares.max(initial=0)
        points = np.column_stack([vectors, np.sqrt(norm - squares)])
        order = np.arange(len(points))
        centre, radius, first, last, parent, leaf, level = [], [], [], [], [], [], [0]

        def add(start, stop, middle, above):
            away = np.sqrt(_squared(points[order[start:stop]], points[middle][None])[:, 0].max())
            centre.append(middle), radius.append(away), first.append(start), last.append(stop), parent.append(above)
            # Copies of one vector are as near as can be and stay together.
            leaf.append(stop - start <= LEAF or not away > 1e-6 * np.sqrt(norm))

        if len(points):
            add(0, len(points), 0, -1)
        while level[-1] < len(centre):
            level.append(len(centre))
            for node in range(level[-2], level[-1]):
                if leaf[node]:
                    continue
                start, stop = first[node], last[node]
                own = order[start:stop].copy()
                centres, owner = _cover(points[own], radius[node] / 2)
                order[start:stop] = own[np.argsort(owner, kind="stable")]
                ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
                for i, end in enumerate(ends):
                    add(start if i == 0 else ends[i - 1], end, own[centres[i]], node)
        as_ints = lambda values: np.array(values, dtype=np.int64)
        return cls(
            vectors=vectors[order],
            order=order,
            centre=vectors[as_ints(centre)],
            radius=np.array(radius),
            first=as_ints(first),
            last=as_ints(last),
            parent=as_ints(parent),
            leaf=np.array(leaf, dtype=bool),
            level=as_ints(level),
            norm=np.array(norm),
        )

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def reachable(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Leaves, and the bounds of their products with each query, level by level.

        Bounds of leaves that a query's window cannot reach are minus infinity.
        """
        whole = (queries * queries).sum(1)[:, None] + self.norm
        slack = 1e-9 * whole
        leaves, uppers, lowers = [], [], []
        above = np.ones((len(queries), 1), dtype=bool)
        for start, stop in zip(self.level, self.level[1:]):
            alive = above[:, self.parent[start:stop] - self.level_start(start)] if start else above
            nodes = np.flatnonzero(alive.any(0))
            apart = np.sqrt(np.maximum(whole - 2 * (queries @ self.centre[start + nodes].T), 0))
            radius = self.radius[start + nodes]
            upper = (whole - np.maximum(apart - radius, 0) ** 2) / 2 + slack
            lower = (whole - (apart + radius) ** 2) / 2 - slack
            meets = alive[:, nodes] & ~(upper < low[:, None]) & ~(lower > high[:, None])
            above = np.zeros((len(queries), stop - start), dtype=bool)
            above[:, nodes] = meets
            ends = self.leaf[start + nodes]
            leaves.append(start + nodes[ends])
            uppers.append(np.where(meets, upper, -np.inf)[:, ends])
            lowers.append(lower[:, ends])
        return np.concatenate(leaves), np.concatenate(uppers, 1), np.concatenate(lowers, 1)

    def level_start(self, start: int) -> int:
        """Where the level before the one at ``start`` begins."""
        return self.level[np.searchsorted(self.level, start) - 1]

    def best(self, query, bounds, windows, k: int, wanted: np.ndarray, ids: np.ndarray) -> list:
        """For each window (low, high), the first k (score, row) by score, ties to smaller ids.

        ``bounds`` is one query's part of ``reachable``; rows count only where ``wanted``.
        Leaves are opened from the highest bound down, until no other can hold a better row.
        """
        leaves, upper, lower = bounds
        by_bound = np.argsort(-upper, kind="stable")
        by_bound = by_bound[upper[by_bound] > -np.inf]
        leaves, upper, lower = leaves[by_bound], upper[by_bound], lower[by_bound]
        answers = []
        for low, high in windows:
            near = np.flatnonzero((upper >= low) & (lower <= high))
            rows, scores, step, start = np.zeros(0, np.int64), np.zeros(0), 2 * k, 0
            while start < len(near):
                if len(rows) >= k and scores[k - 1] > upper[near[start]]:
                    break
                opened = leaves[near[start : start + step]]
                sizes = self.last[opened] - self.first[opened]
                more = np.repeat(self.first[opened] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                more = more[wanted[more]]
                found = self.vectors[more] @ query
                inside = (found >= low) & (found <= high)
                rows, scores = np.append(rows, more[inside]), np.append(scores, found[inside])
                first = np.lexsort((ids[rows], -scores))[:k]
                rows, scores = rows[first], scores[first]
                start, step = start + step, step * 2
            answers.append((scores, rows))
        return answers
