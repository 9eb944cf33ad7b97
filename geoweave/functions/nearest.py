"""The nearest of many polygons to each point, found in widening windows of grid cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from geoweave.functions.edges import side

# Pairs of points and edges handled at once.
BLOCK = 2_000_000


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 0, 3: owners 0, 0, 2, 2, 2 and places 0, 1, 0, 1, 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def cells_crossed(p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edge, column, row) of the unit cells that edges run through, column by column; some may only be touched."""
    p, q = np.where(p.real <= q.real, p, q), np.where(p.real <= q.real, q, p)
    first = np.floor(p.real)
    edge, k = spread((np.floor(q.real) - first).astype(np.int64) + 1)
    column = first[edge] + k
    p, q = p[edge], q[edge]
    slope = np.divide(q.imag - p.imag, q.real - p.real, out=np.zeros(len(p)), where=q.real > p.real)
    left = np.where(column <= p.real, p.imag, p.imag + (column - p.real) * slope)
    right = np.where(column + 1 >= q.real, q.imag, p.imag + (column + 1 - p.real) * slope)
    # A hair's breadth more, for rounding.
    low = np.floor(np.maximum(np.minimum(left, right) - 1e-6, np.minimum(p.imag, q.imag)))
    high = np.floor(np.minimum(np.maximum(left, right) + 1e-6, np.maximum(p.imag, q.imag)))
    part, k = spread((high - low).astype(np.int64) + 1)
    return edge[part], column[part].astype(np.int64), (low[part] + k).astype(np.int64)


class Polygons:
    """Edges of polygons by grid cell; ``owner`` is the id of the polygon that each edge belongs to."""

    def __init__(self, p: np.ndarray, q: np.ndarray, owner: np.ndarray):
        # One direction for all, so that an edge shared by two polygons is equally far in both.
        turn = (p.real > q.real) | ((p.real == q.real) & (p.imag > q.imag))
        self.p, self.q, self.owner = np.where(turn, q, p), np.where(turn, p, q), owner
        self.corner = complex(self.p.real.min(), min(p.imag.min(), q.imag.min()))
        reach = max(self.q.real.max() - self.corner.real, max(p.imag.max(), q.imag.max()) - self.corner.imag, 1e-9)
        cells = int(np.clip(np.sqrt(len(p)), 1, 1000))
        self.cell = reach / cells
        self.size = cells + 1
        edge, column, row = cells_crossed((self.p - self.corner) / self.cell, (self.q - self.corner) / self.cell)
        column, row = np.clip(column, 0, cells), np.clip(row, 0, cells)
        order = np.argsort(row * self.size + column, kind="stable")
        self.edge = edge[order]
        self.first = np.searchsorted((row * self.size + column)[order], np.arange(self.size ** 2 + 1))
        # Rows list each edge once.
        pairs = np.unique(row * len(p) + edge)
        self.row_edge, self.row_first = pairs % len(p), np.searchsorted(pairs, np.arange(self.size + 1) * len(p))

    def _place(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = (z - self.corner) / self.cell
        return np.floor(z.real), np.floor(z.imag)

    def holding(self, z: np.ndarray) -> np.ndarray:
        """Smallest id of the polygons that each point lies in or on, or -1; exact."""
        out = np.full(len(z), -1, np.int64)
        row = self._place(z)[1]
        near = np.flatnonzero((row >= 0) & (row < self.size))
        row = row[near].astype(np.int64)
        for some in _blocks(self.row_first[row + 1] - self.row_first[row]):
            point, k = spread(self.row_first[row[some] + 1] - self.row_first[row[some]])
            edge = self.row_edge[self.row_first[row[some]][point] + k]
            point = near[some][point]
            p, q, at = self.p[edge], self.q[edge], z[point]
            level = (np.minimum(p.imag, q.imag) <= at.imag) & (at.imag <= np.maximum(p.imag, q.imag)) & (q.real >= at.real)
            point, edge, p, q, at = point[level], edge[level], p[level], q[level], at[level]
            which = side(p, q, at)
            on = (which == 0) & (p.real <= at.real)
            crosses = ((p.imag <= at.imag) != (q.imag <= at.imag)) & (which == np.where(p.imag <= at.imag, 1, -1))
            ids, number = np.unique(self.owner[edge], return_inverse=True)
            pairs, times = np.unique((point * len(ids) + number)[crosses], return_counts=True)
            found = np.concatenate([pairs[times % 2 == 1], (point * len(ids) + number)[on]])
            found = np.sort(found)[::-1]  # the smallest id of a point is written last
            out[found // max(1, len(ids))] = ids[found % max(1, len(ids))] if len(ids) else -1
        return out

    def nearest(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(id, distance) of the nearest polygon to each point, the smallest id among equals; 0 only in or on it."""
        ids = self.holding(z)
        distance = np.where(ids >= 0, 0.0, np.inf)
        column, row = self._place(z)
        # Cells between a point and the grid need no search.
        away = np.maximum(np.maximum(-column, column - self.size + 1), np.maximum(-row, row - self.size + 1)).clip(0)
        left, width = np.flatnonzero(ids < 0), 1
        while len(left):
            reach = away[left] + width
            x0, x1, y0, y1 = (np.clip(v, 0, self.size - 1).astype(np.int64) for v in (
                column[left] - reach, column[left] + reach, row[left] - reach, row[left] + reach))
            lines, k = spread(y1 - y0 + 1)
            start = (y0[lines] + k) * self.size
            begin, end = self.first[start + x0[lines]], self.first[start + x1[lines] + 1]
            for some in _blocks(np.bincount(lines, end - begin, len(left)).astype(np.int64)):
                own = slice(*np.searchsorted(lines, [some.start, some.stop]))
                line, k = spread((end - begin)[own])
                edge, point = self.edge[begin[own][line] + k], left[lines[own][line]]
                if len(edge):
                    self._measure(z, point, edge, ids, distance)
            # Whatever lies outside a window is farther off than its width.
            left = left[distance[left] > reach * self.cell * (1 - 1e-9)]
            left = left[away[left] + width < away[left] + self.size]
            width *= 2
        return ids, distance

    def _measure(self, z: np.ndarray, point: np.ndarray, edge: np.ndarray, ids: np.ndarray, distance: np.ndarray) -> None:
        """Note the nearest of some edges for each point; ``point`` ascends.

        Distances that differ by less than rounding can make them count as equal.
        """
        at, p, q = z[point], self.p[edge], self.q[edge]
        way, off = q - p, at - p
        t = (off * np.conj(way)).real / np.maximum(np.abs(way) ** 2, np.finfo(float).tiny)
        apart = np.where(t >= 1, np.abs(at - q), np.abs(off - np.clip(t, 0.0, 1.0) * way))
        starts = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.minimum.reduceat(apart, starts)
        most = least + 1e-15 * (np.abs(at[starts]) + np.abs(self.corner) + self.cell * self.size)
        equal = apart <= np.repeat(most, np.diff(starts, append=len(point)))
        ids[point[starts]] = np.minimum.reduceat(np.where(equal, self.owner[edge], np.iinfo(np.int64).max), starts)
        distance[point[starts]] = np.maximum(least, np.finfo(float).tiny)


def _blocks(counts: np.ndarray) -> Iterator[slice]:
    """Stretches of rows with about ``BLOCK`` pairs each."""
    reached = np.cumsum(counts)
    at = 0
    while at < len(counts):
        end = max(at + 1, int(np.searchsorted(reached, (reached[at - 1] if at else 0) + BLOCK, "right")))
        yield slice(at, end)
        at = end
