"""The region within a distance of a polygon, arcs drawn as chords.

The region is the union of the polygon, a band of width ``r`` on the outer side of
each edge, and a fan at each outward corner that fills the gap between the bands of
its two edges; fan corners lie on the circle of radius ``r``.
"""

from __future__ import annotations

import math

import numpy as np

from geoweave.functions.edges import Edges, OpenRing, closed_rings, inside, polygons, ring_area
from geoweave.functions.unions import union

# Steps of the grids that corners lie on, to a radius or to the width of the polygon, whichever is more; the
# next grid is taken where edges keep crossing on one.
GRID_STEPS = tuple(2.0 ** n for n in (36, 33, 30, 27))


def _closed(corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return corners, np.roll(corners, -1)


def bands_and_fans(ring: np.ndarray, r: float, quad_segs: int) -> list[np.ndarray]:
    """Counter-clockwise corners of all bands and fans of a ring that has the surface on its left."""
    ring = ring[:-1][ring[1:] != ring[:-1]]
    if not len(ring):
        return []
    following = np.roll(ring, -1)
    way = following - ring
    outwards = way / np.abs(way) * -1j * r
    turns = np.angle(outwards * np.conj(np.roll(outwards, 1)))
    out = []
    for a, b, n0, n1, turn in zip(ring, following, np.roll(outwards, 1), outwards, turns.tolist()):
        if turn > 0:
            steps = max(1, math.ceil(turn / (math.pi / 2 / quad_segs) - 1e-9))
            out.append(np.concatenate([[a, a + n0], a + n0 * np.exp(1j * turn * np.arange(1, steps) / steps), [a + n1]]))
        out.append(np.array([a, a + n1, b + n1, b]))
    return out


def _is_hole(k: int, rings: list[np.ndarray]) -> bool:
    """Ring ``k`` lies inside an odd number of the others."""
    others = [ring for n, ring in enumerate(rings) if n != k]
    if not others:
        return False
    p, q = (np.concatenate([ring[end] for ring in others]) for end in (slice(None, -1), slice(1, None)))
    return bool(inside((rings[k][:1] + rings[k][1:2]) / 2, Edges(p, q, np.zeros(len(p), int)))[0])


def buffer(rings: list[np.ndarray], r: float = 2.0, quad_segs: int = 4) -> tuple[float, list[list[np.ndarray]]]:
    """(area, polygons) of the region within ``r`` of a polygon.

    ``rings`` are its closed rings as complex numbers, in any direction.
    """
    rings = [ring if (ring_area(ring) < 0) == _is_hole(k, rings) else ring[::-1] for k, ring in enumerate(rings)]
    points = np.concatenate(rings)
    if (points == points[0]).all():  # a polygon pressed into a point
        corners = points[0] + r * np.exp(1j * np.arange(4 * quad_segs) * (math.pi / 2 / quad_segs))
        ring = np.append(corners, corners[0])
        return ring_area(ring), [[ring]]
    origin = points[0]
    reach = 2.0 ** np.ceil(np.log2(max(r, np.abs((points - origin).view(float)).max())))
    parts = [part for ring in rings for part in bands_and_fans(ring - origin, r, quad_segs)]
    surface = np.concatenate([ring[:-1] for ring in rings]), np.concatenate([ring[1:] for ring in rings])
    for steps in GRID_STEPS:
        step = reach / steps
        surfaces = [_closed(np.round(part / step)) for part in parts] + [tuple(np.round((end - origin) / step) for end in surface)]
        try:
            found = closed_rings(*union(surfaces))
            break
        except OpenRing:
            if steps == GRID_STEPS[-1]:
                raise
    return sum(map(ring_area, found)) * step ** 2, [[ring * step + origin for ring in rings] for rings in polygons(found)]
