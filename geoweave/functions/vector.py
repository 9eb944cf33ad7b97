"""Vectorised plan-view tests of many points or segments against one polygon.

NumPy evaluates every orientation in doubles together with Shewchuk's static
error bound; the few results inside that bound are recomputed exactly with
Python integers, so "inside or on" never depends on rounding.  These run in
Arrow batches on the executors, one polygon against all candidate rows of the
batch at a time.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

# Relative error bound of a 2D orientation in doubles (Shewchuk 1997, ccwerrboundA).
CCW_ERR = (3.0 + 8.0 * np.finfo(float).eps) * np.finfo(float).eps / 2.0


def orient_sign(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Sign of the orientation of (a, b, c), exact, for broadcastable arrays."""
    ax, ay, bx, by, cx, cy = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (ax, ay, bx, by, cx, cy)))
    left = (ax - cx) * (by - cy)
    right = (ay - cy) * (bx - cx)
    det = left - right
    bound = CCW_ERR * (np.abs(left) + np.abs(right))
    sign = np.sign(det)
    unsure = np.abs(det) <= bound
    if unsure.any():
        # Both products have a factor of zero: the sign is surely zero.
        unsure &= ~(((ax == cx) | (by == cy)) & ((ay == cy) | (bx == cx)))
        for idx in zip(*np.nonzero(unsure)):
            f = [Fraction(float(v[idx])) for v in (ax, ay, bx, by, cx, cy)]
            d = (f[0] - f[4]) * (f[3] - f[5]) - (f[1] - f[5]) * (f[2] - f[4])
            sign[idx] = (d > 0) - (d < 0)
    return sign


def ring_edges(rings: list[np.ndarray]) -> np.ndarray:
    """(E, 4) array of edges x1, y1, x2, y2 of closed rings given as (n, 2) arrays."""
    segs = [np.hstack([r[:-1], r[1:]]) for r in rings if len(r) >= 2]
    return np.vstack(segs) if segs else np.zeros((0, 4))


def points_in_polygon(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Points inside or on a polygon given by all its ring edges (holes excluded)."""
    if len(px) == 0 or len(edges) == 0:
        return np.zeros(len(px), dtype=bool)
    x1, y1, x2, y2 = (edges[:, k][None, :] for k in range(4))
    X, Y = px[:, None], py[:, None]
    o = orient_sign(x1, y1, x2, y2, X, Y)
    within = (np.minimum(x1, x2) <= X) & (X <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= Y) & (Y <= np.maximum(y1, y2))
    on = ((o == 0) & within).any(axis=1)
    upward = (y1 <= Y) & (y2 > Y)
    downward = (y1 > Y) & (y2 <= Y)
    crossings = (upward & (o > 0)) | (downward & (o < 0))
    inside = (crossings.sum(axis=1) % 2) == 1
    return on | inside


def edges_meet(ea: np.ndarray, eb: np.ndarray) -> bool:
    """Any edge of ``ea`` shares a point with any edge of ``eb`` (closed segments)."""
    if len(ea) == 0 or len(eb) == 0:
        return False
    a1x, a1y, a2x, a2y = (ea[:, k][:, None] for k in range(4))
    b1x, b1y, b2x, b2y = (eb[:, k][None, :] for k in range(4))
    box = ((np.minimum(a1x, a2x) <= np.maximum(b1x, b2x)) & (np.minimum(b1x, b2x) <= np.maximum(a1x, a2x))
           & (np.minimum(a1y, a2y) <= np.maximum(b1y, b2y)) & (np.minimum(b1y, b2y) <= np.maximum(a1y, a2y)))
    if not box.any():
        return False
    ia, ib = np.nonzero(box)
    ea, eb = ea[ia], eb[ib]
    o1 = orient_sign(ea[:, 0], ea[:, 1], ea[:, 2], ea[:, 3], eb[:, 0], eb[:, 1])
    o2 = orient_sign(ea[:, 0], ea[:, 1], ea[:, 2], ea[:, 3], eb[:, 2], eb[:, 3])
    o3 = orient_sign(eb[:, 0], eb[:, 1], eb[:, 2], eb[:, 3], ea[:, 0], ea[:, 1])
    o4 = orient_sign(eb[:, 0], eb[:, 1], eb[:, 2], eb[:, 3], ea[:, 2], ea[:, 3])
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    # Within the box filter, a zero orientation means an end point lies on the other segment.
    touch = (o1 == 0) | (o2 == 0) | (o3 == 0) | (o4 == 0)
    if proper.any():
        return True
    if not touch.any():
        return False

    def on(sx1, sy1, sx2, sy2, px, py):
        return (np.minimum(sx1, sx2) <= px) & (px <= np.maximum(sx1, sx2)) & (np.minimum(sy1, sy2) <= py) & (py <= np.maximum(sy1, sy2))

    return bool(((o1 == 0) & on(ea[:, 0], ea[:, 1], ea[:, 2], ea[:, 3], eb[:, 0], eb[:, 1])).any()
                or ((o2 == 0) & on(ea[:, 0], ea[:, 1], ea[:, 2], ea[:, 3], eb[:, 2], eb[:, 3])).any()
                or ((o3 == 0) & on(eb[:, 0], eb[:, 1], eb[:, 2], eb[:, 3], ea[:, 0], ea[:, 1])).any()
                or ((o4 == 0) & on(eb[:, 0], eb[:, 1], eb[:, 2], eb[:, 3], ea[:, 2], ea[:, 3])).any())


def surfaces_intersect(ea: np.ndarray, eb: np.ndarray) -> bool:
    """Two polygons (given by all ring edges) share a point: boundaries meet or one holds the other."""
    if len(ea) == 0 or len(eb) == 0:
        return False
    if edges_meet(ea, eb):
        return True
    return bool(points_in_polygon(ea[:1, 0], ea[:1, 1], eb)[0] or points_in_polygon(eb[:1, 0], eb[:1, 1], ea)[0])
