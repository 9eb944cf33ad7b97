"""Overlay results worked out by hand, and areas and lengths that must add up."""

from __future__ import annotations

import numpy as np
import pytest
from geoweave.operators import overlay
from geoweave.plans import zones
from shapes import HOLE, SQUARE, geometry, line, moved, polygon, run


def points(part):
    return {(v["x"], v["y"]) for ring in part["rings"] for v in ring}


def test_lines(spark):
    far = line((4694792.987360075, 5638507.012639925), (4694787.5, 5638512.5))
    other = line((4694792.35840419, 5638508.89950758), (4694793.20840419, 5638506.34950758))
    got = run(spark, overlay.with_line_line, [
        (line((0, 10), (0, -10)), line((0, 0), (1, 1))),
        (line((0, 0), (0, 10), (10, 10), (10, 0)), line((10, 10, 4), (10, 0, 5), (0, 0, 5))),
        (far, other),
        (line((0, 0), (9, 3)), line((3, 1), (6, 2))),
        (line((0, 0), (1, 1)), geometry("LINESTRING")),
        (None, line((0, 0), (1, 1)))])
    assert [(r["points"], r["shared_length"]) for r in got] == [
        (1, 0), (1, 10), (1, 0), (0, pytest.approx(10 ** 0.5)), (0, 0), (None, None)]
    assert got[0]["geom"]["kind"] == "POINT" and points(got[0]["geom"]["parts"][0]) == {(0, 0)}
    assert got[1]["geom"]["kind"] == "GEOMETRYCOLLECTION"
    assert [points(p) for p in got[1]["geom"]["parts"]] == [{(0, 0)}, {(10, 0), (10, 10)}]
    (x, y), = points(got[2]["geom"]["parts"][0])
    assert abs(x - 4694792.987360075) < 2e-9 and abs(y - 5638507.012639925) < 2e-9
    assert got[4]["geom"]["kind"] == "LINESTRING" and got[4]["geom"]["parts"] == [] and got[5]["geom"] is None


def test_lines_that_double_back_share_each_stretch_once(spark):
    back, half, straight = line((0, 0), (10, 0), (0, 0)), line((0, 0), (10, 0), (5, 0), (5, 5)), line((-5, 0), (20, 0))
    got = run(spark, overlay.with_line_line, [(back, straight), (straight, back), (half, straight), (straight, half), (back, half), (half, back)])
    assert [(r["points"], r["shared_length"]) for r in got] == [(0, 10)] * 6


def test_polygons(spark):
    holed = polygon(SQUARE, HOLE)
    got = run(spark, overlay.with_polygon_overlay, [
        (polygon(SQUARE), polygon(moved(SQUARE, 10, 0))),
        (polygon(SQUARE), polygon(moved(SQUARE, 10, 10))),
        (holed, holed),
        (holed, polygon(SQUARE[::-1], HOLE[::-1])),
        (holed, polygon(moved(HOLE, 0.5, 0))),
        (holed, polygon([(2.5, 2.5), (3, 2.5), (3, 3), (2.5, 2.5)])),
        (polygon(SQUARE), polygon([(1, 1), (9, 1), (5, 5), (9, 9), (1, 9), (5, 5), (1, 1)])),
        (polygon(SQUARE), geometry("POLYGON"))])
    assert [(r["nonempty"], r["area"]) for r in got] == [
        (True, 0), (True, 0), (True, 96), (True, 96), (True, 1), (False, 0), (True, 32), (False, 0)]
    assert got[0]["geom"]["kind"] == "LINESTRING" and points(got[0]["geom"]["parts"][0]) == {(10, 0), (10, 10)}
    assert got[1]["geom"]["kind"] == "POINT" and points(got[1]["geom"]["parts"][0]) == {(10, 10)}
    assert [len(p["rings"]) for p in got[2]["geom"]["parts"]] == [2]
    assert got[5]["geom"]["parts"] == [] and len(got[6]["geom"]["parts"]) == 2


def test_lines_clipped_to_surfaces(spark):
    holed = polygon(SQUARE, HOLE)
    corners = [(0, 0), (10, 0), (10, 10), (0, 10)]
    inner = [(2, 2), (4, 2), (4, 4), (2, 4)]
    triangles = [t for k in range(4) for a, b, c, d in [(corners[k], corners[(k + 1) % 4], inner[(k + 1) % 4], inner[k])]
                 for t in ([a, b, c, a], [a, c, d, a])]
    tin = geometry("TIN", *[(2, t) for t in triangles])
    across, along, in_hole = line((-1, 3), (11, 3)), line((0, 0), (2, 2), (4, 2)), line((2.5, 3), (3.5, 3))
    got = run(spark, lambda df: overlay.with_line_clip(df, "geom1", "geom2"),
              [(path, surface) for surface in (holed, tin) for path in (across, along, in_hole, line((-1, 1), (1, -1)))])
    want = [(2, 8, True), (1, pytest.approx(8 ** 0.5 + 2), True), (0, 0, False), (0, 0, True)]
    assert [(r["pieces"], r["length"], r["nonempty"]) for r in got] == want * 2


def test_common_area_adds_up(spark):
    rng = np.random.default_rng(5)

    def star(n):
        turn, r = np.arange(n) * 2 * np.pi / n, rng.uniform(5, 10, n)
        ring = [*zip(r * np.cos(turn) + rng.uniform(-8, 8), r * np.sin(turn) + rng.uniform(-8, 8))]
        return [*ring, ring[0]]

    rows = []
    for n in (4, 10, 50):
        a, b = star(n), star(n)
        left, right = [(-50, -50), (1, -50), (1, 50), (-50, 50), (-50, -50)], [(1, -50), (50, -50), (50, 50), (1, 50), (1, -50)]
        rows += [(polygon(a), polygon(b)), (polygon(b), polygon(a)), (polygon(a), polygon(left)), (polygon(a), polygon(right)),
                 (polygon(a), polygon(a))]
    area = [r["area"] for r in run(spark, overlay.with_polygon_overlay, rows)]
    for ab, ba, left, right, whole in zip(*[iter(area)] * 5):
        assert ab == pytest.approx(ba) and ab < whole and left + right == pytest.approx(whole)


def test_tracks_along_slanted_zone_edges():
    rng = np.random.default_rng(3)
    for _ in range(200):
        dx, dy = rng.integers(1, 50, 2).tolist()
        o = rng.integers(-1000, 1000, 2) / 8
        ring = np.array([(0, 0), (8 * dx, 8 * dy), (8 * dx - 9 * dy, 8 * dy + 9 * dx), (0, 0)]) / 8 + o
        k0, k1 = sorted(rng.choice(9, 2, replace=False).tolist())
        ends = [np.array([o[0] + k * dx / 8]) for k in (k0, k1)], [np.array([o[1] + k * dy / 8]) for k in (k0, k1)]
        length, meets = zones.lengths_inside(ends[0][0], ends[1][0], ends[0][1], ends[1][1], np.hstack([ring[:-1], ring[1:]]))
        assert meets[0] and length[0] == pytest.approx((k1 - k0) / 8 * np.hypot(dx, dy))


def test_segments_in_zones_of_their_own():
    """Each segment is measured in its own polygon only, also where others lie on it."""
    rings = [np.array(SQUARE, float), np.array(moved(SQUARE, 5, 0), float), np.array([(0, 0), (20, 0), (0, 20), (0, 0)], float)]
    polygons = [np.hstack([r[:-1], r[1:]]) for r in rings]
    x1, y1, x2, y2 = np.array([(-5, 5, 7, 5), (-5, 5, 7, 5), (0, 0, 10, 0), (15, 15, 15, 15), (1, 1, 1, 1), (0, 20, 20, 0), (1, 1, 4, 5)], float).T
    length, meets = zones.lengths_inside_own(x1, y1, x2, y2, polygons, np.array([0, 1, 1, 0, 2, 2, 0]))
    assert length.tolist() == [7, 2, 5, 0, 0, pytest.approx(20 * 2 ** 0.5), 5]
    assert meets.tolist() == [True, True, True, False, True, True, True]
