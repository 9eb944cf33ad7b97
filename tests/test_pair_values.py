"""Intersection tests and distances of pairs whose answer is plain to see."""

from __future__ import annotations

import pytest

from geoweave.functions.geometry import GEOM_DDL
from geoweave.operators import measures, predicates
from shapes import HOLE, SQUARE, geometry, line, moved, polygon, run


def prism(ring, z0, z1):
    def lift(points, z):
        return [(x, y, z) for x, y in points]
    walls = [(2, [(*a, z0), (*b, z0), (*b, z1), (*a, z1), (*a, z0)]) for a, b in zip(ring, ring[1:])]
    return geometry("SOLID", (2, lift(ring, z0)), (2, lift(ring, z1)), *walls)


def point(*at):
    return geometry("POINT", (0, [at]))


def hits(spark, rows, mode=predicates.PLAN):
    return [r["hit"] for r in run(spark, lambda df: predicates.with_hit(df, "geom1", "geom2", mode), rows)]


def test_points_lines_and_polygons(spark):
    holed, square = polygon(SQUARE, HOLE), polygon(SQUARE)
    cases = {
        True: [(point(0, 0), holed), (point(5, 0), holed), (point(2, 3), holed), (square, polygon(moved(SQUARE, 10, 0))),
               (square, polygon(moved(SQUARE, 10, 10))), (square, polygon(HOLE)), (polygon(HOLE), square),
               (line((0, 0), (4, 4)), line((4, 4), (9, 0))), (line((5, 5), (6, 6)), holed)],
        False: [(point(3, 3), holed), (point(-1, 0), holed), (line((2.5, 3), (3.5, 3)), holed),
                (square, polygon(moved(SQUARE, 10.5, 0))), (line((0, 0), (4, 4)), line((0, 1), (4, 5))),
                (square, geometry("POLYGON"))],
        None: [(None, square), (square, None)],
    }
    for want, rows in cases.items():
        assert hits(spark, rows) == [want] * len(rows)


def test_signs_far_from_the_origin_and_off_any_grid(spark):
    x, y, step = 4694792.1, 1e-3 / 3, 2.0 ** -30
    path = line((x, y), (x + 2, y + 2))
    assert hits(spark, [(point(x + 1, y + 1 + step), path), (line((x, y + step), (x, y + 1)), path), (point(x, y), path)]) == [
        False, False, True]


def test_pairs_in_space(spark):
    crossing = line((0, 0, 0), (2, 2, 2))
    assert hits(spark, [(crossing, line((0, 2, 0), (2, 0, 2))), (crossing, line((0, 2, 1), (2, 0, 3))),
                        (crossing, line((1, 1, 1), (5, 5, 5))), (crossing, line((3, 3, 3), (5, 5, 5)))],
                predicates.LINES_3D) == [True, False, True, False]
    low = prism(SQUARE, 0, 10)
    assert hits(spark, [(low, prism(SQUARE, 10, 20)), (low, prism(SQUARE, 11, 21)), (low, prism(moved(SQUARE, 11, 0), 0, 10)),
                        (low, prism(HOLE, 2, 3))], predicates.SOLIDS_3D) == [True, False, False, True]


def test_distances(spark):
    square = polygon(SQUARE)
    got = run(spark, measures.with_distance, [
        (square, polygon(moved(SQUARE, 13, 14))), (square, point(5, 12)), (point(3, 3), polygon(SQUARE, HOLE)), (square, point(5, 5)),
        (line((1, 0)), point(0, 0)), (square, geometry("POLYGON")), (None, square)])
    assert [r["distance"] for r in got] == [5, 2, 1, 0, 1, None, None]


def test_longest_lines(spark):
    near = polygon([(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)])
    far = polygon([(11, 0), (11, 10), (20, 10), (20, 0), (11, 0)], [(15, 5), (15, 8), (17, 8), (17, 5), (15, 5)])
    df = spark.createDataFrame([(0, near, far), (1, far, near)], f"id bigint, geom1 {GEOM_DDL}, geom2 {GEOM_DDL}")
    got = {r["id"]: r for r in measures.longest_lines(df, "id").collect()}
    ends = [[(v["x"], v["y"]) for v in got[k]["geom"]["parts"][0]["rings"][0]] for k in (0, 1)]
    assert ends == [[(0, 0), (20, 10)], [(20, 10), (0, 0)]] and got[0]["length"] == pytest.approx(500 ** 0.5)
