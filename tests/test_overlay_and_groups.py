"""Overlay of touching and parallel shapes, space tests far from the origin, and long chains of links."""

from __future__ import annotations

import random

import pytest

from geoweave.functions.geometry import GEOM_DDL
from geoweave.operators import overlay, predicates


def shape(kind, dim, rows):
    ring = [{"x": float(r[0]), "y": float(r[1]), "z": float(r[2]) if len(r) > 2 else None} for r in rows]
    return {"kind": kind, "has_z": len(rows[0]) > 2, "parts": [{"dim": dim, "rings": [ring]}]}


def line(*points):
    return shape("LINESTRING", 1, points)


def box(x0, y0, x1, y1):
    return shape("POLYGON", 2, [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)])


def pairs(spark, rows):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], f"pair_id bigint, geom1 {GEOM_DDL}, geom2 {GEOM_DDL}")


def test_lines_with_parallel_edges(spark):
    df = pairs(spark, [(line((0, 0), (10, 0)), line((0, 5), (10, 5))), (line((0, 0), (10, 0)), line((4, 0), (15, 0))),
                       (line((0, 0), (4, 4)), line((0, 4), (4, 0))), (line((0, 0), (5, 0), (5, 5)), line((2, 0), (4, 0), (4, 2), (6, 2)))])
    got = {r["pair_id"]: (r["points"], r["shared_length"]) for r in overlay.with_line_line(df).collect()}
    assert got == {0: (0, 0.0), 1: (0, 6.0), 2: (1, 0.0), 3: (1, 2.0)}


def test_polygons_that_touch_or_lie_apart(spark):
    df = pairs(spark, [(box(0, 0, 2, 2), box(1, 1, 3, 3)), (box(0, 0, 2, 2), box(2, 0, 4, 2)), (box(0, 0, 2, 2), box(2, 2, 4, 4)),
                       (box(0, 0, 2, 2), box(5, 5, 6, 6)), (box(0, 0, 2, 2), None)])
    got = {r["pair_id"]: (r["area"], r["geom"] and r["geom"]["kind"], r["geom"] and len(r["geom"]["parts"]))
           for r in overlay.with_polygon_overlay(df).collect()}
    assert got == {0: (1.0, "POLYGON", 1), 1: (0.0, "LINESTRING", 1), 2: (0.0, "POINT", 1), 3: (0.0, "GEOMETRYCOLLECTION", 0),
                   4: (None, None, None)}


@pytest.mark.parametrize("offset", [0, 4_694_791])
def test_lines_in_space_far_from_the_origin(spark, offset):
    grid = 2.0 ** -24
    o = offset + grid
    df = pairs(spark, [(line((o, o, o), (o + 2, o + 2, o + 2)), line((o, o + 2, o), (o + 2, o, o + 2))),
                       (line((o, o, o), (o + 2, o + 2, o + 2)), line((o, o + 2, o + grid), (o + 2, o, o + 2 + grid))),
                       (line((0, 0, 0), (6e6, 6e6, 6e6)), line((0, 6e6, 0), (6e6 + 2 * grid, 0, 6e6)))])
    got = {r["pair_id"]: r["hit"] for r in predicates.with_hit(df, "geom1", "geom2", predicates.LINES_3D).collect()}
    assert got == {0: True, 1: False, 2: False}
