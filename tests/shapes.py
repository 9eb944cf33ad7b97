"""Geometries for the tests, and pairs of them run through a job."""

from __future__ import annotations

from geoweave.functions.geometry import GEOM_DDL

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]
# Two units off this outline, boundaries cross so nearly in parallel that each cut makes a new crossing; in steps of 2^-24.
CREEPING = [(x / 2 ** 24, y / 2 ** 24) for x, y in [
    (12189903, 156901581), (39733208, 188183937), (-19789262, 168357161), (25333413, 226232669), (-101089398, -17425450),
    (-82822819, -42196029), (-46573305, -26713343), (-51073060, 26821925), (-7784126, -18502925), (-2878016, 6739917),
    (-16798782, 44049584), (6215648, 43466655), (10058402, 58847415), (23110683, 69492065), (56795034, 76965874),
    (15066741, 101740176), (12189903, 156901581)]]


def geometry(kind, *parts):
    def ring(points):
        return [{"x": float(p[0]), "y": float(p[1]), "z": float(p[2]) if len(p) > 2 else None} for p in points]
    return {"kind": kind, "has_z": False, "parts": [{"dim": dim, "rings": [ring(r) for r in rings]} for dim, *rings in parts]}


def line(*points):
    return geometry("LINESTRING", (1, points))


def polygon(*rings):
    return geometry("POLYGON", (2, *rings))


def moved(ring, dx, dy):
    return [(x + dx, y + dy) for x, y in ring]


def run(spark, with_result, rows):
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(rows)], f"id bigint, geom1 {GEOM_DDL}, geom2 {GEOM_DDL}")
    return sorted(with_result(df).collect(), key=lambda r: r["id"])
