"""Pair measures: least distance and longest vertex-to-vertex segment.

Both compare the vertices of a row's two geometries at once in NumPy, inside
Arrow batches.  Neither shuffles geometry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from geoweave.functions import planar
from geoweave.functions.edges import distance, meet
from geoweave.functions.geometry import GEOM_DDL
from geoweave.functions.shape_arrays import Shapes
from geoweave.operators.rowwise import map_rows
from geoweave.sources.tables import first_per_key, spread


@arrow_udf(DoubleType())
def _distance(first: pa.Array, second: pa.Array) -> pa.Array:
    a, b = Shapes(first), Shapes(second)

    def measure(k: int) -> float | None:
        e, f = a.edges(k), b.edges(k)
        if not len(e) or not len(f):
            return None
        return 0.0 if meet(e, f, a.surfaces(k), b.surfaces(k)) else distance(e, f)

    return pa.array([measure(k) for k in range(len(first))], pa.float64())


def with_distance(df: DataFrame, g1: str = "geom1", g2: str = "geom2", out: str = "distance") -> DataFrame:
    """Least plan-view distance; 0 when the geometries meet, null if either is null or empty."""
    return df.withColumn(out, _distance(F.col(g1), F.col(g2)))


def pair_distances(pairs: DataFrame) -> DataFrame:
    d = with_distance(spread(pairs.select("pair_id", "geom1", "geom2"))).select("pair_id", "distance")
    return first_per_key(d, "pair_id", ["distance"])


def longest_line(g1, g2):
    """(length, a, b): the farthest vertex pair, a from ``g1`` and b from ``g2``.

    Squared lengths are compared in doubles, and the near-ties among the top
    candidates again exactly on integers; remaining ties go to the smallest
    unordered endpoint pair, by (x, y) of the lower endpoint then the higher.
    """
    if g1 is None or g2 is None or not g1["parts"] or not g2["parts"]:
        return None
    # A vertex farthest from any point is a corner of its hull, so the others need no comparison.
    v1, v2 = (planar.hull_corners([(v["x"], v["y"]) for p in g["parts"] for r in p["rings"] for v in r]) for g in (g1, g2))
    a, b = np.array(v1), np.array(v2)
    d2 = (a[:, None, 0] - b[None, :, 0]) ** 2 + (a[:, None, 1] - b[None, :, 1]) ** 2
    top = d2.max()
    ia, ib = np.nonzero(d2 >= top * (1.0 - 1e-9))
    ints, _ = planar.to_ints(v1 + v2)
    n1 = len(v1)

    def rank(i, j):
        (ax, ay), (bx, by) = ints[i], ints[n1 + j]
        exact = (ax - bx) ** 2 + (ay - by) ** 2
        lo, hi = sorted([v1[i], v2[j]])
        return (-exact, lo, hi)

    i, j = min(zip(ia.tolist(), ib.tolist()), key=lambda ij: rank(*ij))
    pa, pb = v1[i], v2[j]
    return float(np.hypot(pa[0] - pb[0], pa[1] - pb[1])), pa, pb


def longest_lines(df: DataFrame, key: str, g1: str = "geom1", g2: str = "geom2") -> DataFrame:
    """(key, length, geom) LINESTRING between the farthest vertex pair of each row."""
    def one(r):
        found = longest_line(r[g1], r[g2])
        if found is None:
            return None
        length, pa, pb = found
        ring = [{"x": pa[0], "y": pa[1], "z": None}, {"x": pb[0], "y": pb[1], "z": None}]
        return {key: r[key], "length": length,
                "geom": {"kind": "LINESTRING", "has_z": False, "parts": [{"dim": 1, "rings": [ring]}]}}

    return map_rows(df.select(key, g1, g2), one, f"{key} bigint, length double, geom {GEOM_DDL}")


def pair_longest_lines(pairs: DataFrame) -> DataFrame:
    d = longest_lines(spread(pairs.select("pair_id", "geom1", "geom2")), "pair_id")
    return first_per_key(d, "pair_id", ["length", "geom"])
