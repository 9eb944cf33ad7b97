"""Overlay of pairs in plan view: clip lines, intersect lines, intersect polygons.

Both geometries of a pair sit on one row, so nothing is shuffled.  Rows reach
the workers as Arrow batches; there the edges of either geometry are cut where
they meet the other's (``functions.edges``), and every piece is kept or left
by where it lies: on the other geometry's edges, inside its surfaces (holes
are outside, the triangles of a TIN count together), or apart from it.

In every result, a null input gives null, and an empty one an empty geometry
of its kind and zeros.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from geoweave.functions.edges import (Edges, Meetings, OpenRing, Pieces, chains, closed_rings, covered_by, cross, inside,
                                      meetings, polygons, ring_area, snapped, split, split_all)
from geoweave.functions.geometry import GEOM_DDL
from geoweave.functions.shape_arrays import Shapes, shape_column


def _with_results(df: DataFrame, g1: str, g2: str, measures: str, overlay: Callable, **shapes) -> DataFrame:
    """Add ``measures`` and ``geom``, which ``overlay`` gives for the edges and lines of each pair."""
    schema = StructType.fromDDL(f"{measures}, geom {GEOM_DDL}")
    result = to_arrow_type(schema)
    names = [f.name for f in schema][:-1]

    @arrow_udf(schema)
    def run(first: pa.Array, second: pa.Array) -> pa.Array:
        a, b = Shapes(first, **shapes), Shapes(second, **shapes)
        rows, geoms = [], []
        for k in range(len(first)):
            if not (a.known[k] and b.known[k]):
                rows.append([None] * len(names))
                geoms.append(None)
            elif a.empty[k] or b.empty[k]:
                rows.append([0] * len(names))
                geoms.append(((a if a.empty[k] else b).kinds[k].as_py(), []))
            else:
                *values, geom = overlay(a.edges(k), b.edges(k), a.lines(k))
                rows.append(values)
                geoms.append(geom)
        columns = [pa.array([None if r[i] is None else result.field(i).type.to_pandas_dtype()(r[i]) for r in rows],
                            result.field(i).type) for i in range(len(names))]
        return pa.StructArray.from_arrays([*columns, shape_column(geoms, result.field("geom").type)], fields=list(result))

    df = df.withColumn("_overlay", run(col(g1), col(g2)))
    return df.withColumns({f.name: col("_overlay")[f.name] for f in schema}).drop("_overlay")


# ---------------------------------------------------------------- line clipping


def clip_line(line: Edges, surface: Edges, lines: np.ndarray):
    """(pieces, length, nonempty, geometry) of the part of a line in or on surfaces."""
    m = meetings(line, surface)
    cut = split(line, m.i, m)
    kept = cut.on | covered_by(cut, surface)
    p, q = cut.p[kept], cut.q[kept]
    runs = chains(p, q, lines[cut.edge[kept]])
    nonempty = bool(len(m.i) or len(p) or inside(line.p, surface).any())
    return len(runs), np.abs(q - p).sum(), nonempty, ("MULTILINESTRING", [(1, [r]) for r in runs])


def with_line_clip(df: DataFrame, line: str, surface: str) -> DataFrame:
    """Clip ``line`` to the surfaces of ``surface``; adds pieces, length, nonempty and geom.

    ``length`` is the length inside or on the surfaces, ``pieces`` counts the
    connected stretches, ``nonempty`` is true for a mere touch as well.
    """
    return _with_results(df, line, surface, "pieces int, length double, nonempty boolean", clip_line)


# ---------------------------------------------------------------- line-line


def once(p: np.ndarray, q: np.ndarray) -> Pieces:
    """Stretches p-q cut where they meet, those that lie on each other only once."""
    cut = split_all(Edges(p, q, np.zeros(len(p), int)))
    first = np.sort(np.unique(np.sort([cut.p, cut.q], axis=0), axis=1, return_index=True)[1])
    return Pieces(cut.edge[first], cut.p[first], cut.q[first], cut.on[first], cut.same_way[first])


def common_line(m: Meetings, first: Pieces, second: Pieces, lines: np.ndarray):
    """(points, shared length, geometry) of what two lines, cut at their meetings, have in common."""
    p, q = first.p[first.on], first.q[first.on]
    shared = np.concatenate([p, q, second.p[second.on], second.q[second.on]])
    points = np.unique(m.lo[m.lo == m.hi])
    points = points[~np.isin(points, shared)]
    single = once(p, q)
    p, q = single.p, single.q
    runs = chains(p, q, lines[first.edge[first.on]][single.edge])
    parts = [(0, [points[k:k + 1]]) for k in range(len(points))] + [(1, [r]) for r in runs]
    if len(points) and not runs:
        kind = "POINT" if len(points) == 1 else "MULTIPOINT"
    elif runs and not len(points):
        kind = "LINESTRING" if len(runs) == 1 else "MULTILINESTRING"
    else:
        kind = "GEOMETRYCOLLECTION"
    return len(points), np.abs(q - p).sum(), (kind, parts)


def intersect_lines(a: Edges, b: Edges, lines: np.ndarray):
    m = meetings(a, b)
    return common_line(m, split(a, m.i, m), split(b, m.j, m), lines)


def with_line_line(df: DataFrame, g1: str = "geom1", g2: str = "geom2") -> DataFrame:
    """Intersection of two lines; adds points, shared_length and geom.

    ``points`` counts the distinct meeting points off shared stretches,
    ``shared_length`` is the length of the stretches that both run along, each
    counted once however often a line runs over it.
    """
    return _with_results(df, g1, g2, "points int, shared_length double", intersect_lines)


# ---------------------------------------------------------------- polygon-polygon


def _common_rings(a: Edges, b: Edges, cut_a: Pieces, cut_b: Pieces) -> tuple[bool, list[np.ndarray]]:
    """(pieces inside either surface exist, closed rings around the common region) of two surfaces cut at their meetings."""
    in_b, in_a = covered_by(cut_a, b), covered_by(cut_b, a)
    keep_a = in_b | cut_a.same_way
    return bool(in_b.any() or in_a.any()), closed_rings(np.concatenate([cut_a.p[keep_a], cut_b.p[in_a]]),
                                                        np.concatenate([cut_a.q[keep_a], cut_b.q[in_a]]))


def _area(e: Edges) -> float:
    """Area left of the edges around a surface."""
    return float(cross(e.p - e.p[0], e.q - e.p[0]).sum()) / 2


def intersect_surfaces(a: Edges, b: Edges, lines: np.ndarray):
    """(nonempty, area, geometry) of the common region of two surfaces.

    If boundaries run so close that the pieces don't join, or join around more than
    either surface, both surfaces are first put on a grid fine enough to keep their area.
    """
    m = meetings(a, b)
    cut_a, cut_b = split(a, m.i, m), split(b, m.j, m)
    largest = min(_area(a), _area(b))
    try:
        covered, rings = _common_rings(a, b, cut_a, cut_b)
        area = sum(map(ring_area, rings))
        joined = -1e-9 * largest <= area <= (1 + 1e-9) * largest
    except OpenRing:
        covered, joined = True, False
    if not joined:
        (grid_a, grid_b), step, origin = snapped(a, b)
        m_grid = meetings(grid_a, grid_b)
        _, rings = _common_rings(grid_a, grid_b, split(grid_a, m_grid.i, m_grid), split(grid_b, m_grid.j, m_grid))
        area = sum(map(ring_area, rings)) * step ** 2
        rings = [ring * step + origin for ring in rings]
    nonempty = bool(len(m.i) or covered)
    if area > 0:
        found = polygons(rings)
        return nonempty, area, ("POLYGON" if len(found) == 1 else "MULTIPOLYGON", [(2, rings) for rings in found])
    return nonempty, 0.0, common_line(m, cut_a, cut_b, lines)[-1]


def with_polygon_overlay(df: DataFrame, g1: str = "geom1", g2: str = "geom2") -> DataFrame:
    """Common region of two surfaces, holes left out; adds nonempty, area and geom.

    ``nonempty`` is true if they share any point.  ``geom`` holds polygons if
    the common area is positive, else the points and stretches where the
    boundaries touch, and nothing for surfaces apart.
    """
    return _with_results(df, g1, g2, "nonempty boolean, area double", intersect_surfaces, dims=(2,), oriented=True)
