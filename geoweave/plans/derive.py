"""Derived geometry per key: convex hulls and triangulations.

Per-row shapes (point sets, polygons) are handled where they are read, inside
Arrow batches: no shuffle moves a geometry.  Hulls of tracks, whose rows are
spread over the feed and where one track may hold a tenth of all rows, are
built as a three-level aggregate: a hull per track within each Arrow batch
(map side), a hull per (track, bucket), then the final hull per track.  Only
hull corners cross each shuffle, so no task ever holds a whole hot track.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import planar
from geoweave.functions.geometry import GEOM_DDL
from geoweave.operators.region import with_buffer
from geoweave.operators.rowwise import map_groups, map_rows
from geoweave.sources.tables import first_per_key, pairs_of, read_table, spread

HULL_DDL = f"n_corners int, area double, geom {GEOM_DDL}"
TIN_DDL = f"triangles int, area double, geom {GEOM_DDL}"
# Most groups of a track on the middle hull level; bounds the rows one task merges per track.
HULL_BUCKETS = 256


def _v(p):
    return {"x": p[0], "y": p[1], "z": None}


def hull_geometry(corners: list[tuple[float, float]]) -> dict:
    """Hull corners as POINT, LINESTRING (collinear) or closed counter-clockwise POLYGON."""
    if len(corners) == 1:
        return {"kind": "POINT", "has_z": False, "parts": [{"dim": 0, "rings": [[_v(corners[0])]]}]}
    if len(corners) == 2:
        return {"kind": "LINESTRING", "has_z": False, "parts": [{"dim": 1, "rings": [[_v(c) for c in corners]]}]}
    ring = [_v(c) for c in corners] + [_v(corners[0])]
    return {"kind": "POLYGON", "has_z": False, "parts": [{"dim": 2, "rings": [ring]}]}


def hull_row(xy: list[tuple[float, float]]) -> dict | None:
    corners = planar.hull_corners(xy)
    if not corners:
        return None
    area = 0.0
    if len(corners) >= 3:
        ints, den = planar.to_ints(corners + corners[:1])
        area = planar.area_of(ints, den)
    return {"n_corners": len(corners), "area": area, "geom": hull_geometry(corners)}


def _xy(g) -> list[tuple[float, float]]:
    if g is None:
        return []
    return [(v["x"], v["y"]) for p in g["parts"] for r in p["rings"] for v in r]


def hulls_of_rows(df: DataFrame, key: str, geom: str) -> DataFrame:
    """(key, n_corners, area, geom) hull of each row's vertices; null or empty rows give none."""
    def one(r):
        h = hull_row(_xy(r[geom]))
        return None if h is None else {key: r[key], **h}

    return map_rows(df.select(key, geom), one, f"{key} bigint, {HULL_DDL}")


def convex_hulls(spark: SparkSession, base: str) -> DataFrame:
    """Convex hull of each point set of point_sets."""
    return hulls_of_rows(read_table(spark, base, "point_sets"), "set_id", "geom1")


def workload_convexhull_multipoint(spark: SparkSession, base: str) -> DataFrame:
    """Per set size: sets, and total hull vertex count (closing vertex included)."""
    sets = read_table(spark, base, "point_sets").select("set_id", "n_points", "geom1")

    def one(r):
        n = len(planar.hull_corners(_xy(r["geom1"])))
        return {"n_points": r["n_points"], "hull_vertices": n + 1 if n >= 3 else n}

    per_set = map_rows(sets, one, "n_points int, hull_vertices bigint")
    return per_set.groupBy("n_points").agg(F.count("*").alias("sets"), F.sum("hull_vertices").alias("hull_vertices"))


def _batch_hulls(key: str):
    def run(batches):
        schema = pa.schema([(key, pa.int64()), ("x", pa.float64()), ("y", pa.float64())])
        for b in batches:
            groups = defaultdict(list)
            for k, x, y in zip(b.column(key).to_pylist(), b.column("x").to_pylist(), b.column("y").to_pylist()):
                groups[k].append((x, y))
            ks, xs, ys = [], [], []
            for k, pts in groups.items():
                for x, y in planar.hull_corners(pts):
                    ks.append(k)
                    xs.append(x)
                    ys.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(ks, pa.int64()), pa.array(xs, pa.float64()),
                                              pa.array(ys, pa.float64())], schema=schema)
    return run


def hulls_of_groups(points: DataFrame, key: str) -> DataFrame:
    """(key, n_corners, area, geom) hull of all (x, y) rows of each key, for any group size.

    The middle level merges what one task of the first has found of a key: a small key
    is whole there, while a hot one has a group for each task that read some of it.
    """
    corner_ddl = f"{key} bigint, x double, y double"
    level1 = points.select(key, "x", "y").mapInArrow(_batch_hulls(key), corner_ddl)
    bucketed = level1.withColumn("_b", F.pmod(F.spark_partition_id(), F.lit(HULL_BUCKETS)))

    def middle(rows):
        corners = planar.hull_corners([(r["x"], r["y"]) for r in rows])
        return [{key: rows[0][key], "x": x, "y": y} for x, y in corners]

    level2 = map_groups(bucketed, [key, "_b"], middle, corner_ddl)

    def final(rows):
        h = hull_row([(r["x"], r["y"]) for r in rows])
        return [] if h is None else [{key: rows[0][key], **h}]

    return map_groups(level2, [key], final, f"{key} bigint, {HULL_DDL}")


def track_convex_hulls(spark: SparkSession, base: str) -> DataFrame:
    """Convex hull of all located fixes of each track.

    Repeated fixes are exact copies at one position, so they cannot change a
    hull; no dedupe shuffle is needed before the partial hulls.
    """
    fixes = read_table(spark, base, "track_points").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return hulls_of_groups(fixes, "track_id")


# ---------------------------------------------------------------- triangulation


def tin_geometry(tris) -> dict:
    return {"kind": "TIN", "has_z": False,
            "parts": [{"dim": 2, "rings": [[_v(a), _v(b), _v(c), _v(a)]]} for a, b, c in tris]}


def _tri_area(t) -> float:
    ints, den = planar.to_ints(list(t) + [t[0]])
    return abs(planar.area_of(ints, den))


def tin_row(tris) -> dict:
    return {"triangles": len(tris), "area": float(sum(_tri_area(t) for t in tris)), "geom": tin_geometry(tris)}


def delaunay_of_rows(df: DataFrame, key: str, geom: str) -> DataFrame:
    """(key, triangles, area, geom) Delaunay TIN of each row's distinct vertices."""
    def one(r):
        tris = planar.delaunay(_xy(r[geom]))
        return {key: r[key], **tin_row(tris)} if tris else None

    return map_rows(df.select(key, geom), one, f"{key} bigint, {TIN_DDL}")


def triangulate_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Delaunay triangles of the distinct points of each point set."""
    return delaunay_of_rows(read_table(spark, base, "point_sets"), "set_id", "geom1")


def polygon_triangles(g):
    """Triangles covering a non-empty POLYGON geometry exactly, or None."""
    if g is None or g["kind"] != "POLYGON" or not g["parts"]:
        return None
    rings = [[(v["x"], v["y"]) for v in r] for r in g["parts"][0]["rings"]]
    return planar.triangulate_polygon(rings)


def triangulate_polygons_of_rows(df: DataFrame, key: str, geom: str) -> DataFrame:
    """(key, triangles, area, geom) exact triangulation of each polygon, holes left open.

    A polygon whose rings cross has no triangulation: its row holds nulls.
    """
    def one(r):
        try:
            tris = polygon_triangles(r[geom])
        except planar.NotSimple:
            return {key: r[key]}
        return None if tris is None else {key: r[key], **tin_row(tris)}

    return map_rows(df.select(key, geom), one, f"{key} bigint, {TIN_DDL}")


def triangulate_polygons(spark: SparkSession, base: str) -> DataFrame:
    """Triangles covering each footprint polygon exactly, holes left open."""
    return triangulate_polygons_of_rows(read_table(spark, base, "footprints"), "footprint_id", "geom")


def workload_triangulate_poly(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex count: pairs, and total triangles and triangle area of geom1 triangulations."""
    pairs = (read_table(spark, base, "shape_pairs").filter(F.col("recipe") == "poly_poly")
             .select("pair_id", "n_vertices", "geom1").dropDuplicates(["pair_id"]))

    def one(r):
        try:
            tris = polygon_triangles(r["geom1"]) or []
        except planar.NotSimple:
            tris = []
        return {"n_vertices": r["n_vertices"], "triangles": len(tris),
                "triangle_area": float(sum(_tri_area(t) for t in tris))}

    per = map_rows(pairs, one, "n_vertices int, triangles bigint, triangle_area double")
    return per.groupBy("n_vertices").agg(F.count("*").alias("pairs"), F.sum("triangles").alias("triangles"),
                                         F.sum("triangle_area").alias("triangle_area"))


# ---------------------------------------------------------------- buffers

BUFFER_RADIUS = 2.0
BUFFER_QUAD_SEGS = 4


def buffer_layer(spark: SparkSession, base: str) -> DataFrame:
    """The region within distance 2 of each footprint, and its area."""
    surfaces = read_table(spark, base, "footprints").filter(F.exists("geom.parts", lambda p: p["dim"] == 2))
    df = with_buffer(spread(surfaces.select("footprint_id", "geom")), "geom", BUFFER_RADIUS, BUFFER_QUAD_SEGS)
    return df.select("footprint_id", F.col("buffer_area").alias("area"), F.col("buffer").alias("geom"))


def workload_buffer_poly(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex count: pairs, and total area within distance 2 of each geom1 polygon."""
    pairs = spread(pairs_of(spark, base, "poly_poly").select("pair_id", "n_vertices", "geom1"))
    areas = with_buffer(pairs, "geom1", BUFFER_RADIUS, BUFFER_QUAD_SEGS).select("pair_id", "n_vertices", "buffer_area")
    per_pair = first_per_key(areas, "pair_id", ["n_vertices", "buffer_area"])
    return per_pair.groupBy("n_vertices").agg(F.count("*").alias("pairs"),
                                              F.coalesce(F.sum("buffer_area"), F.lit(0.0)).alias("buffer_area"))
