"""Layer jobs: generate, project, measure and explode geometry tables.

Every job reads its input tables from a base folder and returns a DataFrame.
Per-row work is one projection; only "one row per key" steps shuffle, and
those move small columns wherever the geometry can stay put.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.session import run_dir, stored
from geoweave.sources import generate as GEN
from geoweave.sources.tables import first_per_key, one_per_key, pairs_of, read_table

# Fixed parameters of the standard test-shape jobs.
SHAPE_N = 10
SHAPE_R = 10.0


def _keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pair_ids of the pair table, as ``id``."""
    return read_table(spark, base, "shape_pairs").select(F.col("pair_id").alias("id")).distinct()


def generate_lines(spark: SparkSession, base: str) -> DataFrame:
    """One open star line of N vertices per key."""
    return _keys(spark, base).select("id", GEN.line(F.col("id"), 1, SHAPE_N, SHAPE_R).alias("geom"))


def generate_lines_3d(spark: SparkSession, base: str) -> DataFrame:
    """One 3D star line per key; z is the unshifted y."""
    return _keys(spark, base).select("id", GEN.line_3d(F.col("id"), 1, SHAPE_N, SHAPE_R).alias("geom"))


def generate_polygons(spark: SparkSession, base: str) -> DataFrame:
    """One closed star polygon per key."""
    return _keys(spark, base).select("id", GEN.polygon(F.col("id"), 1, SHAPE_N, SHAPE_R).alias("geom"))


def generate_holed_polygons(spark: SparkSession, base: str) -> DataFrame:
    """One star polygon with a hole at half its radii per key."""
    return _keys(spark, base).select("id", GEN.holed_polygon(F.col("id"), 1, SHAPE_N, SHAPE_R).alias("geom"))


def generate_multipoints(spark: SparkSession, base: str) -> DataFrame:
    """One multipoint of N hashed points in [-8, 8)^2 per key."""
    return _keys(spark, base).select("id", GEN.multipoint(F.col("id"), SHAPE_N).alias("geom"))


def generate_tins(spark: SparkSession, base: str) -> DataFrame:
    """The holed star polygon of each key as a TIN of 2N triangles."""
    df = _keys(spark, base).select("id", GEN.tin(F.col("id"), 1, SHAPE_N, SHAPE_R).alias("geom"))
    return df.select("id", "geom", F.size("geom.parts").alias("triangles"), G.area(F.col("geom")).alias("area"))


def generate_solids(spark: SparkSession, base: str) -> DataFrame:
    """The star polygon of each key extruded from z 0 upward by R."""
    df = _keys(spark, base).select("id", GEN.solid(F.col("id"), 1, SHAPE_N, SHAPE_R).alias("geom"))
    return df.select("id", "geom", F.size("geom.parts").alias("faces"))


def generate_pair_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All benchmark pair tables: (recipe, id, geom1, geom2) per key and recipe.

    Each recipe is written as its own stored table under ``out/<recipe>``, and the union of the stored tables is returned.
    """
    # Keys are small and shapes costly: without dealing them out, few tasks would build all shapes.
    keys = stored(_keys(spark, base).repartition(spark.sparkContext.defaultParallelism), "keys")
    tables = {r: GEN.pair_table(keys, r, SHAPE_N, SHAPE_R) for r in GEN.RECIPES}
    out = out or run_dir(spark, "pair_tables", base)
    for recipe, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{recipe}")
    tables = {r: spark.read.parquet(f"{out}/{r}") for r in tables}
    result = None
    for df in tables.values():
        result = df if result is None else result.unionByName(df)
    return result


# ---------------------------------------------------------------- projections


def translate_layer(spark: SparkSession, base: str, dx: float = 1.5, dy: float = -2.25) -> DataFrame:
    """Shift every geometry of the layer by (dx, dy); z untouched."""
    df = read_table(spark, base, "baseline_shapes")
    return df.select("shape_key", G.translate(F.col("geom"), dx, dy).alias("geom"))


def scale_layer(spark: SparkSession, base: str, sx: float = 2.0, sy: float = 2.0) -> DataFrame:
    """Scale every geometry of the layer about the origin; z untouched."""
    df = read_table(spark, base, "baseline_shapes")
    return df.select("shape_key", G.scale(F.col("geom"), sx, sy).alias("geom"))


def snap_layer(spark: SparkSession, base: str, grid: float = 16777216.0) -> DataFrame:
    """Round every coordinate of the pair table to multiples of 1/grid."""
    df = one_per_key(pairs_of(spark, base).select("pair_id", "geom1", "geom2"), "pair_id")
    return df.select("pair_id", G.snap(F.col("geom1"), grid).alias("geom1"), G.snap(F.col("geom2"), grid).alias("geom2"))


def extract_outlines(spark: SparkSession, base: str) -> DataFrame:
    """The shell of each footprint as a closed 2D line."""
    df = read_table(spark, base, "footprints")
    shell = F.coalesce(F.get(F.get(F.col("geom.parts"), 0)["rings"], 0), G.empty_of(G.VERTEX_DDL))
    flat = F.transform(shell, lambda v: G.vertex(v["x"], v["y"]))
    outline = F.when(F.size(flat) == 0, G.make_geom("LINESTRING", False, G.empty_of(G.PART_DDL))).otherwise(
        G.line_geom(flat, F.lit(False)))
    return df.select("footprint_id", F.size(flat).alias("n_points"), outline.alias("outline"))


def explode_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One row per vertex of geom1: (pair_id, part, ring, seq, x, y, z)."""
    df = one_per_key(pairs_of(spark, base).select("pair_id", "geom1"), "pair_id")
    parts = df.select("pair_id", F.posexplode("geom1.parts").alias("part", "p"))
    rings = parts.select("pair_id", "part", F.posexplode("p.rings").alias("ring", "r"))
    verts = rings.select("pair_id", "part", "ring", F.posexplode("r").alias("seq", "v"))
    return verts.select("pair_id", "part", "ring", "seq", "v.x", "v.y", "v.z")


# ---------------------------------------------------------------- measures


def area_totals(spark: SparkSession, base: str) -> DataFrame:
    """Polygon count and total planar area of geom1 per recipe (polygons only)."""
    df = pairs_of(spark, base).filter(F.col("geom1.kind") == "POLYGON")
    per_row = df.select("pair_id", "recipe", G.area(F.col("geom1")).alias("area"))
    per_pair = first_per_key(per_row, "pair_id", ["recipe", "area"])
    return per_pair.groupBy("recipe").agg(F.count("*").alias("polygons"), F.sum("area").alias("total_area"))


def complexity_totals(spark: SparkSession, base: str) -> DataFrame:
    """Pairs, vertex and part counts of both geometries per recipe."""
    df = pairs_of(spark, base)
    per_row = df.select("pair_id", "recipe",
                        (G.n_points(F.col("geom1")) + G.n_points(F.col("geom2"))).alias("vertices"),
                        (G.n_parts(F.col("geom1")) + G.n_parts(F.col("geom2"))).alias("parts"))
    per_pair = first_per_key(per_row, "pair_id", ["recipe", "vertices", "parts"])
    return per_pair.groupBy("recipe").agg(F.count("*").alias("pairs"), F.sum("vertices").alias("vertices"),
                                          F.sum("parts").alias("parts"))


def workload_area_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Pairs and total area of geom1 per vertex count for polygon pairs."""
    df = pairs_of(spark, base, "poly_poly")
    per_row = df.select("pair_id", "n_vertices",
                        F.when(F.col("geom1").isNull(), F.lit(None)).otherwise(G.area(F.col("geom1"))).alias("area"))
    per_pair = first_per_key(per_row, "pair_id", ["n_vertices", "area"])
    return per_pair.groupBy("n_vertices").agg(F.count("*").alias("pairs"),
                                              F.coalesce(F.sum("area"), F.lit(0.0)).alias("total_area"))
