"""Overlay and measure jobs over the stored pair table.

Per-pair results are computed in the row that holds both geometries; copies
of a pair_id collapse afterwards in an aggregate keyed by pair_id, and the
per-vertex-count workloads sum those small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.operators import measures as M
from geoweave.operators import overlay as O
from geoweave.sources.tables import first_per_key, pairs_of, read_table, spread


def _pairs(spark: SparkSession, base: str, recipe: str) -> DataFrame:
    return spread(pairs_of(spark, base, recipe).select("pair_id", "n_vertices", "geom1", "geom2"))


def _line_line(spark, base):
    return O.with_line_line(_pairs(spark, base, "ls_ls"))


def intersection_line_line(spark: SparkSession, base: str) -> DataFrame:
    """Meeting points and shared stretches of each line pair."""
    df = _line_line(spark, base).select("pair_id", "points", "shared_length", "geom")
    return first_per_key(df, "pair_id", ["points", "shared_length", "geom"])


def _clip(spark, base, recipe):
    return O.with_line_clip(_pairs(spark, base, recipe), "geom1", "geom2")


def intersection_line_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Each line clipped to its holed polygon: stretches, their count and length."""
    df = _clip(spark, base, "ls_poly_h").select("pair_id", "pieces", "length", "geom")
    return first_per_key(df, "pair_id", ["pieces", "length", "geom"])


def intersection_line_tin(spark: SparkSession, base: str) -> DataFrame:
    """Each line clipped to the plan-view union of its TIN's triangles."""
    df = _clip(spark, base, "ls_tin").select("pair_id", "pieces", "length", "geom")
    return first_per_key(df, "pair_id", ["pieces", "length", "geom"])


def _poly(spark, base, recipe):
    return O.with_polygon_overlay(_pairs(spark, base, recipe))


def intersection_polygon_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Common region of each pair of concave polygons."""
    df = _poly(spark, base, "poly_poly").select("pair_id", "nonempty", "area", "geom")
    return first_per_key(df, "pair_id", ["nonempty", "area", "geom"])


def intersection_holed_polygons(spark: SparkSession, base: str) -> DataFrame:
    """Common region of each pair of polygons with holes."""
    df = _poly(spark, base, "poly_h_poly_h").select("pair_id", "nonempty", "area", "geom")
    return first_per_key(df, "pair_id", ["nonempty", "area", "geom"])


def _totals(per_row: DataFrame, sums: dict[str, str]) -> DataFrame:
    cols = list(sums)
    per_pair = first_per_key(per_row, "pair_id", ["n_vertices", *cols])
    aggs = [F.count("*").alias("pairs")]
    for name, how in sums.items():
        c = F.col(name)
        if how == "count_true":
            aggs.append(F.count_if(F.coalesce(c, F.lit(False))).alias(name))
        else:
            aggs.append(F.coalesce(F.sum(c), F.lit(0).cast(how)).cast(how).alias(name))
    return per_pair.groupBy("n_vertices").agg(*aggs)


def workload_intersection_polygon_polygon(spark: SparkSession, base: str) -> DataFrame:
    df = _poly(spark, base, "poly_poly").select(
        "pair_id", "n_vertices", "nonempty", F.col("area").alias("common_area"),
        G.n_points(F.col("geom")).alias("vertices"))
    return _totals(df, {"nonempty": "count_true", "common_area": "double", "vertices": "bigint"}).select(
        "n_vertices", "pairs", "nonempty", "common_area", "vertices")


def workload_intersection_poly_poly_h(spark: SparkSession, base: str) -> DataFrame:
    df = _poly(spark, base, "poly_h_poly_h").select(
        "pair_id", "n_vertices", "nonempty", F.col("area").alias("common_area"),
        G.n_points(F.col("geom")).alias("vertices"))
    return _totals(df, {"nonempty": "count_true", "common_area": "double", "vertices": "bigint"}).select(
        "n_vertices", "pairs", "nonempty", "common_area", "vertices")


def workload_intersection_ls_ls(spark: SparkSession, base: str) -> DataFrame:
    df = _line_line(spark, base).select(
        "pair_id", "n_vertices", ((F.col("points") > 0) | (F.col("shared_length") > 0)).alias("nonempty"),
        F.col("points").cast("bigint").alias("points"), "shared_length",
        G.n_points(F.col("geom")).alias("vertices"))
    return _totals(df, {"nonempty": "count_true", "points": "bigint", "shared_length": "double",
                        "vertices": "bigint"}).select("n_vertices", "pairs", "nonempty", "points",
                                                       "shared_length", "vertices")


def _clip_totals(spark, base, recipe):
    df = _clip(spark, base, recipe)
    df = df.select("pair_id", "n_vertices", "nonempty", F.col("length").alias("clipped_length"),
                   G.n_points(F.col("geom")).alias("vertices"))
    return _totals(df, {"nonempty": "count_true", "clipped_length": "double", "vertices": "bigint"}).select(
        "n_vertices", "pairs", "nonempty", "clipped_length", "vertices")


def workload_intersection_ls_poly_h(spark: SparkSession, base: str) -> DataFrame:
    return _clip_totals(spark, base, "ls_poly_h")


def workload_intersection_ls_tin(spark: SparkSession, base: str) -> DataFrame:
    return _clip_totals(spark, base, "ls_tin")


def pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Least plan-view distance between the two geometries of every pair."""
    return M.pair_distances(read_table(spark, base, "shape_pairs"))


def pair_longest_lines(spark: SparkSession, base: str) -> DataFrame:
    """Segment between the two farthest vertices of every pair, first to second."""
    return M.pair_longest_lines(read_table(spark, base, "shape_pairs"))
