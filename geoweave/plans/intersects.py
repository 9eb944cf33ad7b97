"""Intersection jobs over the stored pair table.

Each job reads ``shape_pairs`` under a base folder; the recipe filter and the
column selection reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import predicates as P
from geoweave.session import run_dir
from geoweave.sources.tables import pairs_of, read_table


def _flags(spark: SparkSession, base: str, recipe: str, mode: str) -> DataFrame:
    return P.pair_flags(pairs_of(spark, base, recipe), mode)


def intersects_point_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Point-polygon pairs: does the point lie in or on its polygon (holes outside)?"""
    return _flags(spark, base, "point_poly", P.PLAN)


def intersects_line_line(spark: SparkSession, base: str) -> DataFrame:
    """Line pairs that cross, touch or overlap anywhere, end points included."""
    return _flags(spark, base, "ls_ls", P.PLAN)


def intersects_line_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Line and holed-polygon pairs that meet; a line strictly inside a hole does not."""
    return _flags(spark, base, "ls_poly_h", P.PLAN)


def intersects_polygon_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Polygon pairs that overlap, touch, or contain one another."""
    return _flags(spark, base, "poly_poly", P.PLAN)


def intersects_3d_line_line(spark: SparkSession, base: str) -> DataFrame:
    """3D line pairs sharing a point in x, y and z at once."""
    return _flags(spark, base, "ls_ls_3d", P.LINES_3D)


def intersects_3d_solid_solid(spark: SparkSession, base: str) -> DataFrame:
    """Extruded-solid pairs whose closed volumes share a point."""
    return _flags(spark, base, "poly_poly_3d", P.SOLIDS_3D)


def _per_vertex_count(spark: SparkSession, base: str, recipe: str, mode: str) -> DataFrame:
    pairs = pairs_of(spark, base, recipe)
    return P.hit_counts_by(pairs, ["n_vertices"], mode).select("n_vertices", "pairs", "hits")


def workload_intersects_point_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Pairs and point-in-polygon hits per vertex count."""
    return _per_vertex_count(spark, base, "point_poly", P.PLAN)


def workload_intersects_polygon_polygon(spark: SparkSession, base: str) -> DataFrame:
    return _per_vertex_count(spark, base, "poly_poly", P.PLAN)


def workload_intersects_ls_ls(spark: SparkSession, base: str) -> DataFrame:
    return _per_vertex_count(spark, base, "ls_ls", P.PLAN)


def workload_intersects_ls_poly_h(spark: SparkSession, base: str) -> DataFrame:
    return _per_vertex_count(spark, base, "ls_poly_h", P.PLAN)


def workload_intersects3d_ls_ls(spark: SparkSession, base: str) -> DataFrame:
    return _per_vertex_count(spark, base, "ls_ls_3d", P.LINES_3D)


def workload_intersects3d_poly_poly(spark: SparkSession, base: str) -> DataFrame:
    return _per_vertex_count(spark, base, "poly_poly_3d", P.SOLIDS_3D)


def hit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs, hits and pairs with a null geometry per recipe.

    The 3D recipes are tested in space, all others in plan view.
    """
    pairs = read_table(spark, base, "shape_pairs")
    return P.hit_counts_by(pairs, ["recipe"], P.mode_of_recipe(F.col("recipe")), with_nulls=True)


def workload_sweep_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pairs and plan-view hits for every (recipe, n_vertices) in one report table.

    The report is written to ``out``, replacing an earlier one, and read back.
    """
    pairs = read_table(spark, base, "shape_pairs")
    report = P.hit_counts_by(pairs, ["recipe", "n_vertices"], P.PLAN).select("recipe", "n_vertices", "pairs", "hits")
    out = out or run_dir(spark, "sweep_report", base)
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
