"""Jobs over stored tables against values worked out in plain Python.  The tables are made up for these tests."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from geoweave.functions.geometry import GEOM_DDL
from geoweave.operators import measures
from geoweave.plans import derive, intersects, layers
from shapes import CREEPING, SQUARE, geometry, line, moved, polygon
from test_layer_values import rings, star, unit

PAIRS = f"pair_id bigint, recipe string, n_vertices int, geom1 {GEOM_DDL}, geom2 {GEOM_DDL}"


@pytest.fixture()
def pairs_dir(spark, scratch_dir):
    third = polygon([(x / 3, y / 3) for x, y in SQUARE])
    rows = [(3, "poly_poly", 4, polygon(SQUARE), polygon(moved(SQUARE, 5, 5))), (3, "poly_poly", 4, polygon(SQUARE), polygon(moved(SQUARE, 5, 5))),
            (4, "poly_poly", 4, third, polygon(moved(SQUARE, 50, 0))), (5, "poly_poly", 4, polygon(SQUARE), None),
            (9, "ls_ls", 2, line((0, 0), (2, 2)), line((0, 2), (2, 0))), (10, "ls_ls", 2, line((0, 0), (1, 1)), geometry("LINESTRING")),
            (11, "ls_ls_3d", 2, line((0, 0, 0), (2, 2, 0)), line((0, 2, 1), (2, 0, 1))),
            (12, "ls_ls_3d", 2, line((0, 0, 0), (2, 2, 2)), line((0, 2, 1), (2, 0, 1)))]
    spark.createDataFrame(rows, PAIRS).write.parquet(f"{scratch_dir}/shape_pairs.parquet")
    return scratch_dir


def test_generated_polygons_and_points(spark, pairs_dir):
    polygons = {r["id"]: r["geom"] for r in layers.generate_polygons(spark, pairs_dir).collect()}
    points = {r["id"]: r["geom"] for r in layers.generate_multipoints(spark, pairs_dir).collect()}
    assert set(polygons) == set(points) == {3, 4, 5, 9, 10, 11, 12}
    for k in polygons:
        corners = star(k, 1)
        assert rings(polygons[k]) == [corners + corners[:1]] and polygons[k]["kind"] == "POLYGON"
        assert rings(points[k]) == [[tuple(math.floor((unit(k, axis, i) * 16 - 8) * 2 ** 24 + 0.5) / 2 ** 24 for axis in ("px", "py"))] for i in range(10)]


def test_pair_tables_are_built_by_several_tasks(spark, pairs_dir):
    """Even a few keys, which fit into one task, are dealt out: each task writes its own files."""
    layers.generate_pair_table(spark, pairs_dir, f"{pairs_dir}/out")
    assert len(spark.read.parquet(f"{pairs_dir}/out/ls_tin").inputFiles()) > 1


def test_snapping_rounds_every_coordinate(spark, pairs_dir):
    got = {r["pair_id"]: r for r in layers.snap_layer(spark, pairs_dir).collect()}
    assert len(got) == 7 and got[5]["geom2"] is None
    assert rings(got[4]["geom1"]) == [[tuple(math.floor(v / 3 * 2 ** 24 + 0.5) / 2 ** 24 for v in p) for p in SQUARE]]
    assert rings(got[3]["geom2"]) == [moved(SQUARE, 5, 5)]


def test_hits_per_recipe_in_plan_view_or_in_space(spark, pairs_dir):
    got = {r["recipe"]: r["hits"] for r in intersects.hit_counts(spark, pairs_dir).collect()}
    assert got == {"poly_poly": 1, "ls_ls": 1, "ls_ls_3d": 1}


def test_buffer_areas_where_boundaries_cross_nearly_in_parallel(spark, scratch_dir):
    rows = [(1, "poly_poly", 16, polygon(CREEPING), None), (2, "poly_poly", 4, polygon(SQUARE), None)]
    spark.createDataFrame(rows, PAIRS).write.parquet(f"{scratch_dir}/shape_pairs.parquet")
    got = {r["n_vertices"]: (r["pairs"], r["buffer_area"]) for r in derive.workload_buffer_poly(spark, scratch_dir).collect()}
    assert got == {16: (1, pytest.approx(140.169612, abs=1e-5)), 4: (1, pytest.approx(192.245870, abs=1e-5))}


def test_longest_lines_match_all_pairs_and_are_quick():
    rng = np.random.default_rng(7)
    for n in [3, 8, 30] * 10:
        a, b = rng.integers(-6, 7, (2, n, 2)).tolist()
        length, p, q = measures.longest_line(line(*a), line(*b))
        ranked = min((-(x[0] - y[0]) ** 2 - (x[1] - y[1]) ** 2, *sorted([tuple(x), tuple(y)])) for x in a for y in b)
        assert (-round(length ** 2), *sorted([p, q])) == ranked
    a, b = rng.uniform(0, 1, (2, 20_000, 2)).tolist()
    start = time.process_time()
    measures.longest_line(line(*a), line(*b))
    assert time.process_time() - start < 5
