"""Generated shapes, layer projections and shapes built from rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest

from geoweave.plans import derive, layers
from geoweave.functions.geometry import GEOM_DDL
from geoweave.sources.tables import read_table
from shapes import HOLE, SQUARE, polygon

GRID = 2.0 ** 24


def unit(k, salt, i):
    return int(hashlib.md5(f"{k}:{salt}:{i}".encode()).hexdigest()[:6], 16) / GRID


def star(k, g, n=10, factor=1.0):
    def snap(v):
        return math.floor(v * GRID + 0.5) / GRID
    dx, dy = (unit(k, f"{axis}{g}", 0) * 16 - 8 for axis in ("dx", "dy"))
    radii = [(5 + unit(k, f"r{g}", i) * 5) * factor for i in range(n)]
    turns = [2 * math.pi * i / n for i in range(n)]
    return [(snap(r * math.cos(t) + dx), snap(r * math.sin(t) + dy)) for r, t in zip(radii, turns)]


def rings(geom):
    return [[(v["x"], v["y"]) for v in ring] for part in geom["parts"] for ring in part["rings"]]


def heights(geom):
    return {v["z"] for part in geom["parts"] for ring in part["rings"] for v in ring}


def area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))) / 2


def test_projections_of_layers(spark, data_dir):
    def by_key(df):
        return {r[0]: r for r in df.collect()}
    before = by_key(read_table(spark, data_dir, "baseline_shapes"))
    shifted, scaled = (by_key(f(spark, data_dir)) for f in (layers.translate_layer, layers.scale_layer))
    for key, r in before.items():
        if r["geom"] is None:
            assert shifted[key]["geom"] is None and scaled[key]["geom"] is None
            continue
        assert rings(shifted[key]["geom"]) == [[(x + 1.5, y - 2.25) for x, y in ring] for ring in rings(r["geom"])]
        assert rings(scaled[key]["geom"]) == [[(x * 2, y * 2) for x, y in ring] for ring in rings(r["geom"])]
        assert heights(shifted[key]["geom"]) == heights(scaled[key]["geom"]) == heights(r["geom"])
    outlines = by_key(layers.extract_outlines(spark, data_dir))
    for key, r in by_key(read_table(spark, data_dir, "footprints").select("footprint_id", "geom")).items():
        shell = rings(r["geom"])[:1] if r["geom"] else []
        assert [ring for ring in rings(outlines[key]["outline"])] == shell


def test_vertex_totals(spark, data_dir):
    want = defaultdict(lambda: [0, 0, 0])
    for r in read_table(spark, data_dir, "shape_pairs").dropDuplicates(["pair_id"]).collect():
        geoms = [g for g in (r["geom1"], r["geom2"]) if g]
        for i, n in enumerate([1, sum(len(ring) for g in geoms for ring in rings(g)), sum(len(g["parts"]) for g in geoms)]):
            want[r["recipe"]][i] += n
    assert {r["recipe"]: [r["pairs"], r["vertices"], r["parts"]] for r in layers.complexity_totals(spark, data_dir).collect()} == want


def test_triangulation_of_crossing_rings_is_null(spark):
    crossing = [(0, 0), (10, 0), (0, 10), (10, 10), (4, -5), (0, 0)]
    df = spark.createDataFrame([(1, polygon(SQUARE, HOLE)), (2, polygon(crossing))], f"id bigint, geom {GEOM_DDL}")
    got = {r["id"]: (r["triangles"], r["area"]) for r in derive.triangulate_polygons_of_rows(df, "id", "geom").collect()}
    assert got == {1: (8, 96), 2: (None, None)}
