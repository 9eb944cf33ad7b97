"""Spark jobs against brute force, planted differences and their batch twins."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.functions import vector
from geoweave.functions.geometry import GEOM_DDL
from geoweave.operators.rowwise import map_groups
from geoweave.plans import deliveries, derive, layers, tracks, zones
from geoweave.sources.tables import read_table
from geoweave.streaming import feeds


def _v(x, y, z=None):
    return {"x": float(x), "y": float(y), "z": None if z is None else float(z)}


def _poly(ring, kind="POLYGON", z=False):
    return {"kind": kind, "has_z": z, "parts": [{"dim": 2, "rings": [[_v(*p) for p in ring]]}]}


def _line(pts, z=False):
    return {"kind": "LINESTRING", "has_z": z, "parts": [{"dim": 1, "rings": [[_v(*p) for p in pts]]}]}


SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]


def test_reconcile_labels_on_planted_rows(spark):
    rotated = [(10, 0), (10, 10), (0, 10), (0, 0), (10, 0)]
    base = [(1, _poly(SQUARE)), (2, _poly(SQUARE)), (3, _poly(SQUARE)), (4, _line([(0, 0, 1), (1, 1, 2)], z=True)),
            (5, _poly(SQUARE)), (6, _line([(0, 0), (1, 1)])), (7, _poly(SQUARE)), (8, _poly(SQUARE))]
    cand = [(1, _poly(SQUARE)), (2, _poly([(x + 1e-12, y) for x, y in SQUARE])), (3, _poly(rotated)),
            (4, _line([(0, 0), (1, 1)])), (5, _poly(SQUARE, kind="MULTIPOLYGON")), (6, _line([(1, 1), (0, 0)])),
            (7, _poly([(x + 3, y) for x, y in SQUARE])), (9, _poly(SQUARE)), (9, _poly(SQUARE))]
    ddl = f"shape_key bigint, geom {GEOM_DDL}"
    got = dict(deliveries.label_deliveries(spark.createDataFrame(base, ddl), spark.createDataFrame(cand, ddl))
               .select("shape_key", "label").collect())
    assert got == {1: "equal", 2: "rounding", 3: "vertex_order", 4: "z_dropped", 5: "kind", 6: "vertex_order",
                   7: "different", 8: "missing", 9: "new"}


def test_upsert_is_repeat_safe(spark, scratch_dir):
    ddl = f"shape_key bigint, geom {GEOM_DDL}"
    base = spark.createDataFrame([(1, _poly(SQUARE)), (2, _poly(SQUARE))], ddl)
    moved = _poly([(x + 1, y) for x, y in SQUARE])
    cand = spark.createDataFrame([(2, moved), (3, moved), (3, moved)], ddl)
    path = os.path.join(scratch_dir, "layer")
    first = sorted(deliveries.upsert_layer(spark, base, cand, path).collect())
    second = sorted(deliveries.upsert_layer(spark, base, cand, path).collect())
    assert first == second
    assert [r["shape_key"] for r in first] == [1, 2, 3]
    assert first[1]["geom"]["parts"][0]["rings"][0][0]["x"] == 1.0


def test_zone_point_counts_match_brute_force(spark, data_dir):
    got = {r["zone_id"]: (r["fixes"], r["tracks"]) for r in zones.zone_point_counts(spark, data_dir).collect()}
    fixes = tracks.located_fixes(read_table(spark, data_dir, "track_points")).select("track_id", "x", "y").collect()
    px = np.array([r["x"] for r in fixes])
    py = np.array([r["y"] for r in fixes])
    tid = np.array([r["track_id"] for r in fixes])
    for z in read_table(spark, data_dir, "zones").collect():
        inside = vector.points_in_polygon(px, py, zones._edges_of(z["geom"]))
        assert got[z["zone_id"]] == (int(inside.sum()), len(set(tid[inside].tolist())))


def test_track_lengths_in_a_square_zone(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(1, 1, t0, -5.0, 5.0), (1, 2, t0 + dt.timedelta(hours=3), 15.0, 5.0),
            (2, 1, t0, -5.0, 15.0), (2, 2, t0 + dt.timedelta(minutes=1), 5.0, 10.0),
            (2, 3, t0 + dt.timedelta(minutes=2), 15.0, 15.0),
            (3, 1, t0, 20.0, 20.0), (4, 1, t0, 3.0, 3.0)]
    fixes = spark.createDataFrame(rows, "track_id bigint, seq bigint, recorded_at timestamp, x double, y double")
    zone = spark.createDataFrame([(7, "square", _poly(SQUARE))], f"zone_id bigint, zone_name string, geom {GEOM_DDL}")
    parts = zones.segments_in_zones(zones.track_segments(fixes), zone).filter("meets")
    got = {r["track_id"]: r["length"] for r in parts.groupBy("track_id").agg(F.sum("length").alias("length")).collect()}
    assert got == {1: pytest.approx(10.0), 2: 0.0, 4: 0.0}


def test_segments_sum_up_each_chunk_once(spark):
    """Fixes are dealt out by chunk once, for steps and chunk ends alike; values hold for missing times, repeats and empty feeds."""
    t0, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    rows = [(1, 2, t0 + hour, 2.0, 0.0), (1, 1, t0, 1.0, 0.0), (1, 3, t0 + hour, 3.0, 0.0), (1, 0, None, 0.0, 0.0),
            (2, 1, t0, 5.0, 5.0), (3, 1, t0, 4.0, 4.0), (3, 1, t0, 4.0, 4.0), (4, 1, None, 6.0, 6.0), (None, 1, t0, 7.0, 7.0), (None, 2, t0, 8.0, 7.0)]
    fixes = spark.createDataFrame(rows, "track_id bigint, seq bigint, recorded_at timestamp, x double, y double").repartition(3)
    segs = zones.track_segments(fixes)
    assert Counter(map(tuple, segs.collect())) == Counter([
        (1, 0.0, 0.0, 1.0, 0.0), (1, 1.0, 0.0, 2.0, 0.0), (1, 2.0, 0.0, 3.0, 0.0), (2, 5.0, 5.0, 5.0, 5.0), (3, 4.0, 4.0, 4.0, 4.0),
        (4, 6.0, 6.0, 6.0, 6.0), (None, 7.0, 7.0, 8.0, 7.0)])
    ran = segs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_chunk = [line for line in ran.splitlines() if re.search(r"Exchange hashpartitioning\(track_id#\d+L?, _chunk#", line)]
    assert len([line for line in by_chunk if "ReusedExchange" not in line]) == 1
    assert zones.track_segments(fixes.limit(0)).count() == 0


def test_long_segments_are_listed_in_few_cells(spark):
    """A segment 20,000 units wide and high, and one that passes all zones by."""
    segs = spark.createDataFrame([(1, -10000.0, -10000.0, 10000.0, 10000.0), (2, -9000.0, 200.0, 9000.0, 100.0), (3, 2.0, 2.0, 3.0, 2.0)],
                                 "track_id bigint, x1 double, y1 double, x2 double, y2 double")
    squares = [(k, _poly([(x + 20 * k, y + 20 * k) for x, y in SQUARE])) for k in range(-2, 3)]
    zone = spark.createDataFrame(squares, f"zone_id bigint, geom {GEOM_DDL}")
    found = zones.segments_in_zones(segs, zone).filter("meets").collect()
    got = {(r["zone_id"], r["track_id"]): r["length"] for r in found}
    assert got == {(k, 1): pytest.approx(10 * 2 ** 0.5) for k in range(-2, 3)} | {(0, 3): 1.0} and len(found) == 6
    assert zones.segments_in_zones(segs, zone.limit(0)).count() == 0


def test_points_read_by_one_task_are_merged_in_one_group(spark, monkeypatch):
    """Each key has one group for each task that read it, whatever its number of corners; null keys and repeats count too."""
    circle = [(np.cos(a), np.sin(a)) for a in np.arange(40).tolist()]
    rows = [(k, float(x), float(y)) for k in (1, 2, None) for x, y in circle + circle[:5]] + [(3, 1.0, 2.0)]
    groups = []

    def noted(df, keys, *rest):
        groups.append(df.groupBy(*keys).count().count())
        return map_groups(df, keys, *rest)

    monkeypatch.setattr(derive, "map_groups", noted)
    points = spark.createDataFrame(rows, "track_id bigint, x double, y double")
    got = {r["track_id"]: r["n_corners"] for r in derive.hulls_of_groups(points.coalesce(1), "track_id").collect()}
    assert got == {1: 40, 2: 40, None: 40, 3: 1} and groups == [4, 4]
    spread_out = derive.hulls_of_groups(points.repartition(3), "track_id").collect()
    assert {r["track_id"]: r["n_corners"] for r in spread_out} == got


def test_triangulation_area_equals_polygon_area(spark, data_dir):
    tri = {r["n_vertices"]: r for r in derive.workload_triangulate_poly(spark, data_dir).collect()}
    area = {r["n_vertices"]: r for r in layers.workload_area_polygon(spark, data_dir).collect()}
    for n, r in tri.items():
        assert r["triangle_area"] == pytest.approx(area[n]["total_area"], rel=1e-9)


def _rows(df, key):
    return sorted(df.collect(), key=lambda r: r[key])


def test_streams_take_up_late_and_repeated_fixes_after_a_stop(spark, data_dir, scratch_dir):
    base = scratch_dir + "/feed"
    read_table(spark, data_dir, "zones").write.parquet(base + "/zones.parquet")
    fixes = read_table(spark, data_dir, "track_points").withColumn("_turn", F.pmod(F.hash("seq"), F.lit(4)))
    out = [scratch_dir + "/lines", scratch_dir + "/counts"]
    # Every delivery holds fixes of all times, and a fifth of the one before it again.
    for turn in range(4):
        again = (F.col("_turn") == turn - 1) & (F.col("seq") % 5 == 0)
        delivery = fixes.filter((F.col("_turn") == turn) | again).drop("_turn")
        delivery.repartition(3).write.mode("append").parquet(base + "/track_points.parquet")
        if turn % 2:
            lines = _rows(feeds.stream_track_lines(spark, base, out[0], files_per_batch=2), "track_id")
            counts = _rows(feeds.stream_zone_point_counts(spark, base, out[1], files_per_batch=4), "zone_id")
            assert lines == _rows(tracks.build_track_lines(spark, base), "track_id")
            assert counts == _rows(zones.zone_point_counts(spark, base), "zone_id")
    assert counts == _rows(zones.zone_point_counts(spark, data_dir), "zone_id")


def test_dedupe_matches_reference_sql(spark, data_dir):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW track_points AS SELECT * FROM '{data_dir}/track_points.parquet'")
    want = sorted(tuple(r) for r in con.execute(tracks.DEDUPE_TRACK_POINTS_SQL).fetchall())
    got = sorted(tuple(r) for r in tracks.dedupe_track_points(spark, data_dir).collect())
    assert len(got) == len(want)
    assert [r[:2] for r in got] == [r[:2] for r in want]
