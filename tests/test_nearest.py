"""The nearest polygon by grid search against a search of all edges."""

from __future__ import annotations

import numpy as np
import pytest

from geoweave.functions import nearest, vector
from geoweave.functions.geometry import GEOM_DDL
from geoweave.plans import zones
from shapes import HOLE, SQUARE, moved, polygon


def plain_nearest(points, polygons):
    """(id, distance) from the distances to all edges; ids ascend."""
    apart = np.empty((len(points), len(polygons)))
    for k, (_, e) in enumerate(polygons):
        p, way = e[:, 0] + 1j * e[:, 1], e[:, 2] - e[:, 0] + 1j * (e[:, 3] - e[:, 1])
        off = points[:, None] - p
        t = np.clip((off * np.conj(way)).real / np.abs(way) ** 2, 0, 1)
        apart[:, k] = np.abs(off - t * way).min(axis=1)
        apart[vector.points_in_polygon(points.real, points.imag, e), k] = 0
    least = apart.min(axis=1)
    first = (apart <= least[:, None] * (1 + 1e-13) + 1e-14).argmax(axis=1)
    return np.array([i for i, _ in polygons])[first], least


def test_grid_search_matches_all_edges():
    rng = np.random.default_rng(0)
    for _ in range(40):
        polygons = []
        for k in range(rng.integers(1, 40)):
            n, center = rng.integers(3, 12), complex(*np.round(rng.uniform(-50, 50, 2)))
            z = center + rng.choice([1, 3, 30], p=[0.5, 0.45, 0.05]) * rng.uniform(0.5, 1, n) * np.exp(2j * np.pi * np.arange(n) / n)
            z = np.round(z * 4) / 4 if k % 4 else np.array([0, 2, 2 + 2j, 2j]) + center
            after = np.roll(z, -1)
            real = z != after
            polygons.append((7 * k + 3, np.stack([z.real, z.imag, after.real, after.imag], axis=1)[real]))
        points = np.concatenate([np.round(rng.uniform(-60, 60, (400, 2)) * 4) / 4, rng.uniform(-60, 60, (400, 2)),
                                 rng.uniform(-1e6, 1e6, (40, 2))]).view(complex).ravel()
        ids, distance = zones._polygons([e for _, e in polygons], [np.full(len(e), i) for i, e in polygons]).nearest(points)
        expected, least = plain_nearest(points, polygons)
        assert np.allclose(distance, least, rtol=1e-12, atol=1e-13) and ((distance == 0) == (least == 0)).all()
        assert (ids == expected).all()


def test_cells_of_a_long_edge_are_those_it_crosses():
    edge, column, row = nearest.cells_crossed(np.array([0.5 + 0.5j, 3.5 + 7.5j]), np.array([10000.5 + 10000.5j, 3.5 - 2.5j]))
    assert (edge == 0).sum() < 31_000 and set(zip(column[edge == 0].tolist(), row[edge == 0].tolist())) >= {(k, k) for k in range(10001)}
    assert sorted(row[edge == 1].tolist()) == list(range(-3, 8)) and set(column[edge == 1].tolist()) == {3}


@pytest.mark.parametrize("most", [10**6, 5])
def test_holes_ties_and_far_fixes(spark, most):
    """Also where the zones come in blocks of a single one."""
    table = spark.createDataFrame([(5, polygon(SQUARE, HOLE)), (2, polygon(moved(SQUARE, 20, 0))), (9, None)],
                                  f"zone_id bigint, geom {GEOM_DDL}")
    fixes = [(3.0, 3.0), (2.5, 3.0), (15.0, 5.0), (10.0, 5.0), (1.0, 1.0), (1e7, 5.0), (-3.0, -4.0)]
    df = spark.createDataFrame([(1, k, x, y) for k, (x, y) in enumerate(fixes)], "track_id bigint, seq bigint, x double, y double")
    got = {r["seq"]: (r["zone_id"], r["distance"]) for r in zones.nearest_of(df, table, most).collect()}
    assert got == {0: (5, 1), 1: (5, 0.5), 2: (2, 5), 3: (5, 0), 4: (5, 0), 5: (2, 1e7 - 30), 6: (5, 5)}
    assert zones.nearest_of(df, table.limit(0)).count() == 0


def test_zero_distance_means_counted_in_a_zone(spark, data_dir):
    got = zones.nearest_zones(spark, data_dir)
    hits = zones.fixes_in_zones(zones.located_fixes(spark.read.parquet(f"{data_dir}/track_points.parquet")),
                                spark.read.parquet(f"{data_dir}/zones.parquet")).groupBy("track_id", "seq").agg({"zone_id": "min"})
    inside = got.filter("distance = 0").select("track_id", "seq", "zone_id")
    assert inside.exceptAll(hits).count() == hits.exceptAll(inside).count() == 0 < hits.count()
