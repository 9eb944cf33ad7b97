"""Thinned tracks against a plain recursion over whole lines."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from geoweave.plans import thinning, tracks

FIXES = "track_id bigint, seq bigint, recorded_at timestamp, x double, y double"


def plain(z, tolerance):
    """Kept places of a line, by recursion."""
    if len(z) < 3:
        return list(range(len(z)))
    off = thinning.off_segment(z[1:-1], z[0], z[-1])
    k = int(off.argmax()) + 1
    if off[k - 1] <= tolerance:
        return [0, len(z) - 1]
    return plain(z[:k + 1], tolerance)[:-1] + [k + p for p in plain(z[k:], tolerance)]


def rows_of(track, z, minutes):
    start = dt.datetime(2026, 3, 1)
    return [(track, k, start + dt.timedelta(minutes=minutes * k), v.real, v.imag) for k, v in enumerate(z.tolist())]


@pytest.mark.parametrize("short", [0, 40, thinning.SHORT])
def test_tracks_over_many_chunks_match_recursion(spark, short):
    """One track over 100 hours, others in one or a few; repeats, a closed loop, ties and single fixes among them."""
    rng = np.random.default_rng(1)
    lines = {1: np.cumsum(rng.normal(0, 0.1, 3000) + 1j * rng.normal(0, 0.1, 3000)), 2: np.exp(1j * np.linspace(0, 2 * np.pi, 400)),
             3: np.array([0j]), 4: np.array([1j, 1j]), 5: np.array([0, 1 + 1j, 2 + 1j, 3 + 1j, 4 + 0j]), 6: np.full(300, 2 + 2j),
             7: np.round(np.cumsum(rng.normal(0, 1, 500) + 1j * rng.normal(0, 1, 500)))}
    minutes = {1: 2, 2: 10, 7: 3}
    df = spark.createDataFrame([r for t, z in lines.items() for r in rows_of(t, z, minutes.get(t, 60))],
                               FIXES).repartition(4)
    got = {r["track_id"]: r for r in thinning.thin_tracks(df, short=short).collect()}
    assert set(got) == set(lines)
    for track, z in lines.items():
        expected = z[plain(z, 0.05)]
        row = got[track]
        found = np.array([v["x"] + 1j * v["y"] for v in row["geom"]["parts"][0]["rings"][0]])
        assert found.tolist() == expected.tolist() and (row["n_points"], row["n_kept"]) == (len(z), len(expected))
        assert row["length"] == pytest.approx(np.abs(np.diff(expected)).sum())


def test_short_tracks_over_several_hours_take_no_rounds(spark, monkeypatch):
    rng = np.random.default_rng(2)
    lines = {t: np.cumsum(rng.normal(0, 1, 30) + 1j * rng.normal(0, 1, 30)) for t in range(5)}
    df = spark.createDataFrame([r for t, z in lines.items() for r in rows_of(t, z, 25)], FIXES).repartition(4)
    monkeypatch.setattr(thinning, "_farthest", None)
    got = {r["track_id"]: r["n_kept"] for r in thinning.thin_tracks(df).collect()}
    assert got == {t: len(plain(z, 0.05)) for t, z in lines.items()}


def test_fixes_without_time_or_track_count_the_same_in_rounds_and_in_one_go(spark):
    """Fixes without a time or a track are left out of the lines."""
    z = np.cumsum(np.exp(1j * np.arange(12) ** 2))
    rows = [(t, k, None if k in untimed else at, x, y) for t, untimed in ((1, ()), (2, (0, 1)), (3, (5,)), (4, range(12)), (None, ()), (5, range(11)), (6, range(10)))
            for _, k, at, x, y in rows_of(t, z, 25)]
    df = spark.createDataFrame(rows, FIXES).repartition(3)
    in_rounds, in_one_go = (sorted(map(str, thinning.thin_tracks(df, short=n).collect())) for n in (0, thinning.SHORT))
    assert in_rounds == in_one_go
    points = {r["track_id"]: r["n_points"] for r in thinning.thin_tracks(df).collect()}
    assert points == {1: 12, 2: 10, 3: 11, 5: 1, 6: 2}
    assert thinning.thin_tracks(df.limit(0)).count() == 0


def test_stored_tracks_stay_within_reach_and_thinning_again_changes_nothing(spark, data_dir):
    got = {r["track_id"]: r for r in thinning.simplify_tracks(spark, data_dir).collect()}
    lines = {r["track_id"]: r for r in tracks.build_track_lines(spark, data_dir).collect()}
    assert set(got) == set(lines)
    for track, line in lines.items():
        z, thin = (np.array([v["x"] + 1j * v["y"] for v in r["geom"]["parts"][0]["rings"][0]]) for r in (line, got[track]))
        assert thin.tolist() == z[plain(z, thinning.TOLERANCE)].tolist() and got[track]["n_points"] == line["n_points"]
        assert plain(thin, thinning.TOLERANCE) == list(range(len(thin)))
