"""Hull, Delaunay and polygon triangulation laws on random and degenerate inputs."""

from __future__ import annotations

import time
import math
import random

import numpy as np
import pytest
from hypothesis import strategies as st
from geoweave.functions.buffers import buffer
from shapes import CREEPING

GRID = 2.0 ** 24


def _snap(v: float) -> float:
    return round(v * GRID) / GRID


def _star(rng, n, radius=10.0):
    rs = [radius / 2 + rng.random() * radius / 2 for _ in range(n)]
    return [(_snap(rs[i] * math.cos(2 * math.pi * i / n)), _snap(rs[i] * math.sin(2 * math.pi * i / n)))
            for i in range(n)]


def _area(ring):
    return abs(sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1]
                   for i in range(len(ring)))) / 2


def _tri_area(t):
    return _area(list(t))


points = st.lists(st.tuples(st.integers(-64, 64), st.integers(-64, 64)), min_size=1, max_size=40)


def _complex(ring):
    return np.array([complex(*p) for p in ring])


@pytest.mark.parametrize("shift", [0, 4694792.9 + 5638507.01j])
def test_buffer_of_square_matches_chord_drawn_area(shift):
    square = _complex([(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]) + shift
    for ring in (square, square[::-1]):
        area, polygons = buffer([ring])
        assert area == pytest.approx(192.245870, abs=1e-6) and [len(p) for p in polygons] == [1]


@pytest.mark.parametrize("side, left", [(4, 0), (6, 4)])
def test_buffer_shrinks_or_closes_holes(side, left):
    square = _complex([(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)])
    area, polygons = buffer([square, 2 + 2j + square * side / 10])
    assert area == pytest.approx(192.245870 - left, abs=1e-6) and len(polygons[0]) == 1 + (left > 0)


def test_buffer_with_boundaries_that_cross_nearly_in_parallel():
    """A turned copy, whose corners round differently, has a region of the same area."""
    ring = _complex(CREEPING)
    assert buffer([ring])[0] == pytest.approx(buffer([ring * np.exp(0.2j)])[0], abs=1e-7)


def test_buffer_of_many_vertices_is_quick():
    """A jagged polygon of 1,000 vertices takes well under the time that comparing all bands with all others would."""
    rng = np.random.default_rng(3)
    ring = rng.uniform(5, 10, 1000) * np.exp(2j * np.pi * np.arange(1000) / 1000)
    start = time.process_time()
    area, _ = buffer([np.append(ring, ring[0])])
    assert time.process_time() - start < 5 and np.pi * 7 ** 2 < area < np.pi * 12 ** 2
