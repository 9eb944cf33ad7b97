"""Geometry columns of Arrow batches as flat NumPy arrays, and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoweave.functions.edges import Edges


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(int)


class Shapes:
    """The edges of each geometry of a column.

    A ring of one vertex gives one edge of no length.  With ``oriented``,
    shells run counter-clockwise and holes clockwise, whatever their order in
    the column: the surface lies left of its edges.
    """

    def __init__(self, column: pa.Array, dims: tuple[int, ...] = (0, 1, 2), oriented: bool = False):
        parts = pc.struct_field(column, "parts")
        n_parts = _lengths(parts)
        self.known = column.is_valid().to_numpy(zero_copy_only=False)
        self.empty = self.known & (n_parts == 0)
        self.kinds = pc.struct_field(column, "kind")
        flat = parts.flatten()
        dim = pc.struct_field(flat, "dim").to_numpy(zero_copy_only=False)
        rings = pc.struct_field(flat, "rings")
        n_rings = _lengths(rings)
        vertices = rings.flatten()
        size = _lengths(vertices)
        points = vertices.flatten()
        z = (pc.struct_field(points, "x").to_numpy(zero_copy_only=False)
             + 1j * pc.struct_field(points, "y").to_numpy(zero_copy_only=False)).astype(complex)

        ring_of = np.repeat(np.arange(len(size)), size)
        first = np.cumsum(size) - size
        last = np.zeros(len(z), bool)
        last[(first + size - 1)[size > 0]] = True
        part_of_ring = np.repeat(np.arange(len(n_rings)), n_rings)
        start = np.nonzero((~last | (size[ring_of] == 1)) & np.isin(dim[part_of_ring[ring_of]], dims))[0]
        ring = ring_of[start]
        p, q = z[start], z[np.where(last[start], start, start + 1)]
        if oriented:
            u, v = p - z[first[ring]], q - z[first[ring]]
            area = np.bincount(ring, u.real * v.imag - u.imag * v.real, minlength=len(size))
            shell = np.arange(len(size)) == (np.cumsum(n_rings) - n_rings)[part_of_ring]
            turn = ((area < 0) == shell)[ring]
            p, q = np.where(turn, q, p), np.where(turn, p, q)
        height = pc.struct_field(points, "z").to_numpy(zero_copy_only=False).astype(float)
        self.heights = np.stack([height[start], height[np.where(last[start], start, start + 1)]])
        part = part_of_ring[ring]
        self.flat = dim[part] == 2
        row = np.repeat(np.arange(len(n_parts)), n_parts)[part]
        self.bounds = np.searchsorted(row, np.arange(len(n_parts) + 1))
        self.p, self.q, self.part, self.ring = p, q, part, ring

    def edges(self, row: int) -> Edges:
        k = slice(self.bounds[row], self.bounds[row + 1])
        part = self.part[k]
        return Edges(self.p[k], self.q[k], part - part[0] if len(part) else part)

    def all_edges(self) -> Edges:
        """The edges of all rows; those of row k lie between ``bounds`` k and k + 1."""
        return Edges(self.p, self.q, self.part)

    def plain(self, row: int | slice = slice(None)) -> np.ndarray | bool:
        """Whether the geometry is a surface of one part."""
        first, last = self.bounds[:-1][row], self.bounds[1:][row] - 1
        last = np.maximum(last, 0)
        if not len(self.part):
            return first < first
        first = np.minimum(first, len(self.part) - 1)
        return (self.bounds[1:][row] > self.bounds[:-1][row]) & (self.part[first] == self.part[last]) & self.flat[first]

    def surfaces(self, row: int) -> Edges:
        """The edges that bound surfaces."""
        e, k = self.edges(row), self.flat[self.bounds[row]:self.bounds[row + 1]]
        return Edges(e.p[k], e.q[k], e.part[k])

    def heights_of(self, row: int) -> np.ndarray:
        """Heights at the start and at the end of each edge, in the order of the column; NaN where unknown."""
        return self.heights[:, self.bounds[row]:self.bounds[row + 1]]

    def lines(self, row: int) -> np.ndarray:
        """The ring or line that each edge belongs to."""
        return self.ring[self.bounds[row]:self.bounds[row + 1]]


def shape_column(rows: list[tuple[str, list[tuple[int, list[np.ndarray]]]] | None], kind: pa.DataType) -> pa.Array:
    """Column of plan-view geometries, each None or (kind, [(dim, rings)]), in the geometry type ``kind``."""
    def lists(sizes: list[int], values: pa.Array, of: pa.DataType) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, values, type=of)

    def struct(columns: list[pa.Array], of: pa.DataType, mask: pa.Array | None = None) -> pa.Array:
        return pa.StructArray.from_arrays(columns, fields=list(of), mask=mask)

    parts = [part for row in rows if row for part in row[1]]
    rings = [ring for _, part in parts for ring in part]
    z = np.concatenate([np.zeros(0, complex), *rings]) + 0.0
    of_parts = kind.field("parts").type
    of_rings = of_parts.value_type.field("rings").type
    of_points = of_rings.value_type
    points = struct([pa.array(z.real + 0.0), pa.array(z.imag + 0.0), pa.nulls(len(z), pa.float64())], of_points.value_type)
    column = lists([len(r) for r in rings], points, of_points)
    column = lists([len(part) for _, part in parts], column, of_rings)
    column = struct([pa.array([dim for dim, _ in parts], pa.int8()), column], of_parts.value_type)
    column = lists([len(row[1]) if row else 0 for row in rows], column, of_parts)
    return struct([pa.array([row and row[0] for row in rows], pa.string()), pa.array([row and False for row in rows], pa.bool_()),
                   column], kind, pa.array([row is None for row in rows]))
