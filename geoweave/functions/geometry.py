"""The geometry column and the per-row expressions built on it.

A geometry is one struct column::

    struct<kind:string, has_z:boolean,
           parts:array<struct<dim:tinyint,
                              rings:array<array<struct<x:double,y:double,z:double>>>>>>

``dim`` is 0 for a point, 1 for a line and 2 for a surface.  A point is one part
holding one ring of one vertex, a line one part with one ring, a polygon one
part whose ring 0 is the shell and whose later rings are holes, a TIN one part
per triangle and a solid one part per face.  Surface rings repeat their first
vertex.  ``z`` is null in 2D.  An empty geometry has a kind and no parts; it is
not the same as a null geometry.

Everything here returns a Spark ``Column``: the work runs in the executors'
JVMs next to the data, row by row, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOM_DDL = (
    "struct<kind:string,has_z:boolean,parts:array<struct<dim:tinyint,"
    "rings:array<array<struct<x:double,y:double,z:double>>>>>>"
)
VERTEX_DDL = "struct<x:double,y:double,z:double>"
RING_DDL = f"array<{VERTEX_DDL}>"
PART_DDL = f"struct<dim:tinyint,rings:array<{RING_DDL}>>"

VERTEX_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                            T.StructField("z", T.DoubleType())])
PART_TYPE = T.StructType([T.StructField("dim", T.ByteType()),
                          T.StructField("rings", T.ArrayType(T.ArrayType(VERTEX_TYPE)))])
GEOM_TYPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("has_z", T.BooleanType()),
                          T.StructField("parts", T.ArrayType(PART_TYPE))])

# Kinds whose members are stored one part each.
MULTI_KINDS = ("MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON", "GEOMETRYCOLLECTION", "TIN", "SOLID")


def let(fn, **values: Column) -> Column:
    """Evaluate ``values`` once per row and pass them to ``fn`` as one struct.

    Expressions referenced from inside a higher-order function's lambda are
    evaluated again for every element; binding them to a lambda variable
    first makes every later use a field access.
    """
    ctx = F.struct(*[v.alias(k) for k, v in values.items()])
    return F.transform(F.array(ctx), lambda c: fn(c))[0]


def null_geom() -> Column:
    return F.lit(None).cast(GEOM_DDL)


def empty_of(ddl: str) -> Column:
    return F.expr(f"cast(array() as array<{ddl}>)")


def vertex(x, y, z=None) -> Column:
    zc = F.lit(None).cast("double") if z is None else z.cast("double")
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), zc.alias("z"))


def part(dim: int | Column, rings: Column) -> Column:
    d = F.lit(dim) if isinstance(dim, int) else dim
    return F.struct(d.cast("tinyint").alias("dim"), rings.alias("rings"))


def make_geom(kind, has_z, parts: Column) -> Column:
    k = F.lit(kind) if isinstance(kind, str) else kind
    hz = F.lit(has_z) if isinstance(has_z, bool) else has_z
    return F.struct(k.alias("kind"), hz.alias("has_z"), parts.alias("parts"))


def point_geom(x, y, z=None) -> Column:
    has_z = F.lit(False) if z is None else z.isNotNull()
    return make_geom("POINT", has_z, F.array(part(0, F.array(F.array(vertex(x, y, z))))))


def line_geom(ring: Column, has_z) -> Column:
    return make_geom("LINESTRING", has_z, F.array(part(1, F.array(ring))))


def polygon_geom(rings: Column, has_z) -> Column:
    return make_geom("POLYGON", has_z, F.array(part(2, rings)))


# ---------------------------------------------------------------- mapping


def map_vertices(g: Column, fn) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping the structure."""
    mapped = make_geom(
        g["kind"], g["has_z"],
        F.transform(g["parts"], lambda p: part(p["dim"], F.transform(p["rings"], lambda r: F.transform(r, fn)))),
    )
    return F.when(g.isNull(), null_geom()).otherwise(mapped)


def translate(g: Column, dx, dy, dz=None) -> Column:
    """Shift x and y (and z when ``dz`` is given and present) by constants or columns."""
    dz = F.lit(0.0) if dz is None else _col(dz)
    return let(lambda c: map_vertices(c["g"], lambda v: vertex(v["x"] + c["dx"], v["y"] + c["dy"], v["z"] + c["dz"])),
               g=g, dx=_col(dx), dy=_col(dy), dz=dz)


def scale(g: Column, sx, sy) -> Column:
    return let(lambda c: map_vertices(c["g"], lambda v: vertex(v["x"] * c["sx"], v["y"] * c["sy"], v["z"])),
               g=g, sx=_col(sx), sy=_col(sy))


def snap_value(v: Column, grid: float) -> Column:
    """Round to the nearest multiple of ``1/grid``; halves round up (toward +inf)."""
    return F.floor(v * F.lit(grid) + F.lit(0.5)).cast("double") / F.lit(grid)


def snap(g: Column, grid: float = 16777216.0) -> Column:
    return map_vertices(g, lambda v: vertex(snap_value(v["x"], grid), snap_value(v["y"], grid),
                                            F.when(v["z"].isNull(), F.lit(None).cast("double"))
                                            .otherwise(snap_value(v["z"], grid))))


def drop_z(g: Column) -> Column:
    dropped = map_vertices(g, lambda v: vertex(v["x"], v["y"]))
    return F.when(g.isNull(), null_geom()).otherwise(
        make_geom(dropped["kind"], F.lit(False), dropped["parts"]))


def _col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


# ---------------------------------------------------------------- accessors


def vertices(g: Column) -> Column:
    """All vertices in storage order, closing vertices included."""
    return F.flatten(F.transform(g["parts"], lambda p: F.flatten(p["rings"])))


def n_points(g: Column) -> Column:
    """Vertex count, closing vertices included; 0 for null or empty."""
    counted = F.aggregate(g["parts"], F.lit(0).cast("bigint"),
                          lambda acc, p: acc + F.aggregate(p["rings"], F.lit(0).cast("bigint"),
                                                           lambda a, r: a + F.size(r)))
    return F.coalesce(counted, F.lit(0).cast("bigint"))


def n_parts(g: Column) -> Column:
    return F.coalesce(F.size(g["parts"]).cast("bigint"), F.lit(0).cast("bigint"))


def is_empty(g: Column) -> Column:
    return F.size(g["parts"]) == 0


def bbox(g: Column) -> Column:
    vs = vertices(g)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_max(xs).alias("maxx"),
                    F.array_min(ys).alias("miny"), F.array_max(ys).alias("maxy"))


# ---------------------------------------------------------------- measures


def ring_area2(r: Column) -> Column:
    """Twice the signed area of a closed ring (counter-clockwise positive).

    Terms are taken relative to the first vertex, which keeps the products
    small for rings far from the origin.
    """
    n = F.size(r)
    x0, y0 = r[0]["x"], r[0]["y"]
    terms = F.transform(
        F.slice(r, 1, F.greatest(n - 1, F.lit(0))),
        lambda a, i: (a["x"] - x0) * (r[i + 1]["y"] - y0) - (r[i + 1]["x"] - x0) * (a["y"] - y0),
    )
    return F.when(n < 3, F.lit(0.0)).otherwise(F.aggregate(terms, F.lit(0.0), lambda s, t: s + t))


def part_area(p: Column) -> Column:
    """Area of one surface part: shell minus holes, whatever their winding."""
    rings = p["rings"]
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    shell = F.abs(ring_area2(rings[0]))
    hole_sum = F.aggregate(holes, F.lit(0.0), lambda s, r: s + F.abs(ring_area2(r)))
    return F.when(F.size(rings) == 0, F.lit(0.0)).otherwise((shell - hole_sum) / 2.0)


def area(g: Column) -> Column:
    """Planar area of the surface parts (0 for points, lines and empties)."""
    return F.aggregate(F.filter(g["parts"], lambda p: p["dim"] == 2), F.lit(0.0),
                       lambda s, p: s + part_area(p))


def ring_length(r: Column) -> Column:
    n = F.size(r)
    steps = F.transform(F.slice(r, 1, F.greatest(n - 1, F.lit(0))),
                        lambda a, i: F.sqrt((r[i + 1]["x"] - a["x"]) ** 2 + (r[i + 1]["y"] - a["y"]) ** 2))
    return F.aggregate(steps, F.lit(0.0), lambda s, t: s + t)


def length(g: Column) -> Column:
    """Planar length of the line parts."""
    return F.aggregate(F.filter(g["parts"], lambda p: p["dim"] == 1), F.lit(0.0),
                       lambda s, p: s + F.aggregate(p["rings"], F.lit(0.0), lambda a, r: a + ring_length(r)))
