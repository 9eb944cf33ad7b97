"""Fixes and tracks against the fixed table of zones of interest.

The zones table does not grow with the feed.  It is indexed on a square grid
(one row per zone and grid cell its box covers), and both the index and the
zone outlines are shipped to every executor once, after their sizes are
checked against explicit bounds.  Fixes and track segments find candidate
zones with an equi-join on their grid cell, so the feed is never shuffled for
the spatial step and no nested-loop join is planned; the exact inside-or-on
test then runs per zone on whole Arrow batches.  Larger zone tables take the
same plan with a shuffle join on zone_id instead of the broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.functions import vector
from geoweave.functions.edges import Edges, inside_own, level_pairs, meetings_own, split
from geoweave.functions.nearest import Polygons
from geoweave.plans.tracks import CHUNK_MICROS, located_fixes
from geoweave.session import stored
from geoweave.sources.tables import read_table, spread

# Side of the grid cells zones are indexed on (plan-view units).
CELL = 2.0
# Broadcast bounds: index rows, and zone vertices kept in every executor.
MAX_INDEX_ROWS = 2_000_000
MAX_ZONE_VERTICES = 2_000_000


def zone_index(zones: DataFrame, cell: float = CELL) -> DataFrame:
    """(zone_id, cx, cy, zcx0, zcy0): every grid cell a zone's box covers, with its first cell."""
    box = zones.select("zone_id", G.bbox(F.col("geom")).alias("b"))
    cx0, cx1 = F.floor(F.col("b.minx") / cell), F.floor(F.col("b.maxx") / cell)
    cy0, cy1 = F.floor(F.col("b.miny") / cell), F.floor(F.col("b.maxy") / cell)
    return (box.filter(F.col("b.minx").isNotNull())
            .select("zone_id", cx0.alias("zcx0"), cy0.alias("zcy0"),
                    F.explode(F.sequence(cx0, cx1)).alias("cx"), cy0.alias("_cy0"), cy1.alias("_cy1"))
            .select("zone_id", "zcx0", "zcy0", "cx", F.explode(F.sequence("_cy0", "_cy1")).alias("cy")))


def _zone_edges(zones: DataFrame) -> dict | None:
    """zone_id -> (E, 4) edge array, or None when the zones exceed the broadcast bound."""
    sized = zones.select("zone_id", F.size(G.vertices(F.col("geom"))).alias("n")).agg(
        F.count("*").alias("zones"), F.sum("n").alias("vertices")).first()
    if sized["zones"] == 0 or (sized["vertices"] or 0) > MAX_ZONE_VERTICES:
        return None
    out = {}
    for row in zones.select("zone_id", "geom").toLocalIterator():
        out[row["zone_id"]] = _edges_of(row["geom"])
    return out


def _edges_of(g) -> np.ndarray:
    if g is None:
        return np.zeros((0, 4))
    rings = [np.array([(v["x"], v["y"]) for v in r], dtype=float)
             for p in g["parts"] if p["dim"] == 2 for r in p["rings"]]
    return vector.ring_edges(rings)


def _checked_index(zones: DataFrame, cell: float, levels: int = 0) -> DataFrame:
    """The index for cells of this size (``level`` 0), and of twice the size and so on up to ``levels``."""
    index = zone_index(zones, cell).withColumn("level", F.lit(0))
    for level in range(1, levels + 1):
        index = index.unionByName(zone_index(zones, cell * 2 ** level).withColumn("level", F.lit(level)))
    if index.count() <= MAX_INDEX_ROWS:
        return F.broadcast(index)
    return index


def _by_zone(batch: pa.RecordBatch, edges_of_zone, geom_col: str | None):
    """Group batch row numbers by zone_id, with each zone's edge array."""
    groups = defaultdict(list)
    for i, z in enumerate(batch.column("zone_id").to_pylist()):
        groups[z].append(i)
    for z, rows in groups.items():
        if edges_of_zone is not None:
            edges = edges_of_zone.value.get(z)
        else:
            edges = _edges_of(batch.column(geom_col)[rows[0]].as_py())
        yield z, np.asarray(rows), edges


def _attach_geometry(cand: DataFrame, zones: DataFrame, bc) -> tuple[DataFrame, str | None]:
    if bc is not None:
        return cand, None
    return cand.join(zones.select("zone_id", F.col("geom").alias("_zgeom")), "zone_id"), "_zgeom"


def fixes_in_zones(fixes: DataFrame, zones: DataFrame, cell: float = CELL) -> DataFrame:
    """(track_id, seq, zone_id) for every fix inside or on every zone."""
    spark = fixes.sparkSession
    edges = _zone_edges(zones)
    bc = spark.sparkContext.broadcast(edges) if edges is not None else None
    cand = (fixes.select("track_id", "seq", "x", "y",
                         F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"))
            .join(_checked_index(zones, cell), ["cx", "cy"]).select("track_id", "seq", "x", "y", "zone_id"))
    cand, geom_col = _attach_geometry(cand, zones, bc)
    schema = pa.schema([("track_id", pa.int64()), ("seq", pa.int64()), ("zone_id", pa.int64())])

    def run(batches):
        for b in batches:
            px, py = b.column("x").to_numpy(zero_copy_only=False), b.column("y").to_numpy(zero_copy_only=False)
            keep = np.zeros(b.num_rows, dtype=bool)
            for _, rows, e in _by_zone(b, bc, geom_col):
                keep[rows] = vector.points_in_polygon(px[rows], py[rows], e)
            mask = pa.array(keep)
            yield pa.RecordBatch.from_arrays([b.column(c).filter(mask) for c in ("track_id", "seq", "zone_id")],
                                             schema=schema)

    return cand.mapInArrow(run, "track_id bigint, seq bigint, zone_id bigint")


def zone_point_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: distinct located fixes inside or on it, and distinct tracks among them."""
    zones = read_table(spark, base, "zones")
    fixes = located_fixes(read_table(spark, base, "track_points"))
    return counts_per_zone(fixes_in_zones(fixes, zones), zones)


def counts_per_zone(hits: DataFrame, zones: DataFrame) -> DataFrame:
    counts = hits.groupBy("zone_id").agg(F.count("*").alias("fixes"), F.countDistinct("track_id").alias("tracks"))
    return (zones.select("zone_id", "zone_name").join(counts, "zone_id", "left")
            .select("zone_id", "zone_name", F.coalesce("fixes", F.lit(0)).alias("fixes"),
                    F.coalesce("tracks", F.lit(0)).alias("tracks")))


# ---------------------------------------------------------------- track lengths


def track_segments(fixes: DataFrame) -> DataFrame:
    """(track_id, x1, y1, x2, y2): consecutive fixes of each track in (recorded_at, seq) order.

    Segments inside an hour chunk come from a window over (track, chunk); the
    joins between chunks from a window over the small per-chunk summaries, so
    no task sorts a whole hot track.  Both read the fixes from one shuffle by
    chunk, so a chunk is summed up once and not in every task that holds some
    of its fixes.  A track of one fix gives one segment of zero length at that
    fix.
    """
    chunked = fixes.select("track_id", "seq", "recorded_at", "x", "y",
                           F.floor(F.unix_micros("recorded_at") / CHUNK_MICROS).alias("_chunk")).repartition("track_id", "_chunk")
    order = F.struct("recorded_at", "seq")
    w = Window.partitionBy("track_id", "_chunk").orderBy("recorded_at", "seq")
    inner = (chunked.select("track_id", F.lag("x").over(w).alias("x1"), F.lag("y").over(w).alias("y1"),
                            F.col("x").alias("x2"), F.col("y").alias("y2"))
             .filter(F.col("x1").isNotNull()))
    summary = chunked.groupBy("track_id", "_chunk").agg(
        F.min_by(F.struct("x", "y"), order).alias("first"), F.max_by(F.struct("x", "y"), order).alias("last"),
        F.count("*").alias("n"))
    wc = Window.partitionBy("track_id").orderBy("_chunk")
    linked = summary.select("track_id", "first", "n", F.lag("last").over(wc).alias("prev"),
                            F.sum("n").over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                            .alias("track_n"))
    start = F.when(F.col("prev").isNull(), F.col("first")).otherwise(F.col("prev"))
    joins = linked.filter(F.col("prev").isNotNull() | (F.col("track_n") == 1)).select(
        "track_id", start["x"].alias("x1"), start["y"].alias("y1"), F.col("first.x").alias("x2"), F.col("first.y").alias("y2"))
    return inner.unionByName(joins)


def lengths_inside(x1, y1, x2, y2, polygon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each segment inside or on a polygon (all its ring edges), and whether the two meet at all."""
    return lengths_inside_own(x1, y1, x2, y2, [polygon], np.zeros(len(x1), int))


def lengths_inside_own(x1, y1, x2, y2, polygons: list[np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``lengths_inside``, for segments that each have a polygon of their own: number ``own`` of the list.

    All polygons are handled at once, as a batch often has few segments for each.
    """
    segments = Edges(x1 + 1j * y1, x2 + 1j * y2, np.arange(len(x1)))
    px, py, qx, qy = np.concatenate([np.zeros((0, 4)), *polygons]).T
    surfaces = Edges(px + 1j * py, qx + 1j * qy, np.zeros(len(px), int))
    bounds = np.cumsum([0, *map(len, polygons)])
    i, j = level_pairs(segments, surfaces, bounds, own)
    met = meetings_own(segments, surfaces, i, j)
    meets = inside_own(segments.p, surfaces, i, j)
    length = np.where(meets, np.abs(segments.q - segments.p), 0.0)
    # Only segments that meet a boundary are cut.
    crossing, edge = np.unique(met.i, return_inverse=True)
    cut = split(Edges(segments.p[crossing], segments.q[crossing], crossing), edge, met)
    middles = (cut.p + cut.q) / 2
    kept = cut.on | inside_own(middles, surfaces, *level_pairs(Edges(middles, middles, cut.edge), surfaces, bounds, own[crossing[cut.edge]]))
    length[crossing] = np.bincount(cut.edge[kept], np.abs(cut.q - cut.p)[kept], minlength=len(crossing))
    meets[crossing] = True
    return length, meets


def segments_in_zones(segs: DataFrame, zones: DataFrame, cell: float = CELL) -> DataFrame:
    """(zone_id, track_id, length, meets) per segment and candidate zone.

    Segments look for zones in cells about as wide as themselves, so a long one is
    listed in a few cells only.
    """
    spark = segs.sparkSession
    edges = _zone_edges(zones)
    bc = spark.sparkContext.broadcast(edges) if edges is not None else None
    box = G.bbox(F.col("geom"))
    area = zones.select(box.alias("b")).agg(*[f(f"b.{c}").alias(c) for f, c in (
        (F.min, "minx"), (F.min, "miny"), (F.max, "maxx"), (F.max, "maxy"))]).first()
    if area["minx"] is None:
        return spark.createDataFrame([], "zone_id bigint, track_id bigint, length double, meets boolean")
    levels = max(0, math.ceil(math.log2(max(area["maxx"] - area["minx"], area["maxy"] - area["miny"], cell) / cell)))
    (x0, x1), (y0, y1) = [(F.least(f"{c}1", f"{c}2"), F.greatest(f"{c}1", f"{c}2")) for c in "xy"]
    near = segs.filter((x0 <= area["maxx"]) & (x1 >= area["minx"]) & (y0 <= area["maxy"]) & (y1 >= area["miny"]))
    level = F.least(F.lit(levels), F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(x1 - x0, y1 - y0) / cell)))).cast("int")
    c = near.withColumn("level", level).withColumn("side", cell * F.pow(F.lit(2.0), "level"))
    c = c.select("*", F.floor(F.greatest(x0, F.lit(area["minx"])) / F.col("side")).alias("sx0"),
                 F.floor(F.least(x1, F.lit(area["maxx"])) / F.col("side")).alias("sx1"),
                 F.floor(F.greatest(y0, F.lit(area["miny"])) / F.col("side")).alias("sy0"),
                 F.floor(F.least(y1, F.lit(area["maxy"])) / F.col("side")).alias("sy1"))
    c = c.select("*", F.explode(F.sequence("sx0", "sx1")).alias("cx"))
    c = c.select("*", F.explode(F.sequence("sy0", "sy1")).alias("cy"))
    cand = c.join(_checked_index(zones, cell, levels), ["level", "cx", "cy"])
    # A segment and a zone meet in every cell both cover; keep the first such cell only.
    cand = cand.filter((F.col("cx") == F.greatest("sx0", "zcx0")) & (F.col("cy") == F.greatest("sy0", "zcy0")))
    cand = cand.select("zone_id", "track_id", "x1", "y1", "x2", "y2")
    cand, geom_col = _attach_geometry(cand, zones, bc)
    schema = pa.schema([("zone_id", pa.int64()), ("track_id", pa.int64()), ("length", pa.float64()),
                        ("meets", pa.bool_())])

    def run(batches):
        for b in batches:
            cols = [b.column(k).to_numpy(zero_copy_only=False) for k in ("x1", "y1", "x2", "y2")]
            own, polygons = np.zeros(b.num_rows, int), []
            for _, rows, e in _by_zone(b, bc, geom_col):
                own[rows] = len(polygons)
                polygons.append(e)
            length, meets = lengths_inside_own(*cols, polygons, own)
            yield pa.RecordBatch.from_arrays([b.column("zone_id"), b.column("track_id"), pa.array(length),
                                              pa.array(meets)], schema=schema)

    return cand.mapInArrow(run, "zone_id bigint, track_id bigint, length double, meets boolean")


def zone_track_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Length of each track's line inside or on each zone it meets."""
    zones = read_table(spark, base, "zones")
    segs = track_segments(located_fixes(read_table(spark, base, "track_points")))
    parts = segments_in_zones(segs, zones).filter("meets")
    return parts.groupBy("zone_id", "track_id").agg(F.sum("length").alias("length"))


# ---------------------------------------------------------------- nearest zones


def _zone_blocks(zones: DataFrame, most: int) -> Iterator[Polygons]:
    """The zones in blocks of at most ``most`` vertices, or one zone, each ready to be searched."""
    edges, ids, size = [], [], 0
    for row in zones.select("zone_id", "geom").toLocalIterator():
        own = _edges_of(row["geom"])
        if size and size + len(own) > most:
            yield _polygons(edges, ids)
            edges, ids, size = [], [], 0
        edges.append(own)
        ids.append(np.full(len(own), row["zone_id"], np.int64))
        size += len(own)
    if size:
        yield _polygons(edges, ids)


def _polygons(edges: list[np.ndarray], ids: list[np.ndarray]) -> Polygons:
    x1, y1, x2, y2 = np.concatenate(edges).T
    return Polygons(x1 + 1j * y1, x2 + 1j * y2, np.concatenate(ids))


def nearest_of(fixes: DataFrame, zones: DataFrame, most: int = MAX_ZONE_VERTICES) -> DataFrame:
    """(track_id, seq, zone_id, distance): the nearest zone to every fix, the smallest id among equals.

    The distance is 0 in or on a zone; inside a hole it is that to the hole's edge.
    The feed is not shuffled: each worker searches all zones for its own fixes.  If
    the zones have more than ``most`` vertices they come in blocks, and every fix
    carries the nearest so far from one block to the next.  Without zones there are
    no rows.
    """
    found = fixes.select("track_id", "seq", "x", "y", F.lit(None).cast("bigint").alias("zone_id"), F.lit(float("inf")).alias("distance"))
    searched = 0
    for block in _zone_blocks(zones, most):
        sent = fixes.sparkSession.sparkContext.broadcast(block)

        def search(batches, sent=sent):
            for batch in batches:
                x, y, before, least = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y", "zone_id", "distance"))
                ids, distance = sent.value.nearest(x + 1j * y)
                before = np.where(np.isinf(least), np.iinfo(np.int64).max, before).astype(np.int64)
                ids = np.where(distance < least, ids, np.where(distance == least, np.minimum(ids, before), before))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("track_id", "seq", "x", "y")], pa.array(ids),
                                                  pa.array(np.minimum(distance, least))], names=batch.schema.names)

        if searched:
            found = stored(found, "nearest-zones")  # one block at a time in the workers' memory
        found = found.mapInArrow(search, found.schema)
        searched += 1
    return found.filter(F.col("zone_id").isNotNull()).select("track_id", "seq", "zone_id", "distance")


def nearest_zones(spark: SparkSession, base: str) -> DataFrame:
    """The nearest zone to every located fix, with its distance."""
    fixes = located_fixes(read_table(spark, base, "track_points"))
    return nearest_of(spread(fixes), read_table(spark, base, "zones"))
