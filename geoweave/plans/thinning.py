"""Track lines thinned to the vertices that shape them (Douglas-Peucker).

A stretch between two kept vertices is split at its farthest vertex while that lies
more than the tolerance from the straight segment.  Tracks are held in hourly chunks.
Long stretches over several chunks are split in rounds: every chunk names its own
farthest vertex, the farthest of these wins.  What is short or lies within one chunk is
then finished in one go.  No task ever holds all fixes of a long track, only those that
are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.plans.tracks import CHUNK_MICROS, located_fixes
from geoweave.session import stored
from geoweave.sources.tables import read_table

TOLERANCE = 0.05
# Steps of a stretch that is finished in one go: an hour has as many at one fix a second.
SHORT = 3600


def off_segment(z: np.ndarray, a: complex, b: complex) -> np.ndarray:
    """Distance of points from the segment a-b, or from a if both are one."""
    way, off = b - a, z - a
    length2 = abs(way) ** 2
    if length2 == 0:
        return np.abs(off)
    return np.abs(off - np.clip((off * np.conj(way)).real / length2, 0.0, 1.0) * way)


def shaping(z: np.ndarray, tolerance: float) -> list[int]:
    """Vertices between the first and the last that a line keeps, in no order."""
    kept, open_ = [], [(0, len(z) - 1)]
    while open_:
        a, b = open_.pop()
        if b > a + 1:
            off = off_segment(z[a + 1:b], z[a], z[b])
            k = int(off.argmax())
            if off[k] > tolerance:
                kept.append(a + 1 + k)
                open_ += [(a, a + 1 + k), (a + 1 + k, b)]
    return kept


def _chunks(fixes: DataFrame) -> DataFrame:
    """(track_id, chunk, start, x, y): the track's fixes in order, an hour a row; ``start`` counts those before."""
    hour = F.floor(F.unix_micros("recorded_at") / CHUNK_MICROS).alias("hour")
    rows = fixes.select("track_id", hour, F.struct("recorded_at", "seq", "x", "y").alias("fix")).groupBy("track_id", "hour").agg(
        F.array_sort(F.collect_list("fix")).alias("fixes"))
    rows = stored(rows.select("track_id", "hour", F.col("fixes.x").alias("x"), F.col("fixes.y").alias("y")), "track-chunks")
    order = Window.partitionBy("track_id").orderBy("hour")
    places = rows.select("track_id", "hour", F.size("x").alias("n")).select(
        "track_id", "hour", F.row_number().over(order).alias("chunk"), (F.sum("n").over(order) - F.col("n")).alias("start"))
    return stored(rows.join(places, ["track_id", "hour"]).drop("hour"), "track-chunks")


def _farthest(chunks: DataFrame, stretches: DataFrame) -> DataFrame:
    """Each stretch with its farthest inner vertex: ``far`` holds distance, earliest place first, chunk and position."""
    seeking = stretches.withColumn("chunk", F.explode(F.sequence("a_chunk", "b_chunk")))
    pairs = chunks.join(seeking, ["track_id", "chunk"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r, xs, ys in zip(batch.drop_columns(["x", "y"]).to_pylist(), batch.column("x"), batch.column("y")):
                low, high = max(0, r["a"] + 1 - r["start"]), min(len(xs), r["b"] - r["start"])
                if low < high:
                    z = xs.values.to_numpy()[low:high] + 1j * ys.values.to_numpy()[low:high]
                    off = off_segment(z, complex(r["ax"], r["ay"]), complex(r["bx"], r["by"]))
                    k = int(off.argmax())
                    found.append((r["track_id"], r["a"], {"off": float(off[k]), "before": -(r["start"] + low + k), "chunk": r["chunk"],
                                                          "x": z[k].real, "y": z[k].imag}))
            yield pa.RecordBatch.from_pylist([dict(zip(("track_id", "a", "far"), row)) for row in found], schema=arrow)

    fields = "track_id bigint, a bigint, far struct<off: double, before: bigint, chunk: int, x: double, y: double>"
    arrow = pa.schema([("track_id", pa.int64()), ("a", pa.int64()), ("far", pa.struct(
        [("off", pa.float64()), ("before", pa.int64()), ("chunk", pa.int32()), ("x", pa.float64()), ("y", pa.float64())]))])
    best = pairs.select("track_id", "a", "b", "start", "chunk", "ax", "ay", "bx", "by", "x", "y").mapInArrow(measure, fields)
    return stretches.join(best.groupBy("track_id", "a").agg(F.max("far").alias("far")), ["track_id", "a"])


def _finish(chunks: DataFrame, stretches: DataFrame, tolerance: float) -> DataFrame:
    """(track_id, at, x, y): the vertices to keep inside stretches that lie in one chunk or are short."""
    inner = stretches.filter("a_chunk = b_chunk").groupBy("track_id", F.col("a_chunk").alias("chunk")).agg(
        F.collect_list(F.struct("a", "b")).alias("parts"))
    rows = chunks.join(inner, ["track_id", "chunk"]).select("track_id", "start", "x", "y", "parts")
    across = stretches.filter("a_chunk < b_chunk").select("track_id", "a", "b", F.explode(F.sequence("a_chunk", "b_chunk")).alias("chunk"))
    low = F.greatest(F.col("a") - F.col("start"), F.lit(0)).cast("int")
    piece = [F.slice(c, low + 1, (F.col("b") - F.col("start") + 1).cast("int") - low).alias(c) for c in ("x", "y")]
    joined = chunks.join(across, ["track_id", "chunk"]).groupBy("track_id", "a", "b").agg(
        F.array_sort(F.collect_list(F.struct("chunk", *piece))).alias("v"))
    rows = rows.unionByName(joined.select("track_id", F.col("a").alias("start"), F.flatten("v.x").alias("x"), F.flatten("v.y").alias("y"),
                                          F.array(F.struct("a", "b")).alias("parts")))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for track, start, xs, ys, parts in zip(*(batch.column(c) for c in ("track_id", "start", "x", "y", "parts"))):
                z, start = xs.values.to_numpy() + 1j * ys.values.to_numpy(), start.as_py()
                kept = np.array([k + part["a"] - start for part in parts.as_py()
                                 for k in shaping(z[part["a"] - start:part["b"] - start + 1], tolerance)], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), track.as_py())), pa.array(kept + start),
                                                  pa.array(z[kept].real), pa.array(z[kept].imag)], names=["track_id", "at", "x", "y"])

    return rows.mapInArrow(thin, "track_id bigint, at bigint, x double, y double")


def thin_tracks(fixes: DataFrame, tolerance: float = TOLERANCE, short: int = SHORT) -> DataFrame:
    """(track_id, n_points, n_kept, length, geom): the line through each track's fixes, thinned.

    ``fixes`` has distinct (track_id, seq) and no null coordinates.  First and last
    vertices stay; among equally far ones the earliest is kept.  Stretches of up to
    ``short`` steps are finished in one go.
    """
    chunks = _chunks(fixes)
    ends = chunks.groupBy("track_id").agg(
        F.sum(F.size("x")).alias("n_points"), F.max("chunk").alias("b_chunk"),
        # Fixes without a time are in no chunk but count in ``start``: such a track has no vertex at place 0 to begin with.
        F.when(F.min("start") == 0, F.lit(short)).otherwise(0).alias("short"),
        F.min_by(F.struct(F.col("x")[0].alias("x"), F.col("y")[0].alias("y")), "chunk").alias("first"),
        F.max_by(F.struct(F.element_at("x", -1).alias("x"), F.element_at("y", -1).alias("y")), "chunk").alias("last"))
    ends = stored(ends, "track-ends")
    kept = [ends.select("track_id", F.lit(0).cast("bigint").alias("at"), "first.x", "first.y"),
            ends.filter("n_points > 1").select("track_id", (F.col("n_points") - 1).alias("at"), "last.x", "last.y")]
    whole = ends.selectExpr("track_id", "0L a", "n_points - 1 b", "1 a_chunk", "b_chunk", "first.x ax", "first.y ay", "last.x bx", "last.y by",
                            "short").filter("b > a + 1")
    at_once = F.expr("a_chunk = b_chunk or b - a <= short")
    narrow, wide = [whole.filter(at_once)], whole.filter(~at_once)
    seeking = not wide.isEmpty()
    long = stored(chunks.join(wide, "track_id", "left_semi"), "long-tracks") if seeking else None
    while seeking:
        split = stored(_farthest(long, wide).filter(F.col("far.off") > tolerance).withColumn("at", -F.col("far.before")), "track-splits")
        kept.append(split.select("track_id", "at", "far.x", "far.y"))
        halves = split.selectExpr("track_id", "short", """stack(2, a, at, a_chunk, far.chunk, ax, ay, far.x, far.y,
            at, b, far.chunk, b_chunk, far.x, far.y, bx, by) as (a, b, a_chunk, b_chunk, ax, ay, bx, by)""").filter("b > a + 1")
        narrow.append(halves.filter(at_once))
        wide = halves.filter(~at_once)
        seeking = not wide.isEmpty()
    kept.append(_finish(chunks, _all(narrow), tolerance))
    lines = _all(kept).groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("at", "x", "y"))).alias("v"))
    steps = F.transform(F.slice("v", 2, F.greatest(F.size("v") - 1, F.lit(0))),
                        lambda b, k: F.hypot(b["x"] - F.col("v")[k]["x"], b["y"] - F.col("v")[k]["y"]))
    ring = F.transform("v", lambda v: G.vertex(v["x"], v["y"]))
    return lines.join(ends.select("track_id", "n_points"), "track_id").select(
        "track_id", "n_points", F.size("v").cast("bigint").alias("n_kept"),
        F.aggregate(steps, F.lit(0.0), lambda total, step: total + step).alias("length"), G.line_geom(ring, F.lit(False)).alias("geom"))


def _all(tables: list[DataFrame]) -> DataFrame:
    found = tables[0]
    for more in tables[1:]:
        found = found.unionByName(more)
    return found


def simplify_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Every track's line, thinned to within TOLERANCE of the original."""
    return thin_tracks(located_fixes(read_table(spark, base, "track_points")))
