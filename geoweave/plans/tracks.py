"""Jobs over the position-fix feed (``track_points``).

The feed repeats fixes, delivers some late, and one track may hold a large
share of all rows.  Every per-track job therefore pre-aggregates before the
per-track shuffle: lines are built from time-bucketed chunks sorted in
parallel, and distinct positions are removed by a shuffle keyed on the
position itself, so the hot track spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.session import run_dir
from geoweave.sources.tables import read_table

# Width of the time buckets a track's line is assembled from (microseconds).
CHUNK_MICROS = 3600 * 1_000_000


# Reference SQL for dedupe_track_points: rows sharing (track_id, seq) are exact copies.
DEDUPE_TRACK_POINTS_SQL = "SELECT DISTINCT * FROM track_points"


def clean_fixes(df: DataFrame) -> DataFrame:
    """One row per (track_id, seq); stored copies removed."""
    return df.dropDuplicates(["track_id", "seq"])


def dedupe_track_points(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The feed with one row per fix, values as stored.

    The cleaned table is written to ``out``, replacing an earlier one, and read back.
    """
    cleaned = clean_fixes(read_table(spark, base, "track_points"))
    out = out or run_dir(spark, "track_points_clean", base)
    cleaned.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def located_fixes(df: DataFrame) -> DataFrame:
    """Distinct fixes that carry both x and y."""
    return clean_fixes(df).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def build_points(spark: SparkSession, base: str) -> DataFrame:
    """One POINT per located fix; has_z when z is present."""
    df = located_fixes(read_table(spark, base, "track_points"))
    return df.select("track_id", "seq", G.point_geom(F.col("x"), F.col("y"), F.col("z")).alias("geom"))


def _step(a: Column, b: Column) -> Column:
    return F.sqrt((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2)


def track_lines(fixes: DataFrame) -> DataFrame:
    """Lines per track from located fixes ordered by (recorded_at, seq).

    Each (track, hour) chunk is sorted and measured on its own; the per-track
    step only orders the chunks and adds the joins between them.
    """
    chunked = fixes.withColumn("_chunk", F.floor(F.unix_micros("recorded_at") / CHUNK_MICROS))
    chunks = (chunked.groupBy("track_id", "_chunk")
              .agg(F.array_sort(F.collect_list(F.struct("recorded_at", "seq", "x", "y", "z"))).alias("pts"),
                   F.min(F.col("z").isNotNull()).alias("all_z")))
    chunks = chunks.select(
        "track_id", "_chunk", "all_z", "pts",
        F.aggregate(F.transform(F.slice("pts", 2, F.greatest(F.size("pts") - 1, F.lit(0))),
                                lambda b, i: _step(F.col("pts")[i], b)),
                    F.lit(0.0), lambda s, t: s + t).alias("inner_len"))
    per_track = (chunks.groupBy("track_id")
                 .agg(F.array_sort(F.collect_list(F.struct("_chunk", "pts", "inner_len"))).alias("cs"),
                      F.min("all_z").alias("all_z")))

    def build(c):
        cs = c["cs"]
        pts = F.flatten(F.transform(cs, lambda ch: ch["pts"]))
        joins = F.aggregate(F.transform(F.slice(cs, 2, F.greatest(F.size(cs) - 1, F.lit(0))),
                                        lambda ch, i: _step(F.element_at(cs[i]["pts"], -1), ch["pts"][0])),
                            F.lit(0.0), lambda s, t: s + t)
        inner = F.aggregate(cs, F.lit(0.0), lambda s, ch: s + ch["inner_len"])
        ring = F.transform(pts, lambda p: G.vertex(p["x"], p["y"], F.when(c["all_z"], p["z"])))
        return F.struct(F.size(pts).cast("bigint").alias("n_points"), (inner + joins).alias("length"),
                        G.line_geom(ring, c["all_z"]).alias("geom"))

    built = per_track.select("track_id", G.let(build, cs=F.col("cs"), all_z=F.col("all_z")).alias("t"))
    return built.select("track_id", "t.n_points", "t.length", "t.geom")


def build_track_lines(spark: SparkSession, base: str) -> DataFrame:
    """One LINESTRING per track through its fixes in recorded order."""
    return track_lines(located_fixes(read_table(spark, base, "track_points")))


def distinct_positions(fixes: DataFrame) -> DataFrame:
    """Distinct (track_id, x, y); the shuffle is keyed by position, not track."""
    return fixes.select("track_id", "x", "y").dropDuplicates(["track_id", "x", "y"])


def collect_points(spark: SparkSession, base: str) -> DataFrame:
    """One 2D MULTIPOINT per track of its distinct positions, ordered by x, y."""
    pos = distinct_positions(located_fixes(read_table(spark, base, "track_points")))
    per_track = pos.groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("x", "y"))).alias("xy"))
    parts = F.transform(F.col("xy"), lambda p: G.part(0, F.array(F.array(G.vertex(p["x"], p["y"])))))
    return per_track.select("track_id", F.size("xy").cast("bigint").alias("n_points"),
                            G.make_geom("MULTIPOINT", False, parts).alias("geom"))
