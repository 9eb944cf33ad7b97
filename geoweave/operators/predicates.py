"""Intersection tests over pair tables, in plan view or in space.

Both geometries of a pair sit on one row, so each test is a projection of that
row: no join and no shuffle of geometry.  The only shuffle is the final
one-row-per-pair_id step on the small result, which also removes stored copies.
All signs are exact, whatever the size of the coordinates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from geoweave.functions.edges import meet, meet_in_space
from geoweave.functions.shape_arrays import Shapes
from geoweave.sources.tables import first_per_key, spread

PLAN = "plan"
LINES_3D = "lines_3d"
SOLIDS_3D = "solids_3d"

# Recipes of the pair table whose intersection is tested in space.
SPATIAL_RECIPES = {"ls_ls_3d": LINES_3D, "poly_poly_3d": SOLIDS_3D}


@arrow_udf(BooleanType())
def _hit(first: pa.Array, second: pa.Array, mode: pa.Array) -> pa.Array:
    a, b = Shapes(first), Shapes(second)

    def test(k: int, how: str) -> bool | None:
        if not (a.known[k] and b.known[k]):
            return None
        if a.empty[k] or b.empty[k]:
            return False
        za, zb = a.heights_of(k), b.heights_of(k)
        if how == LINES_3D:
            return meet_in_space(a.edges(k), za, b.edges(k), zb)
        if how == SOLIDS_3D and not (za.min() <= zb.max() and zb.min() <= za.max()):
            return False
        return meet(a.edges(k), b.edges(k), a.surfaces(k), b.surfaces(k))

    return pa.array([test(k, how) for k, how in enumerate(mode.to_pylist())], pa.bool_())


def with_hit(df: DataFrame, g1: str, g2: str, mode: str | Column = PLAN, out: str = "hit") -> DataFrame:
    """Add boolean ``out``: whether geometries ``g1`` and ``g2`` share a point.

    ``mode`` is PLAN (x, y), LINES_3D or SOLIDS_3D (vertical prisms: z ranges
    meet and footprints meet), or a column holding one of those per row.
    Null when either geometry is null, false when either is empty.
    """
    return df.withColumn(out, _hit(F.col(g1), F.col(g2), F.lit(mode)))


def mode_of_recipe(recipe: Column) -> Column:
    m = F.lit(PLAN)
    for name, mode in SPATIAL_RECIPES.items():
        m = F.when(recipe == name, F.lit(mode)).otherwise(m)
    return m


def pair_flags(pairs: DataFrame, mode: str | Column = PLAN) -> DataFrame:
    """One row per pair_id: (pair_id, hit)."""
    hits = with_hit(spread(pairs.select("pair_id", "geom1", "geom2")), "geom1", "geom2", mode).select("pair_id", "hit")
    return first_per_key(hits, "pair_id", ["hit"])


def hit_counts_by(pairs: DataFrame, keys: list[str], mode: str | Column = PLAN, with_nulls: bool = False) -> DataFrame:
    """Count distinct pairs and hits per group of ``keys``.

    Copies of a pair_id collapse in a first aggregate keyed by pair_id that
    carries only the small flag; the group totals follow as a second,
    map-side-combined aggregate.
    """
    base = spread(pairs.select("pair_id", *keys, "geom1", "geom2"))
    flagged = with_hit(base, "geom1", "geom2", mode).select(
        "pair_id", *keys, "hit", (F.col("geom1").isNull() | F.col("geom2").isNull()).alias("_null"))
    per_pair = first_per_key(flagged, "pair_id", [*keys, "hit", "_null"])
    aggs = [F.count("*").alias("pairs"), F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("hits")]
    if with_nulls:
        aggs.append(F.count_if(F.col("_null")).alias("nulls"))
    return per_pair.groupBy(*keys).agg(*aggs)
