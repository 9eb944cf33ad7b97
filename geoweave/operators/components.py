"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes.  The first links every node's larger
neighbours to the smallest node it knows, the second its smaller ones.  Each
component shrinks to a star around its smallest node in a number of rounds that
grows with the logarithm of its size, so long chains end as surely as dense
groups.  Links are only ever joined and grouped: no component passes through one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every node with a link to another: the smallest node it can reach.

    Links have no direction and may repeat; those with a null end are ignored.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    pairs = stored(links.filter(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while (now := _checksum(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.unionByName(smallest.withColumnRenamed("m", "v")).distinct(), "links")
    members = pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(members.select("component").distinct().select(F.col("component").alias("id"), "component"))


def _checksum(pairs: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.sum(hashed.cast("decimal(20,0)")), F.bit_xor(hashed)).first())
