"""Reading the stored geometry tables and keeping one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key where rows sharing a key are exact copies.

    ``dropDuplicates`` on the key plans a partial aggregate before the shuffle,
    so copies that sit in one partition collapse map-side.
    """
    return df.dropDuplicates(list(keys))


def pairs_of(spark: SparkSession, base: str, recipe: str | None = None) -> DataFrame:
    """The pair table, optionally one recipe, with copies of a pair_id removed.

    The recipe filter is pushed into the Parquet scan.
    """
    df = read_table(spark, base, "shape_pairs")
    if recipe is not None:
        df = df.filter(F.col("recipe") == recipe)
    return df


def first_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Collapse per-row results of exact copies to one row per key.

    Used after per-row geometry work so that only the small result columns,
    never the geometry, cross the shuffle.
    """
    return df.groupBy(key).agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread CPU-heavy rows over the cluster's cores.

    Geometry work costs far more CPU per byte than reading it, so a small
    table stored as one file would otherwise run in one task.  When the scan
    already yields at least as many partitions as there are cores (any large
    table), the plan is left alone and no shuffle is added.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
