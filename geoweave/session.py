"""Spark session settings that the geometry jobs rely on."""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

#: Settings every session running these jobs should carry.  Adaptive query
#: execution coalesces the many small shuffle partitions of per-key results
#: and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Nested higher-order functions need more analyzer passes than the default.
    "spark.sql.analyzer.maxIterations": "1000",
}


def local_session(app: str = "geoweave", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs.

    A cluster job should use the session its platform provides; this helper only
    sets a checkpoint folder when the caller passes one.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("GEOWEAVE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and state.

    Streaming jobs and lineage cuts keep their files here.  It must be set on
    the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError("spark.checkpoint.dir is not set on this session")
    return path


def output_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """Folder of a job's state and outputs, the same in every session.

    It lies in the shared folder that ``spark.checkpoint.dir`` names, else in that
    of the session's checkpoints or its warehouse.  Outputs of another ``source``
    (the folder of the input tables) have another folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.sql.warehouse.dir")
    tag = f"_{hashlib.sha1(source.encode()).hexdigest()[:10]}" if source else ""
    return f"{root.rstrip('/')}/tables/{name}{tag}"


def run_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """A new folder for the output of one run of a job, below its ``output_dir``.

    Results of earlier runs stay readable; ``latest_run`` finds the newest.
    """
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{output_dir(spark, name, source)}/run-{now}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders below ``path`` that start with ``prefix`` and hold a completely written table."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [status.getPath() for status in files.listStatus(folder)]
    return sorted(p.getName() for p in found if p.getName().startswith(prefix) and files.exists(hadoop.Path(p, "_SUCCESS")))


def latest_run(spark: SparkSession, name: str, source: str = "") -> str | None:
    """The folder of a job's newest complete output, or None."""
    path = output_dir(spark, name, source)
    runs = complete_folders(spark, path, "run-")
    return f"{path}/{runs[-1]}" if runs else None


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared checkpoint folder that was never used before."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, also after executors are lost, and what
    came before is not computed twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
