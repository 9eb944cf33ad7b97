"""Streaming versions of the load, track-line and zone-count jobs.

Each job reads a stored table as a file stream and handles every micro-batch
in ``foreachBatch``.  A batch's output is written to a folder named by its
batch id, replacing that folder, so a batch replayed after a failure or a
restart overwrites its own earlier attempt instead of adding a copy; the
stream's checkpoint (under the session's checkpoint folder) records which
input files are done.  A batch handles its own records only, so its cost does
not grow with the history.  When the stream has caught up, the result table is
built once over all batch folders, with repeats removed by key: records that
arrive twice count once, and late ones take their place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.plans import textio, tracks, zones
from geoweave.session import output_dir
from geoweave.sources.tables import read_table


def table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` under ``base`` read as a stream of its Parquet files.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    schema = read_table(spark, base, name).schema
    # A stream takes a folder or a pattern; this one matches a table stored either way.
    path = f"{base.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _job_dir(spark: SparkSession, name: str, base: str) -> str:
    return output_dir(spark, name, base)


def _read_batches(path: str, empty: DataFrame) -> DataFrame:
    """What the batches have written; ``empty`` if the stream has had none yet."""
    try:
        return empty.sparkSession.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def stream_load_geometry_text(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load geometry text as a stream; rejects go to a quarantine table with a reason."""
    root = out or _job_dir(spark, "stream_geometry_load", base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = textio.parse_text(batch.dropDuplicates(["record_id"]))
        (parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected"))
         .write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/batches/batch={batch_id}"))

    run_batches(table_stream(spark, base, "geometry_text"), handle, f"{root}/checkpoint")
    stored = spark.read.parquet(f"{root}/batches")
    return (stored.filter(F.col("outcome") == "loaded").select(*textio.LOADED_COLS)
            .dropDuplicates(["record_id"]))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records of a streamed load, once each."""
    stored = spark.read.parquet(f"{root}/batches")
    return stored.filter(F.col("outcome") == "rejected").select(*textio.REJECT_COLS).dropDuplicates(["record_id"])


def _keep(table: DataFrame, path: str) -> DataFrame:
    """Store a result table beside those of earlier runs."""
    path = f"{path}/run-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def stream_track_lines(spark: SparkSession, base: str, out: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per-track lines kept current from the position feed read as a stream.

    Each batch stores its located fixes; the table of lines follows from all of them.
    """
    root = out or _job_dir(spark, "stream_track_lines", base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        located = batch.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        located.write.mode("overwrite").parquet(f"{root}/fixes/batch={batch_id}")

    run_batches(table_stream(spark, base, "track_points", files_per_batch), handle, f"{root}/checkpoint")
    fixes = _read_batches(f"{root}/fixes", read_table(spark, base, "track_points").limit(0))
    return _keep(tracks.track_lines(tracks.clean_fixes(fixes)), f"{root}/lines")


def stream_zone_point_counts(spark: SparkSession, base: str, out: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Zone counts of distinct fixes kept current from the feed read as a stream.

    Each batch finds the zones of its own fixes and stores these hits; the
    table of counts follows from all distinct hits.
    """
    root = out or _job_dir(spark, "stream_zone_counts", base)
    zone_table = read_table(spark, base, "zones")

    def handle(batch: DataFrame, batch_id: int) -> None:
        located = batch.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        hits = zones.fixes_in_zones(located.dropDuplicates(["track_id", "seq"]), zone_table)
        hits.write.mode("overwrite").parquet(f"{root}/hits/batch={batch_id}")

    run_batches(table_stream(spark, base, "track_points", files_per_batch), handle, f"{root}/checkpoint")
    hits = _read_batches(f"{root}/hits", spark.createDataFrame([], "track_id bigint, seq bigint, zone_id bigint"))
    counts = zones.counts_per_zone(hits.select("track_id", "seq", "zone_id").distinct(), zone_table)
    return _keep(counts, f"{root}/counts")
