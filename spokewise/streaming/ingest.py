"""Streaming ingest of the trip source and streaming revision merges.

The trip source is read as a file stream in file order (arrival order). Ingest
writes each micro-batch to a landing folder of its own and then moves its files into
their (date, hour) partitions. A batch that is repeated after a stop moves only the files
that had not arrived yet, so every row arrives exactly once, and streams and batch loads
share one dataset. No watermark is set, so a row arriving weeks after its day still lands
in that day. Rows without a start time go to a separate quarantine sink. Pause the stream
while a day is reloaded, merged or compacted: those replace whole partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import revisions as V
from spokewise.operators.transforms import to_stored, unloadable_rows
from spokewise.plans.revisions import apply_latest_revisions
from spokewise.schema import RAW_TRIP_SCHEMA, REVISION_SCHEMA
from spokewise.sources import fs
from spokewise.sources.sinks import refuse_stream_output, write_partitioned
from spokewise.streaming.running import latest_by_key, write_changes

# What is remembered of the revision last applied to each trip.
APPLIED = f"{V.CID} bigint, revised_at timestamp, revision_id bigint"


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jpath, jfs = fs._path(spark, path)
    if jfs.exists(jpath) and jfs.getFileStatus(jpath).isFile():
        # A file source streams folders: watch the file's folder for that name.
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw trip source at ``path`` (a file, folder or glob) as a stream."""
    return _file_stream(spark, path, RAW_TRIP_SCHEMA, max_files_per_trigger)


def revision_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip revisions at ``path`` as a stream, in file order (publication order)."""
    return _file_stream(spark, path, REVISION_SCHEMA, max_files_per_trigger)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_partitioned_ingest(
    stream: DataFrame,
    root: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list:
    """Start the ingest: stored rows to ``root``, null-start rows to ``quarantine``.

    Returns the two running queries; ``checkpoint`` holds their progress, so a
    restart with the same folders resumes without loss or duplicates. It also holds the
    landing folder, so it must be on the dataset's file system.
    """
    spark = stream.sparkSession
    refuse_stream_output(spark, root)

    def append(batch: DataFrame, batch_id: int) -> None:
        landing = f"{checkpoint}/landing/batch_id={batch_id}"
        if not fs.exists(spark, f"{landing}/_SUCCESS"):
            write_partitioned(batch, landing, mode="overwrite")
        fs.move_partitions(spark, landing, root)

    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    writer = to_stored(stream).writeStream.foreachBatch(append).option("checkpointLocation", f"{checkpoint}/stored")
    stored = _trigger(writer, available_now, interval).start()
    held = _trigger(
        unloadable_rows(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
        interval,
    ).start(quarantine)
    return [stored, held]


def start_revision_merge(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Start merging each micro-batch of revisions into the dataset at ``root``.

    Each batch replaces the stored rows of its ids by their latest revision and rewrites
    only the days that change. The revision last applied to each id is remembered beside
    the checkpoint, so an older one that comes in a later batch changes nothing, and a
    batch replayed after a failure gives the same rows again.
    """
    spark = stream.sparkSession
    applied = f"{checkpoint}/applied"

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = V.keyed(batch).where(F.col(V.CID).isNotNull())
        known = latest_by_key(spark, applied, APPLIED, [V.CID], before=batch_id).withColumnsRenamed(
            {"revised_at": "_at", "revision_id": "_id"}
        )
        newer = F.struct("revised_at", "revision_id") > F.struct("_at", "_id")
        keyed = keyed.join(known, V.CID, "left").where(F.col("_at").isNull() | newer).drop("_at", "_id")
        apply_latest_revisions(spark, root, keyed)
        last = F.max(F.struct("revised_at", "revision_id")).alias("last")
        write_changes(keyed.groupBy(V.CID).agg(last).select(V.CID, "last.*"), applied, batch_id, [V.CID])

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
