"""Running reports over the trip stream, kept current as rows arrive.

Aggregates run in update mode with no watermark, so late rows still update their
groups; state holds one entry per group (day, hour window, route), bounded by the
calendar or the station network rather than by the number of trips. Every
micro-batch's updated rows are written to their own ``batch_id=N`` folder, replaced
whole if the batch is replayed, and the current answer is the latest row per key. Every
``SNAPSHOT_EVERY`` batches the answer so far is written as a snapshot, so that a read takes
the newest snapshot and the few batches after it, however long the stream has run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.ranking import top_with_ties
from spokewise.operators.transforms import to_stored
from spokewise.plans.reports import ROUTE
from spokewise.schema import PARTITION_DATE, PARTITION_HOUR
from spokewise.sources import fs

SNAPSHOT_EVERY = 50


def trips_per_day_updates(stream: DataFrame) -> DataFrame:
    """Running counted trips per day."""
    return to_stored(stream).groupBy(F.col(PARTITION_DATE).alias("date")).agg(
        F.count("trip_id").alias("trip_count")
    )


def hourly_window_updates(stream: DataFrame) -> DataFrame:
    """Rows and counted trips per UTC clock hour [h, h + 1 hour) of start time."""
    counts = to_stored(stream).groupBy(F.window("start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count("trip_id").alias("trip_count")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "trip_count"
    )


def route_count_updates(stream: DataFrame) -> DataFrame:
    """Running counted trips per directed route (station ids and names as given)."""
    return to_stored(stream).groupBy(*ROUTE).agg(F.count("trip_id").alias("trip_route_count"))


def hour_total_updates(stream: DataFrame) -> DataFrame:
    """Running counted trips per hour of the day."""
    return to_stored(stream).groupBy(F.col(PARTITION_HOUR).alias("hour_of_the_day")).agg(
        F.count("trip_id").alias("total_trip_start_count")
    )


def write_changes(rows: DataFrame, out: str, batch_id: int, keys) -> None:
    """Write a micro-batch's rows to the changelog ``out``, after a snapshot if one is due."""
    spark = rows.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if keys and batch_id and batch_id % SNAPSHOT_EVERY == 0:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        so_far = latest_by_key(spark, out, schema, keys, before=batch_id)
        so_far.write.mode("overwrite").parquet(f"{out}/_snapshots/before={batch_id}")
    rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def start_changelog(
    updates: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "update",
    available_now: bool = True,
    interval: str = "1 minute",
    keys=None,
):
    """Write each micro-batch's output rows to ``out/batch_id=N``; return the query.

    Snapshots need the ``keys`` of the running report.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, out, batch_id, keys)

    writer = updates.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def changelog_folders(spark: SparkSession, out: str, before: int | None = None) -> tuple[list, list]:
    """The newest complete snapshot (or none) and the batches after it, as two lists of paths."""
    number = lambda name: int(name.split("=")[1])
    wanted = lambda n: before is None or n < before
    done = [n for n in map(number, fs.folder_names(spark, f"{out}/_snapshots/before=*")) if wanted(n)]
    done = [n for n in sorted(done)[-2:] if fs.exists(spark, f"{out}/_snapshots/before={n}/_SUCCESS")]
    start = done[-1] if done else 0
    batches = [n for n in map(number, fs.folder_names(spark, f"{out}/batch_id=*")) if n >= start and wanted(n)]
    return [f"{out}/_snapshots/before={n}" for n in done[-1:]], [f"{out}/batch_id={n}" for n in sorted(batches)]


def latest_by_key(spark: SparkSession, out: str, schema: str, keys, before: int | None = None) -> DataFrame:
    """Current answer of a changelog: for each key, its row from the latest batch (below ``before``)."""
    snapshot, batches = changelog_folders(spark, out, before)
    log = spark.createDataFrame([], f"{schema}, batch_id bigint")
    if batches:
        log = spark.read.schema(f"{schema}, batch_id bigint").option("basePath", out).parquet(*batches)
    if snapshot:
        log = log.unionByName(spark.read.schema(schema).parquet(*snapshot).withColumn("batch_id", F.lit(-1).cast("bigint")))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def busiest_hour_now(spark: SparkSession, out: str) -> DataFrame:
    """Hours of the day with the highest running total, ties kept, from a changelog."""
    totals = latest_by_key(spark, out, "hour_of_the_day int, total_trip_start_count bigint", ["hour_of_the_day"])
    return top_with_ties(totals, "total_trip_start_count")
