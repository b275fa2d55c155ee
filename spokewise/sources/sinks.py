"""Writing the partitioned trip dataset: append, replace whole days, compact.

Layout: ``<root>/partition_date=YYYY-MM-DD/partition_hour=H/part-*.parquet`` with H
unpadded and timestamps stored as microseconds.

Replacing days relies on Spark's dynamic partition overwrite: each job stages its
files in a private folder and, only when every task has succeeded, swaps the staged
hour partitions into place. A failed or killed write therefore leaves the previous
rows unless it stops within the final swap, and loads of different days can run at the
same time; running a stopped load again completes it. Hours, or whole days, that the new rows
no longer fill are then moved out of the dataset into its hidden folder ``_replaced``,
which readers and table registrations pass over. Delete it when it is no longer wanted.

Merges and compaction take their rows from the dataset itself, so running them again could
not bring back what a stop within the final swap hides. They write the new rows aside first
(``publish``), and the next write to one of those days finishes what was stopped.
"""

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.transforms import keep_days
from spokewise.schema import (
    PARTITION_COLUMNS,
    PARTITION_DATE,
    PARTITION_HOUR,
    STORED_COLUMNS,
    STORED_TRIP_SCHEMA,
)
from spokewise.sources import fs

UNPUBLISHED = "_unpublished"
STAGED = "_staged"
# A partition whose staged rows are to be put in place; without an hour, the whole day.
NOTE = "label string, day date, hour int"
# Shares that rows are dealt to before a write.
SHARES = 600
# Stored bytes for each task of a compaction.
COMPACTION_BYTES = 32 << 20
EPOCH = dt.date(1970, 1, 1)


@dataclass
class ReplaceResult:
    """The (day, hour) partitions a replacement wrote and cleared, and its row count."""

    written: list = field(default_factory=list)
    cleared: list = field(default_factory=list)
    written_rows: int = 0


@dataclass
class Staged:
    """Rows that ``publish`` has written below ``_staged`` under this label."""

    spark: SparkSession
    label: str


def _prepare_session(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def distribute(df: DataFrame, columns=PARTITION_COLUMNS) -> DataFrame:
    """Cluster rows by partition so each (day, hour) gets few files.

    The rebalance hint lets adaptive execution split a hot hour over several tasks and
    merge small ones, instead of sending a whole hour to one task. It starts from many
    shares: one that is too large is split across all of its hours, which would give each of
    them a file per piece.
    """
    shares = max(SHARES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", shares, *columns)


def write_partitioned(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write stored rows under ``root``, one directory per (day, hour) present."""
    _prepare_session(df.sparkSession)
    (
        distribute(df.select(*STORED_COLUMNS))
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def refuse_stream_output(spark: SparkSession, root: str) -> None:
    """Raise if a stream keeps ``root``: readers would not see files that its log lacks."""
    if fs.exists(spark, f"{root}/_spark_metadata"):
        raise ValueError(f"{root} is written by a stream; load into another folder, or read the stream's rows from there")


def set_stale_aside(spark: SparkSession, root: str, stale, filled_days) -> None:
    """Take (day, hour) partitions out of ``root``; days that keep no hour go as one folder."""
    label = uuid.uuid4().hex
    day_folder = lambda day: f"{PARTITION_DATE}={day.isoformat()}"
    folders = {day_folder(d) + (f"/{PARTITION_HOUR}={h}" if d in filled_days else "") for d, h in stale}
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda folder: fs.set_aside(spark, root, folder, label), sorted(folders)))


def publish(rows: DataFrame, root: str, partitions) -> None:
    """Replace partitions by ``rows``, which were computed from the dataset.

    Each partition is (day, hour), or (day, None) for a whole day. ``rows`` come arranged as they
    are to be written. They are written once, below the hidden folder ``_staged`` of ``root``, and
    noted there before the dataset changes; then folders change places. What they replace goes to
    ``_replaced``. One such job may run on a dataset at a time.
    """
    spark = rows.sparkSession
    _prepare_session(spark)
    staged = Staged(spark, uuid.uuid4().hex)
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/{STAGED}/{staged.label}")
    _note_unpublished(spark, root, [(staged.label, day, hour) for day, hour in partitions])
    _publish_staged(staged, root, partitions)


def _note_unpublished(spark: SparkSession, root: str, notes: list) -> None:
    noted = spark.createDataFrame(notes, NOTE)
    noted.coalesce(1).write.mode("overwrite").parquet(f"{root}/{UNPUBLISHED}")


def _publish_staged(staged: Staged, root: str, partitions) -> None:
    _replace_days(staged, root, [day for day, hour in partitions if hour is None])
    _swap(staged, root, [_folder(day, hour) for day, hour in partitions if hour is not None])
    _note_unpublished(staged.spark, root, [])


def _folder(day: dt.date, hour: int | None = None) -> str:
    return f"{PARTITION_DATE}={day.isoformat()}" + ("" if hour is None else f"/{PARTITION_HOUR}={hour}")


def _replace_days(staged: Staged, root: str, days) -> None:
    """Put the staged rows of whole days in place; a day without any is left empty."""
    _swap(staged, root, [_folder(day) for day in days])


def _swap(staged: Staged, root: str, folders) -> None:
    """Let staged folders take the place of those in ``root``; a stopped swap may be repeated."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda f: fs.swap_in(staged.spark, root, f, f"{STAGED}/{staged.label}", staged.label), folders))


def finish_publishing(spark: SparkSession, root: str, days=None) -> None:
    """Complete a stopped ``publish`` if it concerns any of ``days`` (None: all days)."""
    if not fs.exists(spark, f"{root}/{UNPUBLISHED}/_SUCCESS"):
        return
    notes = spark.read.schema(NOTE).parquet(f"{root}/{UNPUBLISHED}").collect()
    if notes and (days is None or {n.day for n in notes} & set(days)):
        _publish_staged(Staged(spark, notes[0].label), root, [(n.day, n.hour) for n in notes])


def _overwrite_partitions(rows: DataFrame, root: str) -> None:
    """Replace the (day, hour) partitions present in ``rows``."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def replace_days(rows: DataFrame, root: str, days=None) -> ReplaceResult:
    """Make each listed day of ``root`` hold exactly ``rows`` of that day.

    ``rows`` are stored rows. With ``days`` given, rows outside them are turned away
    and a listed day without rows ends up empty; with ``days`` None, the days present
    in ``rows`` are replaced. Other days are never touched. The set of written
    partitions is observed during the write itself, so it matches the rows written
    even when the source changes between reads.
    """
    refuse_stream_output(rows.sparkSession, root)
    finish_publishing(rows.sparkSession, root, days)
    return _overwrite_days(rows, root, days)


def _overwrite_days(rows: DataFrame, root: str, days) -> ReplaceResult:
    spark = rows.sparkSession
    _prepare_session(spark)
    day_list = None if days is None else sorted(set(days))
    rows = rows.select(*STORED_COLUMNS)
    if day_list is not None:
        if not day_list:
            return ReplaceResult()
        rows = keep_days(rows, day_list)
    # Observed after the exchange: adaptive execution drops metrics collected below
    # a shuffle that turns out empty. Partitions go as one number each, as adding a struct to the
    # set for every row took a fifth of the write.
    observation = Observation(f"replace-{uuid.uuid4().hex}")
    observed = distribute(rows).observe(
        observation,
        F.collect_set(F.unix_date(PARTITION_DATE) * 24 + F.col(PARTITION_HOUR)).alias("parts"),
        F.count(F.lit(1)).alias("kept"),
    )
    _overwrite_partitions(observed, root)
    metrics = observation.get
    written = sorted((EPOCH + dt.timedelta(days=p // 24), p % 24) for p in metrics["parts"])
    filled_days = {d for d, _ in written}
    present = fs.stored_hours(spark, root, filled_days if day_list is None else day_list)
    stale = sorted(set(present) - set(written))
    set_stale_aside(spark, root, stale, filled_days)
    return ReplaceResult(
        written=written,
        cleared=stale,
        written_rows=int(metrics["kept"] or 0),
    )


def compact_partitions(
    spark: SparkSession,
    root: str,
    max_files: int = 1,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> list:
    """Rewrite every partition holding more than ``max_files`` files into at most that many.

    Partitions outside the date range, or already within the limit, are not read or
    rewritten. The rows of each partition stay exactly the same: they are rehashed
    into ``max_files`` buckets within their own (day, hour), and the rewritten
    partitions replace the old ones only when the whole job has succeeded. Returns the
    (day, hour) partitions rewritten.
    """
    from spokewise.sources.dataset import read_hours

    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    refuse_stream_output(spark, root)
    finish_publishing(spark, root)
    _prepare_session(spark)
    counts = fs.partition_file_counts(spark, root, first, last)
    crowded = [(d, h) for d, h, n in counts if n > max_files]
    if not crowded:
        return []
    within_limit = {d for d, _, n in counts if n <= max_files}
    # A day without any partition to leave alone changes place as one folder.
    partitions = sorted({(d, None) for d, _ in crowded if d not in within_limit}, key=str)
    partitions += [(d, h) for d, h in crowded if d in within_limit]
    rows = read_hours(spark, root, crowded)
    bucket = F.pmod(F.xxhash64(*STORED_COLUMNS), F.lit(max_files))
    # A file is one task's, so Spark may not split tasks here: their number follows the bytes.
    tasks = min(len(crowded) * max_files, 1 + fs.stored_bytes(spark, root, {d for d, _ in crowded}) // COMPACTION_BYTES)
    tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    publish(rows.repartition(tasks, *PARTITION_COLUMNS, bucket), root, partitions)
    return crowded
