"""Keeping datasets true to the source: repairing stale days, publishing one row per trip.

Both write what they decided to the shared folder first and change the dataset from
there, so a stopped run leaves nothing half judged; running it again completes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.hashes import row_hash
from spokewise.operators import revisions as V
from spokewise.operators.transforms import keep_days, to_stored
from spokewise.plans.loads import full_history_load
from spokewise.plans.reports import source_trips
from spokewise.plans.revisions import SNAPSHOT_AT, _stored_from, snapshot_ctes
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.schema import PARTITION_DATE, STORED_COLUMNS, STORED_TRIP_SCHEMA
from spokewise.sources import fs
from spokewise.sources.dataset import read_days, read_partitioned
from spokewise.sources.sinks import finish_publishing, replace_days, set_stale_aside
from spokewise.sources.trips import read_revisions, read_source, table_path
from spokewise.workspace import new_run_folder

STALE_DAYS_SCHEMA = f"{PARTITION_DATE} date, missing_rows bigint, surplus_rows bigint"


def day_fingerprints(stored: DataFrame) -> DataFrame:
    """Per day, its row count and two sums of row hashes, which do not depend on row order."""
    row = row_hash(STORED_COLUMNS)
    halves = [row.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(row, 32)]
    return stored.groupBy(PARTITION_DATE).agg(
        F.struct(F.count(F.lit(1)), *(F.sum(h) for h in halves)).alias("content")
    )


def stale_days(rows: DataFrame, stored: DataFrame) -> list:
    """Days on which two sets of stored rows have different fingerprints."""
    wanted = day_fingerprints(rows).withColumnRenamed("content", "wanted")
    both = wanted.join(day_fingerprints(stored), PARTITION_DATE, "full_outer")
    return sorted(r[0] for r in both.where(~F.col("wanted").eqNullSafe(F.col("content"))).select(PARTITION_DATE).collect())


def day_differences(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """Per day, the rows that ``stored`` lacks and those it has too many, copies counted.

    Rows are told apart by 128 bits of hash, a third of what whole rows take in the shuffle.
    """
    signed = lambda rows, sign: rows.select(PARTITION_DATE, row_hash(STORED_COLUMNS).alias("_a"), row_hash(STORED_COLUMNS, "b").alias("_b"), F.lit(sign).alias("_sign"))
    differing = signed(wanted, 1).unionByName(signed(stored, -1)).groupBy(PARTITION_DATE, "_a", "_b").agg(F.sum("_sign").alias("_more"))
    return differing.groupBy(PARTITION_DATE).agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("surplus_rows"),
    )


def repair_stale_days(source: DataFrame, root: str) -> DataFrame:
    """Reload the days of ``root`` that do not hold what ``source`` gives; files of other days stay.

    Returns a row per repaired day with the rows it lacked and those it had too many, copies
    counted. All days are compared by fingerprint, and only stale ones row by row. A
    second run finds nothing to repair.
    """
    spark = source.sparkSession
    finish_publishing(spark, root)
    rows = to_stored(source)
    days = stale_days(rows, read_partitioned(spark, root))
    if not days:
        return spark.createDataFrame([], STALE_DAYS_SCHEMA)
    kept = new_run_folder(spark, "repair")
    keep_days(rows, days).write.parquet(kept)
    wanted = spark.read.schema(STORED_TRIP_SCHEMA).parquet(kept)
    found = day_differences(wanted, read_days(spark, root, days))
    # One row per day, taken before the dataset changes.
    report = [tuple(r) for r in found.select(PARTITION_DATE, "missing_rows", "surplus_rows").collect()]
    replace_days(wanted, root, days)
    return spark.createDataFrame(report, STALE_DAYS_SCHEMA)


def judge_trips(stored: DataFrame) -> DataFrame:
    """Per trip id: ``trip``, its stored row if all its rows are equal, else null.

    Rows are equal when the least and the greatest are. Those two are all that a task
    keeps of a trip, however often it is repeated.
    """
    row = F.struct(*STORED_COLUMNS)
    extremes = stored.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return extremes.select("trip_id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("trip"))


def rows_set_aside(stored: DataFrame, judged: DataFrame, folder: str) -> DataFrame:
    """All rows of trips that conflict or lack an id.

    Few trips conflict. Written to ``folder``, their size is known before the join is planned,
    so that the other rows are not shuffled to find theirs.
    """
    judged.where("trip IS NULL").select("trip_id").write.parquet(folder)
    conflicting = stored.sparkSession.read.parquet(folder)
    held = stored.where(F.col("trip_id").isNotNull()).join(conflicting, "trip_id", "left_semi")
    return stored.where(F.col("trip_id").isNull()).unionByName(held)


def publish_clean_trips(stored: DataFrame, root: str, aside: str) -> DataFrame:
    """Make ``root`` hold one row per trip, and ``aside`` all rows of trips that conflict or lack an id.

    No version of a conflicting trip is preferred. Both outputs follow one stored
    judgement of every trip id. Returns the clean dataset.
    """
    spark = stored.sparkSession
    judgement = new_run_folder(spark, "judged-trips")
    judge_trips(stored).write.parquet(f"{judgement}/all")
    judged = spark.read.parquet(f"{judgement}/all")
    rows_set_aside(stored, judged, f"{judgement}/conflicting").write.mode("overwrite").parquet(aside)
    result = replace_days(judged.where("trip IS NOT NULL").select("trip.*"), root)
    left = set(fs.stored_days(spark, root)) - {day for day, _ in result.written}
    set_stale_aside(spark, root, fs.stored_hours(spark, root, left), set())
    return read_partitioned(spark, root)


def repair_stale_days_job(spark: SparkSession, tables_dir: str, at=SNAPSHOT_AT) -> DataFrame:
    """Full history load, then its stale days repaired from the source as it stood at ``at``."""
    raw = read_source(spark, table_path(tables_dir, "bike_trips"))
    revisions = read_revisions(spark, table_path(tables_dir, "trip_revisions"))
    root = new_run_folder(spark, "repaired")
    full_history_load(raw, root)
    return repair_stale_days(V.snapshot_as_of(raw, revisions, at), root)


def publish_clean_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean dataset of all trips in the source, read back."""
    run = new_run_folder(spark, "clean-trips")
    return publish_clean_trips(source_trips(spark, tables_dir), f"{run}/trips", f"{run}/aside")


_ROW = ", ".join(STORED_COLUMNS)

REPAIR_STALE_DAYS_SQL = f"""WITH {snapshot_ctes('latest', SNAPSHOT_AT)},
wanted AS (SELECT {_ROW}, COUNT(*) AS n FROM ({_stored_from('latest')}) GROUP BY ALL),
held AS (SELECT {_ROW}, COUNT(*) AS n FROM ({STORED_TRIPS_SQL}) GROUP BY ALL),
signed AS (SELECT {_ROW}, n FROM wanted UNION ALL SELECT {_ROW}, -n FROM held),
differing AS (SELECT {_ROW}, SUM(n) AS more FROM signed GROUP BY {_ROW})
SELECT partition_date, SUM(greatest(more, 0))::BIGINT AS missing_rows, SUM(greatest(-more, 0))::BIGINT AS surplus_rows
FROM differing GROUP BY partition_date HAVING SUM(abs(more)) > 0"""

PUBLISH_CLEAN_TRIPS_SQL = f"""WITH versions AS (SELECT DISTINCT {_ROW} FROM ({STORED_TRIPS_SQL}))
SELECT {_ROW} FROM versions WHERE trip_id IN (SELECT trip_id FROM versions GROUP BY trip_id HAVING COUNT(*) = 1)"""
