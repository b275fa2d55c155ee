"""Loading the trip source into the partitioned dataset.

Every load is one Spark job: select the days from the source (a range on start_time
that reaches the Parquet scan), convert the ids, derive the partition columns, and
replace those days in the dataset. A range backfill, a catch-up and a full history
load differ only in which days they select; none runs one job per day.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date
from spokewise.operators.transforms import select_days, target_day, to_stored
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.sources import fs
from spokewise.sources.catalog import register_table
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.sinks import ReplaceResult, replace_days
from spokewise.sources.trips import read_source, table_path
from spokewise.workspace import new_run_folder

# Run date used when none is given.
DEFAULT_RUN_DATE = "2024-04-30"
# First run date of the daily schedule.
SCHEDULE_START = "2023-12-13"
DAY_OFFSET = -1


def day_range(first: dt.date, last: dt.date) -> list:
    """Every day from ``first`` to ``last`` inclusive; empty when ``first`` is later."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def load_days(source: DataFrame, root: str, days) -> ReplaceResult:
    """Replace the given days of ``root`` with the source's rows of those days, in one job."""
    days = sorted(set(days))
    if not days:
        return ReplaceResult()
    return replace_days(to_stored(select_days(source, days[0], days[-1])), root, days)


def daily_load(source: DataFrame, root: str, run_date=DEFAULT_RUN_DATE, offset: int = DAY_OFFSET) -> ReplaceResult:
    """Load the day ``run_date + offset``; a malformed run date raises before any write."""
    day = target_day(run_date, offset)
    return load_days(source, root, [day])


def range_backfill(source: DataFrame, root: str, first_run, last_run, offset: int = DAY_OFFSET) -> ReplaceResult:
    """Load the days of run dates ``first_run`` to ``last_run`` inclusive, in one job."""
    first = target_day(first_run, offset)
    last = target_day(last_run, offset)
    return load_days(source, root, day_range(first, last))


def missing_days(spark: SparkSession, root: str, first_run, last_run, offset: int = DAY_OFFSET) -> list:
    """Days of the run-date range that ``root`` holds no partition of yet."""
    wanted = day_range(target_day(first_run, offset), target_day(last_run, offset))
    stored = set(fs.stored_days(spark, root))
    return [d for d in wanted if d not in stored]


def catch_up(source: DataFrame, root: str, first_run=SCHEDULE_START, last_run=None, offset: int = DAY_OFFSET) -> ReplaceResult:
    """Load, in one job, the days since ``first_run`` that the dataset does not hold.

    Stored days are read from the dataset's own directories and left alone, so a run
    stopped partway is finished by running it again. ``last_run`` defaults to the day
    after the latest start time in the source. A day without source rows stays
    absent and is tried again next time.
    """
    spark = source.sparkSession
    if last_run is None:
        latest = source.agg(F.max(utc_date("start_time")).alias("day")).first()["day"]
        if latest is None:
            return ReplaceResult()
        last_run = latest - dt.timedelta(days=offset)
    return load_days(source, root, missing_days(spark, root, first_run, last_run, offset))


def full_history_load(source: DataFrame, root: str) -> ReplaceResult:
    """Load every day on which some start time falls, old out-of-span days included."""
    return replace_days(to_stored(source), root)


def load_and_register(source: DataFrame, root: str, table: str, run_date=DEFAULT_RUN_DATE, offset: int = DAY_OFFSET) -> DataFrame:
    """Load the day ``run_date + offset``, then, only if that succeeded, register the table."""
    daily_load(source, root, run_date, offset)
    return register_table(source.sparkSession, table, root)


def concurrent_daily_loads(source: DataFrame, root: str, run_dates, offset: int = DAY_OFFSET, max_parallel: int = 5) -> list:
    """Run the daily loads of distinct run dates at the same time against one dataset.

    Each load is its own Spark job with its own staging folder; Spark schedules their
    tasks side by side. Loads of the same day are refused.
    """
    days = [target_day(r, offset) for r in run_dates]
    if len(set(days)) != len(days):
        raise ValueError("concurrent loads of the same day are not supported")
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(days)))) as pool:
        return list(pool.map(lambda r: daily_load(source, root, r, offset), run_dates))


# Jobs over a folder of source tables. Each writes a fresh dataset under the shared
# folder and returns it read back.

def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, table_path(tables_dir, "bike_trips"))


def daily_load_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Daily load of the day before ``run_date`` into an empty dataset, read back."""
    root = new_run_folder(spark, "daily-load")
    daily_load(_source(spark, tables_dir), root, run_date)
    return read_partitioned(spark, root)


def range_backfill_job(spark: SparkSession, tables_dir: str, first_run="2024-05-01", last_run="2024-05-03") -> DataFrame:
    """Backfill of a run-date range into an empty dataset, read back."""
    root = new_run_folder(spark, "backfill")
    range_backfill(_source(spark, tables_dir), root, first_run, last_run)
    return read_partitioned(spark, root)


def full_history_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history load into an empty dataset, read back."""
    root = new_run_folder(spark, "full-history")
    full_history_load(_source(spark, tables_dir), root)
    return read_partitioned(spark, root)


def concurrent_day_loads_job(
    spark: SparkSession,
    tables_dir: str,
    run_dates=("2024-01-02", "2024-01-03", "2024-02-29", "2024-04-30", "2024-05-01"),
) -> DataFrame:
    """Concurrent daily loads of several run dates into one empty dataset, read back."""
    root = new_run_folder(spark, "concurrent")
    concurrent_daily_loads(_source(spark, tables_dir), root, list(run_dates))
    return read_partitioned(spark, root)


def register_table_job(spark: SparkSession, tables_dir: str, table: str = "bike_trips_stored") -> DataFrame:
    """Full history load, then registration; the trips read by table name."""
    root = new_run_folder(spark, "registered")
    full_history_load(_source(spark, tables_dir), root)
    return register_table(spark, table, root)


def partition_scan_job(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Full history load, then the dataset read by path within an optional date range."""
    root = new_run_folder(spark, "scan")
    full_history_load(_source(spark, tables_dir), root)
    return read_partitioned(spark, root, first, last)


_STORED = f"SELECT * FROM ({STORED_TRIPS_SQL})"

DAILY_LOAD_SQL = _STORED + " WHERE partition_date = DATE '2024-04-29'"
RANGE_BACKFILL_SQL = _STORED + " WHERE partition_date BETWEEN DATE '2024-04-30' AND DATE '2024-05-02'"
FULL_HISTORY_LOAD_SQL = STORED_TRIPS_SQL
CONCURRENT_DAY_LOADS_SQL = _STORED + (
    " WHERE partition_date IN (DATE '2024-01-01', DATE '2024-01-02', DATE '2024-02-28',"
    " DATE '2024-04-29', DATE '2024-04-30')"
)
REGISTER_TABLE_SQL = STORED_TRIPS_SQL
PARTITION_SCAN_SQL = STORED_TRIPS_SQL
