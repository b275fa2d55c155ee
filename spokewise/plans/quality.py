"""Jobs over the raw source: the load's row-level steps and the data-quality checks.

Each job reads the tables from a folder, runs one operator and returns its result;
jobs that need a stored dataset first write one, with a full history load, into a
fresh folder under the shared folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.ids import lenient_int_sql
from spokewise.operators import quality as Q
from spokewise.operators.transforms import (
    day_filter,
    normalize_ids,
    to_stored,
    unloadable_rows,
    with_partition_columns,
)
from spokewise.plans.loads import DEFAULT_RUN_DATE, full_history_load
from spokewise.plans.reports import partition_inventory, trips_per_day
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.sinks import write_partitioned
from spokewise.sources.trips import read_source, table_path
from spokewise.workspace import ensure_checkpoint_dir, new_run_folder


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, table_path(tables_dir, "bike_trips"))


def _full_load(spark: SparkSession, tables_dir: str, label: str):
    source = _source(spark, tables_dir)
    root = new_run_folder(spark, label)
    full_history_load(source, root)
    return source, root


def quarantine_unloadable(source: DataFrame, folder: str) -> int:
    """Write the rows no day load can pick up (null start time) to ``folder``; return their count."""
    spark = source.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    observation = Observation("quarantined")
    unloadable_rows(source).observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite"
    ).parquet(folder)
    return int(observation.get["rows"])


def audit_load(source: DataFrame, root: str) -> DataFrame:
    """Reconcile source and stored rows per day; raise AuditMismatch if any day differs."""
    spark = source.sparkSession
    ensure_checkpoint_dir(spark)
    audit = Q.load_audit(source, read_partitioned(spark, root)).checkpoint()
    bad = audit.where(F.col("source_rows") != F.col("stored_rows"))
    if bad.limit(1).count():
        sample = [r.asDict() for r in bad.limit(5).collect()]
        raise Q.AuditMismatch(f"stored rows differ from source rows, for example {sample}")
    return audit


def source_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw source read with its declared, checked schema."""
    return _source(spark, tables_dir)


def day_filter_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, offset: int = -1) -> DataFrame:
    """Source rows starting on the day a run date points to."""
    return day_filter(_source(spark, tables_dir), run_date, offset)


def normalize_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with its three text ids converted leniently."""
    return normalize_ids(_source(spark, tables_dir))


def partition_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with its UTC start date and hour added."""
    return with_partition_columns(_source(spark, tables_dir))


def id_conversion_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and id column, present raw ids and those failing conversion."""
    return Q.id_conversion_failures(_source(spark, tables_dir))


def duration_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, missing, non-positive and implausibly long durations among stored trips."""
    return Q.duration_outliers(to_stored(_source(spark, tables_dir)))


def repeated_trip_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows occurring more than once, with their number of copies."""
    return Q.repeated_rows(_source(spark, tables_dir))


def conflicting_trip_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids that appear with differing contents."""
    return Q.conflicting_trip_versions(_source(spark, tables_dir))


def station_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start stations whose id appears under more than one name."""
    return Q.station_name_variants(_source(spark, tables_dir))


def quarantine_unloadable_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a null start time, written to their own folder and read back."""
    folder = new_run_folder(spark, "quarantine")
    quarantine_unloadable(_source(spark, tables_dir), folder)
    return spark.read.schema(_source(spark, tables_dir).schema).parquet(folder)


def partitioned_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows appended to an empty partitioned folder, read back."""
    root = new_run_folder(spark, "append")
    write_partitioned(to_stored(_source(spark, tables_dir)), root)
    return read_partitioned(spark, root)


def daily_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history load, then the per-day reconciliation of source and stored rows."""
    source, root = _full_load(spark, tables_dir, "audit")
    return audit_load(source, root)


def partition_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history load, then every stored partition with its row and trip counts."""
    _, root = _full_load(spark, tables_dir, "inventory")
    return partition_inventory(read_partitioned(spark, root))


def trips_per_day_in_range_job(
    spark: SparkSession, tables_dir: str, first=dt.date(2024, 1, 1), last=dt.date(2024, 1, 31)
) -> DataFrame:
    """Full history load, then trips per day read only from the partitions in a range."""
    _, root = _full_load(spark, tables_dir, "range")
    return trips_per_day(read_partitioned(spark, root, first, last))


_RAW_COLUMNS = """trip_id, subscriber_type, bike_id, bike_type, timezone('UTC', start_time) AS start_time,
       start_station_id, start_station_name, end_station_id, end_station_name, duration_minutes"""

SOURCE_SCAN_SQL = f"SELECT {_RAW_COLUMNS} FROM bike_trips"

DAY_FILTER_SQL = (
    f"SELECT {_RAW_COLUMNS} FROM bike_trips "
    "WHERE CAST(timezone('UTC', start_time) AS DATE) = DATE '2024-04-29'"
)

NORMALIZE_IDS_SQL = f"""SELECT {lenient_int_sql('trip_id')} AS trip_id, subscriber_type,
       {lenient_int_sql('bike_id')} AS bike_id, bike_type, timezone('UTC', start_time) AS start_time,
       start_station_id, start_station_name, {lenient_int_sql('end_station_id')} AS end_station_id,
       end_station_name, duration_minutes
FROM bike_trips"""

PARTITION_COLUMNS_SQL = f"""SELECT {_RAW_COLUMNS},
       CAST(timezone('UTC', start_time) AS DATE) AS partition_date,
       CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS partition_hour
FROM bike_trips"""

QUARANTINE_UNLOADABLE_ROWS_SQL = f"SELECT {_RAW_COLUMNS} FROM bike_trips WHERE start_time IS NULL"

ID_CONVERSION_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(timezone('UTC', start_time) AS DATE) AS partition_date, '{c}' AS column_name,
       COUNT({c}) AS present,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {lenient_int_sql(c)} IS NULL) AS failed
FROM bike_trips WHERE start_time IS NOT NULL GROUP BY 1"""
    for c in ("trip_id", "bike_id", "end_station_id")
)

_ALL = "trip_id, subscriber_type, bike_id, bike_type, start_time, start_station_id, start_station_name, end_station_id, end_station_name, duration_minutes"

REPEATED_TRIP_ROWS_SQL = f"""SELECT trip_id, subscriber_type, bike_id, bike_type,
       timezone('UTC', start_time) AS start_time, start_station_id, start_station_name,
       end_station_id, end_station_name, duration_minutes, COUNT(*) AS copies
FROM bike_trips GROUP BY {_ALL} HAVING COUNT(*) >= 2"""

CONFLICTING_TRIP_VERSIONS_SQL = f"""WITH v AS (
  SELECT {lenient_int_sql('trip_id')} AS cid, COUNT(*) AS n FROM bike_trips
  GROUP BY cid, {_ALL})
SELECT cid AS trip_id, SUM(n)::BIGINT AS row_count, COUNT(*) AS version_count
FROM v WHERE cid IS NOT NULL GROUP BY cid HAVING COUNT(*) >= 2"""

STATION_NAME_VARIANTS_SQL = """WITH p AS (
  SELECT start_station_id, start_station_name, COUNT(*) AS n FROM bike_trips
  WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
  GROUP BY start_station_id, start_station_name)
SELECT start_station_id AS station_id, list_sort(list(start_station_name)) AS names,
       CAST(COUNT(*) AS INTEGER) AS name_count, SUM(n)::BIGINT AS row_count
FROM p GROUP BY start_station_id HAVING COUNT(*) >= 2"""

DAILY_LOAD_AUDIT_SQL = f"""SELECT partition_date, COUNT(*) AS source_rows, COUNT(*) AS stored_rows,
       COUNT(trip_id) AS trip_count, COUNT(*) FILTER (WHERE duration_minutes IS NULL) AS null_duration_rows
FROM ({STORED_TRIPS_SQL}) GROUP BY partition_date"""

PARTITIONED_WRITE_SQL = STORED_TRIPS_SQL

TRIPS_PER_DAY_IN_RANGE_SQL = f"""SELECT partition_date AS date, COUNT(trip_id) AS trip_count
FROM ({STORED_TRIPS_SQL}) WHERE partition_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY partition_date"""

DURATION_OUTLIERS_SQL = f"""SELECT partition_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE duration_minutes IS NULL) AS missing,
       COUNT(*) FILTER (WHERE duration_minutes <= 0) AS non_positive,
       COUNT(*) FILTER (WHERE duration_minutes > 1440) AS over_limit
FROM ({STORED_TRIPS_SQL}) GROUP BY partition_date"""
