"""Streaming jobs over a folder of source tables, each run to completion.

Each job streams the table file with an available-now trigger, so it processes
everything present and stops; outputs and checkpoints live in a fresh folder under
the shared folder. Running the same query again with the same folders resumes from
its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans.loads import full_history_load
from spokewise.plans.revisions import _stored_from, snapshot_ctes
from spokewise.plans.reports import BUSIEST_HOUR_SQL, TRIPS_PER_DAY_SQL
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.trips import read_source, table_path
from spokewise.streaming import ingest, running, stock
from spokewise.workspace import new_run_folder


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def streaming_partitioned_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trip source into a partitioned dataset; the dataset read back."""
    run = new_run_folder(spark, "stream-ingest")
    stream = ingest.trip_stream(spark, table_path(tables_dir, "bike_trips"))
    _run(ingest.start_partitioned_ingest(stream, f"{run}/trips", f"{run}/quarantine", f"{run}/checkpoint"))
    return read_partitioned(spark, f"{run}/trips")


def _changelog_job(spark: SparkSession, tables_dir: str, label: str, build, keys):
    run = new_run_folder(spark, label)
    stream = ingest.trip_stream(spark, table_path(tables_dir, "bike_trips"))
    _run([running.start_changelog(build(stream), f"{run}/out", f"{run}/checkpoint", keys=keys)])
    return f"{run}/out"


def streaming_trips_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trips per day over the trip stream, as it stands at the end."""
    out = _changelog_job(spark, tables_dir, "stream-daily", running.trips_per_day_updates, ["date"])
    return running.latest_by_key(spark, out, "date date, trip_count bigint", ["date"])


def streaming_hourly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and trips per one-hour event-time window over the trip stream."""
    keys = ["window_start", "window_end"]
    out = _changelog_job(spark, tables_dir, "stream-hourly", running.hourly_window_updates, keys)
    schema = "window_start timestamp, window_end timestamp, row_count bigint, trip_count bigint"
    return running.latest_by_key(spark, out, schema, keys)


def streaming_route_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running trips per directed route over the trip stream."""
    keys = ["start_station_id", "start_station_name", "end_station_id", "end_station_name"]
    out = _changelog_job(spark, tables_dir, "stream-routes", running.route_count_updates, keys)
    schema = (
        "start_station_id bigint, start_station_name string, end_station_id bigint, "
        "end_station_name string, trip_route_count bigint"
    )
    return running.latest_by_key(spark, out, schema, keys)


def streaming_busiest_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour of the day, ties kept, maintained over the trip stream."""
    out = _changelog_job(spark, tables_dir, "stream-busiest", running.hour_total_updates, ["hour_of_the_day"])
    return running.busiest_hour_now(spark, out)


def streaming_station_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes standing at each station once the whole trip stream has been read."""
    out = _changelog_job(spark, tables_dir, "stream-stock", stock.latest_trip_updates, ["bike_id"])
    return stock.station_stock_now(spark, out)


def streaming_revision_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history load, then the revision stream merged into it; the dataset read back."""
    run = new_run_folder(spark, "stream-merge")
    root = f"{run}/trips"
    full_history_load(read_source(spark, table_path(tables_dir, "bike_trips")), root)
    stream = ingest.revision_stream(spark, table_path(tables_dir, "trip_revisions"))
    _run([ingest.start_revision_merge(stream, root, f"{run}/checkpoint")])
    return read_partitioned(spark, root)


STREAMING_PARTITIONED_INGEST_SQL = STORED_TRIPS_SQL
STREAMING_TRIPS_PER_DAY_SQL = TRIPS_PER_DAY_SQL
STREAMING_BUSIEST_HOUR_SQL = BUSIEST_HOUR_SQL

STREAMING_HOURLY_COUNTS_SQL = f"""WITH stored AS ({STORED_TRIPS_SQL})
SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS row_count, COUNT(trip_id) AS trip_count
FROM stored GROUP BY 1, 2"""

STREAMING_ROUTE_COUNTS_SQL = f"""WITH stored AS ({STORED_TRIPS_SQL})
SELECT start_station_id, start_station_name, end_station_id, end_station_name,
       COUNT(trip_id) AS trip_route_count
FROM stored GROUP BY start_station_id, start_station_name, end_station_id, end_station_name"""

STREAMING_STATION_STOCK_SQL = f"""WITH stored AS ({STORED_TRIPS_SQL}),
latest AS (
  SELECT * FROM stored WHERE bike_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY bike_id ORDER BY start_time DESC, trip_id DESC NULLS LAST,
                 end_station_id DESC NULLS LAST, duration_minutes DESC NULLS LAST) = 1)
SELECT end_station_id AS station_id, COUNT(*) AS bikes FROM latest
WHERE end_station_id IS NOT NULL
  AND start_time + to_minutes(greatest(COALESCE(duration_minutes, 0), 0)) <= (SELECT MAX(start_time) FROM stored)
GROUP BY end_station_id"""

STREAMING_REVISION_MERGE_SQL = (
    f"WITH {snapshot_ctes('latest', '9999-12-31 00:00:00+00')}\n{_stored_from('latest')}"
)
