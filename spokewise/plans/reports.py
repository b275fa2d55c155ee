"""The trip reports: volumes per day, hour and month, durations, stations and routes.

Every report takes stored trips (converted ids, UTC partition columns), whether they
come from the partitioned dataset or straight from the source through
``to_stored``. A trip counts when its converted trip_id is not null; durations are
averaged over all stored rows, null ids included. Each report is a partial
aggregation, one small shuffle and, for the ranked ones, a group-limited window.

Each ``*_SQL`` constant states the same result as DuckDB SQL over the raw tables and
is used by the tests to check the Spark job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.ranking import rank_at_most, top_k, top_with_ties
from spokewise.operators.transforms import to_stored
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.schema import PARTITION_DATE, PARTITION_HOUR
from spokewise.sources.trips import read_source, table_path

STATION = ["start_station_id", "start_station_name"]
ROUTE = ["start_station_id", "start_station_name", "end_station_id", "end_station_name"]


def trip_count():
    """Number of counted trips: rows whose converted trip_id is not null."""
    return F.count("trip_id")


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Counted trips per stored day; days without stored rows are absent."""
    return trips.groupBy(F.col(PARTITION_DATE).alias("date")).agg(trip_count().alias("trip_count"))


def avg_duration_per_day(trips: DataFrame) -> DataFrame:
    """Mean of the non-null durations of each day, rows with a null id included."""
    return trips.groupBy(F.col(PARTITION_DATE).alias("date")).agg(
        F.avg("duration_minutes").alias("trip_trip_duration_minutes")
    )


def station_trip_counts(trips: DataFrame) -> DataFrame:
    """Counted trip starts per (start_station_id, start_station_name) group."""
    return trips.groupBy(*STATION).agg(trip_count().alias("trip_start_count"))


def top_start_stations(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k start stations with most trip starts, highest first.

    Ties at the cut are broken by station id, then name, ascending with nulls first.
    """
    return top_k(station_trip_counts(trips), "trip_start_count", k, tie_break=STATION)


def top_start_stations_with_ties(trips: DataFrame, k: int = 5) -> DataFrame:
    """Start stations whose rank by trip starts is at most k, every tie at the cut kept."""
    return rank_at_most(station_trip_counts(trips), "trip_start_count", k)


def avg_trips_per_hour(trips: DataFrame) -> DataFrame:
    """Counted trips per hour of day over the number of days with a row in that hour.

    Two-level aggregation (per day and hour, then per hour) replaces a distinct count,
    so both shuffles carry pre-aggregated rows only.
    """
    per_day_hour = trips.groupBy(PARTITION_HOUR, PARTITION_DATE).agg(trip_count().alias("n"))
    per_hour = per_day_hour.groupBy(F.col(PARTITION_HOUR).alias("hour_of_the_day")).agg(
        F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1))).alias("average_trip_count")
    )
    return per_hour.orderBy("hour_of_the_day")


def most_common_route(trips: DataFrame) -> DataFrame:
    """Directed routes with the highest counted-trip total, all ties kept."""
    routes = trips.groupBy(*ROUTE).agg(trip_count().alias("trip_route_count"))
    return top_with_ties(routes, "trip_route_count")


def trips_per_month(trips: DataFrame) -> DataFrame:
    """Counted trips per calendar month, ordered by year then month."""
    monthly = trips.groupBy(
        F.year(PARTITION_DATE).alias("year"), F.month(PARTITION_DATE).alias("month")
    ).agg(trip_count().alias("total_trip_count"))
    return monthly.orderBy("year", "month")


def longest_avg_duration_station(trips: DataFrame) -> DataFrame:
    """Start stations with the highest mean duration, all ties kept, no minimum size."""
    means = trips.groupBy(*STATION).agg(F.avg("duration_minutes").alias("average_trip_duration"))
    return top_with_ties(means, "average_trip_duration")


def busiest_hour(trips: DataFrame) -> DataFrame:
    """Hours of the day with the highest total of counted trips, all ties kept."""
    hourly = trips.groupBy(F.col(PARTITION_HOUR).alias("hour_of_the_day")).agg(
        trip_count().alias("total_trip_start_count")
    )
    return top_with_ties(hourly, "total_trip_start_count")


def busiest_day(trips: DataFrame) -> DataFrame:
    """Days with the highest count of trips, all ties kept."""
    daily = trips.groupBy(F.col(PARTITION_DATE).alias("date")).agg(
        trip_count().alias("total_trip_count")
    )
    return top_with_ties(daily, "total_trip_count")


def trips_per_day_hour(trips: DataFrame) -> DataFrame:
    """Counted trips for every stored (day, hour)."""
    return trips.groupBy(PARTITION_DATE, PARTITION_HOUR).agg(trip_count().alias("trip_count"))


def partition_inventory(trips: DataFrame) -> DataFrame:
    """Every stored (day, hour) with its row count and counted trips."""
    return trips.groupBy(PARTITION_DATE, PARTITION_HOUR).agg(
        F.count(F.lit(1)).alias("row_count"), trip_count().alias("trip_count")
    )


def source_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trips derived straight from the raw source in ``tables_dir``."""
    return to_stored(read_source(spark, table_path(tables_dir, "bike_trips")))


def report_job(report, **params):
    """A job of (spark, tables_dir) running ``report`` over the source's stored trips."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(source_trips(spark, tables_dir), **params)

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


trips_per_day_job = report_job(trips_per_day)
avg_duration_per_day_job = report_job(avg_duration_per_day)
top_start_stations_job = report_job(top_start_stations)
top_start_stations_with_ties_job = report_job(top_start_stations_with_ties)
avg_trips_per_hour_job = report_job(avg_trips_per_hour)
most_common_route_job = report_job(most_common_route)
trips_per_month_job = report_job(trips_per_month)
longest_avg_duration_station_job = report_job(longest_avg_duration_station)
busiest_hour_job = report_job(busiest_hour)
busiest_day_job = report_job(busiest_day)
trips_per_day_hour_job = report_job(trips_per_day_hour)

_WITH = f"WITH stored AS ({STORED_TRIPS_SQL})\n"

TRIPS_PER_DAY_SQL = _WITH + """SELECT partition_date AS date, COUNT(trip_id) AS trip_count
FROM stored GROUP BY partition_date"""

AVG_DURATION_PER_DAY_SQL = _WITH + """SELECT partition_date AS date,
       AVG(duration_minutes)::DOUBLE AS trip_trip_duration_minutes
FROM stored GROUP BY partition_date"""

TOP_START_STATIONS_SQL = _WITH + """SELECT start_station_id, start_station_name, COUNT(trip_id) AS trip_start_count
FROM stored GROUP BY start_station_id, start_station_name
ORDER BY trip_start_count DESC, start_station_id ASC NULLS FIRST, start_station_name ASC NULLS FIRST
LIMIT 5"""

TOP_START_STATIONS_WITH_TIES_SQL = _WITH + """SELECT * FROM (
  SELECT start_station_id, start_station_name, COUNT(trip_id) AS trip_start_count,
         CAST(RANK() OVER (ORDER BY COUNT(trip_id) DESC) AS INTEGER) AS ranking
  FROM stored GROUP BY start_station_id, start_station_name)
WHERE ranking <= 5"""

AVG_TRIPS_PER_HOUR_SQL = _WITH + """SELECT partition_hour AS hour_of_the_day,
       COUNT(trip_id)::DOUBLE / COUNT(DISTINCT partition_date) AS average_trip_count
FROM stored GROUP BY partition_hour ORDER BY partition_hour"""

MOST_COMMON_ROUTE_SQL = _WITH + """SELECT * FROM (
  SELECT start_station_id, start_station_name, end_station_id, end_station_name,
         COUNT(trip_id) AS trip_route_count,
         CAST(RANK() OVER (ORDER BY COUNT(trip_id) DESC) AS INTEGER) AS ranking
  FROM stored GROUP BY start_station_id, start_station_name, end_station_id, end_station_name)
WHERE ranking = 1"""

TRIPS_PER_MONTH_SQL = _WITH + """SELECT CAST(year(partition_date) AS INTEGER) AS year,
       CAST(month(partition_date) AS INTEGER) AS month, COUNT(trip_id) AS total_trip_count
FROM stored GROUP BY 1, 2 ORDER BY 1, 2"""

LONGEST_AVG_DURATION_STATION_SQL = _WITH + """SELECT * FROM (
  SELECT start_station_id, start_station_name, AVG(duration_minutes)::DOUBLE AS average_trip_duration,
         CAST(RANK() OVER (ORDER BY AVG(duration_minutes) DESC NULLS LAST) AS INTEGER) AS ranking
  FROM stored GROUP BY start_station_id, start_station_name)
WHERE ranking = 1"""

BUSIEST_HOUR_SQL = _WITH + """SELECT * FROM (
  SELECT partition_hour AS hour_of_the_day, COUNT(trip_id) AS total_trip_start_count,
         CAST(RANK() OVER (ORDER BY COUNT(trip_id) DESC) AS INTEGER) AS ranking
  FROM stored GROUP BY partition_hour)
WHERE ranking = 1"""

BUSIEST_DAY_SQL = _WITH + """SELECT * FROM (
  SELECT partition_date AS date, COUNT(trip_id) AS total_trip_count,
         CAST(RANK() OVER (ORDER BY COUNT(trip_id) DESC) AS INTEGER) AS ranking
  FROM stored GROUP BY partition_date)
WHERE ranking = 1"""

TRIPS_PER_DAY_HOUR_SQL = _WITH + """SELECT partition_date, partition_hour, COUNT(trip_id) AS trip_count
FROM stored GROUP BY partition_date, partition_hour"""

PARTITION_INVENTORY_SQL = _WITH + """SELECT partition_date, partition_hour, COUNT(*) AS row_count,
       COUNT(trip_id) AS trip_count
FROM stored GROUP BY partition_date, partition_hour"""
