"""Analytics jobs over the stored trips: sketches, movements, the station network, models.

Each job derives stored trips from the raw source in a tables folder and runs one
operator. ``*_SQL`` constants state exact results as DuckDB SQL for the tests; the
approximate, iterative and learned outputs are checked against brute-force
computations and laws in the tests instead.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import arrivals, capacity, chains, forecast, graph, mobility, names, sketches
from spokewise.plans.reports import source_trips
from spokewise.plans.revisions import RESOLVE_RUN_DAYS_CTE
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.sources.trips import read_arrivals, read_load_runs, read_stations, table_path


def approx_distinct_bikes_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bikes per day."""
    return sketches.approx_distinct_bikes_per_day(source_trips(spark, tables_dir))


def approx_duration_quantiles_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile duration per day."""
    return sketches.approx_duration_quantiles_per_day(source_trips(spark, tables_dir))


def approx_top_routes_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent station-to-station routes."""
    return sketches.top_routes(source_trips(spark, tables_dir), k)


def station_flow_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return mobility.station_flow_balance(source_trips(spark, tables_dir))


def bike_relocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and relocations per bike."""
    return mobility.bike_relocations(source_trips(spark, tables_dir))


def round_trip_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of round trips among each start station's trips."""
    return mobility.round_trip_share(source_trips(spark, tables_dir))


def station_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped random-walk importance of each station."""
    return graph.station_rank(graph.station_edges(source_trips(spark, tables_dir)))


def station_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of stations, ignoring trip direction."""
    return graph.station_components(graph.station_edges(source_trips(spark, tables_dir)))


def station_hops_from_hub_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip legs needed to reach each station from the busiest start station."""
    return graph.station_hops_from_hub(graph.station_edges(source_trips(spark, tables_dir)))


def duration_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration model fitted before the cut-off date, with its error after it."""
    return forecast.duration_model(source_trips(spark, tables_dir))


def hourly_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip starts per station and hour forecast for the week after the data."""
    return forecast.hourly_demand_forecast(source_trips(spark, tables_dir))


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stations(spark, table_path(tables_dir, "stations"))


def overnight_stock_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight to serve the day's trips."""
    return capacity.overnight_stock_plan(source_trips(spark, tables_dir), _stations(spark, tables_dir))


def station_daily_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips started per dock and hour, by station and day."""
    return capacity.station_daily_utilization(source_trips(spark, tables_dir), _stations(spark, tables_dir))


def bike_mileage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and minutes in use per bike."""
    return mobility.bike_mileage(source_trips(spark, tables_dir), _stations(spark, tables_dir))


def late_arrival_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day that arrived after the day's first load."""
    arrived = read_arrivals(spark, table_path(tables_dir, "trip_arrivals"))
    return arrivals.late_arrival_profile(arrived, read_load_runs(spark, table_path(tables_dir, "load_runs")))


def fastest_ride_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least riding minutes between every two connected stations."""
    return graph.fastest_ride_times(source_trips(spark, tables_dir))


def frequent_station_chains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of stations that bikes are often ridden along."""
    return chains.frequent_station_chains(source_trips(spark, tables_dir))


def station_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's names with the time each was in use."""
    return names.station_name_history(source_trips(spark, tables_dir))


_WITH = f"WITH stored AS ({STORED_TRIPS_SQL})\n"

APPROX_TOP_ROUTES_SQL = _WITH + """SELECT start_station_id, end_station_id, COUNT(*) AS est_count
FROM stored WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
ORDER BY est_count DESC, start_station_id, end_station_id LIMIT 10"""

STATION_FLOW_BALANCE_SQL = _WITH + """, moves AS (
  SELECT start_station_id AS station_id, partition_date, 1 AS d, 0 AS a FROM stored
  UNION ALL
  SELECT end_station_id AS station_id, partition_date, 0 AS d, 1 AS a FROM stored)
SELECT station_id, partition_date, SUM(d)::BIGINT AS departures, SUM(a)::BIGINT AS arrivals,
       (SUM(a) - SUM(d))::BIGINT AS net
FROM moves WHERE station_id IS NOT NULL GROUP BY station_id, partition_date"""

BIKE_RELOCATIONS_SQL = _WITH + """, ordered AS (
  SELECT bike_id, start_station_id,
         LAG(end_station_id) OVER (
           PARTITION BY bike_id
           ORDER BY start_time ASC NULLS FIRST, trip_id ASC NULLS FIRST,
                    start_station_id ASC NULLS FIRST, end_station_id ASC NULLS FIRST) AS prev_end
  FROM stored WHERE bike_id IS NOT NULL)
SELECT bike_id, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL
                        AND prev_end <> start_station_id) AS relocations
FROM ordered GROUP BY bike_id"""

HOURLY_DEMAND_FORECAST_SQL = _WITH + """, history AS (
  SELECT start_station_id AS station_id, partition_date AS day, partition_hour AS hour_of_the_day
  FROM stored WHERE partition_date < DATE '2024-06-01' AND start_station_id IS NOT NULL),
sums AS (
  SELECT station_id, dayofweek(day) AS dow, hour_of_the_day,
         SUM(0.5 ** (date_diff('day', day, DATE '2024-06-01') / 28)) AS starts
  FROM history GROUP BY ALL),
calendar AS (
  SELECT dayofweek(g) AS dow, SUM(0.5 ** (date_diff('day', CAST(g AS DATE), DATE '2024-06-01') / 28)) AS days
  FROM generate_series((SELECT MIN(day) FROM history), DATE '2024-05-31', INTERVAL 1 DAY) AS t(g) GROUP BY 1),
cells AS (
  SELECT s.station_id, CAST(g AS DATE) AS forecast_date, CAST(h AS INTEGER) AS hour_of_the_day
  FROM (SELECT DISTINCT station_id FROM history) s,
       generate_series(DATE '2024-06-01', DATE '2024-06-07', INTERVAL 1 DAY) AS t(g), range(24) AS r(h))
SELECT cells.station_id, cells.forecast_date, cells.hour_of_the_day,
       COALESCE(sums.starts / calendar.days, 0) AS expected_trips
FROM cells JOIN calendar ON calendar.dow = dayofweek(cells.forecast_date)
LEFT JOIN sums ON sums.station_id = cells.station_id AND sums.dow = dayofweek(cells.forecast_date)
              AND sums.hour_of_the_day = cells.hour_of_the_day"""

ROUND_TRIP_SHARE_SQL = _WITH + """SELECT start_station_id AS station_id, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE end_station_id IS NOT DISTINCT FROM start_station_id) AS round_trips,
       (COUNT(*) FILTER (WHERE end_station_id IS NOT DISTINCT FROM start_station_id))::DOUBLE / COUNT(*)
         AS round_trip_share
FROM stored WHERE start_station_id IS NOT NULL GROUP BY start_station_id"""

_MICROS = "epoch_us(start_time)"

OVERNIGHT_STOCK_PLAN_SQL = _WITH + f""", moves AS (
  SELECT start_station_id AS station_id, {_MICROS} AS moved_at, -1 AS change FROM stored
  UNION ALL
  SELECT end_station_id, {_MICROS} + duration_minutes * 60000000, 1 FROM stored WHERE duration_minutes >= 0),
levels AS (
  SELECT station_id, make_timestamp(moved_at)::DATE AS date,
         SUM(change) OVER (PARTITION BY station_id, make_timestamp(moved_at)::DATE ORDER BY moved_at) AS level
  FROM moves WHERE station_id IS NOT NULL),
needs AS (
  SELECT station_id, date, greatest(-MIN(level), 0)::BIGINT AS bikes_needed,
         greatest(MAX(level), 0)::BIGINT AS free_docks_needed
  FROM levels GROUP BY station_id, date)
SELECT station_id, date, bikes_needed, free_docks_needed, docks, bikes_needed + free_docks_needed <= docks AS fits
FROM needs LEFT JOIN stations USING (station_id)"""

STATION_DAILY_UTILIZATION_SQL = _WITH + """, started AS (
  SELECT start_station_id AS station_id, partition_date, COUNT(trip_id) AS trips
  FROM stored WHERE start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, partition_date, trips, docks,
       CASE WHEN docks > 0 THEN trips / (24.0::DOUBLE * docks) END AS trips_per_dock_hour
FROM started LEFT JOIN stations USING (station_id)"""

_HALF = "sin(radians({b} - {a}) / 2) ** 2"
BIKE_MILEAGE_SQL = _WITH + f""", placed AS (
  SELECT bike_id, duration_minutes,
         12742.0 * asin(least(1.0, sqrt({_HALF.format(a='f.latitude', b='t.latitude')}
           + cos(radians(f.latitude)) * cos(radians(t.latitude)) * {_HALF.format(a='f.longitude', b='t.longitude')}))) AS km
  FROM stored LEFT JOIN stations f ON f.station_id = start_station_id
              LEFT JOIN stations t ON t.station_id = end_station_id WHERE bike_id IS NOT NULL)
SELECT bike_id, COUNT(*) AS trips, COALESCE(SUM(duration_minutes) FILTER (WHERE duration_minutes > 0), 0)::BIGINT AS minutes,
       COALESCE(SUM(km), 0)::DOUBLE AS distance_km, COUNT(*) - COUNT(km) AS unmeasured_trips
FROM placed GROUP BY bike_id"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {RESOLVE_RUN_DAYS_CTE},
loads AS (
  SELECT day::DATE AS day, MIN(queued_at) AS first_loaded_at
  FROM (SELECT queued_at, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
        FROM resolved WHERE first_day IS NOT NULL)
  WHERE timezone('UTC', queued_at) >= day + INTERVAL 1 DAY GROUP BY 1)
SELECT CAST(timezone('UTC', start_time) AS DATE) AS partition_date, COUNT(*) AS source_rows,
       timezone('UTC', MIN(first_loaded_at)) AS first_loaded_at,
       COUNT(*) FILTER (WHERE arrived_at > first_loaded_at) AS late_rows,
       timezone('UTC', MAX(arrived_at)) AS last_arrived_at
FROM trip_arrivals LEFT JOIN loads ON day = CAST(timezone('UTC', start_time) AS DATE)
WHERE start_time IS NOT NULL GROUP BY 1"""
