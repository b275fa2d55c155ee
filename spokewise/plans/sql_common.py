"""DuckDB SQL text for stored trips, used by the SQL statements that check each job.

The SQL reads the tables as views named after them (bike_trips, trip_revisions,
load_runs). Instants are turned into UTC wall-clock values so that the date and hour
do not depend on DuckDB's time zone setting.
"""

from spokewise.functions.ids import lenient_int_sql


def stored_rows_sql(table: str = "bike_trips", extra: str = "") -> str:
    """SELECT of stored rows (converted ids, UTC partition columns) from ``table``."""
    return f"""SELECT {lenient_int_sql('trip_id')} AS trip_id, subscriber_type,
       {lenient_int_sql('bike_id')} AS bike_id, bike_type,
       timezone('UTC', start_time) AS start_time, start_station_id, start_station_name,
       {lenient_int_sql('end_station_id')} AS end_station_id, end_station_name, duration_minutes,
       CAST(timezone('UTC', start_time) AS DATE) AS partition_date,
       CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS partition_hour{extra}
FROM {table} WHERE start_time IS NOT NULL"""


STORED_TRIPS_SQL = stored_rows_sql()
