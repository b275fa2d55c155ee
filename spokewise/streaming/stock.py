"""Bikes standing at each station, kept current over the trip stream.

State is each bike's latest trip, whatever order trips arrive in, so a late row never
undoes a later trip and a repeated one changes nothing. Rows of no known bike share a state
of their own: they move no bike, but their start times move the clock, which is the
greatest start time seen. A trip that ends after the clock is still under way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.transforms import to_stored
from spokewise.streaming.running import latest_by_key

BIKE_STATE = "bike_id bigint, started bigint, end_station_id bigint, minutes bigint"


def latest_trip_updates(stream: DataFrame) -> DataFrame:
    """Running latest trip per bike: its start in microseconds, end station and duration."""
    order = F.struct(F.unix_micros("start_time").alias("started"), "trip_id", "end_station_id", "duration_minutes")
    latest = to_stored(stream).groupBy("bike_id").agg(F.max(order).alias("t"))
    return latest.select("bike_id", "t.started", "t.end_station_id", F.col("t.duration_minutes").alias("minutes"))


def station_stock_now(spark: SparkSession, out: str) -> DataFrame:
    """Bikes at each station, from the changelog of ``latest_trip_updates``."""
    bikes = latest_by_key(spark, out, BIKE_STATE, ["bike_id"])
    clock = bikes.agg(F.max("started").alias("clock"))
    ride = F.try_multiply(F.greatest(F.coalesce("minutes", F.lit(0)), F.lit(0)), F.lit(60_000_000))
    # The clock is a single row.
    standing = bikes.where("bike_id IS NOT NULL AND end_station_id IS NOT NULL").join(
        F.broadcast(clock), F.try_add(F.col("started"), ride) <= F.col("clock")
    )
    return standing.groupBy(F.col("end_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("bikes"))
