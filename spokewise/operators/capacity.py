"""What each station needs per day: bikes and free docks overnight, and trips per dock.

The station list has one row per station and joins results that are already aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import MICROS_PER_HOUR
from spokewise.schema import PARTITION_DATE

MICROS_PER_MINUTE = 60_000_000


def station_movements(trips: DataFrame) -> DataFrame:
    """Departures (-1) and arrivals (+1) as (station_id, at, change), ``at`` in microseconds.

    A trip with a missing or negative duration departs but never arrives, nor does one
    that would end beyond the range of timestamps.
    """
    start = F.unix_micros("start_time")
    ride = F.try_multiply(F.col("duration_minutes"), F.lit(MICROS_PER_MINUTE))
    end = F.when(F.col("duration_minutes") >= 0, F.try_add(start, ride))
    move = lambda station, at, change: F.struct(
        F.col(station).alias("station_id"), at.alias("at"), F.lit(change).cast("bigint").alias("change")
    )
    moves = F.array(move("start_station_id", start, -1), move("end_station_id", end, 1))
    return trips.select(F.explode(moves).alias("m")).select("m.*").where("station_id IS NOT NULL AND at IS NOT NULL")


def overnight_stock_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and UTC day: bikes and free docks needed at midnight, and whether its docks suffice.

    A level that starts at 0 follows the day's movements, those of one instant together.
    Its extremes are found hour by hour and then moved by what the hours before left, so a
    busy station's day is spread over tasks.
    """
    floor = lambda micros: (F.col("at") - F.pmod("at", F.lit(micros))) / F.lit(micros)
    moves = station_movements(trips).withColumn("hour", floor(MICROS_PER_HOUR).cast("bigint"))
    # The default frame of an ordered window takes rows of one instant together.
    level = F.sum("change").over(Window.partitionBy("station_id", "hour").orderBy("at"))
    hours = (
        moves.withColumn("level", level)
        .groupBy("station_id", "hour")
        .agg(F.min("level").alias("low"), F.max("level").alias("high"), F.sum("change").alias("net"))
        .withColumn("date", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")))
    )
    earlier = Window.partitionBy("station_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        hours.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
        .groupBy("station_id", "date")
        .agg(
            F.greatest(-F.min(F.col("before") + F.col("low")), F.lit(0)).alias("bikes_needed"),
            F.greatest(F.max(F.col("before") + F.col("high")), F.lit(0)).alias("free_docks_needed"),
        )
    )
    fits = F.col("bikes_needed") + F.col("free_docks_needed") <= F.col("docks")
    return days.join(stations.select("station_id", "docks"), "station_id", "left").withColumn("fits", fits)


def station_daily_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per start station and day: counted trips, docks, and trips per dock and hour.

    The rate is null where the number of docks is unknown or not positive.
    """
    started = (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), PARTITION_DATE)
        .agg(F.count("trip_id").alias("trips"))
    )
    rate = F.when(F.col("docks") > 0, F.col("trips") / (F.col("docks") * F.lit(24.0)))
    joined = started.join(stations.select("station_id", "docks"), "station_id", "left")
    return joined.withColumn("trips_per_dock_hour", rate)
