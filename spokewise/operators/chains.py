"""Chains of stations that bikes are often ridden along in successive trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.schema import PARTITION_DATE
from spokewise.workspace import ensure_checkpoint_dir

LEAST_OCCURRENCES = 2
# A chain also needs one occurrence for every so many trips.
TRIPS_PER_OCCURRENCE = 100_000


def numbered_trips(trips: DataFrame) -> DataFrame:
    """Each bike's different trips, numbered without gaps in riding order: (bike_id, place, start, end).

    Trips are numbered within a bike's day and the days' totals added, so that a busy bike
    is spread over as many tasks as it has days.
    """
    key = ["start_time", "start_station_id", "end_station_id"]
    rows = trips.where(F.col("bike_id").isNotNull()).select("bike_id", PARTITION_DATE, *key).distinct()
    in_day = Window.partitionBy("bike_id", PARTITION_DATE).orderBy(*(F.col(c).asc_nulls_first() for c in key))
    earlier = Window.partitionBy("bike_id").orderBy(PARTITION_DATE).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.groupBy("bike_id", PARTITION_DATE)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bike_id", PARTITION_DATE, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        rows.withColumn("nth", F.row_number().over(in_day))
        .join(days, ["bike_id", PARTITION_DATE])
        .select(
            "bike_id",
            (F.col("before") + F.col("nth")).alias("place"),
            F.col("start_station_id").alias("start"),
            F.col("end_station_id").alias("end"),
        )
    )


def frequent_station_chains(trips: DataFrame) -> DataFrame:
    """Every chain of three or more stations that successive trips follow often enough.

    Chains grow by one station at a time. A chain can only be frequent if both its parts, without the
    last and without the first station, are, so each step joins the places of frequent chains
    to those one trip later, and few places remain.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    steps = numbered_trips(trips).checkpoint()
    least = max(LEAST_OCCURRENCES, -(-steps.count() // TRIPS_PER_OCCURRENCE))
    places = steps.where("start IS NOT NULL AND end IS NOT NULL").select(
        "bike_id", "place", F.array("start", "end").alias("stations")
    )
    result = trips.sparkSession.createDataFrame([], "stations array<bigint>, occurrences bigint")
    while True:
        later = places.select("bike_id", (F.col("place") - 1).alias("place"), F.col("stations").alias("next"))
        # Neighbouring chains overlap in all but their outer stations.
        overlap = F.slice("stations", F.lit(2), F.size("stations") - 1) == F.slice("next", F.lit(1), F.size("next") - 1)
        longer = (
            places.join(later, ["bike_id", "place"])
            .where(overlap)
            .select("bike_id", "place", F.concat("stations", F.slice("next", -1, 1)).alias("stations"))
            .checkpoint()
        )
        counts = longer.groupBy("stations").agg(F.count(F.lit(1)).alias("occurrences"))
        frequent = counts.where(F.col("occurrences") >= least).checkpoint()
        if frequent.isEmpty():
            return result
        result = result.unionByName(frequent)
        # At most TRIPS_PER_OCCURRENCE chains of one length are frequent, so they fit a broadcast.
        places = longer.join(F.broadcast(frequent.select("stations")), "stations", "left_semi")
