"""The station dimension that the source lacks: each station's names over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.schema import PARTITION_DATE


def trimmed(name: str) -> Column:
    """A name without the white space around it."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def station_name_history(trips: DataFrame) -> DataFrame:
    """Which name each station had from when to when; null ``valid_to`` marks its current name.

    Names are the same if they differ only in case or surrounding white space; a period
    shows the spelling most of its rows have. Runs of one name are found within a station's
    day and then linked from day to day, so a busy station is spread over its days.
    """
    rows = trips.where("start_station_id IS NOT NULL AND start_station_name IS NOT NULL").select(
        F.col("start_station_id").alias("station_id"),
        PARTITION_DATE,
        "start_time",
        trimmed("start_station_name").alias("spelling"),
        F.lower(trimmed("start_station_name")).alias("name"),
    )
    in_day = Window.partitionBy("station_id", PARTITION_DATE).orderBy("start_time", "name")
    by_day = Window.partitionBy("station_id").orderBy(PARTITION_DATE, "run", "spelling")
    runs = (
        _numbered_runs(rows, in_day, "run")
        .groupBy("station_id", PARTITION_DATE, "run", "name", "spelling")
        .agg(F.count(F.lit(1)).alias("n"), F.min("start_time").alias("since"))
    )
    periods = (
        _numbered_runs(runs, by_day, "period")
        .groupBy("station_id", "period", "spelling")
        .agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        .groupBy("station_id", "period")
        .agg(
            F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("station_name"),
            F.min("since").alias("valid_from"),
        )
    )
    following = Window.partitionBy("station_id").orderBy("period")
    return periods.select("station_id", "station_name", "valid_from", F.lead("valid_from").over(following).alias("valid_to"))


def _numbered_runs(rows: DataFrame, order, number: str) -> DataFrame:
    """Number the unbroken runs of one ``name`` in a window's order."""
    changed = F.when(F.col("name") == F.lag("name").over(order), 0).otherwise(1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_new", changed).withColumn(number, F.sum("_new").over(upto)).drop("_new")
