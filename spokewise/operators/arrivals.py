"""How many source rows arrive after their day was first loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import MICROS_PER_DAY, utc_date
from spokewise.operators.runs import resolve_run_days
from spokewise.schema import PARTITION_DATE


def first_loads(runs: DataFrame) -> DataFrame:
    """For each day, when the first run was queued that loaded it after the day had ended."""
    days = (
        resolve_run_days(runs)
        .where("day_count > 0")
        .join(runs.select("run_id", "queued_at"), "run_id")
        .select("queued_at", F.explode(F.sequence("first_day", "last_day")).alias(PARTITION_DATE))
    )
    day_end = (F.unix_date(PARTITION_DATE).cast("bigint") + 1) * F.lit(MICROS_PER_DAY)
    complete = days.where(F.unix_micros("queued_at") >= day_end)
    return complete.groupBy(PARTITION_DATE).agg(F.min("queued_at").alias("first_loaded_at"))


def late_arrival_profile(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Per start day: rows, first load, rows that arrived after it, and the latest arrival.

    Arrivals come in batches, so they are counted per day and batch before the loads join.
    """
    batches = (
        arrivals.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias(PARTITION_DATE), "arrived_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    late = F.when(F.col("arrived_at") > F.col("first_loaded_at"), F.col("n")).otherwise(0)
    return (
        batches.join(first_loads(runs), PARTITION_DATE, "left")
        .groupBy(PARTITION_DATE)
        .agg(
            F.sum("n").alias("source_rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.sum(late).alias("late_rows"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
