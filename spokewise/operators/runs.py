"""The scheduler's load requests: which days each one loads, and as of when.

A run date is valid only when it is a real calendar date written year-month-day with
'-', month and day of one or two digits, and no white space. Scheduled and manual
runs load the day before their run date; a backfill loads the day before each run
date from run_date to end_date inclusive, nothing when end_date is earlier.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import run_date_column


def resolve_run_days(runs: DataFrame, offset: int = -1) -> DataFrame:
    """Per run: validity and the first day, last day and number of days it loads."""
    start = run_date_column("run_date")
    end = run_date_column("end_date")
    backfill = F.col("run_kind") == F.lit("backfill")
    valid = F.when(backfill, start.isNotNull() & end.isNotNull()).otherwise(start.isNotNull())
    first = F.date_add(start, offset)
    last = F.when(backfill, F.date_add(end, offset)).otherwise(first)
    loads = valid & (last >= first)
    return runs.select(
        "run_id",
        "run_kind",
        valid.alias("valid"),
        F.when(loads, first).alias("first_day"),
        F.when(loads, last).alias("last_day"),
        F.when(loads, F.datediff(last, first) + 1).otherwise(0).cast("int").alias("day_count"),
    )


def latest_run_per_day(runs: DataFrame, offset: int = -1) -> DataFrame:
    """For each day any valid run loads: the queued_at of the last such run.

    Runs take effect in queued_at order, ties by run_id. The result has one row per
    calendar day covered by the runs, so it is bounded by the span of dates requested,
    not by the number of trips.
    """
    resolved = resolve_run_days(runs, offset).join(runs.select("run_id", "queued_at"), "run_id")
    days = resolved.where(F.col("day_count") > 0).select(
        "run_id", "queued_at", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    latest = days.groupBy("day").agg(
        F.max_by(F.struct("queued_at", "run_id"), F.struct("queued_at", "run_id")).alias("_last")
    )
    return latest.select("day", F.col("_last.queued_at").alias("as_of"), F.col("_last.run_id").alias("run_id"))
