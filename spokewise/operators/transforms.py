"""Row-level steps of a load: day selection, id conversion, partition columns.

Each function maps a DataFrame to a DataFrame and adds no shuffle.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import day_bounds, parse_run_date, utc_date, utc_hour
from spokewise.functions.ids import lenient_int
from spokewise.schema import PARTITION_DATE, PARTITION_HOUR, STORED_COLUMNS, TEXT_ID_COLUMNS


def target_day(run_date, offset: int = -1) -> dt.date:
    """The day a run date points to: run date plus ``offset`` days."""
    return parse_run_date(run_date) + dt.timedelta(days=offset)


def select_days(raw: DataFrame, first: dt.date, last: dt.date, ts: str = "start_time") -> DataFrame:
    """Rows whose ``ts`` falls on a UTC day from ``first`` to ``last`` inclusive.

    The predicate is a range on the stored column, so it reaches the Parquet scan as
    pushed filters; a null time never matches.
    """
    lower, upper = day_bounds(first, last)
    return raw.where((F.col(ts) >= F.lit(lower)) & (F.col(ts) < F.lit(upper)))


def day_filter(raw: DataFrame, run_date, offset: int = -1, ts: str = "start_time") -> DataFrame:
    """Rows starting on the UTC day ``run_date + offset``; a malformed run date raises."""
    day = target_day(run_date, offset)
    return select_days(raw, day, day, ts)


def keep_days(stored: DataFrame, days) -> DataFrame:
    """Stored rows of the given days.

    Days without gaps are a range. Others join as a table, so that the plan does not grow with
    their number; it has four bytes for each day named, so it is always small enough to broadcast.
    """
    days = sorted(set(days))
    if days and (days[-1] - days[0]).days == len(days) - 1:
        return stored.where(F.col(PARTITION_DATE).between(F.lit(days[0]), F.lit(days[-1])))
    table = stored.sparkSession.createDataFrame([(d,) for d in days], f"{PARTITION_DATE} date")
    return stored.join(F.broadcast(table), PARTITION_DATE, "left_semi").select(*stored.columns)


def normalize_ids(df: DataFrame, columns=TEXT_ID_COLUMNS, bits: int = 32) -> DataFrame:
    """Convert text id columns to BIGINT leniently; bad values become null, rows stay."""
    return df.withColumns({c: lenient_int(c, bits) for c in columns})


def with_partition_columns(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Add the UTC date and hour of ``ts`` as partition_date and partition_hour."""
    return df.withColumns({PARTITION_DATE: utc_date(ts), PARTITION_HOUR: utc_hour(ts)})


def to_stored(raw: DataFrame, bits: int = 32) -> DataFrame:
    """Stored trips: loadable raw rows with converted ids and partition columns.

    Rows with a null start time belong to no day and are left out; every other row is
    kept as is, repeats included.
    """
    loadable = raw.where(F.col("start_time").isNotNull())
    return with_partition_columns(normalize_ids(loadable, bits=bits)).select(*STORED_COLUMNS)


def unloadable_rows(raw: DataFrame) -> DataFrame:
    """Source rows no day load can pick up because their start time is missing."""
    return raw.where(F.col("start_time").isNull())
