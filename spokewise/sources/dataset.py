"""Reading the date- and hour-partitioned trip dataset by path.

The ten data columns are read by the declared schema and the two partition columns are
typed from directory names, so nothing is inferred. Only the folders of the wanted days or
partitions are listed and read, however many others the dataset has.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schema import PARTITION_DATE, PARTITION_HOUR, STORED_TRIP_SCHEMA
from spokewise.sources import fs


def read_partitioned(
    spark: SparkSession,
    root: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Stored rows under ``root`` with partition_date between ``first`` and ``last``.

    A missing or empty folder reads as zero rows.
    """
    if first is None and last is None:
        return _read(spark, root, [root] if fs.exists(spark, root) else [])
    inside = lambda day: (first is None or day >= first) and (last is None or day <= last)
    df = read_days(spark, root, [day for day in fs.stored_days(spark, root) if inside(day)])
    if first is not None:
        df = df.where(F.col(PARTITION_DATE) >= F.lit(first))
    if last is not None:
        df = df.where(F.col(PARTITION_DATE) <= F.lit(last))
    return df


def read_days(spark: SparkSession, root: str, days) -> DataFrame:
    """Stored rows of the given days; days that are not stored have none."""
    stored = sorted(set(days) & set(fs.stored_days(spark, root)))
    return _read(spark, root, [f"{root}/{PARTITION_DATE}={day.isoformat()}" for day in stored])


def read_hours(spark: SparkSession, root: str, partitions) -> DataFrame:
    """Stored rows of the given (day, hour) partitions, which must exist."""
    folder = f"{root}/{PARTITION_DATE}={{}}/{PARTITION_HOUR}={{}}"
    return _read(spark, root, [folder.format(day.isoformat(), hour) for day, hour in partitions])


def _read(spark: SparkSession, root: str, folders: list) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_TRIP_SCHEMA)
    return spark.read.schema(STORED_TRIP_SCHEMA).option("basePath", root).parquet(*folders)
