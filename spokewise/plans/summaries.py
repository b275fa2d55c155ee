"""Stored answers that readers use without the trips: daily bike sketches and report tables."""

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.sketches import daily_bike_sketches
from spokewise.plans import reports
from spokewise.plans.loads import full_history_load_job
from spokewise.schema import PARTITION_DATE
from spokewise.sources import fs
from spokewise.workspace import new_run_folder

SKETCH_SCHEMA = f"bikes_sketch binary, {PARTITION_DATE} date"


def store_bike_sketches(trips: DataFrame, folder: str, days=None) -> None:
    """Write one sketch of distinct bikes for each day of ``trips``, replacing those days' own.

    ``days`` names the days that ``trips`` was read for; those without trips lose their sketch.
    """
    spark = trips.sparkSession
    sketches = daily_bike_sketches(trips).repartition(PARTITION_DATE)
    writer = sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_DATE).parquet(folder)
    if days is not None:
        filled = {r[0] for r in trips.select(PARTITION_DATE).distinct().collect()}
        label = uuid.uuid4().hex
        for day in sorted(set(days) & set(fs.stored_days(spark, folder)) - filled):
            fs.set_aside(spark, folder, f"{PARTITION_DATE}={day.isoformat()}", label)


def active_bikes_between(spark: SparkSession, folder: str, first: dt.date, last: dt.date) -> int:
    """Estimated distinct bikes in use from ``first`` to ``last``, from stored sketches alone."""
    days = spark.read.schema(SKETCH_SCHEMA).parquet(folder).where(F.col(PARTITION_DATE).between(F.lit(first), F.lit(last)))
    union = days.agg(F.hll_union_agg("bikes_sketch").alias("s"), F.count(F.lit(1)).alias("n")).where("n > 0")
    row = union.select(F.hll_sketch_estimate("s")).first()
    return row[0] if row else 0


def rolling_active_bikes(spark: SparkSession, folder: str, spans=(7, 30)) -> DataFrame:
    """Per stored day, estimated distinct bikes over the last so many calendar days, itself included.

    Each day's sketch is handed to the days whose periods it belongs to, and merged there.
    """
    days = spark.read.schema(SKETCH_SCHEMA).parquet(folder)
    later = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    served = days.select(F.col(PARTITION_DATE).alias("used"), "bikes_sketch", later).select(
        F.date_add("used", F.col("age")).alias(PARTITION_DATE), "age", "bikes_sketch"
    )
    merged = (
        served.join(days.select(PARTITION_DATE), PARTITION_DATE, "left_semi")
        .groupBy(PARTITION_DATE)
        .agg(*(F.hll_union_agg(F.when(F.col("age") < n, F.col("bikes_sketch"))).alias(f"last_{n}") for n in spans))
    )
    return merged.select(PARTITION_DATE, *(F.hll_sketch_estimate(f"last_{n}").alias(f"bikes_{n}_days") for n in spans))


# Each report with its value column and its key columns.
REPORTS = {
    "trips_per_day": (reports.trips_per_day, "trip_count", ["date"]),
    "avg_duration_per_day": (reports.avg_duration_per_day, "trip_trip_duration_minutes", ["date"]),
    "top_start_stations": (reports.top_start_stations, "trip_start_count", reports.STATION),
    "avg_trips_per_hour": (reports.avg_trips_per_hour, "average_trip_count", ["hour_of_the_day"]),
    "most_common_route": (reports.most_common_route, "trip_route_count", reports.ROUTE),
    "trips_per_month": (reports.trips_per_month, "total_trip_count", ["year", "month"]),
    "longest_avg_duration_station": (reports.longest_avg_duration_station, "average_trip_duration", reports.STATION),
    "busiest_hour": (reports.busiest_hour, "total_trip_start_count", ["hour_of_the_day"]),
    "busiest_day": (reports.busiest_day, "total_trip_count", ["date"]),
}
KEYS = {
    "date": "date",
    "year": "int",
    "month": "int",
    "hour_of_the_day": "int",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "end_station_id": "bigint",
    "end_station_name": "string",
}


def publish_reports(trips: DataFrame, root: str, tables=None) -> int:
    """Store all report tables as one new edition under ``root``; return its number.

    Readers see the latest edition that is listed, and it is listed by creating a single folder
    once every table is written, so they never see tables of different editions. If a report
    fails, its error is raised and the edition before stays current. All reports read the
    one list of files that ``trips`` was made from. Older editions remain until removed.
    """
    spark = trips.sparkSession
    edition = (latest_edition(spark, root) or 0) + 1
    folder = f"{root}/tables-{edition}-{uuid.uuid4().hex}"
    chosen = {name: report for name, (report, _, _) in REPORTS.items()} if tables is None else tables
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: chosen[name](trips).write.parquet(f"{folder}/{name}"), chosen))
    fs.mkdirs(spark, f"{root}/editions/{edition}/{folder.rsplit('/', 1)[1]}")
    return edition


def latest_edition(spark: SparkSession, root: str) -> int | None:
    """Number of the current edition, or None before the first."""
    return max((int(name) for name in fs.folder_names(spark, f"{root}/editions/*")), default=None)


def read_report(spark: SparkSession, root: str, name: str, edition: int | None = None) -> DataFrame:
    """One report table of the current, or of a given, edition."""
    edition = edition or latest_edition(spark, root)
    (tables,) = fs.folder_names(spark, f"{root}/editions/{edition}/*")
    return spark.read.parquet(f"{root}/{tables}/{name}")


def read_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """All report tables of the current edition as one: report, its keys, and its value."""
    edition, rows = latest_edition(spark, root), None
    for name, (_, value, own) in REPORTS.items():
        table = read_report(spark, root, name, edition)
        keys = [(F.col(k) if k in own else F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()]
        part = table.select(F.lit(name).alias("report"), *keys, F.col(value).cast("double").alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def rolling_active_bikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sketches of the source's trips, stored, and the rolling counts they give."""
    folder = new_run_folder(spark, "bike-sketches")
    store_bike_sketches(reports.source_trips(spark, tables_dir), folder)
    return rolling_active_bikes(spark, folder)


def publish_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history load, then all reports over it published and read back as one table."""
    root = new_run_folder(spark, "reports")
    publish_reports(full_history_load_job(spark, tables_dir), root)
    return read_all_reports(spark, root)


def _report_sql(name: str, sql: str) -> str:
    _, value, own = REPORTS[name]
    types = {"int": "INTEGER", "string": "VARCHAR"}
    keys = ", ".join(f"CAST({k if k in own else 'NULL'} AS {types.get(t, t)}) AS {k}" for k, t in KEYS.items())
    return f"SELECT '{name}' AS report, {keys}, CAST({value} AS DOUBLE) AS value FROM ({sql})"


PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(
    _report_sql(name, getattr(reports, f"{name.upper()}_SQL")) for name in REPORTS
)
