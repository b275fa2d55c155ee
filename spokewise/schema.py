"""Schemas of the trip source, the stored trip dataset and the side tables.

Every field is nullable: the source declares no required column and no key.
"""

from pyspark.sql import types as T

# The three ids that arrive as text and are converted leniently on load.
TEXT_ID_COLUMNS = ("trip_id", "bike_id", "end_station_id")

PARTITION_DATE = "partition_date"
PARTITION_HOUR = "partition_hour"
PARTITION_COLUMNS = (PARTITION_DATE, PARTITION_HOUR)

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("subscriber_type", T.StringType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("bike_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("duration_minutes", T.LongType()),
    ]
)

TRIP_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)

# Data columns of the stored dataset: the raw columns with the text ids as BIGINT.
STORED_DATA_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.LongType()) if f.name in TEXT_ID_COLUMNS else f
        for f in RAW_TRIP_SCHEMA.fields
    ]
)

STORED_TRIP_SCHEMA = T.StructType(
    STORED_DATA_SCHEMA.fields
    + [
        T.StructField(PARTITION_DATE, T.DateType()),
        T.StructField(PARTITION_HOUR, T.IntegerType()),
    ]
)

STORED_COLUMNS = tuple(f.name for f in STORED_TRIP_SCHEMA.fields)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
    + RAW_TRIP_SCHEMA.fields
)

LOAD_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_kind", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("queued_at", T.TimestampType()),
    ]
)

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("docks", T.LongType()),
    ]
)


def stored_table_ddl():
    """Column list of the stored dataset for CREATE TABLE, partition columns last."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in STORED_TRIP_SCHEMA.fields)
