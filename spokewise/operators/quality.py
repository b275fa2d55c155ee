"""Data-quality views of the raw trip source.

All of them aggregate first and reshape after: repeats and versions are counted with
partial aggregation, so a row repeated a million times costs one hash entry per task,
and lists are built only over already-distinct values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date
from spokewise.functions.hashes import row_hash
from spokewise.functions.ids import lenient_int
from spokewise.schema import PARTITION_DATE, TEXT_ID_COLUMNS, TRIP_COLUMNS


def id_conversion_failures(raw: DataFrame) -> DataFrame:
    """Per UTC day and id column: raw values present, and those failing conversion."""
    loadable = raw.where(F.col("start_time").isNotNull())
    counts = []
    for c in TEXT_ID_COLUMNS:
        counts.append(F.count(c).alias(f"{c}__present"))
        counts.append(F.count_if(F.col(c).isNotNull() & lenient_int(c).isNull()).alias(f"{c}__failed"))
    per_day = loadable.groupBy(utc_date("start_time").alias(PARTITION_DATE)).agg(*counts)
    stacked = ", ".join(f"'{c}', `{c}__present`, `{c}__failed`" for c in TEXT_ID_COLUMNS)
    return per_day.selectExpr(
        PARTITION_DATE,
        f"stack({len(TEXT_ID_COLUMNS)}, {stacked}) AS (column_name, present, failed)",
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, identical in all ten columns, with copies.

    Few rows repeat, so all are first counted by hash, which takes a task a fraction of the
    memory; only rows whose hash repeats are then compared whole.
    """
    repeated = raw.groupBy(row_hash(TRIP_COLUMNS).alias("_row")).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return (
        raw.withColumn("_row", row_hash(TRIP_COLUMNS))
        .join(repeated, "_row", "left_semi")
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_trip_versions(raw: DataFrame) -> DataFrame:
    """Converted trip ids carried by at least two different raw rows.

    Rows with a null converted id are ignored. Versions are counted by a two-level
    aggregation, per (id, raw row) and then per id, in place of a distinct count. Raw rows are
    told apart by 128 bits of hash, so that tasks neither hold nor shuffle them whole.
    """
    version = [row_hash(TRIP_COLUMNS).alias("_a"), row_hash(TRIP_COLUMNS, "b").alias("_b")]
    keyed = raw.select(lenient_int("trip_id").alias("_cid"), *version).where(F.col("_cid").isNotNull())
    versions = keyed.groupBy("_cid", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(F.col("_cid").alias("trip_id"))
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("version_count") >= 2)
    )


def station_name_variants(raw: DataFrame) -> DataFrame:
    """Start station ids seen with more than one exact name, with the sorted names."""
    named = raw.where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
    pairs = named.groupBy("start_station_id", "start_station_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.sort_array(F.collect_list("start_station_name")).alias("names"),
            F.count(F.lit(1)).cast("int").alias("name_count"),
            F.sum("_n").alias("row_count"),
        )
        .where(F.col("name_count") >= 2)
    )


def load_audit(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC day: source rows, stored rows, counted trips and stored null durations."""
    source_counts = (
        raw.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias(PARTITION_DATE))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    stored_counts = stored.groupBy(PARTITION_DATE).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count("trip_id").alias("trip_count"),
        F.count_if(F.col("duration_minutes").isNull()).alias("null_duration_rows"),
    )
    joined = source_counts.join(stored_counts, PARTITION_DATE, "full_outer")
    return joined.select(
        PARTITION_DATE,
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
        F.coalesce("null_duration_rows", F.lit(0)).alias("null_duration_rows"),
    )


class AuditMismatch(AssertionError):
    """Some day's stored rows differ from its source rows."""


# Longest plausible rental in minutes: one day.
MAX_PLAUSIBLE_MINUTES = 1440


def duration_outliers(stored: DataFrame, max_minutes: int = MAX_PLAUSIBLE_MINUTES) -> DataFrame:
    """Per stored day: rows, missing durations, non-positive ones, and those over ``max_minutes``."""
    d = F.col("duration_minutes")
    return stored.groupBy(PARTITION_DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNull()).alias("missing"),
        F.count_if(d <= 0).alias("non_positive"),
        F.count_if(d > max_minutes).alias("over_limit"),
    )
