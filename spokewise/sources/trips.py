"""Reading the raw trip source and the side tables with declared schemas.

The source's own schema is compared with the declared one before any row is used:
a missing column or one of another type raises, extra columns are ignored. For
Parquet the check reads only file footers.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spokewise.schema import ARRIVAL_SCHEMA, LOAD_RUN_SCHEMA, RAW_TRIP_SCHEMA, REVISION_SCHEMA, STATION_SCHEMA


class SchemaMismatch(ValueError):
    """The source lacks a declared column or holds it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared field is present with its type."""
    present = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_declared(
    spark: SparkSession,
    path: str | None,
    declared: T.StructType,
    fmt: str = "parquet",
    options=None,
) -> DataFrame:
    """Read a source in format ``fmt``, check it against ``declared``, keep those columns.

    Without a path, the options name the source, as for a database or warehouse table.
    """
    options = options or {}
    if fmt in ("csv", "json"):
        df = _read_text(spark, path, declared, fmt, options)
    else:
        df = spark.read.format(fmt).options(**options).load(path)
        check_schema(df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def _read_text(spark: SparkSession, path: str | None, declared: T.StructType, fmt: str, options) -> DataFrame:
    """Read CSV or JSON: names are checked at once, values as they are read.

    These formats declare no types, so a value that does not fit its column fails the job
    that reads it, unless the options set another ``mode``. JSON names come from a pass over
    the data, which the option ``samplingRatio`` shortens.
    """
    given = {k.lower(): str(v).lower() for k, v in options.items()}
    if fmt == "json" or given.get("header") == "true":
        names = spark.read.format(fmt).options(**options).load(path).columns
    else:
        names = declared.fieldNames()
    missing = [c for c in declared.fieldNames() if c not in names]
    if missing:
        raise SchemaMismatch("; ".join(f"missing column {c}" for c in missing))
    # CSV values are read by position, so the schema follows the file's own order.
    fields = [declared[c] if c in declared.fieldNames() else T.StructField(c, T.StringType()) for c in names]
    strict = options if "mode" in given else {**options, "mode": "FAILFAST"}
    return spark.read.format(fmt).options(**strict).schema(T.StructType(fields)).load(path)


def read_source(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options=None) -> DataFrame:
    """The raw trip source: ten columns, values unchanged, repeats kept."""
    return read_declared(spark, path, RAW_TRIP_SCHEMA, fmt, options)


def read_revisions(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Later publications of trip records: corrections, withdrawals and late inserts."""
    return read_declared(spark, path, REVISION_SCHEMA, fmt, options)


def read_load_runs(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The scheduler's log of requested loads."""
    return read_declared(spark, path, LOAD_RUN_SCHEMA, fmt, options)


def read_arrivals(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """When the source published each trip record."""
    return read_declared(spark, path, ARRIVAL_SCHEMA, fmt, options)


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """The operator's station list, one row per station."""
    return read_declared(spark, path, STATION_SCHEMA, fmt, options)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")
