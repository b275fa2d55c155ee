import re

import pytest

from conftest import assert_same
from spokewise.operators import quality as O
from spokewise.plans import quality as Q
from spokewise.plans import reports as R
from spokewise.schema import RAW_TRIP_SCHEMA

CASES = [
    (Q.source_scan_job, Q.SOURCE_SCAN_SQL),
    (Q.day_filter_job, Q.DAY_FILTER_SQL),
    (Q.normalize_ids_job, Q.NORMALIZE_IDS_SQL),
    (Q.partition_columns_job, Q.PARTITION_COLUMNS_SQL),
    (Q.id_conversion_failures_job, Q.ID_CONVERSION_FAILURES_SQL),
    (Q.repeated_trip_rows_job, Q.REPEATED_TRIP_ROWS_SQL),
    (Q.conflicting_trip_versions_job, Q.CONFLICTING_TRIP_VERSIONS_SQL),
    (Q.station_name_variants_job, Q.STATION_NAME_VARIANTS_SQL),
    (Q.quarantine_unloadable_rows_job, Q.QUARANTINE_UNLOADABLE_ROWS_SQL),
    (Q.partitioned_write_job, Q.PARTITIONED_WRITE_SQL),
    (Q.daily_load_audit_job, Q.DAILY_LOAD_AUDIT_SQL),
    (Q.partition_inventory_job, R.PARTITION_INVENTORY_SQL),
    (Q.trips_per_day_in_range_job, Q.TRIPS_PER_DAY_IN_RANGE_SQL),
    (Q.duration_outliers_job, Q.DURATION_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), tables, sql)


def made_up_trips(spark):
    """Rows invented for the tests: a repeated row, and two that differ only in which value is null."""
    row = lambda trip, kind, bike: (trip, kind, bike, None, None, None, None, None, None, None)
    rows = [row("1", "a", None), row("1", None, "a"), row("2", "b", "b"), row("2", "b", "b"), row("x", "c", "d"), row("x", "d", "c")]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def first_keys(df):
    """Grouping keys of the aggregation that reads the source: what each task holds for every row."""
    return re.findall(r"HashAggregate\(keys=\[(.*?)\], functions=\[partial_", df._jdf.queryExecution().executedPlan().toString())[-1]


def test_repeated_rows_are_first_counted_by_hash(spark):
    found = O.repeated_rows(made_up_trips(spark))
    assert [(r.trip_id, r.copies) for r in found.collect()] == [("2", 2)]
    assert "subscriber_type" not in first_keys(O.repeated_rows(made_up_trips(spark)))


def test_conflicting_versions_are_counted_by_hash(spark):
    found = O.conflicting_trip_versions(made_up_trips(spark))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2)]
    assert "subscriber_type" not in first_keys(O.conflicting_trip_versions(made_up_trips(spark)))
