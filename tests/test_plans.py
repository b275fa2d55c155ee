"""Physical-plan checks: filters reach the scan, columns are pruned, no Python runs."""

import pytest

from spokewise.operators.transforms import day_filter
from spokewise.plans import analytics, quality, reports, revisions, upkeep
from spokewise.sources.trips import read_source, table_path


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_parquet_scan(spark, sf0001):
    text = plan(day_filter(read_source(spark, table_path(sf0001, "bike_trips")), "2024-04-30"))
    assert "GreaterThanOrEqual(start_time" in text and "LessThan(start_time" in text


def test_report_reads_only_needed_columns(spark, sf0001):
    text = plan(reports.trips_per_day_job(spark, sf0001))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "trip_id" in schema and "start_time" in schema
    assert "duration_minutes" not in schema and "start_station_name" not in schema


def test_ranked_reports_limit_groups_before_single_partition(spark, sf0001):
    for job in (reports.most_common_route_job, reports.busiest_day_job, reports.top_start_stations_with_ties_job):
        assert "WindowGroupLimit" in plan(job(spark, sf0001))


@pytest.mark.parametrize(
    "job",
    [
        reports.avg_trips_per_hour_job,
        reports.longest_avg_duration_station_job,
        quality.id_conversion_failures_job,
        quality.conflicting_trip_versions_job,
        revisions.source_snapshot_as_of_job,
        revisions.changed_days_since_job,
        analytics.bike_relocations_job,
        analytics.station_flow_balance_job,
        analytics.approx_duration_quantiles_per_day_job,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_repairs_shuffle_hashes_and_not_whole_rows(spark, sf0001):
    trips = reports.source_trips(spark, sf0001)
    shuffles = [line for line in plan(upkeep.day_differences(trips, trips)).split("\n") if "hashpartitioning" in line]
    assert shuffles and not any("start_station_name" in line for line in shuffles)


def test_rows_are_not_shuffled_to_find_few_conflicts(spark, sf001, workdir):
    trips = reports.source_trips(spark, sf001)
    upkeep.judge_trips(trips).write.parquet(f"{workdir}/judged")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        held = upkeep.rows_set_aside(trips, spark.read.parquet(f"{workdir}/judged"), f"{workdir}/conflicting")
        assert "hashpartitioning" not in plan(held)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
