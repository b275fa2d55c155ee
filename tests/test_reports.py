import pytest

from conftest import assert_same
from spokewise.plans import reports as R

CASES = [
    (R.trips_per_day_job, R.TRIPS_PER_DAY_SQL, False),
    (R.avg_duration_per_day_job, R.AVG_DURATION_PER_DAY_SQL, False),
    (R.top_start_stations_job, R.TOP_START_STATIONS_SQL, True),
    (R.top_start_stations_with_ties_job, R.TOP_START_STATIONS_WITH_TIES_SQL, False),
    (R.avg_trips_per_hour_job, R.AVG_TRIPS_PER_HOUR_SQL, True),
    (R.most_common_route_job, R.MOST_COMMON_ROUTE_SQL, False),
    (R.trips_per_month_job, R.TRIPS_PER_MONTH_SQL, True),
    (R.longest_avg_duration_station_job, R.LONGEST_AVG_DURATION_STATION_SQL, False),
    (R.busiest_hour_job, R.BUSIEST_HOUR_SQL, False),
    (R.busiest_day_job, R.BUSIEST_DAY_SQL, False),
    (R.trips_per_day_hour_job, R.TRIPS_PER_DAY_HOUR_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, job, sql, ordered):
    tables = request.getfixturevalue(scale)
    rows = assert_same(job(spark, tables), tables, sql, ordered=ordered)
    assert rows
