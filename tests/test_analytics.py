import datetime as dt
import math
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, sql_rows, tables_dir
from spokewise.operators import forecast
from spokewise.plans import analytics as A
from spokewise.plans.sql_common import STORED_TRIPS_SQL

SQL_CASES = [
    (A.approx_top_routes_job, A.APPROX_TOP_ROUTES_SQL),
    (A.station_flow_balance_job, A.STATION_FLOW_BALANCE_SQL),
    (A.bike_relocations_job, A.BIKE_RELOCATIONS_SQL),
    (A.hourly_demand_forecast_job, A.HOURLY_DEMAND_FORECAST_SQL),
    (A.round_trip_share_job, A.ROUND_TRIP_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), tables, sql)


def _edges(tables):
    _, rows = sql_rows(
        tables,
        f"""SELECT start_station_id, end_station_id, COUNT(*) FROM ({STORED_TRIPS_SQL})
            WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2""",
    )
    return rows


def test_distinct_bikes_within_five_percent(spark, odd):
    got = {r[0]: r[1] for r in A.approx_distinct_bikes_per_day_job(spark, odd).collect()}
    _, exact = sql_rows(odd, f"SELECT partition_date, COUNT(DISTINCT bike_id) FROM ({STORED_TRIPS_SQL}) GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert (got[day] == 0) == (n == 0)
        assert abs(got[day] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_bound(spark, odd):
    got = {r[0]: r[1:] for r in A.approx_duration_quantiles_per_day_job(spark, odd).collect()}
    _, rows = sql_rows(
        odd, f"SELECT partition_date, list_sort(list(duration_minutes)) FROM ({STORED_TRIPS_SQL}) GROUP BY 1"
    )
    for day, values in rows:
        values = [v for v in values if v is not None]
        if not values:
            assert got[day] == (None, None, None)
            continue
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[day]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_station_rank_solves_the_equations(spark, odd):
    got = {r[0]: r[1] for r in A.station_rank_job(spark, odd).collect()}
    edges = _edges(odd)
    nodes = sorted({s for s, _, _ in edges} | {e for _, e, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    m = np.zeros((n, n))
    for s, e, w in edges:
        m[index[e], index[s]] += w / out[s]
    for v in nodes:
        if out[v] == 0:
            m[:, index[v]] = 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - exact[index[v]]) < 1e-9


def test_components_and_hops_match_brute_force(spark, odd):
    edges = _edges(odd)
    neighbours = defaultdict(set)
    directed = defaultdict(set)
    for s, e, _ in edges:
        neighbours[s].add(e)
        neighbours[e].add(s)
        directed[s].add(e)
    expected = {}
    for v in neighbours:
        if v in expected:
            continue
        seen, todo = {v}, [v]
        while todo:
            for w in neighbours[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        for w in seen:
            expected[w] = min(seen)
    got = {r[0]: r[1] for r in A.station_components_job(spark, odd).collect()}
    assert got == expected
    out = defaultdict(int)
    for s, _, w in edges:
        out[s] += w
    hub = min(out, key=lambda v: (-out[v], v))
    dist, queue = {hub: 0}, deque([hub])
    while queue:
        v = queue.popleft()
        for w in directed[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    got = {r[0]: r[1] for r in A.station_hops_from_hub_job(spark, odd).collect()}
    assert got == dist


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_duration_model_is_no_worse_than_the_median(spark, tables):
    row = A.duration_model_job(spark, tables_dir(tables)).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.mae <= row.baseline_mae


def test_one_future_row_leaves_the_forecast_alone(spark, sf0001):
    trips = A.source_trips(spark, sf0001)
    stray = trips.limit(1).withColumn("partition_date", F.lit(dt.date(2030, 1, 1)))
    plain, with_stray = (forecast.hourly_demand_forecast(t) for t in (trips, trips.unionByName(stray)))
    assert {tuple(r) for r in plain.collect()} == {tuple(r) for r in with_stray.collect()}


def test_forecast_beats_the_overall_mean(spark, sf001):
    """On the last week of the data, the weekly pattern forecasts better than one flat rate."""
    start = dt.date(2024, 5, 20)
    trips = A.source_trips(spark, sf001).cache()
    expected = forecast.hourly_demand_forecast(trips, start).collect()
    week = trips.where((F.col("partition_date") >= F.lit(start)) & (F.col("partition_date") < F.lit(start + dt.timedelta(7))))
    seen = {tuple(r)[:3]: r[3] for r in week.groupBy("start_station_id", "partition_date", "partition_hour").count().collect()}
    actual = [seen.get(tuple(r)[:3], 0) for r in expected]
    flat = sum(r.expected_trips for r in expected) / len(expected)
    miss = sum((a - r.expected_trips) ** 2 for a, r in zip(actual, expected))
    assert miss < sum((a - flat) ** 2 for a in actual)
