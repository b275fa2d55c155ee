"""Stations and bikes: capacity, mileage, arrivals, names, chains and riding times."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from conftest import assert_same, sql_rows
from edge_rows import edge_source, row, ts
from spokewise.operators import capacity, chains, graph, names
from spokewise.operators.transforms import to_stored
from spokewise.plans import analytics as A
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.schema import STATION_SCHEMA

SQL_CASES = [
    (A.overnight_stock_plan_job, A.OVERNIGHT_STOCK_PLAN_SQL),
    (A.station_daily_utilization_job, A.STATION_DAILY_UTILIZATION_SQL),
    (A.late_arrival_profile_job, A.LATE_ARRIVAL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_jobs_match_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), tables, sql)


def test_mileage_matches_sql(spark, odd):
    _, want = sql_rows(odd, A.BIKE_MILEAGE_SQL)
    got = {r[0]: tuple(r)[1:] for r in A.bike_mileage_job(spark, odd).collect()}
    assert got == {r[0]: (r[1], r[2], pytest.approx(r[3], abs=1e-6), r[4]) for r in want}


def test_stock_plan_takes_one_instant_together_and_links_hours(spark):
    at = lambda hour, minute: ts(2024, 1, 1, hour, minute)
    rows = [
        row("1", at(8, 0), 1, "A", "2", "B", 30),
        row("2", at(8, 30), 2, "B", "1", "A", 60),
        row("3", at(9, 30), 1, "A", "2", "B", None),
        row("4", at(23, 50), 1, "A", "2", "B", 20),
    ]
    stations = spark.createDataFrame([(1, "A", 0.0, 0.0, 2), (2, "B", 0.0, 0.0, None)], STATION_SCHEMA)
    got = {tuple(r) for r in capacity.overnight_stock_plan(to_stored(edge_source(spark, rows)), stations).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # Station 2 gets and gives a bike at 8:30, so its level never moves.
    assert got == {(1, first, 2, 0, 2, True), (2, first, 0, 0, None, None), (2, second, 0, 1, None, None)}


def stored_rows(tables, columns, where="TRUE"):
    return sql_rows(tables, f"SELECT {columns} FROM ({STORED_TRIPS_SQL}) WHERE {where}")[1]


def test_fastest_ride_times_match_all_pairs_search(spark, odd):
    rides = defaultdict(list)
    for a, b, d in stored_rows(odd, "start_station_id, end_station_id, duration_minutes", "duration_minutes > 0"):
        if a is not None and b is not None and a != b:
            rides[a, b].append(d)
    best = {k: sorted(v)[(len(v) - 1) // 2] for k, v in rides.items()}
    stops = {s for pair in best for s in pair}
    for via in stops:
        into = [(a, m) for (a, b), m in best.items() if b == via]
        out = [(b, m) for (a, b), m in best.items() if a == via]
        for a, m in into:
            for b, n in out:
                if a != b and m + n < best.get((a, b), float("inf")):
                    best[a, b] = m + n
    assert {(r[0], r[1]): r[2] for r in A.fastest_ride_times_job(spark, odd).collect()} == best


def all_chains(rows):
    """Occurrences of every chain, counted one bike and place at a time."""
    low = lambda v: (v is not None, v or 0)
    found = Counter()
    for _, ridden in groupby(sorted(set(rows), key=lambda r: (r[0], r[1], low(r[2]), low(r[3]))), key=lambda r: r[0]):
        ridden = list(ridden)
        for i in range(len(ridden)):
            chain = [ridden[i][2], ridden[i][3]]
            for _, _, start, end in ridden[i + 1 :]:
                if None in chain or end is None or start != chain[-1]:
                    break
                chain.append(end)
                found[tuple(chain)] += 1
    return {c: n for c, n in found.items() if n >= 2}


def test_frequent_chains_match_plain_counting(spark, odd):
    columns = "bike_id, start_time, start_station_id, end_station_id"
    want = all_chains(stored_rows(odd, columns, "bike_id IS NOT NULL"))
    assert want
    got = {tuple(r.stations): r.occurrences for r in A.frequent_station_chains_job(spark, odd).collect()}
    assert got == want


def test_chains_cross_midnight_and_grow(spark, monkeypatch):
    ride = lambda n, bike, day, a, b: row(str(n), ts(2024, 1, day, 12), a, "", str(b), "", 5, bike)
    rows = [ride(n, str(bike), 1 + i, *leg) for bike in (1, 2) for n, (i, leg) in enumerate(enumerate([(1, 2), (2, 3), (3, 3), (3, 1)]))]
    got = {tuple(r[0]): r[1] for r in chains.frequent_station_chains(to_stored(edge_source(spark, rows))).collect()}
    assert got == {(1, 2, 3): 2, (2, 3, 3): 2, (3, 3, 1): 2, (1, 2, 3, 3): 2, (2, 3, 3, 1): 2, (1, 2, 3, 3, 1): 2}
    monkeypatch.setattr(chains, "TRIPS_PER_OCCURRENCE", 2)
    assert chains.frequent_station_chains(to_stored(edge_source(spark, rows))).count() == 0


def name_periods(rows):
    """Periods of one name per station, found in one pass over its ordered rows."""
    named = [(s, t, n.strip(" \t\n"), n.strip(" \t\n").lower()) for s, t, n in rows]
    out = set()
    for station, own in groupby(sorted(named, key=lambda r: (r[0], r[1], r[3])), key=lambda r: r[0]):
        periods = [list(p) for _, p in groupby(own, key=lambda r: r[3])]
        for p, after in zip(periods, periods[1:] + [None]):
            spellings = Counter(r[2] for r in p)
            best = min(spellings, key=lambda s: (-spellings[s], s))
            out.add((station, best, p[0][1], after and after[0][1]))
    return out


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_name_history_matches_a_plain_pass(spark, request, scale):
    tables = request.getfixturevalue(scale)
    where = "start_station_id IS NOT NULL AND start_station_name IS NOT NULL"
    want = name_periods(stored_rows(tables, "start_station_id, start_time, start_station_name", where))
    plain = lambda t: t and t.replace(tzinfo=None)
    got = {(r[0], r[1], plain(r[2]), plain(r[3])) for r in A.station_name_history_job(spark, tables).collect()}
    assert got == want


def test_network_jobs_take_no_trips(spark):
    none = to_stored(edge_source(spark, []))
    for build in (graph.fastest_ride_times, chains.frequent_station_chains, names.station_name_history):
        assert build(none).count() == 0
