"""Reports over the nine hand-made edge rows, against values worked out by hand."""

import datetime as dt

import pytest

from edge_rows import edge_source
from spokewise.operators.transforms import to_stored
from spokewise.plans import reports as R

D = dt.date


@pytest.fixture(scope="module")
def trips(spark):
    return to_stored(edge_source(spark)).cache()


def rows(df, drop_ranking=True):
    out = [tuple(r) for r in df.collect()]
    if drop_ranking and "ranking" in df.columns:
        assert all(r[-1] == 1 for r in out)
        out = [r[:-1] for r in out]
    return sorted(out, key=lambda r: [(v is None, 0 if v is None else v) for v in r])


def test_trips_per_day(trips):
    assert rows(R.trips_per_day(trips)) == [(D(2023, 12, 31), 1), (D(2024, 1, 1), 3), (D(2024, 1, 3), 3)]


def test_avg_duration_per_day(trips):
    got = dict(rows(R.avg_duration_per_day(trips)))
    assert got == pytest.approx({D(2023, 12, 31): 10.0, D(2024, 1, 1): 110 / 3, D(2024, 1, 3): 17.5})


def test_top_start_stations_tie_at_cut(trips):
    got = [tuple(r) for r in R.top_start_stations(trips, k=3).collect()]
    assert got[:2] in ([(1, "A", 2), (2, "B", 2)], [(2, "B", 2), (1, "A", 2)])
    assert got[2] == (None, "C", 1)


def test_top_start_stations_with_ties(trips):
    got = rows(R.top_start_stations_with_ties(trips, k=3), drop_ranking=False)
    assert sorted(r[3] for r in got) == [1, 1, 3, 3, 3]


def test_avg_trips_per_hour_divisor_counts_days_with_rows(trips):
    got = [tuple(r) for r in R.avg_trips_per_hour(trips).collect()]
    assert got == [(0, 1.0), (7, 1.5), (8, 0.0), (23, 1.5)]


def test_most_common_route(trips):
    assert rows(R.most_common_route(trips)) == [(1, "A", 2, "B", 2), (2, "B", 1, "A", 2)]


def test_trips_per_month(trips):
    assert [tuple(r) for r in R.trips_per_month(trips).collect()] == [(2023, 12, 1), (2024, 1, 6)]


def test_longest_avg_duration_station(trips):
    assert rows(R.longest_avg_duration_station(trips)) == [(1, "A", 30.0), (1, "A2", 30.0), (2, "B", 30.0)]


def test_busiest_hour(trips):
    assert rows(R.busiest_hour(trips)) == [(7, 3), (23, 3)]


def test_busiest_day(trips):
    assert rows(R.busiest_day(trips)) == [(D(2024, 1, 1), 3), (D(2024, 1, 3), 3)]
