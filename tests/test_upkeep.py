"""Repairs, clean trips, stored sketches, report editions and station stock."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, normalize, spark_rows, sql_rows
from edge_rows import EDGE_ROWS, edge_source, row, ts
from spokewise.operators.transforms import to_stored
from spokewise.plans import loads as L
from spokewise.plans import reports, summaries, upkeep
from spokewise.plans.sql_common import STORED_TRIPS_SQL
from spokewise.sources.dataset import read_partitioned
from spokewise.streaming import ingest, running, stock
from spokewise.streaming import jobs as S
from test_guarantees import files_under


@pytest.mark.parametrize(
    "job,sql",
    [
        (upkeep.repair_stale_days_job, upkeep.REPAIR_STALE_DAYS_SQL),
        (upkeep.publish_clean_trips_job, upkeep.PUBLISH_CLEAN_TRIPS_SQL),
        (summaries.publish_reports_job, summaries.PUBLISH_REPORTS_SQL),
        (S.streaming_station_stock_job, S.STREAMING_STATION_STOCK_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_repair_touches_only_stale_days_and_finds_nothing_again(spark, workdir):
    root = os.path.join(workdir, "trips")
    L.full_history_load(edge_source(spark), root)
    # The name moves from one column to another, a row is doubled, a day vanishes and another appears.
    changed = [r for r in EDGE_ROWS if r[0] not in ("3", "1")]
    moved = list(EDGE_ROWS[2])
    moved[1], moved[3] = None, "Walk Up"
    now = edge_source(spark, changed + [tuple(moved), EDGE_ROWS[1], row("60", ts(2024, 2, 1), 1, "A", "2", "B", 1)])
    before = files_under(os.path.join(root, "partition_date=2024-01-03"))
    got = {tuple(r) for r in upkeep.repair_stale_days(now, root).collect()}
    assert got == {(dt.date(2023, 12, 31), 0, 1), (dt.date(2024, 1, 1), 2, 1), (dt.date(2024, 2, 1), 1, 0)}
    assert files_under(os.path.join(root, "partition_date=2024-01-03")) == before
    assert normalize(spark_rows(read_partitioned(spark, root))) == normalize(spark_rows(to_stored(now)))
    assert upkeep.repair_stale_days(now, root).count() == 0


def test_clean_trips_and_those_set_aside_add_up(spark, workdir):
    root, aside = (os.path.join(workdir, x) for x in ("trips", "aside"))
    conflict = row("3", ts(2024, 1, 1, 7, 15), 2, "B", "1", "A", 31)
    rows = EDGE_ROWS + [EDGE_ROWS[0], EDGE_ROWS[4], conflict, row("07", EDGE_ROWS[6][4], None, "C", "3", "D", 5)]
    clean = upkeep.publish_clean_trips(to_stored(edge_source(spark, rows)), root, aside)
    assert sorted(r.trip_id for r in clean.collect()) == [1, 2, 4, 6, 7, 9]
    held = sorted((r.trip_id or 0, r.duration_minutes) for r in spark.read.parquet(aside).collect())
    assert held == [(0, 60), (0, 60), (3, 30), (3, 31)]
    # Days whose trips are all gone leave the dataset.
    upkeep.publish_clean_trips(to_stored(edge_source(spark, EDGE_ROWS[:1])), root, aside)
    assert [r.trip_id for r in read_partitioned(spark, root).collect()] == [1]


def test_rolling_bikes_stay_near_the_exact_count(spark, odd):
    _, used = sql_rows(odd, f"SELECT DISTINCT partition_date, bike_id FROM ({STORED_TRIPS_SQL})")
    got = {r[0]: r[1:] for r in summaries.rolling_active_bikes_job(spark, odd).collect()}
    assert set(got) == {d for d, _ in used}
    for day, estimates in got.items():
        for span, estimate in zip((7, 30), estimates):
            exact = len({b for d, b in used if b is not None and 0 <= (day - d).days < span})
            assert abs(estimate - exact) <= 0.05 * exact


def test_a_reloaded_day_replaces_only_its_own_sketch(spark, workdir):
    folder, day = os.path.join(workdir, "sketches"), dt.date(2024, 1, 1)
    trips = to_stored(edge_source(spark))
    summaries.store_bike_sketches(trips, folder)
    other = files_under(os.path.join(folder, "partition_date=2024-01-03"))
    more = trips.where(F.col("partition_date") == day).withColumn("bike_id", F.col("trip_id"))
    summaries.store_bike_sketches(more, folder, [day])
    count = lambda first, last: summaries.active_bikes_between(spark, folder, first, last)
    assert count(day, day) == 3 and count(day, dt.date(2024, 1, 3)) == 4 and count(dt.date(2020, 1, 1), dt.date(2020, 1, 2)) == 0
    summaries.store_bike_sketches(trips.limit(0), folder, [day])
    assert count(day, day) == 0 and files_under(os.path.join(folder, "partition_date=2024-01-03")) == other


def test_a_failed_report_keeps_the_edition_before(spark, workdir):
    root, trips = os.path.join(workdir, "reports"), to_stored(edge_source(spark))
    assert summaries.publish_reports(trips, root) == 1
    before = spark_rows(summaries.read_all_reports(spark, root))
    broken = lambda t: reports.busiest_day(t).withColumn("total_trip_count", F.raise_error(F.lit("report failed")))
    with pytest.raises(Exception, match="report failed"):
        summaries.publish_reports(trips.limit(1), root, {"trips_per_day": reports.trips_per_day, "busiest_day": broken})
    assert spark_rows(summaries.read_all_reports(spark, root)) == before
    assert summaries.publish_reports(trips.limit(1), root) == 2
    assert summaries.read_report(spark, root, "busiest_day").count() == 1


def test_stock_resumes_and_ignores_late_trips(spark, workdir):
    source, out = os.path.join(workdir, "source"), os.path.join(workdir, "out")
    parts = [
        [row("1", ts(2024, 1, 2), 1, "A", "2", "B", 10, "7"), row("2", ts(2024, 1, 3), 1, "A", "3", "C", 999, "8")],
        [row("3", ts(2024, 1, 1), 1, "A", "5", "E", 10, "7"), row("4", ts(2024, 1, 3, 1), 1, "A", "5", "E", 1, "x")],
        [row("5", ts(2024, 1, 9), 1, "A", "Event", "E", 10, "9")],
    ]
    for i, (rows, want) in enumerate(zip(parts, [{2: 1}, {2: 1}, {2: 1, 3: 1}])):
        edge_source(spark, rows).coalesce(1).write.parquet(f"{source}/part{i}")
        updates = stock.latest_trip_updates(ingest.trip_stream(spark, f"{source}/*"))
        running.start_changelog(updates, out, f"{workdir}/cp", keys=["bike_id"]).awaitTermination()
        assert dict(map(tuple, stock.station_stock_now(spark, out).collect())) == want
