import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from edge_rows import EDGE_ROWS, edge_source
from spokewise.plans import loads as L
from spokewise.schema import STORED_TRIP_SCHEMA
from spokewise.sources import fs
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.sinks import compact_partitions, replace_days, write_partitioned
from spokewise.operators.transforms import to_stored

D = dt.date


def trip_ids(spark, root):
    return sorted(
        (r.partition_date, r.partition_hour, r.trip_id)
        for r in read_partitioned(spark, root).collect()
    )


def files_under(path):
    out = {}
    for base, _, names in os.walk(path):
        for n in names:
            if not n.startswith((".", "_")):
                full = os.path.join(base, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


@pytest.mark.parametrize(
    "job,sql",
    [
        (L.daily_load_job, L.DAILY_LOAD_SQL),
        (L.range_backfill_job, L.RANGE_BACKFILL_SQL),
        (L.concurrent_day_loads_job, L.CONCURRENT_DAY_LOADS_SQL),
        (L.register_table_job, L.REGISTER_TABLE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_load_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_full_history_on_odd_rows(spark, odd):
    assert_same(L.full_history_load_job(spark, odd), odd, L.FULL_HISTORY_LOAD_SQL)


def test_daily_load_and_rerun(spark, workdir):
    root = os.path.join(workdir, "ds")
    src = edge_source(spark)
    L.daily_load(src, root, "2024-01-02")
    first = trip_ids(spark, root)
    assert first == [(D(2024, 1, 1), 0, 2), (D(2024, 1, 1), 7, 3), (D(2024, 1, 1), 7, 4), (D(2024, 1, 1), 8, None)]
    L.daily_load(src, root, "2024-01-02")
    assert trip_ids(spark, root) == first


def test_vanished_hour_is_cleared(spark, workdir):
    root = os.path.join(workdir, "ds")
    L.daily_load(edge_source(spark), root, "2024-01-02")
    smaller = [r for r in EDGE_ROWS if r[0] != "x5"]
    result = L.daily_load(edge_source(spark, smaller), root, "2024-01-02")
    assert result.cleared == [(D(2024, 1, 1), 8)]
    assert [h for _, h, _ in trip_ids(spark, root)] == [0, 7, 7]


def test_emptied_day_and_other_days_untouched(spark, workdir):
    root = os.path.join(workdir, "ds")
    L.range_backfill(edge_source(spark), root, "2024-01-01", "2024-01-04")
    assert len(trip_ids(spark, root)) == 8
    kept = files_under(os.path.join(root, "partition_date=2024-01-03"))
    without_day = [r for r in EDGE_ROWS if r[4] is None or r[4].date() != D(2024, 1, 1)]
    L.daily_load(edge_source(spark, without_day), root, "2024-01-02")
    rows = trip_ids(spark, root)
    assert len(rows) == 4 and all(d != D(2024, 1, 1) for d, _, _ in rows)
    assert files_under(os.path.join(root, "partition_date=2024-01-03")) == kept


def test_failed_write_keeps_previous_rows(spark, workdir):
    root = os.path.join(workdir, "ds")
    L.daily_load(edge_source(spark), root, "2024-01-02")
    before = trip_ids(spark, root)
    broken = edge_source(spark).withColumn(
        "duration_minutes", F.when(F.col("trip_id") == "3", F.raise_error("source read failed")).otherwise(F.col("duration_minutes"))
    )
    with pytest.raises(Exception, match="source read failed"):
        L.daily_load(broken, root, "2024-01-02")
    assert trip_ids(spark, root) == before
    L.daily_load(edge_source(spark), root, "2024-01-02")
    assert trip_ids(spark, root) == before


def test_malformed_run_date_raises_before_writing(spark, workdir):
    root = os.path.join(workdir, "ds")
    with pytest.raises(ValueError):
        L.daily_load(edge_source(spark), root, "2024/01/02")
    assert not os.path.exists(root)


def test_backfill_equals_daily_loads_and_concurrent_loads(spark, workdir):
    runs = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    a, b, c = (os.path.join(workdir, x) for x in "abc")
    L.range_backfill(edge_source(spark), a, runs[0], runs[-1])
    for r in reversed(runs):
        L.daily_load(edge_source(spark), b, r)
    L.concurrent_daily_loads(edge_source(spark), c, runs)
    assert trip_ids(spark, a) == trip_ids(spark, b) == trip_ids(spark, c)
    assert len(trip_ids(spark, a)) == 8
    assert L.range_backfill(edge_source(spark), os.path.join(workdir, "d"), "2024-01-04", "2024-01-01").written == []


def test_catch_up_leaves_stored_days_alone(spark, workdir):
    root = os.path.join(workdir, "ds")
    L.daily_load(edge_source(spark), root, "2024-01-02")
    kept = files_under(os.path.join(root, "partition_date=2024-01-01"))
    result = L.catch_up(edge_source(spark), root, "2024-01-01", "2024-01-04")
    assert {d for d, _ in result.written} == {D(2023, 12, 31), D(2024, 1, 3)}
    assert len(trip_ids(spark, root)) == 8
    assert files_under(os.path.join(root, "partition_date=2024-01-01")) == kept
    assert L.catch_up(edge_source(spark), root, "2024-01-01", "2024-01-04").written == []


def test_partitioned_write_layout_and_compaction(spark, workdir):
    root = os.path.join(workdir, "ds")
    stored = to_stored(edge_source(spark))
    write_partitioned(stored, root)
    write_partitioned(stored.repartition(3), root)
    names = sorted(os.listdir(os.path.join(root, "partition_date=2024-01-01")))
    assert names == ["partition_hour=0", "partition_hour=7", "partition_hour=8"]
    before = sorted(map(tuple, read_partitioned(spark, root).collect()), key=repr)
    assert len(before) == 16
    crowded = compact_partitions(spark, root, max_files=1)
    assert crowded
    assert all(n <= 1 for _, _, n in fs.partition_file_counts(spark, root))
    assert sorted(map(tuple, read_partitioned(spark, root).collect()), key=repr) == before
    assert compact_partitions(spark, root, max_files=1) == []


def test_partition_scan_prunes_dates(spark, workdir):
    root = os.path.join(workdir, "ds")
    L.full_history_load(edge_source(spark), root)
    df = read_partitioned(spark, root, D(2024, 1, 1), D(2024, 1, 2))
    assert df.count() == 4
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "partition_date" in plan
    assert read_partitioned(spark, os.path.join(workdir, "none")).count() == 0


def test_file_counts_skip_hidden_staging_folders(spark, workdir):
    root = os.path.join(workdir, "ds")
    stored = to_stored(edge_source(spark))
    write_partitioned(stored, root)
    write_partitioned(stored, os.path.join(root, ".spark-staging-stopped"))
    counts = fs.partition_file_counts(spark, root)
    assert len(counts) == 6 and all(n == 1 for _, _, n in counts)
    assert fs.partition_file_counts(spark, root, D(2024, 1, 1), D(2024, 1, 1)) == [
        (D(2024, 1, 1), 0, 1), (D(2024, 1, 1), 7, 1), (D(2024, 1, 1), 8, 1)
    ]


def test_written_partitions_are_told_for_days_before_1970(spark, workdir):
    """One row made up for the test, an hour before the epoch."""
    day = dt.date(1969, 12, 31)
    start = dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, None, None, None, start, None, None, None, None, None, day, 23)], STORED_TRIP_SCHEMA)
    result = replace_days(rows, f"{workdir}/trips")
    assert (result.written, result.cleared, result.written_rows) == ([(day, 23)], [], 1)
