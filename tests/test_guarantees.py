"""Guarantees beyond the rows: schema checks, storage format, audits, merges, replays."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edge_rows import EDGE_ROWS, edge_source, ts
from spokewise.__main__ import main as cli
from spokewise.operators.quality import AuditMismatch
from spokewise.plans import loads as L
from spokewise.plans import quality as Q
from spokewise.plans import revisions as V
from spokewise.schema import REVISION_SCHEMA
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.trips import SchemaMismatch, read_source


def files_under(path):
    out = {}
    for base, _, names in os.walk(path):
        for n in names:
            if not n.startswith((".", "_")):
                full = os.path.join(base, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_source_schema_is_checked_before_rows_are_used(spark, workdir):
    good = os.path.join(workdir, "good")
    edge_source(spark).withColumn("extra", F.lit(1)).write.parquet(good)
    assert read_source(spark, good).columns[0] == "trip_id"
    missing = os.path.join(workdir, "missing")
    edge_source(spark).drop("bike_type").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column bike_type"):
        read_source(spark, missing)
    retyped = os.path.join(workdir, "retyped")
    edge_source(spark).withColumn("duration_minutes", F.col("duration_minutes").cast("string")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="duration_minutes"):
        read_source(spark, retyped)


def test_stored_files_use_microsecond_timestamps(spark, workdir):
    root = os.path.join(workdir, "ds")
    L.daily_load(edge_source(spark), root, "2024-01-02")
    files = glob.glob(os.path.join(root, "partition_date=*", "partition_hour=*", "*.parquet"))
    assert files
    for f in files:
        column = pq.ParquetFile(f).schema.column(4)
        assert column.name == "start_time"
        assert "timeUnit=microseconds" in str(column.logical_type)


def test_audit_fails_when_a_day_is_short(spark, workdir):
    root = os.path.join(workdir, "ds")
    source = edge_source(spark)
    L.full_history_load(source, root)
    assert Q.audit_load(source, root).where("source_rows = stored_rows").count() == 3
    L.daily_load(edge_source(spark, [r for r in EDGE_ROWS if r[0] != "3"]), root, "2024-01-02")
    with pytest.raises(AuditMismatch):
        Q.audit_load(source, root)


def revision(rid, at, deleted, trip_id, start=None, duration=None, sid=1, sname="A"):
    if deleted:
        return (rid, at, True, trip_id) + (None,) * 9
    return (rid, at, False, trip_id, "Walk Up", "10", "classic", start, sid, sname, "2", "B", duration)


def test_merge_rewrites_only_changed_days_and_reruns_cleanly(spark, workdir):
    # Made-up revisions of the edge rows: a correction, a withdrawal, a late insert
    # and a republication identical to the stored row.
    revs = spark.createDataFrame(
        [
            revision(1, ts(2024, 2, 1), False, "3", ts(2024, 1, 1, 7, 15), 31, 2, "B"),
            revision(2, ts(2024, 2, 2), True, "7"),
            revision(3, ts(2024, 2, 3), False, "50", ts(2024, 1, 5, 9, 0), 12),
            revision(4, ts(2024, 2, 4), False, "1", ts(2023, 12, 31, 23, 59, 59, 999999), 10),
        ],
        REVISION_SCHEMA,
    )
    root = os.path.join(workdir, "ds")
    L.full_history_load(edge_source(spark), root)
    untouched = files_under(os.path.join(root, "partition_date=2023-12-31"))
    days = V.merge_revisions(spark, root, revs, ts(2024, 1, 31), ts(2024, 3, 1))
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 5)]
    assert files_under(os.path.join(root, "partition_date=2023-12-31")) == untouched
    stored = {r.trip_id: r.duration_minutes for r in read_partitioned(spark, root).collect()}
    assert stored[3] == 31 and 7 not in stored and stored[50] == 12
    assert V.merge_revisions(spark, root, revs, ts(2024, 1, 31), ts(2024, 3, 1)) == []


def test_replay_is_repeatable_and_reports_invalid_runs(spark, sf0001, workdir):
    raw = read_source(spark, os.path.join(sf0001, "bike_trips.parquet"))
    revs = spark.read.parquet(os.path.join(sf0001, "trip_revisions.parquet"))
    runs = spark.read.parquet(os.path.join(sf0001, "load_runs.parquet"))
    root = os.path.join(workdir, "ds")
    invalid = V.replay_load_runs(raw, revs, runs, root)
    first = sorted(map(tuple, read_partitioned(spark, root).collect()), key=repr)
    assert invalid.count() > 0 and invalid.where("run_id IS NULL").count() == 0
    V.replay_load_runs(raw, revs, runs, root)
    assert sorted(map(tuple, read_partitioned(spark, root).collect()), key=repr) == first


def test_command_line_load_register_and_report(spark, workdir, capsys):
    source = os.path.join(workdir, "source")
    edge_source(spark).write.parquet(source)
    root = os.path.join(workdir, "ds")
    assert cli(["backfill", "--source", source, "--dataset", root, "--first", "2024-01-01", "--last", "2024-01-04"]) == 0
    assert cli(["register", "--dataset", root, "--table", "cli_trips"]) == 0
    assert spark.table("cli_trips").count() == 8
    out = os.path.join(workdir, "report")
    assert cli(["report", "--dataset", root, "--name", "busiest_day", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 2
