"""Days and hours that lose all rows, streams beside loads, and sources of other formats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from edge_rows import EDGE_ROWS, edge_source
from spokewise.__main__ import main
from spokewise.functions.dates import parse_run_date
from spokewise.operators.transforms import to_stored
from spokewise.plans import loads as L
from spokewise.sources import fs
from spokewise.sources.dataset import read_partitioned
from spokewise.sources.sinks import compact_partitions
from spokewise.sources.trips import SchemaMismatch, read_source
from spokewise.streaming import ingest

DAY = dt.date(2024, 1, 1)


def partitions(spark, table):
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def test_a_load_lists_only_its_own_days(spark, workdir, monkeypatch):
    root = os.path.join(workdir, "trips")
    L.full_history_load(edge_source(spark), root)
    listed, plain = [], fs.matching_paths
    monkeypatch.setattr(fs, "matching_paths", lambda spark, pattern: listed.append(pattern) or plain(spark, pattern))
    L.daily_load(edge_source(spark), root, "2024-01-02")
    assert listed == [f"{root}/partition_date=2024-01-01/partition_hour=*"]
    folders = read_partitioned(spark, root, DAY, DAY).inputFiles()
    assert folders and all("partition_date=2024-01-01" in f for f in folders)


def test_catch_up_takes_the_last_day_in_utc(spark, workdir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    import time

    time.tzset()
    try:
        result = L.catch_up(edge_source(spark, EDGE_ROWS[1:2]), os.path.join(workdir, "trips"), "2024-01-02")
        assert result.written == [(DAY, 0)]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_run_date_with_a_line_feed_is_refused():
    with pytest.raises(ValueError):
        parse_run_date("2024-04-30\n")


def test_streams_and_loads_share_a_dataset(spark, workdir):
    source, root = (os.path.join(workdir, x) for x in ("source", "trips"))
    edge_source(spark).write.parquet(source)
    L.daily_load(edge_source(spark), root, "2024-01-02")
    loaded = read_partitioned(spark, root).count()
    for query in ingest.start_partitioned_ingest(ingest.trip_stream(spark, source), root, workdir + "/held", workdir + "/cp"):
        query.awaitTermination()
    assert read_partitioned(spark, root).count() == loaded + 8
    L.daily_load(edge_source(spark), root, "2024-01-02")
    assert read_partitioned(spark, root).count() == 8
    compact_partitions(spark, root)
    want = to_stored(edge_source(spark))
    assert read_partitioned(spark, root).select(want.columns).exceptAll(want).count() == 0
    assert read_partitioned(spark, root).count() == 8


def test_a_file_sink_folder_is_refused(spark, workdir):
    source, root = (os.path.join(workdir, x) for x in ("source", "trips"))
    edge_source(spark).write.parquet(source)
    query = ingest.trip_stream(spark, source).writeStream.format("parquet").option("checkpointLocation", workdir + "/cp")
    query.trigger(availableNow=True).start(root).awaitTermination()
    with pytest.raises(ValueError, match="written by a stream"):
        L.daily_load(edge_source(spark), root, "2024-01-02")


def test_other_formats_are_checked_too(spark, workdir):
    rows = edge_source(spark)
    rows.drop("bike_type").write.orc(workdir + "/orc")
    with pytest.raises(SchemaMismatch, match="bike_type"):
        read_source(spark, workdir + "/orc", "orc")
    turned = rows.select(*reversed(rows.columns))
    turned.write.option("header", True).csv(workdir + "/csv")
    got = read_source(spark, workdir + "/csv", "csv", {"header": True})
    assert got.columns == rows.columns
    assert {r.trip_id for r in got.collect()} == {r[0] for r in EDGE_ROWS}
    with pytest.raises(SchemaMismatch, match="bike_id"):
        turned.drop("bike_id").write.option("header", True).csv(workdir + "/short")
        read_source(spark, workdir + "/short", "csv", {"header": True})


def test_text_formats_refuse_missing_columns_and_bad_values(spark, workdir):
    rows = edge_source(spark, EDGE_ROWS[:3])
    rows.write.json(workdir + "/json")
    assert {r.duration_minutes for r in read_source(spark, workdir + "/json", "json").collect()} == {10, 20, 30}
    rows.drop("bike_type").write.json(workdir + "/short")
    with pytest.raises(SchemaMismatch, match="missing column bike_type"):
        read_source(spark, workdir + "/short", "json")
    bad = rows.withColumn("duration_minutes", F.lit("ten"))
    bad.write.json(workdir + "/bad-json")
    bad.write.option("header", True).csv(workdir + "/bad-csv")
    for fmt in ("json", "csv"):
        with pytest.raises(Exception, match="MALFORMED"):
            L.daily_load(read_source(spark, f"{workdir}/bad-{fmt}", fmt, {"header": True}), workdir + "/trips", "2024-01-02")
        assert read_partitioned(spark, workdir + "/trips").count() == 0


def test_report_prints_every_row(spark, workdir, capsys, monkeypatch):
    rows = [(str(i), "Walk Up", "1", "classic", dt.datetime(2024, 1, 1 + i % 31, i % 24), 1, "A", "2", "B", 5) for i in range(80)]
    L.full_history_load(edge_source(spark, rows), workdir + "/trips")
    monkeypatch.setattr(spark, "stop", lambda: None)
    main(["report", "--dataset", workdir + "/trips", "--name", "partition_inventory"])
    assert len(capsys.readouterr().out.splitlines()) == 1 + len({(i % 31, i % 24) for i in range(80)})
