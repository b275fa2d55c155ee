"""Merges, summaries and running reports that are stopped partway or see batches out of order."""

import os

import pytest

from edge_rows import edge_source, ts
from spokewise.operators.transforms import to_stored
from spokewise.plans import loads as L
from spokewise.plans import revisions as V
from spokewise.schema import REVISION_SCHEMA
from spokewise.sources import fs, sinks
from spokewise.sources.dataset import read_partitioned
from spokewise.streaming import ingest, running


def corrections(spark, *rows):
    """Made-up revisions (revision_id, duration) of trip 3, all published at one instant."""
    same = (ts(2024, 2, 1), False, "3", "Walk Up", "10", "classic", ts(2024, 1, 1, 7, 15), 2, "B", "2", "B")
    return spark.createDataFrame([(i, *same, minutes) for i, minutes in rows], REVISION_SCHEMA).coalesce(1)


def duration(spark, root):
    return [r.duration_minutes for r in read_partitioned(spark, root).where("trip_id = 3").collect()]


class Stopped(Exception):
    pass


def test_older_revision_in_a_later_batch_changes_nothing(spark, workdir):
    root = os.path.join(workdir, "trips")
    L.full_history_load(edge_source(spark), root)
    for i, row in enumerate([(9, 90), (5, 50)]):
        corrections(spark, row).write.parquet(f"{workdir}/revisions/part{i}")
        stream = ingest.revision_stream(spark, f"{workdir}/revisions/*")
        ingest.start_revision_merge(stream, root, f"{workdir}/cp").awaitTermination()
    assert duration(spark, root) == [90]


def test_summary_catches_up_after_a_stop(spark, workdir, monkeypatch):
    root, summary = (os.path.join(workdir, x) for x in ("trips", "summary"))
    L.full_history_load(edge_source(spark), root)
    V.upsert_summary(spark, summary, root)
    merge = lambda: V.merge_and_summarise(spark, root, summary, corrections(spark, (9, 90)), ts(2024, 1, 31), ts(2024, 3, 1))

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(V, "upsert_summary", stop)
        with pytest.raises(Stopped):
            merge()
    merge()
    want = V.daily_summary(read_partitioned(spark, root)).collect()
    assert sorted(V.read_summary(spark, summary).collect()) == sorted(want)
    assert merge() == []


def test_stopped_publication_is_finished_by_the_next_write(spark, workdir, monkeypatch):
    root = os.path.join(workdir, "trips")
    L.full_history_load(edge_source(spark), root)
    before = read_partitioned(spark, root).count()

    def lose_the_day(rows, root, days):
        for day in days:
            fs.set_aside(spark, root, f"partition_date={day}", "lost")
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_replace_days", lose_the_day)
        with pytest.raises(Stopped):
            V.merge_revisions(spark, root, corrections(spark, (9, 90)), ts(2024, 1, 31), ts(2024, 3, 1))
    assert read_partitioned(spark, root).count() < before
    sinks.compact_partitions(spark, root)
    assert read_partitioned(spark, root).count() == before and duration(spark, root) == [90]


def test_running_report_reads_a_snapshot_and_the_newest_batches(spark, workdir, monkeypatch):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", 4)
    out, schema = os.path.join(workdir, "out"), "day int, trips bigint"
    for batch in [*range(11), 10]:
        running.write_changes(spark.createDataFrame([(batch % 3, batch), (7, batch)], schema), out, batch, ["day"])
    snapshot, batches = running.changelog_folders(spark, out)
    assert [os.path.basename(p) for p in snapshot + batches] == ["before=8", "batch_id=8", "batch_id=9", "batch_id=10"]
    assert {tuple(r) for r in running.latest_by_key(spark, out, schema, ["day"]).collect()} == {(0, 9), (1, 10), (2, 8), (7, 10)}


def test_publication_repeated_after_its_swap_changes_nothing(spark, workdir, monkeypatch):
    root = os.path.join(workdir, "trips")
    L.full_history_load(edge_source(spark), root)
    before = read_partitioned(spark, root).count()
    note = sinks._note_unpublished

    def stop_when_clearing(spark, root, notes):
        if not notes:
            raise Stopped
        note(spark, root, notes)

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_note_unpublished", stop_when_clearing)
        with pytest.raises(Stopped):
            V.merge_revisions(spark, root, corrections(spark, (9, 90)), ts(2024, 1, 31), ts(2024, 3, 1))
    sinks.finish_publishing(spark, root)
    assert read_partitioned(spark, root).count() == before and duration(spark, root) == [90]


def test_compaction_uses_more_tasks_for_more_bytes(spark, workdir, monkeypatch):
    root = os.path.join(workdir, "trips")
    for _ in range(2):
        sinks.write_partitioned(to_stored(edge_source(spark)), root)
    monkeypatch.setattr(sinks, "COMPACTION_BYTES", 1, raising=False)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        sinks.compact_partitions(spark, root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    tasks = {os.path.basename(f).split("-")[1] for f in read_partitioned(spark, root).inputFiles()}
    assert len(tasks) > 1
