import os
from pathlib import Path

import pytest

from conftest import assert_same
from edge_rows import EDGE_ROWS, edge_source
from spokewise.sources import fs
from spokewise.sources.dataset import read_partitioned
from spokewise.streaming import ingest, jobs as S, running

CASES = [
    (S.streaming_partitioned_ingest_job, S.STREAMING_PARTITIONED_INGEST_SQL),
    (S.streaming_trips_per_day_job, S.STREAMING_TRIPS_PER_DAY_SQL),
    (S.streaming_hourly_counts_job, S.STREAMING_HOURLY_COUNTS_SQL),
    (S.streaming_route_counts_job, S.STREAMING_ROUTE_COUNTS_SQL),
    (S.streaming_busiest_hour_job, S.STREAMING_BUSIEST_HOUR_SQL),
    (S.streaming_revision_merge_job, S.STREAMING_REVISION_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_streams_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        edge_source(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_ingest_restart_adds_no_duplicates(spark, workdir):
    source = os.path.join(workdir, "source")
    first, second = EDGE_ROWS[:5], EDGE_ROWS[5:] + EDGE_ROWS[:2]
    _write_parts(spark, source, [first])
    out, held, cp = (os.path.join(workdir, x) for x in ("trips", "held", "cp"))
    for q in ingest.start_partitioned_ingest(ingest.trip_stream(spark, source + "/*"), out, held, cp):
        q.awaitTermination()
    assert read_partitioned(spark, out).count() == 5
    _write_parts(spark, os.path.join(workdir, "later"), [second])
    os.rename(os.path.join(workdir, "later", "part0"), os.path.join(source, "part1"))
    for _ in range(2):
        for q in ingest.start_partitioned_ingest(ingest.trip_stream(spark, source + "/*"), out, held, cp):
            q.awaitTermination()
    stored = read_partitioned(spark, out)
    assert stored.count() == len(first) + len(second) - 1
    assert spark.read.parquet(held).count() == 1


def test_running_counts_resume_from_checkpoint(spark, workdir):
    source = os.path.join(workdir, "source")
    _write_parts(spark, source, [EDGE_ROWS[:4]])
    out, cp = os.path.join(workdir, "out"), os.path.join(workdir, "cp")
    running.start_changelog(running.trips_per_day_updates(ingest.trip_stream(spark, source + "/*")), out, cp).awaitTermination()
    _write_parts(spark, os.path.join(workdir, "later"), [EDGE_ROWS[4:]])
    os.rename(os.path.join(workdir, "later", "part0"), os.path.join(source, "part1"))
    running.start_changelog(running.trips_per_day_updates(ingest.trip_stream(spark, source + "/*")), out, cp).awaitTermination()
    got = {r.date.isoformat(): r.trip_count for r in running.latest_by_key(spark, out, "date date, trip_count bigint", ["date"]).collect()}
    assert got == {"2023-12-31": 1, "2024-01-01": 3, "2024-01-03": 3}


def test_new_days_move_as_one_folder(spark, workdir):
    """Files join those of a stored hour; a day that is not stored yet moves whole."""
    staged, root = Path(workdir, "staged"), Path(workdir, "root")
    old, new, hour = "partition_date=2024-01-01", "partition_date=2024-01-02", "partition_hour=5"
    for folder in (staged / old / hour, staged / new / hour, root / old / hour):
        folder.mkdir(parents=True)
    for file in (staged / old / hour / "part-1", staged / new / hour / "part-2", root / old / hour / "part-0"):
        file.write_text(file.name)
    for _ in range(2):  # as after a stop
        fs.move_partitions(spark, str(staged), str(root))
        found = {str(f.relative_to(root)): f.read_text() for f in root.rglob("part-*")}
        assert found == {f"{old}/{hour}/part-0": "part-0", f"{old}/{hour}/part-1": "part-1", f"{new}/{hour}/part-2": "part-2"}
    assert not (staged / new).exists()
