"""Jobs that bring trip revisions into the stored dataset.

Merging a window of revisions rewrites only the days whose stored rows change; the
per-day summary is then recomputed for those days alone. Replaying the scheduler's
log computes, for every day any valid run loaded, that day's rows as of the last
run that loaded it, and writes all of them in one job.
"""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date
from spokewise.functions.hashes import row_hash
from spokewise.operators import revisions as V
from spokewise.operators.runs import latest_run_per_day, resolve_run_days
from spokewise.operators.transforms import keep_days, to_stored
from spokewise.plans.loads import full_history_load
from spokewise.schema import PARTITION_DATE, STORED_COLUMNS, TRIP_COLUMNS
from spokewise.sources import fs
from spokewise.sources.dataset import read_days, read_partitioned
from spokewise.sources.sinks import distribute, finish_publishing, publish, replace_days
from spokewise.sources.trips import read_load_runs, read_revisions, read_source, table_path
from spokewise.workspace import new_run_folder

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = ("date", "trip_count", "trip_trip_duration_minutes")


def _split_by_key(stored: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Stored rows whose trip_id is (semi) or is not (anti) among ``ids``; nulls count as absent."""
    split = V.with_ids if how == "left_semi" else V.without_ids
    return split(stored.withColumn(V.CID, F.col("trip_id")), ids).drop(V.CID)


def apply_latest_revisions(spark: SparkSession, root: str, window: DataFrame, before_writing=None) -> list:
    """Apply keyed revisions to the dataset at ``root``: each id's latest one wins.

    Stored rows of every id in ``window`` are replaced by that id's latest revision,
    or removed when it is a withdrawal. Returns the days rewritten: those whose
    multiset of stored rows changes. Other days' files are not touched, and applying
    the same revisions again changes nothing further. ``before_writing`` is called with
    those days before the dataset changes.
    """
    finish_publishing(spark, root)
    winners = V.latest_revisions(window)
    ids = winners.select(V.CID)
    new = to_stored(winners.where(~F.col("is_deleted")).select(*TRIP_COLUMNS))
    # Two columns tell which days can change; only those days are then read whole.
    held = _split_by_key(read_partitioned(spark, root).select("trip_id", PARTITION_DATE), ids, "left_semi")
    near = held.select(PARTITION_DATE).unionByName(new.select(PARTITION_DATE)).distinct().collect()
    # Rows are compared by 128 bits of hashes, so that the join moves no whole rows.
    hashes = {"_hash": row_hash(STORED_COLUMNS), "_hash2": row_hash(STORED_COLUMNS, "2")}
    hashed = lambda rows: rows.withColumns(hashes).select("trip_id", PARTITION_DATE, *hashes)
    old = _split_by_key(hashed(read_days(spark, root, [r[0] for r in near])), ids, "left_semi")
    delta = (
        old.withColumn("_sign", F.lit(-1))
        .unionByName(hashed(new).withColumn("_sign", F.lit(1)))
        .groupBy(PARTITION_DATE, *hashes)
        .agg(F.sum("_sign").alias("_delta"))
        .where(F.col("_delta") != 0)
    )
    days = sorted(r[0] for r in delta.select(PARTITION_DATE).distinct().collect())
    if not days:
        return []
    content = _split_by_key(read_days(spark, root, days), ids, "left_anti").unionByName(keep_days(new, days))
    if before_writing:
        before_writing(days)
    publish(distribute(content.select(*STORED_COLUMNS)), root, [(day, None) for day in days])
    return days


def merge_revisions(spark: SparkSession, root: str, revisions: DataFrame, after, until, before_writing=None) -> list:
    """Merge revisions with ``after`` < revised_at <= ``until`` into the dataset at ``root``.

    The dataset must hold the source as of ``after``; afterwards it holds the source
    as of ``until``. Returns the days rewritten.
    """
    window = V.published_between(revisions, after=after, until=until)
    return apply_latest_revisions(spark, root, window, before_writing)


def merge_and_summarise(spark: SparkSession, root: str, summary_root: str, revisions: DataFrame, after, until) -> list:
    """Merge revisions, then bring the per-day summary up to date; returns the days summarised.

    Days await their summary in a note that is written before the dataset changes and
    cleared after the upsert, so running a stopped call again leaves no day stale.
    """
    note = f"{summary_root}/_awaiting"

    def awaiting() -> list:
        if not fs.exists(spark, f"{note}/_SUCCESS"):
            return []
        return [r.day for r in spark.read.schema("day date").parquet(note).collect()]

    def write(days) -> None:
        spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("overwrite").parquet(note)

    merge_revisions(spark, root, revisions, after, until, lambda days: write(sorted({*days, *awaiting()})))
    days = awaiting()
    upsert_summary(spark, summary_root, root, days)
    write([])
    return days


def daily_summary(stored: DataFrame) -> DataFrame:
    """Per stored day: counted trips and the mean of non-null durations."""
    return stored.groupBy(F.col(PARTITION_DATE).alias("date")).agg(
        F.count("trip_id").alias("trip_count"),
        F.avg("duration_minutes").alias("trip_trip_duration_minutes"),
    )


def upsert_summary(spark: SparkSession, summary_root: str, store_root: str, days=None) -> None:
    """Recompute the summary rows of ``days`` (all days when None) and upsert them by date.

    The summary table is Parquet partitioned by date; each recomputed day replaces its
    own partition, and a day left without trips is overwritten empty.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if days is not None:
        days = sorted(set(days))
        if not days:
            return
    stored = read_partitioned(spark, store_root) if days is None else read_days(spark, store_root, days)
    # Each day is a file, so the few rows are dealt to many tasks. The days are observed as they
    # are written, which saves a second pass over the trips.
    observation = Observation(f"summary-{uuid.uuid4().hex}")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = daily_summary(stored).repartition(tasks).observe(observation, F.collect_set("date").alias("days"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(
        summary_root
    )
    if days is not None:
        present = {d for d in fs.stored_days_by(spark, summary_root, "date")}
        written = set(observation.get["days"])
        for day in sorted(present & set(days) - written):
            spark.createDataFrame([], "trip_count bigint, trip_trip_duration_minutes double").coalesce(
                1
            ).write.mode("overwrite").parquet(f"{summary_root}/date={day.isoformat()}")


def read_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The per-day summary table."""
    schema = "trip_count bigint, trip_trip_duration_minutes double, date date"
    return spark.read.schema(schema).parquet(summary_root).select(*SUMMARY_COLUMNS)


def replay_rows(source: DataFrame, revisions: DataFrame, runs: DataFrame) -> tuple:
    """Stored rows of every day a valid run loads, as of the last run that loaded it.

    Returns (rows, days). A trip row of day d stays unless its id has a revision
    published by that day's instant T(d); a revision is added on its own start day
    d' when it is the winner at T(d'), which the next revision of its id tells.
    """
    spark = source.sparkSession
    per_day = latest_run_per_day(runs)
    days = sorted(r[0] for r in per_day.select("day").collect())
    as_of = per_day.select(F.col("day").alias(PARTITION_DATE), "as_of")
    trips = V.keyed(source).where(F.col("start_time").isNotNull()).withColumn(
        PARTITION_DATE, utc_date("start_time")
    ).join(as_of, PARTITION_DATE)
    revs = V.published_between(revisions)
    first_seen = revs.groupBy(V.CID).agg(F.min("revised_at").alias("_first_at"))
    no_key = trips.where(F.col(V.CID).isNull())
    with_key = trips.where(F.col(V.CID).isNotNull()).join(first_seen, V.CID, "left").where(
        F.col("_first_at").isNull() | (F.col("_first_at") > F.col("as_of"))
    )
    kept = no_key.select(*TRIP_COLUMNS).unionByName(with_key.select(*TRIP_COLUMNS))
    added = (
        V.revision_successors(revs)
        .where(~F.col("is_deleted") & F.col("start_time").isNotNull())
        .withColumn(PARTITION_DATE, utc_date("start_time"))
        .join(as_of, PARTITION_DATE)
        .where(
            (F.col("revised_at") <= F.col("as_of"))
            & (F.col("_next_at").isNull() | (F.col("_next_at") > F.col("as_of")))
        )
        .select(*TRIP_COLUMNS)
    )
    return to_stored(kept.unionByName(added)), days


def replay_load_runs(source: DataFrame, revisions: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Carry out the logged load requests against ``root``; return the invalid runs.

    Each valid run replaces its days with the source as of its queue time; the
    outcome equals running them one by one in queue order, but all days are written
    in one job. Runs with an invalid date change nothing and are returned, with
    their run_id, for reporting.
    """
    rows, days = replay_rows(source, revisions, runs)
    replace_days(rows, root, days)
    invalid = resolve_run_days(runs).where(~F.col("valid")).join(runs, ["run_id", "run_kind"])
    log.info("replay: %d days replaced", len(days))
    return invalid.select("run_id", "run_kind", "run_date", "end_date", "queued_at")


# Jobs over a folder of source tables.

SNAPSHOT_AT = "2024-04-01T00:00:00+00:00"
WINDOW_START = "2024-02-15T00:00:00+00:00"
WINDOW_END = "2024-04-15T00:00:00+00:00"


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_source(spark, table_path(tables_dir, "bike_trips")),
        read_revisions(spark, table_path(tables_dir, "trip_revisions")),
    )


def source_snapshot_as_of_job(spark: SparkSession, tables_dir: str, at=SNAPSHOT_AT) -> DataFrame:
    """The raw source as it stood at an instant."""
    raw, revisions = _tables(spark, tables_dir)
    return V.snapshot_as_of(raw, revisions, at)


def changed_days_since_job(spark: SparkSession, tables_dir: str, before=WINDOW_START, after=WINDOW_END) -> DataFrame:
    """Days whose source rows differ between two instants, with row counts at both."""
    raw, revisions = _tables(spark, tables_dir)
    return V.changed_days(raw, revisions, before, after)


def _store_as_of(spark: SparkSession, raw: DataFrame, revisions: DataFrame, at, label: str) -> str:
    root = new_run_folder(spark, label)
    full_history_load(V.snapshot_as_of(raw, revisions, at), root)
    return root


def apply_revisions_to_store_job(spark: SparkSession, tables_dir: str, before=WINDOW_START, after=WINDOW_END) -> DataFrame:
    """Store the source as of ``before``, merge the revisions up to ``after``, read back."""
    raw, revisions = _tables(spark, tables_dir)
    root = _store_as_of(spark, raw, revisions, before, "merge")
    merge_revisions(spark, root, revisions, before, after)
    return read_partitioned(spark, root)


def daily_summary_upsert_job(spark: SparkSession, tables_dir: str, before=WINDOW_START, after=WINDOW_END) -> DataFrame:
    """Summary of the store as of ``before``, upserted for the days a merge rewrites."""
    raw, revisions = _tables(spark, tables_dir)
    root = _store_as_of(spark, raw, revisions, before, "summary-store")
    summary_root = new_run_folder(spark, "summary")
    upsert_summary(spark, summary_root, root)
    merge_and_summarise(spark, root, summary_root, revisions, before, after)
    return read_summary(spark, summary_root)


def resolve_run_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged load request with the range of days it loads."""
    return resolve_run_days(read_load_runs(spark, table_path(tables_dir, "load_runs")))


def replay_load_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset left by carrying out every logged load request in queue order."""
    raw, revisions = _tables(spark, tables_dir)
    runs = read_load_runs(spark, table_path(tables_dir, "load_runs"))
    root = new_run_folder(spark, "replay")
    replay_load_runs(raw, revisions, runs, root)
    return read_partitioned(spark, root)


def _cid_sql(expr: str) -> str:
    from spokewise.functions.ids import lenient_int_sql

    return lenient_int_sql(expr)


_RAW = "trip_id, subscriber_type, bike_id, bike_type, start_time, start_station_id, start_station_name, end_station_id, end_station_name, duration_minutes"
_RAW_UTC = _RAW.replace("start_time,", "timezone('UTC', start_time) AS start_time,", 1)


def snapshot_ctes(name: str, at: str) -> str:
    """DuckDB CTEs defining ``name`` as the raw source at instant ``at``."""
    return f"""{name}_rev AS (
  SELECT * FROM (SELECT *, {_cid_sql('trip_id')} AS cid FROM trip_revisions
                 WHERE revised_at <= TIMESTAMPTZ '{at}') WHERE cid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cid ORDER BY revised_at DESC, revision_id DESC) = 1),
{name} AS (
  SELECT {_RAW} FROM bike_trips b
  WHERE {_cid_sql('b.trip_id')} IS NULL
     OR NOT EXISTS (SELECT 1 FROM {name}_rev w WHERE w.cid = {_cid_sql('b.trip_id')})
  UNION ALL
  SELECT {_RAW} FROM {name}_rev WHERE NOT is_deleted)"""


def _stored_from(name: str) -> str:
    from spokewise.plans.sql_common import stored_rows_sql

    return stored_rows_sql(table=name)


SOURCE_SNAPSHOT_AS_OF_SQL = f"WITH {snapshot_ctes('snap', SNAPSHOT_AT)}\nSELECT {_RAW_UTC} FROM snap"

_DAY = "CAST(timezone('UTC', start_time) AS DATE)"

CHANGED_DAYS_SINCE_SQL = f"""WITH {snapshot_ctes('s0', WINDOW_START)},
{snapshot_ctes('s1', WINDOW_END)},
signed AS (
  SELECT {_DAY} AS d, {_RAW}, -1 AS sign FROM s0 WHERE start_time IS NOT NULL
  UNION ALL
  SELECT {_DAY} AS d, {_RAW}, 1 AS sign FROM s1 WHERE start_time IS NOT NULL),
changed AS (
  SELECT DISTINCT d FROM (SELECT d, {_RAW}, SUM(sign) AS s FROM signed GROUP BY ALL) WHERE s <> 0),
c0 AS (SELECT {_DAY} AS d, COUNT(*) AS n FROM s0 WHERE start_time IS NOT NULL GROUP BY 1),
c1 AS (SELECT {_DAY} AS d, COUNT(*) AS n FROM s1 WHERE start_time IS NOT NULL GROUP BY 1)
SELECT changed.d AS partition_date, COALESCE(c0.n, 0) AS rows_before, COALESCE(c1.n, 0) AS rows_after
FROM changed LEFT JOIN c0 USING (d) LEFT JOIN c1 USING (d)"""

APPLY_REVISIONS_TO_STORE_SQL = f"WITH {snapshot_ctes('s1', WINDOW_END)}\n{_stored_from('s1')}"

DAILY_SUMMARY_UPSERT_SQL = f"""WITH {snapshot_ctes('s1', WINDOW_END)},
stored AS ({_stored_from('s1')})
SELECT partition_date AS date, COUNT(trip_id) AS trip_count,
       AVG(duration_minutes)::DOUBLE AS trip_trip_duration_minutes
FROM stored GROUP BY partition_date"""

_VALID_DATE = "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"

RESOLVE_RUN_DAYS_CTE = f"""parsed AS (
  SELECT run_id, run_kind, queued_at, {_VALID_DATE.format(c='run_date')} AS rd,
         {_VALID_DATE.format(c='end_date')} AS ed
  FROM load_runs),
checked AS (
  SELECT *, CASE WHEN run_kind = 'backfill' THEN rd IS NOT NULL AND ed IS NOT NULL
                 ELSE rd IS NOT NULL END AS valid,
         rd - 1 AS f, CASE WHEN run_kind = 'backfill' THEN ed - 1 ELSE rd - 1 END AS l
  FROM parsed),
resolved AS (
  SELECT run_id, run_kind, queued_at, valid,
         CASE WHEN valid AND l >= f THEN f END AS first_day,
         CASE WHEN valid AND l >= f THEN l END AS last_day,
         CAST(CASE WHEN valid AND l >= f THEN l - f + 1 ELSE 0 END AS INTEGER) AS day_count
  FROM checked)"""

RESOLVE_RUN_DAYS_SQL = f"WITH {RESOLVE_RUN_DAYS_CTE}\nSELECT run_id, run_kind, valid, first_day, last_day, day_count FROM resolved"

REPLAY_LOAD_RUNS_SQL = f"""WITH {RESOLVE_RUN_DAYS_CTE},
run_days AS (
  SELECT run_id, queued_at, CAST(UNNEST(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM resolved WHERE day_count > 0),
last_run AS (
  SELECT day, queued_at AS as_of FROM run_days
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY queued_at DESC, run_id DESC) = 1),
rev AS (SELECT *, {_cid_sql('trip_id')} AS cid FROM trip_revisions),
base AS (SELECT *, {_cid_sql('trip_id')} AS cid, {_DAY} AS day FROM bike_trips WHERE start_time IS NOT NULL),
replayed AS (
  SELECT {_RAW} FROM base JOIN last_run USING (day)
  WHERE base.cid IS NULL
     OR NOT EXISTS (SELECT 1 FROM rev WHERE rev.cid = base.cid AND rev.revised_at <= last_run.as_of)
  UNION ALL
  SELECT {_RAW} FROM rev JOIN last_run ON {_DAY} = last_run.day
  WHERE NOT rev.is_deleted AND rev.cid IS NOT NULL AND rev.revised_at <= last_run.as_of
    AND NOT EXISTS (
      SELECT 1 FROM rev r2
      WHERE r2.cid = rev.cid AND r2.revised_at <= last_run.as_of
        AND (r2.revised_at > rev.revised_at
             OR (r2.revised_at = rev.revised_at AND r2.revision_id > rev.revision_id))))
{_stored_from('replayed')}"""
