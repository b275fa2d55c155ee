"""Trip revisions: the source as it stood at an instant, and what changed between two.

The source at instant T is the raw trips with every trip whose converted id has a
revision published at or before T replaced by its latest such revision (greatest
revised_at, then revision_id), or removed when that revision is a withdrawal.
Revisions of ids the trips lack add rows.

The latest revision per id is a ``max_by`` aggregate, which Spark combines map-side,
so an id with many revisions never gathers its rows in one task. Few trips have a
revision. A filter of bounded size tells most of the others, and those whose id converts
to null, before the join with revised ids, so that it need not shuffle the whole table.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date
from spokewise.functions.ids import lenient_int
from spokewise.schema import PARTITION_DATE, TRIP_COLUMNS

CID = "_cid"
# 64-bit words of the filter that a join with ids is preceded by: 67 million bits in all.
FILTER_WORDS = 1 << 20


def as_instant(value) -> dt.datetime:
    """An aware UTC datetime from a datetime (naive taken as UTC) or ISO-8601 text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def keyed(df: DataFrame) -> DataFrame:
    """Add the converted trip id as the matching key."""
    return df.withColumn(CID, lenient_int("trip_id"))


def published_between(revisions: DataFrame, after=None, until=None) -> DataFrame:
    """Revisions with ``after`` < revised_at <= ``until`` (either bound optional), keyed."""
    rev = keyed(revisions).where(F.col(CID).isNotNull())
    if after is not None:
        rev = rev.where(F.col("revised_at") > F.lit(as_instant(after)))
    if until is not None:
        rev = rev.where(F.col("revised_at") <= F.lit(as_instant(until)))
    return rev


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The winning revision of each converted id: greatest revised_at, then revision_id.

    ``revisions`` must be keyed. Result: the key, is_deleted and the ten trip columns.
    """
    payload = F.struct("is_deleted", *TRIP_COLUMNS)
    order = F.struct("revised_at", "revision_id")
    won = revisions.groupBy(CID).agg(F.max_by(payload, order).alias("_w"))
    return won.select(CID, "_w.*")


def _split_by_filter(trips: DataFrame, ids: DataFrame) -> tuple:
    """Keyed trips whose key may be among ``ids``, and those whose key is null or surely absent.

    Each id sets one bit of the filter, which is small enough to broadcast however many ids
    there are; with very many, it only lets more rows through to the join.
    """
    hashed = F.xxhash64(CID)
    word = F.pmod(hashed, F.lit(FILTER_WORDS)).alias("_word")
    bit = F.shiftrightunsigned(hashed, 58).cast("int").alias("_bit")
    words = ids.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    checked = trips.select("*", word, bit).join(F.broadcast(words), "_word", "left")
    found = F.col(CID).isNotNull() & (F.coalesce(F.getbit("_bits", "_bit"), F.lit(0)) == 1)
    return checked.where(found).select(*trips.columns), checked.where(~found).select(*trips.columns)


def with_ids(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Keyed trips whose key is among ``ids`` (a one-column key table)."""
    return _split_by_filter(trips, ids)[0].join(ids, CID, "left_semi")


def without_ids(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Keyed trips whose key is null or absent from ``ids`` (a one-column key table)."""
    likely, absent = _split_by_filter(trips, ids)
    return absent.unionByName(likely.join(ids, CID, "left_anti"))


def snapshot_as_of(raw: DataFrame, revisions: DataFrame, at) -> DataFrame:
    """The raw source as it stood at instant ``at``: ten raw columns, repeats kept."""
    winners = latest_revisions(published_between(revisions, until=at))
    kept = without_ids(keyed(raw), winners.select(CID))
    added = winners.where(~F.col("is_deleted"))
    return kept.select(*TRIP_COLUMNS).unionByName(added.select(*TRIP_COLUMNS))


def _day_counts(rows: DataFrame, name: str) -> DataFrame:
    return (
        rows.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias(PARTITION_DATE))
        .agg(F.count(F.lit(1)).alias(name))
    )


def changed_days(raw: DataFrame, revisions: DataFrame, before, after) -> DataFrame:
    """UTC days whose multiset of source rows differs between instants ``before`` and ``after``.

    Only trips with a revision published in (before, after] can differ, so the rows of
    those ids at both instants are signed -1 and +1 and summed per (day, row): a day
    changed when some sum is not zero. Row counts of the whole day at both instants
    come from the day totals at ``before`` plus that signed difference.
    """
    window = published_between(revisions, after=before, until=after)
    ids = window.select(CID).distinct()
    old = snapshot_as_of(raw, revisions, before)
    new_winners = latest_revisions(published_between(revisions, until=after)).join(ids, CID, "left_semi")
    old_of_ids = keyed(old).join(ids, CID, "left_semi").select(*TRIP_COLUMNS)
    new_of_ids = new_winners.where(~F.col("is_deleted")).select(*TRIP_COLUMNS)
    signed = (
        old_of_ids.withColumn("_sign", F.lit(-1))
        .unionByName(new_of_ids.withColumn("_sign", F.lit(1)))
        .where(F.col("start_time").isNotNull())
        .withColumn(PARTITION_DATE, utc_date("start_time"))
    )
    per_row = signed.groupBy(PARTITION_DATE, *TRIP_COLUMNS).agg(F.sum("_sign").alias("_delta"))
    per_day = per_row.groupBy(PARTITION_DATE).agg(
        F.count_if(F.col("_delta") != 0).alias("_changed"), F.sum("_delta").alias("_net")
    ).where(F.col("_changed") > 0)
    before_counts = _day_counts(old, "rows_before")
    joined = per_day.join(before_counts, PARTITION_DATE, "left")
    return joined.select(
        PARTITION_DATE,
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        (F.coalesce("rows_before", F.lit(0)) + F.col("_net")).alias("rows_after"),
    )


def revision_successors(revisions: DataFrame) -> DataFrame:
    """Keyed revisions with the revised_at of the next revision of the same id.

    A revision is the winner at instant T exactly when revised_at <= T and the next
    revision of its id is later than T, or absent.
    """
    w = Window.partitionBy(CID).orderBy("revised_at", "revision_id")
    return revisions.withColumn("_next_at", F.lead("revised_at").over(w))
