"""Exact duplicates between an incoming batch and an immutable snapshot, and within each.

Texts are equal if they are the same after lower-casing A to Z. The snapshot's texts are
indexed once by digest: each bucket of digests has a static binary fuse filter beside its
exact entries. Incoming texts are first grouped among themselves; one digest per group is
then screened by its bucket's filter. Most new digests end there. The positives join the
exact entries, and the texts behind them are compared byte for byte.

Defined results: a null text counts as empty; of equal texts the row with the largest
doc_id stays, a null doc_id being smallest; of rows that also share the doc_id, one stays.
An empty table gives an empty result, and other columns play no part.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.fuse import FuseFilter, build_filter
from spokewise.workspace import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Distinct digests of the larger side that share a filter; the number of buckets follows from it.
DIGESTS_PER_FILTER = 50_000
# Stands for a missing id where rows are joined by it.
NO_ID = -(2**63)
FILTER_SCHEMA = "bucket bigint, seed bigint, segment bigint, segments bigint, slots binary"


def normal_text(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(normal_text(text), 256))


def _group(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("copies"))


def build_filters(entries: DataFrame) -> DataFrame:
    """One filter per bucket of a snapshot's entries (bucket, key)."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = build_filter(group["key"].to_numpy().view(np.uint64))
        row = (group["bucket"].iloc[0], made.seed, made.segment, made.segments, made.slots.tobytes())
        return pd.DataFrame([row], columns=["bucket", "seed", "segment", "segments", "slots"])

    return entries.select("bucket", "key").groupBy("bucket").applyInPandas(build, FILTER_SCHEMA)


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The incoming entries that a snapshot's filters cannot rule out."""

    def passed(group: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if group.empty or filters.empty:
            return group.iloc[:0]
        row = filters.iloc[0]
        known = FuseFilter(int(row.seed), int(row.segment), int(row.segments), np.frombuffer(row.slots, np.uint8))
        return group[known.contains(group["key"].to_numpy().view(np.uint64))]

    return incoming.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(passed, incoming.schema)


def match_batch(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Group equal texts over a snapshot and an incoming batch, both (doc_id, text).

    Returns up to two rows per distinct text, one for each side that has it: ``digest``,
    ``stored`` (the side), ``keep_id`` and ``group_size`` of the group over both sides.
    """
    ensure_checkpoint_dir(snapshot.sparkSession)
    digests = lambda docs: docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    stored, new = _group(digests(snapshot)).checkpoint(), _group(digests(incoming)).checkpoint()

    buckets = max(1, -(-max(stored.count(), new.count()) // DIGESTS_PER_FILTER))
    key = F.xxhash64("digest")
    keyed = lambda groups: groups.select("*", key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))
    positives = screen(keyed(new), build_filters(keyed(stored)))
    pairs = positives.select("digest", F.col("last_id").alias("new_id")).join(
        stored.select("digest", F.col("last_id").alias("stored_id")), "digest"
    )

    # Compare the texts of the two rows that stand for their groups.
    wanted = pairs.select("digest", F.explode(F.array("new_id", "stored_id")).alias("wanted_id"))
    texts = snapshot.select("doc_id", "text").unionByName(incoming.select("doc_id", "text"))
    equal = (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
        .select("digest", normal_text(F.col("text")).alias("text"))
        .where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
        .groupBy("digest")
        .agg((F.min("text") == F.max("text")).alias("equal"))
    )

    both = stored.withColumn("stored", F.lit(True)).unionByName(new.withColumn("stored", F.lit(False)))
    one_text = Window.partitionBy("digest", F.coalesce("equal", ~F.col("stored")))
    return both.join(equal.where("equal"), "digest", "left").select(
        "digest",
        "stored",
        F.max("last_id").over(one_text).alias("keep_id"),
        F.sum("copies").over(one_text).alias("group_size"),
    )


def mark_duplicates(docs: DataFrame, stored: Column) -> DataFrame:
    """Say for each document whether it stays; ``stored`` tells the snapshot's rows from new ones.

    Returns doc_id, keep_id, group_size, kept and digest. Groups meet their rows in a join
    with one row per text on its other side, so adaptive execution can split the rows of a
    text that a large part of the table repeats.
    """
    sides = docs.select("doc_id", "text", F.coalesce(stored, F.lit(False)).alias("stored"))
    groups = match_batch(sides.where("stored"), sides.where("NOT stored"))
    rows = sides.select("doc_id", "stored", text_digest(F.col("text")).alias("digest"))
    same_row = Window.partitionBy("digest", "doc_id").orderBy("stored")
    return rows.join(groups, ["digest", "stored"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)).alias("kept"),
        "digest",
    )


def halves(seed: int = 3) -> Column:
    """A fixed half of all ids, for treating one table as a snapshot and a new batch."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2)) == 0


def mark_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when each text is kept once: a fixed half is the snapshot, the rest a new batch."""
    marked = mark_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), halves())
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    known = F.coalesce("doc_id", F.lit(NO_ID))
    kept = mark_duplicates(docs, halves()).where("kept").select("digest", known.alias("id"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), known.alias("id"), text_digest(F.col("text")).alias("digest"))
    # Rows that share both the id and the text lie in one partition after the join.
    return rows.join(kept, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]).select("row.*")
