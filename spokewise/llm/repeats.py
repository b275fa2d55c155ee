"""Remove word sequences that a corpus repeats, wherever they occur.

A window is a fixed number of consecutive words of one document. Every window that also
starts anywhere else, in the same document or another, is repeated, and all words that a
repeated window covers are removed; overlapping windows merge into maximal intervals.
Windows are compared by Rabin-Karp hashes that Spark counts.

Counting every window would shuffle the corpus several times over, and nearly all windows
are unique. So each window first names its anchor: the smallest hash among the short word
runs inside it. Equal windows have equal anchors, and neighbouring windows mostly share one,
which leaves about one anchor per 15 words. Only windows whose anchor occurs more than once
can be repeated, and only those are counted. No repeated window is lost by this.

Equal texts are read once and counted together, so a text with a million copies is one row.
Hashes have 64 bits: of n candidate windows, about one in 2**64 / n is removed by chance.

Defined results: a null or empty text has no words and keeps the empty text; documents
shorter than a window keep all words; repeated rows count as copies of each other.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.stored import limit_batches, stored
from spokewise.llm.words import Words, in_pieces, mix

WINDOW = 35
# Words in the short runs that anchors are taken from.
ANCHOR_WORDS = 8


def _sliding(reduce, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = reduce(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, each window's anchor, and the words at which an anchor begins."""
    starts = words.window_starts(window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    size = min(ANCHOR_WORDS, window)
    runs = words.window_hashes(np.arange(len(words.hashes) - size + 1), size)
    width = window - size + 1
    smallest = _sliding(np.minimum, runs, width)
    anchor = smallest[starts]
    # A run is an anchor if it equals the minimum of some window around it.
    padded = np.zeros(len(runs) + width - 1, np.uint64)
    padded[starts + width - 1] = anchor
    chosen = np.flatnonzero(_sliding(np.maximum, padded, width) == runs)
    return starts, anchor, chosen


def _anchor_rows(window: int):
    def rows(batches):
        for batch in batches:
            for start, texts in in_pieces(batch.column("text")):
                words = Words(texts)
                _, _, chosen = _anchors(words, window)
                keys = batch.column("key").take(pa.array(start + words.document_of(chosen)))
                hashes = words.window_hashes(chosen, min(ANCHOR_WORDS, window))
                yield pa.RecordBatch.from_arrays([keys, pa.array(hashes.view(np.int64))], ["key", "anchor"])

    return rows


def _window_rows(window: int):
    """Hashes of the windows whose anchor is among their text's repeated ones."""

    def rows(batches):
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("anchors")), 0))
            for start, texts in in_pieces(batch.column("text")):
                words = Words(texts)
                starts, anchor, _ = _anchors(words, window)
                document = words.document_of(starts)
                repeated = batch.column("anchors").slice(start, len(texts))
                lists = np.repeat(np.arange(len(texts)), np.diff(np.asarray(repeated.offsets)))
                tag = lambda document, value: mix(value ^ (document.astype(np.uint64) << np.uint64(40)))
                known = tag(lists, np.asarray(repeated.flatten()).view(np.uint64))
                at = np.flatnonzero(np.isin(tag(document, anchor), known))
                hashes = words.window_hashes(starts[at], window)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(start + document[at])),
                        pa.array((starts[at] - words.first[document[at]]).astype(np.int32)),
                        pa.array(hashes.view(np.int64)),
                    ],
                    ["key", "at", "window"],
                )

    return rows


def _cut_rows(window: int):
    """Each text without the words that its repeated windows cover."""

    def rows(batches):
        for batch in batches:
            for start, texts in in_pieces(batch.column("text")):
                words = Words(texts)
                ats = batch.column("ats").slice(start, len(texts))
                copies = np.asarray(batch.column("copies"))[start : start + len(texts)]
                counts = np.diff(words.first)
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(ats.offsets)))
                begins = words.first[owner] + np.asarray(ats.flatten())
                np.add.at(change, begins, 1)
                np.add.at(change, begins + window, -1)
                kept = np.cumsum(change)[:-1] == 0
                # All windows of a text with copies are repeated.
                kept &= ~np.repeat((copies > 1) & (counts >= window), counts)
                removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").slice(start, len(texts)),
                        pa.array(counts),
                        pa.array(np.diff(removed)),
                        pa.array(words.joined(kept), pa.binary()),
                    ],
                    ["key", "n_words", "n_removed", "kept"],
                )

    return rows


def text_key(text: Column) -> Column:
    """The first 12 bytes of a text's SHA-256; a null text counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 12)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut repeated word sequences out of every distinct text of ``docs``.

    Returns ``key`` (see ``text_key``), ``n_words``, ``n_removed`` and ``kept``: the words
    that stay, joined by one space, in UTF-8.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))

    anchors = stored(texts.mapInArrow(_anchor_rows(window), "key binary, anchor bigint"), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    own = anchors.join(repeated, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))

    windows = texts.join(own, "key", "left").mapInArrow(_window_rows(window), "key binary, at int, window bigint")
    windows = stored(windows, "windows")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    found = windows.join(repeated, "window", "left_semi").groupBy("key").agg(F.collect_list("at").alias("ats"))

    marked = texts.join(found, "key", "left").withColumn("ats", F.coalesce("ats", F.array().cast("array<int>")))
    return marked.mapInArrow(_cut_rows(window), "key binary, n_words bigint, n_removed bigint, kept binary")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many are removed as repeated, and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeats(docs).select("key", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", text_key(F.col("text")).alias("key")).join(cut, "key").drop("key")
