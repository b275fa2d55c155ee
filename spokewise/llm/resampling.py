"""Draw documents that look like a target: importance resampling on hashed word sequences.

A document's features are its runs of one to three words, each counted in the bucket that its
CRC-32 gives. Buckets that are more common in the target than in the corpus gain, a
document weighs the sum of its features' gains, and the highest weights, disturbed by
seeded Gumbel noise, are a draw without replacement.

The distinct features of a piece of text are worked on together. Those of equal length
form a byte matrix, and one step updates all their CRCs by a byte each; a longer feature
goes on from the CRC of its first words. Buckets are then scattered back to where the
features occur.

Defined results: words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased; null and empty texts have no features, weigh 0 and are never drawn; of
repeated rows each may be drawn; a null id counts as empty text in the noise; an empty
target or corpus has no counts, which smoothing allows for.
"""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.stored import limit_batches, stored
from spokewise.llm.words import in_pieces

BUCKETS = 10_000
RUN = 3
# Longer words are so rare that a step would update only one or two CRCs.
MATRIX_BYTES = 512

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _crc_table() -> np.ndarray:
    """CRC-32 of every byte, by its reflected polynomial."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1)
    return values


_TABLE = _crc_table()


class CrcMatrices:
    """Words by length: ``matrices[n]`` has a column for each word of n bytes, its bytes one below the other."""

    def __init__(self, words: pa.Array):
        offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[: len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
        self.data, self.starts, self.lengths = data, offsets[:-1], np.diff(offsets)
        self.matrices, self.column = {}, np.zeros(len(words), dtype=np.int64)
        for length, group in _groups(self.lengths):
            if length <= MATRIX_BYTES:
                self.column[group] = np.arange(len(group))
                self.matrices[length] = data[self.starts[group] + np.arange(length)[:, None]]

    def append(self, crcs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """CRC-32 of features that are longer by a word, all features that gain equally many bytes at once."""
        longer = np.empty(len(crcs), dtype=np.uint32)
        for length, group in _groups(self.lengths[words]):
            if length > MATRIX_BYTES:
                for i in group:
                    start = self.starts[words[i]]
                    longer[i] = zlib.crc32(self.data[start : start + length], int(crcs[i]))
                continue
            columns, state = self.column[words[group]], ~crcs[group]
            for row in self.matrices[length]:
                state = _TABLE[(state ^ row[columns]) & 0xFF] ^ (state >> 8)
            longer[group] = ~state
        return longer


def _groups(lengths: np.ndarray):
    """Each length with the places that have it."""
    if not len(lengths):
        return
    short = np.minimum(lengths, 0xFFFF).astype(np.uint16)
    # 16-bit numbers are sorted by radix; the few words beyond them are told apart afterwards.
    order = np.argsort(short, kind="stable")
    borders = np.flatnonzero(np.diff(short[order])) + 1
    for group in np.split(order, borders):
        if short[group[0]] < 0xFFFF:
            yield int(short[group[0]]), group
        else:
            yield from ((int(n), group[lengths[group] == n]) for n in np.unique(lengths[group]))


def _distinct(keys) -> tuple[np.ndarray, pa.Array]:
    """The place of each key among the distinct ones, and those."""
    found = pc.dictionary_encode(keys)
    return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


class Features:
    """The features of some texts.

    ``runs`` has, for one, two and three words, the distinct features' buckets, and each
    occurrence's feature and document. ``words`` counts each document's words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = _FOLD[np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]]] if raw else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]

        # A word begins where the byte before is no part of it, or belongs to the text before.
        inside = _IN_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = inside[inner]
        starts = np.flatnonzero(begins)
        self.words = np.diff(np.searchsorted(starts, offsets))
        owner = np.repeat(np.arange(len(texts)), self.words)
        kept = data[inside]
        borders = np.append(np.flatnonzero(begins[inside]), len(kept)).astype(np.int64)
        joined = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(kept)])

        numbers, distinct = _distinct(joined)
        matrices = CrcMatrices(distinct)
        crcs = matrices.append(np.zeros(len(distinct), dtype=np.uint32), np.arange(len(distinct)))
        space = np.full(1, 0x20, dtype=np.uint8)
        feature, self.runs = numbers, [((crcs % BUCKETS).astype(np.int64), numbers, owner)]
        for n in range(2, RUN + 1):
            # A feature is the one before, which ends a word earlier, and its last word.
            feature, pairs = _distinct(pa.array(feature[:-1] * max(1, len(distinct)) + numbers[n - 1 :]))
            before, last = np.divmod(pairs.to_numpy(), max(1, len(distinct)))
            state = ~crcs[before]
            crcs = matrices.append(~(_TABLE[(state ^ space) & 0xFF] ^ (state >> 8)), last)
            whole = owner[: len(feature)] == owner[n - 1 :]
            self.runs.append(((crcs % BUCKETS).astype(np.int64), feature[whole], owner[: len(feature)][whole]))

    def counts(self) -> np.ndarray:
        """Occurrences by bucket."""
        return sum(
            np.bincount(buckets, np.bincount(feature, minlength=len(buckets)), BUCKETS) for buckets, feature, _ in self.runs
        ).astype(np.int64)

    def weights(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and summed gains by document."""
        size = len(self.words)
        total = sum(np.bincount(owner, gains[buckets][feature], size) for buckets, feature, owner in self.runs)
        return sum(np.bincount(owner, minlength=size) for _, _, owner in self.runs), total.astype(np.int64)


def bucket_counts(docs: DataFrame) -> DataFrame:
    """How often each bucket occurs in the texts: (bucket, n)."""
    limit_batches(docs.sparkSession)

    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, texts in in_pieces(batch.column(0)):
                total += Features(texts).counts()
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    return docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def learn_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """What an occurrence of each bucket adds to a document's weight, in thousandths, rounded down."""
    counts = []
    for texts in (docs, target):
        found = np.zeros(BUCKETS)
        for row in bucket_counts(texts).collect():
            found[row.bucket] = row.n
        counts.append(found)
    (own, aim), (total, aim_total) = counts, (c.sum() for c in counts)
    ratio = (aim + 1) * (total + BUCKETS) / ((own + 1) * (aim_total + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Add ``features`` (struct of n_words, n_features and weight) to documents."""

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def of(texts: pd.Series) -> pd.DataFrame:
        parts = [np.zeros((0, 3), dtype=np.int64)]
        for _, piece in in_pieces(pa.array(texts, pa.large_string(), from_pandas=True)):
            found = Features(piece)
            parts.append(np.column_stack([found.words, *found.weights(gains)]))
        return pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    limit_batches(docs.sparkSession)
    return docs.withColumn("features", of(F.col("text")))


def noise(doc_id: Column, seed: int) -> Column:
    """Seeded Gumbel noise of an id, in thousandths, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + F.lit(0.5)) / F.lit(float(1 << 32)))))


def rank_highest(rows: DataFrame, percent: int, key: str = "doc_id") -> DataFrame:
    """Add ``rank`` to the ``percent`` of eligible rows with the highest score, ties to smaller keys.

    Rows are written in ranges of the order, so that each range is ranked by itself and only the
    ranges' sizes are summed. ``rows`` has score, ``eligible`` and the key.
    """
    order = [F.desc("score"), F.col(key).asc_nulls_last()]
    rows = rows.repartitionByRange(F.desc("eligible"), *order).withColumn("range", F.spark_partition_id())
    # The borders come from a sample, so they are settled in files before anything counts on them.
    rows = stored(rows, "score-ranges")
    sizes = rows.where("eligible").groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        "range",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.floor(F.sum("size").over(everything) * F.lit(percent) / 100).alias("drawn"),
    )
    # One row for each range.
    placed = rows.where("eligible").join(F.broadcast(before), "range")
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    placed = placed.withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = rows.where("NOT eligible").withColumn("rank", F.lit(None).cast("bigint"))
    return placed.drop("before", "drawn").unionByName(rest).drop("range")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the documents that a draw towards the target's texts takes; the others have a null rank.

    Returns doc_id, n_features, weight, score and rank of every document. ``percent`` of the
    documents with at least ``least_words`` words are drawn.
    """
    weighed = weigh(docs.select("doc_id", "text"), learn_gains(docs, target)).select("doc_id", "features.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    ranked = rank_highest(scored.withColumn("eligible", F.col("n_words") >= least_words), percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resample_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, weighed and drawn towards the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
