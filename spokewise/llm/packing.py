"""Pack documents into training sequences whose sources keep their target proportions.

Documents are dealt evenly into blocks, and each block packs its own. Every source is a
queue of documents, served by deficit round-robin: each round adds to a source's deficit its
share of one sequence, and the source sends its next packet once the deficit covers it. What
it is owed carries over to later sequences, and from one block to the next: a block starts
with the deficits that the blocks before it left. The stream of packets is then cut into
sequences, so no sequence has padding but for the last tokens of a block, which go into
sequences whose lengths are powers of two.

Defined results: a null text counts as empty and still gives its closing id; a null source
is a source of its own; repeated rows are separate documents; a document of any length is
packed whole, over as many sequences as it needs; an empty table gives no sequences.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.mixing import source_key
from spokewise.llm.running import spread_order
from spokewise.llm.stored import limit_batches, releasing, stored
from spokewise.llm.tokens import encoder
from spokewise.llm.words import in_pieces

SEQUENCE = 1024
END_ID = 0
# Tokens that a source sends at a time; less would scatter documents, more would mix worse.
PACKET = 256
BLOCK_TOKENS = 4_000_000
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _tokenize(folder: str | None):
    @releasing
    def run(batches):
        for batch in batches:
            for start, texts in in_pieces(batch.column("text"), 1 << 20):
                ids, begins = encoder(folder).encode(texts)
                ids = np.insert(ids, begins[1:], END_ID).astype("<u2")
                begins = (begins + np.arange(len(begins))).astype(np.int32)
                own = [batch.column(c).slice(start, len(texts)) for c in ("doc_id", "source_key", "order")]
                packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(begins * 2), pa.py_buffer(ids)])
                columns = [*own, pa.array(np.diff(begins).astype(np.int64)), packed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source_key", "order", "tokens", "ids"])

    return run


def _sequence_starts(total: int) -> np.ndarray:
    """Where sequences begin in a stream: full ones, then one for each power of two in the rest."""
    full, rest = divmod(total, SEQUENCE)
    powers = [1 << bit for bit in reversed(range(SEQUENCE.bit_length())) if rest >> bit & 1]
    return np.concatenate([np.arange(full) * SEQUENCE, full * SEQUENCE + np.cumsum([0, *powers])[:-1]]).astype(np.int64)


def _pack_block(documents: pd.DataFrame, owed: pd.DataFrame) -> pd.DataFrame:
    documents = documents.sort_values(["source_key", "order", "doc_id"], kind="stable", ignore_index=True)
    sizes = documents["tokens"].to_numpy()
    ids = np.frombuffer(b"".join(documents["ids"]), dtype="<u2").astype("<u4")
    in_ids = np.cumsum(sizes) - sizes
    queue = documents["source_key"].map({name: i for i, name in enumerate(owed["queue"])}).to_numpy()

    packets = -(-sizes // PACKET)
    document = np.repeat(np.arange(len(sizes)), packets)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(packets) - packets, packets)) * PACKET
    size = np.minimum(sizes[document] - start, PACKET)
    # A packet leaves in the first round whose deficit covers the queue up to its end.
    queue_begin = np.full(len(owed), len(ids), dtype=np.int64)
    np.minimum.at(queue_begin, queue, in_ids)
    sent = in_ids[document] + start + size - queue_begin[queue[document]]
    due = (sent - owed["carried"].to_numpy()[queue[document]]) / (owed["share"].to_numpy()[queue[document]] * SEQUENCE)
    order = np.lexsort((np.arange(len(document)), queue[document], np.maximum(np.ceil(due), 1)))
    document, start, size = document[order], start[order], size[order]

    # Neighbouring packets of one document are one run; sequences cut runs into pieces.
    at = np.cumsum(size) - size
    new = np.ones(len(document), bool)
    new[1:] = (document[1:] != document[:-1]) | (start[1:] != start[:-1] + size[:-1])
    document, start, at = document[new], start[new], at[new]
    begins = _sequence_starts(len(ids))
    cuts = np.union1d(at, begins)
    length = np.diff(np.append(cuts, len(ids)))
    run = np.searchsorted(at, cuts, side="right") - 1
    sequence = np.searchsorted(begins, cuts, side="right") - 1
    document, start = document[run], start[run] + cuts - at[run]
    from_ids = in_ids[document] + start
    return pd.DataFrame(
        {
            "doc_id": documents["doc_id"].to_numpy()[document],
            "start": start,
            "length": length,
            "doc_tokens": sizes[document],
            "sequence_id": (int(documents["block"].iloc[0]) << 32) + sequence,
            "offset": cuts - begins[sequence],
            "ids": [ids[a:b].tobytes() for a, b in zip(from_ids, from_ids + length)],
        }
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None, seed: int = 11) -> DataFrame:
    """Pack documents (doc_id, text, source) into sequences of at most ``SEQUENCE`` tokens.

    Returns a row per piece: doc_id, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as unsigned
    little-endian 32-bit numbers. A source's target proportion is its share of all tokens,
    so that all sources last to the end. ``tokenizer_dir`` must be readable on executors.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", source_key(F.col("source")).alias("source_key"), spread_order(seed, "doc_id", "text").alias("order"), "text")
    schema = "doc_id bigint, source_key string, order bigint, tokens bigint, ids binary"
    tokens = stored(rows.mapInArrow(_tokenize(tokenizer_dir), schema), "tokens")

    blocks = 1 + (tokens.agg(F.sum("tokens")).first()[0] or 0) // BLOCK_TOKENS
    tokens = tokens.withColumn("block", F.floor(F.col("order") / 2.0**63 * blocks).cast("bigint"))
    by_block = tokens.groupBy("block", "source_key").agg(F.sum("tokens").alias("own"))
    return tokens.groupBy("block").cogroup(_deficits(by_block).groupBy("of_block")).applyInPandas(_pack_block, PIECE_SCHEMA)


def _deficits(by_block: DataFrame) -> DataFrame:
    """What each source of a block is owed by the blocks before it, and its share of all tokens."""
    everything = Window.partitionBy(F.lit(0))
    shares = by_block.groupBy("source_key").agg(F.sum("own").alias("all"))
    shares = shares.select("source_key", (F.col("all") / F.sum("all").over(everything)).alias("share"))
    blocks = by_block.groupBy("block").agg(F.sum("own").alias("size"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("served"))
    own_earlier = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_block.withColumn("sent", F.coalesce(F.sum("own").over(own_earlier), F.lit(0)))
        .join(shares, "source_key")
        .join(blocks, "block")
        .select(F.col("block").alias("of_block"), F.col("source_key").alias("queue"), "share", (F.col("served") * F.col("share") - F.col("sent")).alias("carried"))
    )


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in packed sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
