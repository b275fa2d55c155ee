"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Vectors are dealt to shards of bounded size by a hash of their id, and each shard keeps a
cover tree. Anchors meet every shard in blocks, and tasks read both from stored files, so that no
copies of them are shuffled or sent through the driver. A first pass finds each anchor's positives,
which set the windows that the second pass searches. Shards give exact answers,
so the best of them are exact over all rows.

The work grows with anchors times vectors; trees save the more of it, the more the
vectors cluster. Copies of one vector lie in one leaf and are spread over all shards.

Defined results: rows with a null id or label, or a vector that is null or holds a null or
non-finite component, take no part. Rows that share an id count as one, the least by label and vector. Ties
go to the smaller id. An anchor without positives, or a positive without negatives in its
window, gives no row, and so does an empty table. Vectors must have the same length.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.cover_tree import CoverTree
from spokewise.llm.stored import every_pair, limit_batches, stored

SHARD_ROWS = 4096
BLOCK_ANCHORS = 256
SCALE = 256


def scaled(vector: Column) -> Column:
    """Components as whole numbers: floor(256 x), kept as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(SCALE))).cast("double"))


def usable(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) that can take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.where("id IS NOT NULL AND label IS NOT NULL").where(F.coalesce(finite, F.lit(False)))


def _matrix(vectors) -> np.ndarray:
    return np.stack(vectors).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def build_trees(rows: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its number, tree, ids and labels."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        if group["id"].duplicated().any():
            group = group.assign(v=group["vector"].map(tuple)).sort_values(["id", "label", "v"]).drop_duplicates("id")
        tree = CoverTree.build(_matrix(group["vector"].tolist()))
        ids, labels = (group[c].to_numpy(np.int64)[tree.order].tobytes() for c in ("id", "label"))
        return pd.DataFrame({"shard": [int(group["shard"].iloc[0])], "tree": [tree.to_bytes()], "ids": [ids], "labels": [labels]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(build, "shard int, tree binary, ids binary, labels binary")


def search_trees(trees: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """Rows for each anchor and window, the first k of all shards among them: (anchor, key, id, score).

    ``anchors`` has id, label, vector and ``windows``, a list of (key, low, high) of scores.
    """
    dealt = F.pmod(F.xxhash64("id"), F.lit(blocks))
    grouped = anchors.withColumn("block", dealt).repartition(blocks, "block").groupBy("block")
    met = stored(grouped.agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")), "anchors")

    def search(batches):
        number, block = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.block != number:
                    if block:
                        yield block.found()
                    number, block = row.block, Block(row.anchors, k, same_label)
                block.search(CoverTree.from_bytes(row.tree), np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64))
        if block:
            yield block.found()

    pairs = every_pair(met, trees.select("tree", "ids", "labels"))
    return pairs.mapInPandas(search, "anchor bigint, key bigint, id bigint, score bigint")


class Block:
    """Anchors, and for each of their windows the first k (scores, ids) found so far."""

    def __init__(self, anchors, k: int, same_label: bool):
        self.anchors, self.k, self.same_label = anchors, k, same_label
        self.queries = _matrix([a["vector"] for a in anchors])
        self.best = [[(np.zeros(0), np.zeros(0, np.int64)) for _ in a["windows"]] for a in anchors]

    def search(self, tree: CoverTree, ids: np.ndarray, labels: np.ndarray) -> None:
        # Only what is level with the k-th best so far can still matter.
        least = lambda window, scores: max(window["low"], scores[-1]) if len(scores) == self.k else window["low"]
        windows = [
            [(least(w, scores), w["high"]) for w, (scores, _) in zip(a["windows"], best)]
            for a, best in zip(self.anchors, self.best)
        ]
        low, high = (np.array([pick(w[i] for w in own) for own in windows]) for i, pick in enumerate((min, max)))
        leaves, upper, lower = tree.reachable(self.queries, low, high)
        for i, anchor in enumerate(self.anchors):
            wanted = ((labels == anchor["label"]) == self.same_label) & (ids != anchor["id"])
            answers = tree.best(self.queries[i], (leaves, upper[i], lower[i]), windows[i], self.k, wanted, ids)
            for place, (scores, rows) in enumerate(answers):
                scores, found = (np.append(x, y) for x, y in zip(self.best[i][place], (scores, ids[rows])))
                first = np.lexsort((found, -scores))[: self.k]
                self.best[i][place] = scores[first], found[first]

    def found(self) -> pd.DataFrame:
        rows = [
            (anchor["id"], window["key"], int(i), int(s))
            for anchor, own in zip(self.anchors, self.best)
            for window, best in zip(anchor["windows"], own)
            for s, i in zip(*best)
        ]
        return pd.DataFrame(rows, columns=["anchor", "key", "id", "score"]).astype("int64")


def _first(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The first k rows of each group over all tasks, which gave at most k each."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least: float = 0.3,
    most: float = 0.9,
) -> DataFrame:
    """Hard negatives of the rows (id, label, vector) that ``anchors`` selects.

    For each of an anchor's best positives, the best rows of other labels that score between
    ``least`` and ``most`` of the positive's score, which are hundredths. Vectors are whole numbers, so that scores are exact.
    """
    limit_batches(rows.sparkSession, "16m")
    rows = usable(rows)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    trees = stored(build_trees(rows, shards), "cover-trees")
    chosen = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    blocks = max(1, -(-chosen.count() // BLOCK_ANCHORS))

    window = lambda key, low, high: F.struct(key.cast("bigint").alias("key"), low.alias("low"), high.alias("high"))
    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    found = search_trees(trees, chosen.withColumn("windows", everything), blocks, positives, True)
    best = stored(_first(found, ["anchor"], positives).select("anchor", "id", "score"), "positives")

    # Bounds by whole numbers: 100 times the negative's score lies between these shares of the positive's.
    share = lambda part: F.col("score") * F.lit(round(part * 100))
    limits = window(F.col("id"), F.ceil(share(least) / 100).cast("double"), F.floor(share(most) / 100).cast("double"))
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(limits).alias("windows"))
    found = search_trees(trees, chosen.join(windows, "id"), blocks, negatives, False)
    return (
        _first(found, ["anchor", "key"], negatives)
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        .join(best.select("anchor", F.col("id").alias("key"), F.col("score").alias("positive_score")), ["anchor", "key"])
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("key").alias("positive_id"),
            F.col("rank").cast("int").alias("rank"),
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def mine_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh has the label after its own."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.select(F.col("vec_id").alias("id"), label.cast("bigint").alias("label"), F.col("embedding").alias("vector"))
    rows = usable(rows).withColumn("vector", scaled(F.col("vector")))
    return mine(rows, F.col("id") % 100 == 0)
