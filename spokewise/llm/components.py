"""Connected components of an undirected graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.workspace import ensure_checkpoint_dir


def connected(edges: DataFrame) -> DataFrame:
    """The component of every node of the edges (a, b): rows of ``node`` and ``root``, its smallest node.

    Each step takes the smallest root among a node's neighbours and then that root's own
    root, so the distance covered doubles and long chains need few steps.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        moved = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("new"))
        up = roots.select(F.col("node").alias("new"), F.col("root").alias("above"))
        step = moved.join(up, "new").select("node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("changed"))
        step = step.checkpoint()
        roots = step.select("node", "root")
        if step.where("changed").isEmpty():
            return roots
