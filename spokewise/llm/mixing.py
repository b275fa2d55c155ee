"""Mix sources to target weights by capped water-filling.

Each source gets a share of the mix by its weight. A source that would be repeated more
often than the allowed number of epochs is clamped there, and what it cannot supply is
dealt to the others by weight, until no source is above its clamp. Whole epochs repeat
every document; the fraction left over takes documents in a seeded random order.

Defined results: null and empty texts have size 0 and are never the reason a source is
full; a null source is a source of its own; repeated rows are separate documents that are
taken or left together; an empty table gives an empty mix. Other columns pass through.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.running import spread_order, total_before
from spokewise.llm.stored import stored
from spokewise.workspace import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Documents above this share of their source are dealt first, so that the last document
# taken, which decides how exactly the target is met, is a small one.
LARGE_SHARE = 0.02


def word_count(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A source's name with null told apart from every text, so that it can be joined on."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source_key, source_size, weight): one row per source.

    In order of how soon a source is full (its clamp over its weight), the level is the
    words per weight that the sources not yet full must give for the total to be met. The
    first level that its source can reach is the one that holds, and also the highest such.
    """
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_fullness = Window.partitionBy(F.lit(0)).orderBy("_full_at", "source_key")
    earlier = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    clamp = F.col("source_size") * F.lit(max_epochs)
    return (
        sources.withColumn("_full_at", clamp / F.col("weight"))
        .withColumn(
            "_level",
            (total - F.coalesce(F.sum(clamp).over(earlier), F.lit(0.0))) / F.sum("weight").over(later),
        )
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.coalesce(F.col("_level") * F.col("weight"), clamp), clamp))
        .drop("_level", "_full_at")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources the listed weights in turn, by name in code-point order, null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``row`` (the document's own columns), ``size`` (words), ``source_size``,
    ``target`` (words its source gives), ``repeats`` and ``taken`` (size times repeats).
    The mix holds ``share`` times the words of all sources together. Only a row per source
    is gathered: documents meet it in a join on the source, and are taken once more if
    their seeded order lies no later than the source's cut.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select(
        F.struct(*docs.columns).alias("row"),
        source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        spread_order(seed, "doc_id", "text").alias("order"),
    )
    slim = measured.select("source_key", F.col("row.source").alias("source"), "size", "order").checkpoint()

    everything = Window.partitionBy(F.lit(0))
    sizes = slim.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    total = F.sum("source_size").over(everything) * F.lit(share)
    targets = water_fill(cycled_weights(sizes, weights).withColumn("total", total), F.col("total"), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (
        targets.withColumn("whole", whole.cast("bigint"))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source_key", "source_size", "target", "whole", "part")
    )

    # The fraction of an epoch: large documents up to their own share, small ones up to the rest.
    large = F.col("size") > F.col("source_size") * LARGE_SHARE
    rows = slim.join(targets, "source_key").withColumn("large", large)
    dealt = total_before(rows, ["source_key", "large"], "order", "size")
    large_sizes = rows.where("large").groupBy("source_key").agg(F.sum("size").alias("large_size"))
    large_cut = (
        dealt.where("large")
        .join(large_sizes, "source_key")
        .where(F.col("total_before") + F.col("size") / 2 <= F.col("part") * F.col("large_size") / F.col("source_size"))
        .groupBy("source_key")
        .agg(F.max("order").alias("large_cut"), F.sum("size").alias("large_taken"))
    )
    rest = F.col("part") - F.coalesce(F.col("large_taken"), F.lit(0))
    small_cut = (
        dealt.where(~F.col("large"))
        .join(large_cut, "source_key", "left")
        .where(F.col("total_before") + F.col("size") / 2 <= rest)
        .groupBy("source_key")
        .agg(F.max("order").alias("small_cut"))
    )
    plan = targets.join(large_cut.drop("large_taken"), "source_key", "left").join(small_cut, "source_key", "left")
    # Read from files, the plan has a known size: Spark broadcasts it if small, and no text is shuffled.
    plan = stored(plan, "mixing-plan")

    cut = F.when(large, F.col("large_cut")).otherwise(F.col("small_cut"))
    once_more = F.coalesce((F.col("part") > 0) & (F.col("order") <= cut), F.lit(False)).cast("bigint")
    return (
        measured.join(plan, "source_key")
        .withColumn("repeats", F.col("whole") + once_more)
        .withColumn("taken", F.col("size") * F.col("repeats"))
        .select("row", "size", "source_size", "target", "repeats", "taken")
    )


def repeat_mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's own columns, as many times as the mix takes it."""
    mixed = mix_sources(docs, **options).where("repeats > 0")
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats")))
    return mixed.select("row", copies.alias("copy")).select("row.*")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "row.source", "repeats")
