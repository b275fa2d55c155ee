"""The station network: trips as weighted directed edges between stations.

An edge s -> e carries the number of stored trips starting at s and ending at e, both
ids known; round trips are self-loops. The network is built by one aggregation over
the trips and is small next to them (at most stations squared edges). The iterative
algorithms below run as DataFrame joins and aggregations, cutting lineage with a
reliable checkpoint in the shared folder each round so plans stay short.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.forecast import LOWER_MEDIAN
from spokewise.workspace import ensure_checkpoint_dir


def station_edges(trips: DataFrame) -> DataFrame:
    """Directed, weighted station edges: (src, dst, weight)."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def station_nodes(edges: DataFrame) -> DataFrame:
    """Stations on some edge: (id)."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def station_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Damped random-walk score of each station (PageRank); scores sum to 1.

    r(v) = (1 - d)/N + d * (sum over u -> v of r(u) w(u,v)/W(u) + D/N), where D is the
    score held by stations without out-edges, spread evenly. Power iteration stops
    when the scores move by less than ``tolerance`` in total, which damping guarantees; each round is one join
    and aggregation plus one small aggregate giving the change and the next D.
    """
    edges = _cut(edges)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    nodes = _cut(
        station_nodes(edges)
        .join(out_weight.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.col("_w").isNull().alias("_sink"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("station_id"), F.lit(0.0).alias("score"))
    transitions = _cut(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
    )
    ranks = nodes.withColumn("score", F.lit(1.0 / n))
    sunk_mass = nodes.where("_sink").count() / n
    while True:
        spread = transitions.join(ranks.select(F.col("id").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("_p") * F.col("score")).alias("_in"))
        base = (1.0 - damping) / n + damping * sunk_mass / n
        updated = _cut(
            nodes.join(spread, "id", "left").select(
                "id", "_sink", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")
            )
        )
        stats = (
            updated.join(ranks.select("id", F.col("score").alias("_old")), "id")
            .agg(
                F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
                F.coalesce(F.sum(F.when(F.col("_sink"), F.col("score"))), F.lit(0.0)).alias("sunk"),
            )
            .first()
        )
        ranks, sunk_mass = updated, stats["sunk"]
        if stats["change"] < tolerance:
            break
    return ranks.select(F.col("id").alias("station_id"), "score")


def station_components(edges: DataFrame) -> DataFrame:
    """Each station's component, ignoring direction: labelled by its smallest station id.

    Labels spread by repeated min-propagation along edges in both directions until no
    label changes; the number of rounds is bounded by the network's diameter.
    """
    links = _cut(
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = _cut(station_nodes(edges).withColumn("label", F.col("id")))
    while True:
        offered = links.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("_offer")
        )
        updated = _cut(
            labels.join(offered, "id", "left").select(
                "id", F.least(F.col("label"), F.coalesce("_offer", F.col("label"))).alias("label")
            )
        )
        moved = updated.join(labels.withColumnRenamed("label", "_old"), "id").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if moved == 0:
            break
    return labels.select(F.col("id").alias("station_id"), F.col("label").alias("component_id"))


def busiest_start(edges: DataFrame):
    """The station starting the most edge rows, ties to the smallest id; None if no edges."""
    starts = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    top = starts.orderBy(F.col("_out").desc(), F.col("src").asc()).limit(1).collect()
    return top[0]["src"] if top else None


def hops_from(edges: DataFrame, origin) -> DataFrame:
    """Fewest directed edges from ``origin`` to each reachable station (breadth-first)."""
    spark = edges.sparkSession
    links = _cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    reached = spark.createDataFrame([(origin, 0)], "station_id bigint, hops int")
    frontier = reached
    for depth in itertools.count(1):
        step = (
            links.join(frontier.select(F.col("station_id").alias("src")), "src")
            .select(F.col("dst").alias("station_id"))
            .distinct()
            .join(reached.select("station_id"), "station_id", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = _cut(step)
        if frontier.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(frontier))
    return reached


def station_hops_from_hub(edges: DataFrame) -> DataFrame:
    """Hops from the busiest start station to every station reachable from it."""
    edges = _cut(edges)
    hub = busiest_start(edges)
    if hub is None:
        return edges.sparkSession.createDataFrame([], "station_id bigint, hops int")
    return hops_from(edges, hub)


def fastest_ride_times(trips: DataFrame) -> DataFrame:
    """Least riding minutes between every two stations, directly or through others.

    A direct ride takes the lower median of its trips' durations. Each round joins the ways
    found so far end to end, which doubles the rides a way may have, until none gets faster.
    """
    d = F.col("duration_minutes")
    direct = (
        trips.where((F.col("start_station_id") != F.col("end_station_id")) & (d > 0))
        .groupBy("start_station_id", "end_station_id")
        .agg(F.expr(LOWER_MEDIAN).cast("bigint").alias("minutes"))
    )
    ways, before = _cut(direct), None
    while True:
        # Pairs are only ever added and times only ever fall, so equal totals mean no change.
        state = ways.agg(F.count(F.lit(1)), F.sum("minutes")).first()
        if state == before:
            return ways
        first = ways.withColumnsRenamed({"end_station_id": "via", "minutes": "first"})
        second = ways.withColumnsRenamed({"start_station_id": "via", "minutes": "second"})
        joined = first.join(second, "via").where(F.col("start_station_id") != F.col("end_station_id"))
        joined = joined.select("start_station_id", "end_station_id", (F.col("first") + F.col("second")).alias("minutes"))
        shortest = ways.unionByName(joined).groupBy("start_station_id", "end_station_id").agg(F.min("minutes").alias("minutes"))
        ways, before = _cut(shortest), state
