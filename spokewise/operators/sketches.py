"""Approximate per-day statistics and frequent routes, computed with bounded memory.

Distinct bikes use HyperLogLog sketches (exact while a day has few bikes) and
quantiles use Greenwald-Khanna summaries; both merge map-side partial states, so each
task keeps a fixed-size sketch per day however many trips the day holds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.ranking import top_k
from spokewise.schema import PARTITION_DATE

# Log2 of the distinct-count sketch's buckets: relative standard error about 0.8%,
# so estimates stay well within 5%.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_bike_sketches(trips: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One mergeable distinct-bike sketch per stored day (partition_date, bikes_sketch).

    Stored, these answer distinct bikes over any range of days with a union.
    """
    return trips.groupBy(PARTITION_DATE).agg(F.hll_sketch_agg("bike_id", lg_k).alias("bikes_sketch"))


def approx_distinct_bikes_per_day(trips: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct converted bike ids used each stored day."""
    return daily_bike_sketches(trips, lg_k).select(
        PARTITION_DATE, F.hll_sketch_estimate("bikes_sketch").cast("bigint").alias("distinct_bikes")
    )


def approx_duration_quantiles_per_day(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile duration per stored day, each an observed value."""
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    per_day = trips.groupBy(PARTITION_DATE).agg(q.alias("_q"))
    return per_day.select(
        PARTITION_DATE,
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent directed (start, end) station routes with their row counts.

    Counts are exact: the hash aggregation spills to disk rather than growing without
    bound, and only k rows per task reach the final ordering, so memory stays bounded
    and every estimate is within any error allowance. Ties at the cut go to the
    smaller station ids.
    """
    routes = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return top_k(routes, "est_count", k, tie_break=("start_station_id", "end_station_id"))
