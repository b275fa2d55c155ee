"""Running totals over groups of any size, without sorting a group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is cut into this many slices of the order's range, as a power of two.
SLICE_BITS = 16


def total_before(rows: DataFrame, group: list[str], order: str, value: str) -> DataFrame:
    """Add ``total_before``: the sum of ``value`` over the group's rows that come earlier.

    ``order`` comes from ``spread_order``. Its upper bits cut a group into slices:
    slice totals are summed first (at most 65,536 per group), then only a slice's own
    rows are sorted together, so a group holding a third of all rows is spread out.
    Rows that tie in ``order`` are taken in any order. ``rows`` is read twice and must
    return the same rows each time. Group columns must not be null.
    """
    sliced = rows.withColumn("_slice", F.shiftright(F.col(order), 63 - SLICE_BITS))
    key = [*group, "_slice"]
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*key).agg(F.sum(value).alias("_sum"))
    slices = slices.select(*key, _or_zero(F.sum("_sum").over(earlier)).alias("_slices_before"))
    inside = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_inside", _or_zero(F.sum(value).over(inside)))
        .join(slices, key)
        .withColumn("total_before", F.col("_slices_before") + F.col("_inside"))
        .drop("_slice", "_slices_before", "_inside")
    )


def spread_order(seed: int, *columns: str | Column) -> Column:
    """A seeded random order of rows: a non-negative long, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def _or_zero(column: Column) -> Column:
    return F.coalesce(column, F.lit(0))
