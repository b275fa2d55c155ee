"""Top-k and top-with-ties over an aggregated DataFrame.

Ranking uses a global window whose rank filter Spark turns into a per-partition group
limit (WindowGroupLimit) ahead of the single-partition exchange, so only each
partition's leaders and their ties move, never all groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, metric: str, ranking: str = "ranking") -> DataFrame:
    """Rows whose ``metric`` equals the highest non-null value, with ``ranking`` = 1.

    When every value is null, all rows tie at rank 1, as a descending rank would give.
    """
    return rank_at_most(df, metric, 1, ranking)


def rank_at_most(df: DataFrame, metric: str, k: int, ranking: str = "ranking") -> DataFrame:
    """Rows whose descending rank by ``metric`` is at most ``k``; ties share a rank."""
    w = Window.orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(ranking, F.rank().over(w)).where(F.col(ranking) <= k)


def top_k(df: DataFrame, metric: str, k: int, tie_break=()) -> DataFrame:
    """At most ``k`` rows with the highest ``metric``, highest first.

    ``tie_break`` columns order groups with equal metric, ascending with nulls first,
    so the choice at the cut is repeatable.
    """
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_break]
    return df.orderBy(*order).limit(k)
