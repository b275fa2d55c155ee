"""Hashes that stand for whole rows where rows are only counted or compared."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns, salt: str = "") -> Column:
    """64-bit hash of a row's ``columns``; other salts give independent ones.

    Hash functions pass over nulls, so each row's set of null columns is hashed with it.
    """
    nulls = F.concat(F.lit(salt), *(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.xxhash64(nulls, *columns)
