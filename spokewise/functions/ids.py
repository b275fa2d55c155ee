"""Lenient conversion of text ids to integers.

The rule mirrors a non-ANSI string-to-int cast, independent of the session's ANSI
setting: white space is trimmed; an optional sign, digits and an optional fraction
give the integer part, truncated toward zero; a sign with a bare fraction ('.5',
'-.', '.') gives 0; any other text, and values outside the target range, give null.
The row always stays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the conversion rule, shared by the Spark expression and the SQL text.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
BARE_FRACTION_PATTERN = r"^\s*[+-]?\.[0-9]*\s*$"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def lenient_int(col, bits: int = 32) -> Column:
    """Convert a text column to BIGINT by the lenient rule; ``bits`` is 32 or 64.

    One regular expression extracts the signed integer part and a checked cast to the
    target width both parses it and rejects values out of range; the bare-fraction
    test runs only for values that fail the first form.
    """
    if bits not in (32, 64):
        raise ValueError(f"bits must be 32 or 64, not {bits}")
    text = F.col(col) if isinstance(col, str) else col
    width = "int" if bits == 32 else "bigint"
    whole = F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast(width)
    bare = F.when(text.rlike(BARE_FRACTION_PATTERN), F.lit(0))
    return F.coalesce(whole, bare).cast("bigint")


def lenient_int_sql(expr: str) -> str:
    """The same rule as DuckDB SQL text over the string expression ``expr``."""
    return (
        f"(CASE WHEN regexp_matches({expr}, '{BARE_FRACTION_PATTERN}') THEN CAST(0 AS BIGINT) "
        f"WHEN TRY_CAST(NULLIF(regexp_extract({expr}, '{INTEGER_PATTERN}', 1), '') AS BIGINT) "
        f"BETWEEN {INT32_MIN} AND {INT32_MAX} "
        f"THEN TRY_CAST(NULLIF(regexp_extract({expr}, '{INTEGER_PATTERN}', 1), '') AS BIGINT) END)"
    )
