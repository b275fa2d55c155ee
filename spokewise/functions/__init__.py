"""Column expressions shared by the operators: id conversion and calendar helpers."""

from spokewise.functions.dates import (
    day_bounds,
    parse_run_date,
    run_date_column,
    utc_date,
    utc_hour,
)
from spokewise.functions.ids import lenient_int

__all__ = [
    "day_bounds",
    "lenient_int",
    "parse_run_date",
    "run_date_column",
    "utc_date",
    "utc_hour",
]
