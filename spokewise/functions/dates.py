"""Calendar helpers: run dates, UTC days and hours of an instant.

Days and hours are computed from the instant's microseconds since the epoch, so the
session and machine time zones have no effect, and the expressions stay inside
whole-stage codegen.
"""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# A run date: year-month-day with '-', month and day of one or two digits, no white space.
RUN_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$(?!\n)"
_RUN_DATE_RE = re.compile(RUN_DATE_PATTERN)


def parse_run_date(text) -> dt.date:
    """Parse a run date given as text or date; a malformed date raises ValueError."""
    if isinstance(text, dt.datetime):
        return text.date()
    if isinstance(text, dt.date):
        return text
    match = _RUN_DATE_RE.fullmatch(text) if isinstance(text, str) else None
    if match is None:
        raise ValueError(f"run date must be written YYYY-MM-DD, got {text!r}")
    year, month, day = (int(g) for g in match.groups())
    return dt.date(year, month, day)


def run_date_column(col) -> Column:
    """DATE of a run-date text column, null unless it is a real date by the run-date rule."""
    text = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(text, "yyyy-M-d")
    return F.when(text.rlike(RUN_DATE_PATTERN), parsed)


def _epoch_micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    micros = _epoch_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0-23, of a TIMESTAMP column."""
    micros = _epoch_micros(ts)
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def day_start(day: dt.date) -> dt.datetime:
    """First instant of a UTC day, as an aware datetime usable as a Spark literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_bounds(first: dt.date, last: dt.date):
    """Half-open instant range [first 00:00, last + 1 day 00:00) in UTC."""
    return day_start(first), day_start(last + dt.timedelta(days=1))
