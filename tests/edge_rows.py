"""Small hand-made trips covering ties, nulls, midnight, a year boundary and bad ids.

All values are made up for the tests.
"""

import datetime as dt

from spokewise.schema import RAW_TRIP_SCHEMA

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def row(trip_id, start, sid, sname, eid, ename, duration, bike="10"):
    return (trip_id, "Walk Up", bike, "classic", start, sid, sname, eid, ename, duration)


EDGE_ROWS = [
    row("1", ts(2023, 12, 31, 23, 59, 59, 999999), 1, "A", "2", "B", 10),
    row("2", ts(2024, 1, 1, 0, 0, 0), 1, "A", "2", "B", 20),
    row("3", ts(2024, 1, 1, 7, 15), 2, "B", "1", "A", 30),
    row("4", ts(2024, 1, 1, 7, 45), 2, "B", "1", "A", None),
    row("x5", ts(2024, 1, 1, 8, 0), 1, "A", "2", "B", 60),
    row("6", ts(2024, 1, 3, 7, 0), 1, "A2", "Event", "Pop-up", 30),
    row("7", ts(2024, 1, 3, 23, 30), None, "C", "3", "D", 5),
    row("8", None, 1, "A", "2", "B", 99),
    row("9.9", ts(2024, 1, 3, 23, 40), 3, "D", "3", "D", None),
]


def edge_source(spark, rows=None):
    return spark.createDataFrame(EDGE_ROWS if rows is None else rows, RAW_TRIP_SCHEMA)
