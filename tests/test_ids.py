import duckdb
import pytest

from spokewise.functions.ids import lenient_int, lenient_int_sql

# Expected results of a lenient (non-ANSI) cast of text to a 32-bit integer.
CASES = [
    ("42", 42), (" 42 ", 42), ("+7", 7), ("007", 7), ("-7", -7), ("\t5\n", 5),
    ("12.7", 12), ("12.", 12), ("-12.7", -12), (".5", 0), (".", 0), ("-.5", 0),
    ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("9223372036854775808", None), ("1e3", None), ("0x1F", None),
    ("1_000", None), ("12G", None), ("1.2.3", None), ("-", None), ("", None),
    ("Event", None), (" 0000000000000000000042", 42), (None, None),
]


def test_spark_conversion(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [e for _, e in CASES]


def test_sql_conversion_agrees():
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, s) for i, (s, _) in enumerate(CASES)])
    got = [r[0] for r in con.execute(f"SELECT {lenient_int_sql('s')} FROM t ORDER BY i").fetchall()]
    assert got == [e for _, e in CASES]


def test_wide_range(spark):
    df = spark.createDataFrame([("2147483648",), ("-9223372036854775808",)], "s string")
    assert [r[0] for r in df.select(lenient_int("s", bits=64)).collect()] == [2147483648, -9223372036854775808]
    with pytest.raises(ValueError):
        lenient_int("s", bits=16)
