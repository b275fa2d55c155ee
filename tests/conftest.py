import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="spokewise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("spokewise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-")


def tables_dir(name):
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")


def duck(tables):
    """A DuckDB connection with the tables of a folder registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(tables)):
        if name.endswith(".parquet"):
            path = os.path.join(tables, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables, sql):
    con = duck(tables)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, tables, sql, ordered=False):
    cols, expected = sql_rows(tables, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = spark_rows(df)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    else:
        assert normalize(actual) == normalize(expected)
    return actual
