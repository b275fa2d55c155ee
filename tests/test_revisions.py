import pytest

from conftest import assert_same
from spokewise.operators import revisions as operators
from spokewise.plans import revisions as V

CASES = [
    (V.source_snapshot_as_of_job, V.SOURCE_SNAPSHOT_AS_OF_SQL),
    (V.changed_days_since_job, V.CHANGED_DAYS_SINCE_SQL),
    (V.resolve_run_days_job, V.RESOLVE_RUN_DAYS_SQL),
    (V.apply_revisions_to_store_job, V.APPLY_REVISIONS_TO_STORE_SQL),
    (V.daily_summary_upsert_job, V.DAILY_SUMMARY_UPSERT_SQL),
    (V.replay_load_runs_job, V.REPLAY_LOAD_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_revisions_match_sql(spark, request, scale, job, sql):
    tables = request.getfixturevalue(scale)
    assert_same(job(spark, tables), tables, sql)


def test_few_rows_reach_the_join_with_revised_ids(spark):
    """Among 100,000 trips, of which every tenth has no id, 500 have a revision."""
    trips = spark.range(100_000).selectExpr("id AS n", f"IF(id % 10 = 0, NULL, id) AS {operators.CID}")
    ids = spark.range(1, 100_000, 200).withColumnRenamed("id", operators.CID)
    likely, absent = operators._split_by_filter(trips, ids)
    assert 500 <= likely.count() < 600
    assert likely.count() + absent.count() == 100_000
    revised = set(range(1, 100_000, 200))
    assert {r.n for r in operators.with_ids(trips, ids).collect()} == revised
    assert sorted(r.n for r in operators.without_ids(trips, ids).collect()) == sorted(set(range(100_000)) - revised)
