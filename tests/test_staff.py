"""Staff records against their SQL statements, and the risk model against a plain fit."""

import duckdb
import numpy as np
import pytest
from conftest import assert_same_rows, duck_rows, spark_rows

from martlet.jobs import portal, staff
from martlet.plans import failing_risk
from martlet.plans import staff as plans
from martlet.sources.schemas import TABLES

CASES = [(staff.pay_band_review, plans.PAY_BAND_REVIEW_SQL), (staff.payroll_by_month, plans.PAYROLL_BY_MONTH_SQL)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=["pay_bands", "payroll"])
def test_staff_query_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(con, sql))


def test_failing_risk_is_the_maximum_likelihood_fit(spark, sf_dir):
    from martlet.sources.tables import Tables

    pairs = failing_risk.pair_activity(Tables(spark, sf_dir).user_logs).toPandas()
    graded = pairs[pairs.grade.isin(failing_risk.GRADES)]
    x = np.column_stack([np.ones(len(graded)), graded[failing_risk.FEATURES]])
    y = (graded.grade == failing_risk.FAILED).to_numpy(float)
    beta = np.zeros(3)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    rows = portal.failing_risk_scores(spark, sf_dir).toPandas()
    assert len(rows) == len(pairs) - len(graded) > 0
    exact = 1 / (1 + np.exp(-np.column_stack([np.ones(len(rows)), rows[failing_risk.FEATURES]]) @ beta))
    assert np.allclose(rows.failing_risk, exact, rtol=0.01)


def test_departments_load_keeps_the_stored_table_on_a_bad_key(spark, sf_dir, tmp_path):
    path = str(tmp_path / "departments")
    good = spark.createDataFrame([("1", "a"), ("2", "a")], "id string, name string")
    assert sorted(spark_rows(portal.load_departments(spark, good, path))) == [(1, "a"), (2, "a")]
    for bad in (None, "2", "1.5", "x"):
        rows = spark.createDataFrame([("2", "b"), (bad, "c")], "id string, name string")
        with pytest.raises(Exception, match="department id"):
            portal.load_departments(spark, rows, path)
        assert spark.read.parquet(path).count() == 2
    assert portal.departments_load(spark, sf_dir).count() == 43
