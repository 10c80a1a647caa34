"""Generator invariants, repeatability and independence from partitioning."""

from datetime import date

from conftest import spark_rows
from martlet.plans import synth


def test_hr_tables_keep_their_ranges(spark):
    deps = synth.hr_departments(spark, 25)
    assert deps.select("name").distinct().count() == 25
    pos = synth.hr_positions(spark, 30).collect()
    for p in pos:
        assert 30000 <= p.min_salary <= 60000
        assert 20000 <= p.max_salary - p.min_salary <= 80000
    as_of = date(2025, 12, 31)
    emp = synth.hr_employees(spark, 3000, 25, 30, as_of=as_of)
    rows = emp.collect()
    for r in rows:
        age = (as_of - r.birth_date).days / 365.25
        assert 17.9 <= age <= 71.1
        born = r.birth_date
        assert (r.hire_date.year - born.year, r.hire_date.month, r.hire_date.day) >= (
            18, born.month, min(born.day, 28))
        assert 40000 <= r.salary <= 150000
        assert 1 <= r.department_id <= 25 and 1 <= r.position_id <= 30
    active = sum(r.status == "active" for r in rows) / len(rows)
    assert 0.87 <= active <= 0.93


def test_salary_history_ends_at_salary(spark):
    emp = synth.hr_employees(spark, 2000, 5, 5)
    hist = synth.salary_history(emp)
    by_emp = {}
    for r in hist.collect():
        by_emp.setdefault(r.employee_id, []).append(r)
    salary = {r.employee_id: (r.salary, r.hire_date) for r in emp.collect()}
    counts = set()
    for e, rows in by_emp.items():
        rows.sort(key=lambda r: r.history_id)
        values = [r.new_salary for r in rows]
        assert values == sorted(values) and values[-1] == salary[e][0]
        assert all(30000 <= v for v in values)
        assert rows[0].change_date == salary[e][1]
        assert [r.change_date for r in rows] == sorted(r.change_date for r in rows)
        counts.add(len(rows) - 1)
    assert counts == {0, 1, 2, 3, 4}


def test_sellers_are_listed_owners_where_lists_are_missing(spark):
    owners = spark.range(1, 9).selectExpr("id AS owner_id")
    info = ['[{"owner_id":3,"share":1.0}]', None, "[]", '[{"owner_id":5', '[{"owner_id":7,"share":0.5}]']
    props = spark.createDataFrame(list(enumerate(info)), "property_id bigint, owner_info string")
    sold = {(r.property_id, r.seller_id) for r in synth.registry_deals(spark, props, owners, 200).collect()}
    assert sold == {(0, 3), (4, 7)}


def test_repeatable_under_any_partitioning(spark):
    a = spark_rows(synth.hr_employees(spark, 500, 5, 5))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = spark_rows(synth.hr_employees(spark, 500, 5, 5).repartition(7))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
