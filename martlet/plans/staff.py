"""Staff records: pay bands and the monthly payroll.

Inputs are ``hr_employees`` (one row per employee, with the current salary
and the band of the position) and ``hr_salaries`` (salary changes; rows equal
in ``history_id`` are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.stats import group_percentiles


def pay_band_review(employees: DataFrame) -> DataFrame:
    """Per position: current staff, their median salary and how many are paid
    outside the band of their own row. Positions without staff are kept."""
    held = employees.filter(F.col("position_id").isNotNull())
    current = F.col("left_date").isNull()
    counts = held.groupBy("position_id").agg(
        F.count_if(current).alias("staff"),
        F.count_if(current & (F.col("salary") < F.col("min_salary"))).alias("below_band"),
        F.count_if(current & (F.col("salary") > F.col("max_salary"))).alias("above_band"))
    median = group_percentiles(held.filter(current & F.col("salary").isNotNull()),
                               ["position_id"], "salary", [0.5], ["median_salary"])
    return counts.join(median, "position_id", "left").select(
        "position_id", "staff", F.col("median_salary").cast("double"), "below_band", "above_band")


def payroll_by_month(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Staff and payroll of each department on the last day of every month.

    A salary counts from the month it starts in to the month before it ends
    in, so each one is two changes of its department's totals. Only these
    changes are summed up month by month, never one row per person and month.
    """
    changes = (salaries.filter(F.col("change_date").isNotNull() & F.col("new_salary").isNotNull())
               .dropDuplicates(["history_id"]))
    # An employee has a handful of salaries, so this window is small.
    following = F.lead("change_date").over(
        Window.partitionBy("employee_id").orderBy("change_date", "history_id"))
    paid = (changes.withColumn("_next", following).join(employees, "employee_id").select(
        "department_id", "new_salary", F.greatest("change_date", "hire_date").alias("_from"),
        F.least("_next", "left_date").alias("_to"))
        .filter(F.col("_to").isNull() | (F.col("_from") < F.col("_to"))))
    deltas = paid.select("department_id", F.inline(F.array(
        F.struct(F.trunc("_from", "month").alias("month"), F.lit(1).alias("_staff"), F.col("new_salary").alias("_pay")),
        F.struct(F.trunc("_to", "month").alias("month"), F.lit(-1).alias("_staff"), (-F.col("new_salary")).alias("_pay")))))
    sums = deltas.filter(F.col("month").isNotNull()).groupBy("department_id", "month").agg(
        F.sum("_staff").alias("_staff"), F.sum("_pay").alias("_pay"))
    # From here on there is a row per department and month.
    by_month = Window.partitionBy("department_id").orderBy("month")
    totals = sums.select(
        "department_id", "month", F.sum("_staff").over(by_month).alias("staff"),
        F.sum("_pay").over(by_month).alias("payroll"), F.lead("month").over(by_month).alias("_next"))
    last = changes.agg(F.trunc(F.max("change_date"), "month").alias("_last"))
    months = F.sequence("month", F.least(F.add_months("_next", -1), F.col("_last")), F.expr("INTERVAL 1 MONTH"))
    return (totals.join(last).filter((F.col("staff") > 0) & (F.col("month") <= F.col("_last")))
            .select(F.explode(months).alias("month"), "department_id", "staff", "payroll"))


PAY_BAND_REVIEW_SQL = """
SELECT position_id, CAST(count(*) FILTER (WHERE left_date IS NULL) AS BIGINT) AS staff,
  median(salary) FILTER (WHERE left_date IS NULL) AS median_salary,
  CAST(count(*) FILTER (WHERE left_date IS NULL AND salary < min_salary) AS BIGINT) AS below_band,
  CAST(count(*) FILTER (WHERE left_date IS NULL AND salary > max_salary) AS BIGINT) AS above_band
FROM hr_employees WHERE position_id IS NOT NULL GROUP BY position_id
"""

PAYROLL_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM hr_salaries WHERE change_date IS NOT NULL AND new_salary IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(change_date)),
             date_trunc('month', max(change_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
p AS (SELECT m.month, e.department_id, e.employee_id, s.new_salary,
        row_number() OVER (PARTITION BY m.month, e.employee_id
                           ORDER BY s.change_date DESC, s.history_id DESC) AS r
      FROM m JOIN hr_employees e ON e.hire_date <= last_day(m.month)
        AND (e.left_date IS NULL OR e.left_date > last_day(m.month))
      JOIN s ON s.employee_id = e.employee_id AND s.change_date <= last_day(m.month))
SELECT month, department_id, CAST(count(*) AS BIGINT) AS staff, CAST(sum(new_salary) AS BIGINT) AS payroll
FROM p WHERE r = 1 GROUP BY ALL
"""
