"""Staff record jobs: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import staff
from martlet.sources.tables import Tables


def pay_band_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.pay_band_review(Tables(spark, data_dir).hr_employees)


def payroll_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.payroll_by_month(t.hr_employees, t.hr_salaries)
