"""Portal questions as jobs over a data folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.quality import fail_if_any, key_violations
from martlet.plans import failing_risk, portal
from martlet.session import run_folder
from martlet.sources import schemas
from martlet.sources.store import TableStore
from martlet.sources.tables import Tables, table_path


def logs_department_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return portal.logs_department_preview(t.user_logs, t.departments)


def mean_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.mean_weekly_activity(Tables(spark, data_dir).user_logs)


def department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.department_count(Tables(spark, data_dir).user_logs)


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return portal.courses_per_department(t.user_logs, t.departments)


def busiest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return portal.busiest_department(t.user_logs, t.departments)


def shared_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return portal.shared_courses(t.user_logs, t.departments)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.grade_distribution(Tables(spark, data_dir).user_logs)


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.most_active_student(Tables(spark, data_dir).user_logs)


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.weekly_activity(Tables(spark, data_dir).user_logs)


def top_department_for_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return portal.top_department_for_grade(t.user_logs, t.departments)


def activity_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.activity_by_funding(Tables(spark, data_dir).user_logs)


def top_courses_by_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.top_courses_by_students(Tables(spark, data_dir).user_logs)


def approx_students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.approx_students_per_course(Tables(spark, data_dir).user_logs)


def course_week_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return portal.course_week_retention(Tables(spark, data_dir).user_logs)


def load_departments(spark: SparkSession, raw: DataFrame, store_path: str) -> DataFrame:
    """Write the typed departments table after checking its key.

    An id that is null, repeated or no whole number stops the load, and the
    stored table stays as it was.
    """
    number = F.expr("try_cast(id AS INT)")
    whole = F.when(number == F.expr("try_cast(id AS DOUBLE)"), number)
    typed = raw.select(whole.alias("id"), F.col("name").cast("string").alias("name"))
    return TableStore(spark, store_path, schemas.DEPARTMENTS).replace(typed, check=lambda table: fail_if_any(
        key_violations(table, ["id"]), "department id is null, repeated or not a whole number"))


def departments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(data_dir, "departments"))
    return load_departments(spark, raw, run_folder(spark, "departments"))


def failing_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return failing_risk.failing_risk_scores(Tables(spark, data_dir).user_logs)
