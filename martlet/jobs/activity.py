"""Jobs on students' activity over the year, and the portal's daily run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.jobs.logs import ingest_user_logs
from martlet.jobs.portal import load_departments
from martlet.jobs.student_marts import refresh_grade_mart, refresh_performance_tile
from martlet.plans import logs as log_plans
from martlet.plans import student_activity, week_summaries
from martlet.session import run_folder
from martlet.sources.store import TableStore
from martlet.sources.tables import Tables, table_path


def add_week_summaries(logs: DataFrame, store_path: str, delivery: str) -> None:
    """Add the weekly summaries of one delivery of logs to the stored ones.

    Old logs are not read again. A delivery that is added a second time, after
    a failed run, replaces what it stored before.
    """
    (week_summaries.weekly_summaries(logs).withColumn("delivery", F.lit(delivery))
     .write.partitionBy("delivery").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store_path))


def course_activity_any_weeks(spark: SparkSession, data_dir: str, first_week: int = 36,
                              last_week: int = 52) -> DataFrame:
    """Students and median events per course in some weeks, the autumn ones by default."""
    store_path = run_folder(spark, "week_summaries")
    add_week_summaries(Tables(spark, data_dir).user_logs, store_path, "all")
    return week_summaries.course_activity(spark.read.parquet(store_path), first_week, last_week)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_activity.activity_streaks(Tables(spark, data_dir).user_logs)


def assessment_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_activity.assessment_clashes(Tables(spark, data_dir).user_logs)


def refresh_portal(spark: SparkSession, raw_dir: str, store_dir: str) -> DataFrame:
    """Load departments and logs, report their quality, refresh both student marts.

    Returns how many rows each stored table has. Nothing else changes if the
    departments' key is damaged. Running it again on the same files changes
    no number.
    """
    def path(name: str) -> str:
        return os.path.join(store_dir, name)

    departments = load_departments(spark, spark.read.parquet(table_path(raw_dir, "departments")), path("departments"))
    logs = Tables(spark, raw_dir).user_logs
    tables = {"departments": departments, "user_logs": ingest_user_logs(spark, table_path(raw_dir, "user_logs"), store_dir)}
    tables["user_logs_quarantine"] = TableStore(spark, path("user_logs_quarantine")).read()
    tables["logs_quality"] = TableStore(spark, path("logs_quality")).replace(log_plans.quality_report(logs, departments))
    tables["analytics_student"] = refresh_grade_mart(spark, logs, path("analytics_student"))
    tables["analytics_student_performance"] = refresh_performance_tile(
        spark, logs, departments, path("analytics_student_performance"))
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, rows bigint")


def portal_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_portal(spark, data_dir, run_folder(spark, "portal"))
