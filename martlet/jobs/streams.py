"""Streaming jobs run to the end of the available log files.

Each job starts its stream with an ``availableNow`` trigger over the logs of
a data folder, waits for it, and returns the current table. Run again with
the same output folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.session import run_folder
from martlet.sources.tables import table_path
from martlet.streaming import log_streams as streams


def _run(start, logs: DataFrame, out_dir: str) -> None:
    query = start(logs, out_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_weekly_course_activity(spark: SparkSession, logs_path: str, out_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    _run(streams.start_weekly_course_activity,
         streams.read_log_stream(spark, logs_path, files_per_batch), out_dir)
    return streams.weekly_course_activity(spark, out_dir)


def run_latest_log_rows(spark: SparkSession, logs_path: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    _run(streams.start_latest_log_rows,
         streams.read_log_stream(spark, logs_path, files_per_batch), out_dir)
    return streams.latest_log_rows(spark, out_dir)


def run_grade_mart(spark: SparkSession, logs_path: str, out_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    _run(streams.start_grade_mart,
         streams.read_log_stream(spark, logs_path, files_per_batch), out_dir)
    return streams.grade_mart(spark, out_dir)


def weekly_course_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_weekly_course_activity(spark, table_path(data_dir, "user_logs"),
                                      run_folder(spark, "weekly_course_activity"))


def latest_log_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_latest_log_rows(spark, table_path(data_dir, "user_logs"),
                               run_folder(spark, "latest_log_rows"))


def grade_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_grade_mart(spark, table_path(data_dir, "user_logs"),
                          run_folder(spark, "grade_mart_stream"))
