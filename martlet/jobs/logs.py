"""Log loading and checking jobs: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import logs
from martlet.session import run_folder
from martlet.sources import schemas
from martlet.sources.store import TableStore
from martlet.sources.tables import Tables, table_path


def ingest_user_logs(spark: SparkSession, raw_path: str, out_dir: str,
                     fmt: str = "parquet") -> DataFrame:
    """Read raw logs with the declared schema, write the typed table and a
    quarantine of rows whose averages cannot be read; return the typed table.

    ``fmt`` is ``parquet`` or ``csv`` (header, comma, doubled-quote escapes,
    failing on a value that does not fit its column).
    """
    if fmt == "csv":
        raw = (spark.read.schema(schemas.USER_LOGS)
               .csv(raw_path, header=True, escape='"', mode="FAILFAST"))
    else:
        raw = spark.read.schema(schemas.USER_LOGS).parquet(raw_path)
    quarantine = TableStore(spark, os.path.join(out_dir, "user_logs_quarantine"))
    quarantine.replace(logs.unreadable_averages(raw))
    typed = TableStore(spark, os.path.join(out_dir, "user_logs_typed"))
    return typed.replace(logs.typed_logs(raw))


def user_logs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_user_logs(spark, table_path(data_dir, "user_logs"),
                            run_folder(spark, "user_logs_ingest"))


def user_logs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.dedup_rows(Tables(spark, data_dir).user_logs)


def logs_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return logs.quality_report(t.user_logs, t.departments)


def logs_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.grain_violations(Tables(spark, data_dir).user_logs)


def late_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.late_log_arrivals(Tables(spark, data_dir).user_logs)
