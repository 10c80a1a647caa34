"""Structured Streaming jobs over arriving weekly log rows.

Jobs with running figures keep them in Spark's state store (checkpointed with
the query) and emit only changed keys in ``update`` mode; ``foreachBatch``
writes them to a partition of their own. The current table is the latest row
of each key. The latest log rows need no state: a row tells by its delivery
time whether it replaces another, so each batch is written as it is, with one
row for each key. A restart from the same checkpoint resumes after the last
committed batch, and a replayed batch overwrites its own partition, so rows
are neither lost nor counted twice.

No watermark is set: late rows are never dropped, so state keeps one entry
per key for the life of the query.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from martlet.functions.text import is_valid_grade
from martlet.operators.repeats import split_repeats
from martlet.sources import schemas
from martlet.sources.store import TableStore
from martlet.sources.tables import conform

ACTIVITY_KEYS = ["courseid", "num_week", "userid"]
LATEST_KEYS = ["userid", "courseid", "num_week"]
GRADE_KEYS = ["student_id", "course_id"]

ACTIVITY_STATE = schemas.flat_schema(
    "courseid int, num_week int, userid int, rows bigint, events bigint")
GRADE_MART_STREAM = schemas.flat_schema(
    "student_id int, course_id int, department_id int, semester int, course_year int, "
    "final_grade int, last_update timestamp")


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Log files at ``path`` (a Parquet file or folder) as a stream, cast to
    the declared schema. The stream source watches a pattern that matches the
    path alone, which accepts a single file as well as a folder that new files
    arrive in."""
    file_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(file_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    # A pattern with one match: the last letter as a set of one.
    return conform(reader.parquet(f"{path[:-1]}[{path[-1]}]"), schemas.USER_LOGS)


def write_batch(changed: DataFrame, batch_id: int, table: str) -> None:
    """Write the rows that one batch changed; the same batch again replaces them."""
    (changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.partitionBy("batch_id")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table))


def latest_rows(spark: SparkSession, table: str, keys: list[str], schema: StructType) -> DataFrame:
    """The row of each key that was written last."""
    if not TableStore(spark, table).exists():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields]).add("batch_id", LongType())).parquet(table)
    others = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
    return latest.select(*keys, "_row.*").select(*schema.fieldNames())


def _start(changes: DataFrame, table: str, checkpoint: str, name: str,
           available_now: bool = True,
           prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    writer = (changes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .queryName(name)
              .foreachBatch(lambda batch, batch_id: write_batch(prepare(batch), batch_id, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _folders(out_dir: str):
    return os.path.join(out_dir, "table"), os.path.join(out_dir, "checkpoint")


# -------------------------------------------------- weekly course activity

def start_weekly_course_activity(logs: DataFrame, out_dir: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Rows and events per (course, week, student) kept in state."""
    table, checkpoint = _folders(out_dir)
    changes = (logs.filter(F.col("courseid").isNotNull() & F.col("num_week").isNotNull())
               .groupBy(*ACTIVITY_KEYS)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(F.coalesce(F.col("s_all"), F.lit(0))).cast("long").alias("events")))
    return _start(changes, table,
                  checkpoint, f"weekly_course_activity_{os.path.basename(out_dir)}",
                  available_now)


def weekly_course_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per (course, week): rows, distinct students, total events."""
    table, _ = _folders(out_dir)
    state = latest_rows(spark, table, ACTIVITY_KEYS, ACTIVITY_STATE)
    return state.groupBy("courseid", "num_week").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("userid").alias("students"),
        F.sum("events").cast("long").alias("events"))


# ------------------------------------------------------ latest row per key

def newest_log_rows(logs: DataFrame) -> DataFrame:
    """Per (student, course, week) the row with the greatest ``loaded_at``."""
    single, others = split_repeats(logs, LATEST_KEYS)
    rest = [c for c in schemas.USER_LOGS.fieldNames() if c not in LATEST_KEYS + ["loaded_at"]]
    newest = others.groupBy(*LATEST_KEYS).agg(F.max(F.struct("loaded_at", *rest)).alias("_row"))
    return single.unionByName(newest.select(*LATEST_KEYS, "_row.*"))


def start_latest_log_rows(logs: DataFrame, out_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """The newest row of each (student, course, week) in every batch."""
    table, checkpoint = _folders(out_dir)
    keyed = logs.filter(F.col("userid").isNotNull() & F.col("courseid").isNotNull()
                        & F.col("num_week").isNotNull())
    return _start(keyed, table, checkpoint, f"latest_log_rows_{os.path.basename(out_dir)}", available_now,
                  newest_log_rows)


def latest_log_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current table of the latest-row stream: one row per student, course and week."""
    table, _ = _folders(out_dir)
    if not TableStore(spark, table).exists():
        return spark.createDataFrame([], schemas.USER_LOGS)
    return newest_log_rows(spark.read.schema(schemas.USER_LOGS).parquet(table).select(schemas.USER_LOGS.fieldNames()))


# ------------------------------------------------------------ grade mart

def start_grade_mart(logs: DataFrame, out_dir: str, available_now: bool = True,
                     as_of=None) -> StreamingQuery:
    """Column maxima per pair in state; a pair whose text-maximum grade is
    not '2'..'5' has no final grade, so it leaves the mart when it turns
    invalid."""
    table, checkpoint = _folders(out_dir)
    rows = logs.filter(F.col("namer_level").isNotNull() & F.col("userid").isNotNull()
                       & F.col("courseid").isNotNull())
    agg = rows.groupBy(F.col("userid").alias("student_id"),
                       F.col("courseid").alias("course_id")).agg(
        F.max("depart").alias("department_id"), F.max("num_sem").alias("semester"),
        F.max("kurs").alias("course_year"), F.max("namer_level").alias("_grade"))
    stamp = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    changes = agg.select(
        *GRADE_KEYS, "department_id", "semester", "course_year",
        F.when(is_valid_grade("_grade"), F.col("_grade").cast("int")).alias("final_grade"),
        stamp.alias("last_update"))
    return _start(changes, table,
                  checkpoint, f"grade_mart_{os.path.basename(out_dir)}", available_now)


def grade_mart(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current grade mart kept by the grade stream."""
    table, _ = _folders(out_dir)
    return latest_rows(spark, table, GRADE_KEYS, GRADE_MART_STREAM).where("final_grade is not null")


# DuckDB statement of the weekly course activity over the whole table.
WEEKLY_COURSE_ACTIVITY_SQL = """
SELECT courseid, num_week, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT userid) AS BIGINT) AS students,
       CAST(coalesce(sum(s_all), 0) AS BIGINT) AS events
FROM user_logs WHERE courseid IS NOT NULL AND num_week IS NOT NULL
GROUP BY courseid, num_week
"""
