"""Every version of a student's final grade per course, with the time it held.

A pair's grade at any time is the largest grade text received until then. It
can only change when a larger text comes in, so the moments of change say all:
they are what is stored, and a later delivery is merged with them without
reading old logs again, even if it is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from martlet.functions.text import is_valid_grade

PAIR = ["student_id", "course_id"]
CHANGES = (StructType().add("student_id", IntegerType()).add("course_id", IntegerType())
           .add("grade", StringType()).add("received", TimestampType()))


def received_grades(logs: DataFrame) -> DataFrame:
    """Per pair and time of delivery, the largest grade text."""
    return (logs.where("userid is not null and courseid is not null and namer_level is not null")
            .groupBy(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"),
                     F.col("loaded_at").alias("received"))
            .agg(F.max("namer_level").alias("grade")).select(*CHANGES.fieldNames()))


def grade_changes(received: DataFrame) -> DataFrame:
    """The received grades that are larger than all before them."""
    before = Window.partitionBy(*PAIR).orderBy("received").rowsBetween(Window.unboundedPreceding, -1)
    once = received.groupBy(*PAIR, "received").agg(F.max("grade").alias("grade"))
    return (once.withColumn("_before", F.max("grade").over(before))
            .where("_before is null or grade > _before").select(*CHANGES.fieldNames()))


def merge_grades(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Stored changes and a new delivery as one list of changes."""
    return grade_changes(stored.unionByName(received))


def grade_periods(changes: DataFrame) -> DataFrame:
    """The periods in which a pair had a valid grade; ``valid_to`` is null if it still has."""
    following = F.lead("received").over(Window.partitionBy(*PAIR).orderBy("received"))
    return changes.withColumn("valid_to", following).where(is_valid_grade("grade")).select(
        *PAIR, F.col("grade").cast("int").alias("final_grade"), F.col("received").alias("valid_from"), "valid_to")


# The same periods straight from the logs, for DuckDB.
GRADE_HISTORY_SQL = """
WITH received AS (
  SELECT userid AS student_id, courseid AS course_id, loaded_at, max(namer_level) AS grade
  FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL AND namer_level IS NOT NULL GROUP BY ALL),
running AS (
  SELECT *, max(grade) OVER (PARTITION BY student_id, course_id ORDER BY loaded_at) AS largest FROM received),
changes AS (
  SELECT student_id, course_id, largest, min(loaded_at) AS valid_from FROM running GROUP BY ALL),
periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY student_id, course_id ORDER BY valid_from) AS valid_to FROM changes)
SELECT student_id, course_id, CAST(largest AS INT) AS final_grade, valid_from, valid_to
FROM periods WHERE largest IN ('2', '3', '4', '5')
"""
