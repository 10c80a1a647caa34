"""How students' activity is spread over the weeks of a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_WEEK = 53


def _step(state: Column, week: Column) -> Column:
    """What is known after one more active week."""
    run = F.when(week == state["last"] + 1, state["run"] + 1).otherwise(1)
    longer = run > state["longest"]
    pause = F.when(state["last"] > 0, week - state["last"] - 1).otherwise(0)
    return F.struct(week.alias("last"), run.alias("run"), F.when(longer, run).otherwise(state["longest"]).alias("longest"),
                    F.when(longer, week - run + 1).otherwise(state["start"]).alias("start"),
                    F.greatest(state["pause"], pause).alias("pause"))


def activity_streaks(logs: DataFrame) -> DataFrame:
    """Per student and course, the longest run of active weeks and the longest break between two.

    A pair's active weeks are gathered as the bits of one number, so rows are
    combined before they are shuffled, however many a pair has.
    """
    active = F.expr(f"CASE WHEN s_all > 0 AND num_week BETWEEN 1 AND {LAST_WEEK} THEN shiftleft(1L, num_week) ELSE 0L END")
    pairs = (logs.where("userid is not null and courseid is not null")
             .groupBy(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"))
             .agg(F.bit_or(active).alias("bits")))
    weeks = F.expr(f"filter(sequence(1, {LAST_WEEK}), w -> getbit(bits, w) = 1)")
    none = F.struct(*[F.lit(0).alias(n) for n in ("last", "run", "longest", "start", "pause")])
    found = pairs.withColumn("found", F.aggregate(weeks, none, _step))
    return found.select(
        "student_id", "course_id", F.col("found.longest").cast("bigint").alias("longest_run"),
        F.nullif("found.start", F.lit(0)).alias("run_start"), F.col("found.pause").cast("bigint").alias("longest_break"),
        F.nullif("found.last", F.lit(0)).alias("last_active_week"))


ACTIVITY_STREAKS_SQL = """
WITH pairs AS (SELECT DISTINCT userid, courseid FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL),
weeks AS (SELECT DISTINCT userid, courseid, num_week AS w FROM user_logs WHERE s_all > 0 AND num_week IS NOT NULL),
marked AS (SELECT *, w - row_number() OVER p AS island, w - lag(w) OVER p - 1 AS pause FROM weeks
           WINDOW p AS (PARTITION BY userid, courseid ORDER BY w)),
runs AS (SELECT userid, courseid, count(*) AS n, min(w) AS start FROM marked GROUP BY userid, courseid, island),
best AS (SELECT userid, courseid, max(n) AS n, arg_min(start, (-n, start)) AS start FROM runs GROUP BY ALL),
ends AS (SELECT userid, courseid, max(pause) AS pause, max(w) AS last FROM marked GROUP BY ALL)
SELECT userid AS student_id, courseid AS course_id, coalesce(n, 0) AS longest_run, start AS run_start,
       CAST(coalesce(pause, 0) AS BIGINT) AS longest_break, last AS last_active_week
FROM pairs LEFT JOIN best USING (userid, courseid) LEFT JOIN ends USING (userid, courseid)
"""


def assessment_clashes(logs: DataFrame) -> DataFrame:
    """Students with assessments of more than one course on one day, with the courses."""
    text = F.regexp_replace("date_vatt", r"(?U)^\s+|\s+$", "")
    day = (F.when(text.rlike(r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), F.try_to_date(text, "dd.MM.yyyy"))
           .when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")))
    exams = logs.where("userid is not null and courseid is not null").select(
        F.col("userid").alias("student_id"), day.alias("assessment_date"), "courseid").where("assessment_date is not null")
    return (exams.groupBy("student_id", "assessment_date").agg(F.array_sort(F.collect_set("courseid")).alias("course_ids"))
            .where(F.size("course_ids") > 1))


ASSESSMENT_CLASHES_SQL = r"""
WITH exams AS (
  SELECT userid, courseid, CASE
    WHEN regexp_full_match(trim(date_vatt), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(trim(date_vatt), '%d.%m.%Y')
    WHEN regexp_full_match(trim(date_vatt), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date_vatt), '%Y-%m-%d')
    END AS day FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL)
SELECT userid AS student_id, CAST(day AS DATE) AS assessment_date, list_sort(list(DISTINCT courseid)) AS course_ids
FROM exams WHERE day IS NOT NULL GROUP BY userid, day HAVING count(DISTINCT courseid) > 1
"""
