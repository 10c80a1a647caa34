"""Loading, cleaning and checking the weekly activity logs.

These run before any mart is built: the logs have no key, carry averages as
decimal-comma text and contain repeats, re-sends and corrections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.text import (is_unreadable_number, is_valid_grade,
                                    parse_decimal_comma)
from martlet.operators.quality import DataQualityError, fail_if_any
from martlet.operators.repeats import distinct_rows, split_repeats
from martlet.sources.schemas import AVG_COLUMNS, USER_LOGS

GRAIN = ["userid", "courseid", "num_week"]


def typed_logs(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The logs with the five averages read as numbers (null if unreadable).

    With ``strict`` the job fails instead when any average is unreadable,
    like a column retype that rejects the whole table on one bad value.
    """
    if strict:
        fail_if_any(unreadable_averages(raw), "an average cannot be read as a number")
    return raw.withColumns({c: parse_decimal_comma(c) for c in AVG_COLUMNS})


def unreadable_averages(raw: DataFrame) -> DataFrame:
    """Rows, unchanged, whose averages hold unreadable text, plus
    ``bad_columns``: the names of the offending columns."""
    flags = [F.when(is_unreadable_number(c), F.lit(c)) for c in AVG_COLUMNS]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (raw.withColumn("bad_columns", bad)
            .filter(F.size("bad_columns") > 0))


def dedup_rows(logs: DataFrame) -> DataFrame:
    """Rows equal in every column kept once; re-sends and corrections stay.

    Only rows that may have a copy are shuffled; of those, copies are dropped
    map-side first, so a large set of them costs one row in the exchange.
    """
    return distinct_rows(logs)


def grain_violations(logs: DataFrame) -> DataFrame:
    """(userid, courseid, num_week) groups with several rows or a null part."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in GRAIN])
    return (logs.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("rows"))
            .filter((F.col("rows") > 1) | any_null))


QUALITY_RULES = ["null_userid", "null_courseid", "null_num_week", "invalid_grade",
                 "unknown_department", "bad_average", "repeated_row"]


def quality_report(logs: DataFrame, departments: DataFrame,
                   strict: bool = False) -> DataFrame:
    """Rows breaking each of seven rules; every rule always gets a row.

    In strict mode the run fails when a graded row (grade '2'..'5') has a
    null student or course, since marts keyed on them cannot be loaded.
    """
    known = departments.select(F.col("id").alias("_dep_id"), F.lit(True).alias("_known")).distinct()
    flagged = logs.join(known, logs["depart"] == known["_dep_id"], "left")
    bad_avg = reduce(lambda a, b: a | b, [is_unreadable_number(c) for c in AVG_COLUMNS])
    graded = is_valid_grade("namer_level")
    row_rules = flagged.agg(
        F.count_if(F.col("userid").isNull()).alias("null_userid"),
        F.count_if(F.col("courseid").isNull()).alias("null_courseid"),
        F.count_if(F.col("num_week").isNull()).alias("null_num_week"),
        F.count_if(F.col("namer_level").isNotNull() & ~graded).alias("invalid_grade"),
        F.count_if(F.col("depart").isNotNull() & F.col("_known").isNull()).alias("unknown_department"),
        F.count_if(bad_avg).alias("bad_average"),
        F.count_if(F.coalesce(graded, F.lit(False))
                   & (F.col("userid").isNull() | F.col("courseid").isNull())).alias("_graded_null_key"))
    _, maybe_repeated = split_repeats(logs, logs.columns)
    repeats = (maybe_repeated.groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row")))
    # Two one-row aggregates stacked and folded into one row.
    wide = row_rules.unionByName(repeats, allowMissingColumns=True)
    totals = wide.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                        for c in QUALITY_RULES + ["_graded_null_key"]])
    if strict:
        bad = totals.select("_graded_null_key").first()[0]
        if bad:
            raise DataQualityError(f"{bad} graded log rows have a null student or course")
    stack = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return totals.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) AS (rule, violations)")


QUALITY_REPORT_SQL = r"""
WITH f AS (
  SELECT l.*, d.id AS dep_id FROM user_logs l
  LEFT JOIN (SELECT DISTINCT id FROM departments) d ON l.depart = d.id
), bad AS (
  SELECT *, (
    (coalesce(replace(trim(s_all_avg), ',', '.'), '') <> '' AND NOT regexp_full_match(replace(trim(s_all_avg), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
 OR (coalesce(replace(trim(s_course_viewed_avg), ',', '.'), '') <> '' AND NOT regexp_full_match(replace(trim(s_course_viewed_avg), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
 OR (coalesce(replace(trim(s_q_attempt_viewed_avg), ',', '.'), '') <> '' AND NOT regexp_full_match(replace(trim(s_q_attempt_viewed_avg), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
 OR (coalesce(replace(trim(s_a_course_module_viewed_avg), ',', '.'), '') <> '' AND NOT regexp_full_match(replace(trim(s_a_course_module_viewed_avg), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
 OR (coalesce(replace(trim(s_a_submission_status_viewed_avg), ',', '.'), '') <> '' AND NOT regexp_full_match(replace(trim(s_a_submission_status_viewed_avg), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
  ) AS bad_avg FROM f
), r AS (
  SELECT count(*) FILTER (WHERE userid IS NULL) AS null_userid,
         count(*) FILTER (WHERE courseid IS NULL) AS null_courseid,
         count(*) FILTER (WHERE num_week IS NULL) AS null_num_week,
         count(*) FILTER (WHERE namer_level IS NOT NULL
                          AND namer_level NOT IN ('2', '3', '4', '5')) AS invalid_grade,
         count(*) FILTER (WHERE depart IS NOT NULL AND dep_id IS NULL) AS unknown_department,
         count(*) FILTER (WHERE bad_avg) AS bad_average
  FROM bad
), rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
    SELECT count(*) AS n FROM user_logs GROUP BY ALL_COLUMNS_PLACEHOLDER)
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'null_userid' AS rule, null_userid AS violations FROM r UNION ALL
  SELECT 'null_courseid', null_courseid FROM r UNION ALL
  SELECT 'null_num_week', null_num_week FROM r UNION ALL
  SELECT 'invalid_grade', invalid_grade FROM r UNION ALL
  SELECT 'unknown_department', unknown_department FROM r UNION ALL
  SELECT 'bad_average', bad_average FROM r UNION ALL
  SELECT 'repeated_row', repeated_row FROM rep)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(f.name for f in USER_LOGS.fields))


GRAIN_CHECK_SQL = """
SELECT userid, courseid, num_week, CAST(count(*) AS BIGINT) AS rows
FROM user_logs GROUP BY userid, courseid, num_week
HAVING count(*) > 1 OR userid IS NULL OR courseid IS NULL OR num_week IS NULL
"""

DEDUP_SQL = "SELECT DISTINCT * FROM user_logs"


def _avg_sql(column: str) -> str:
    text = f"replace(trim({column}), ',', '.')"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({text} AS DOUBLE) END AS {column}")


USER_LOGS_INGEST_SQL = "SELECT " + ", ".join(
    _avg_sql(f.name) if f.name in AVG_COLUMNS else f.name for f in USER_LOGS.fields
) + " FROM user_logs"


# The logs count weeks of the year 2025 by ISO week: week 1 runs from Monday
# 2024-12-30 to Sunday 2025-01-05, so week w ends 2024-12-29 plus 7*w days.
LOG_YEAR_WEEK_ZERO_END = "2024-12-29"
LATE_AFTER_DAYS = 14


def late_log_arrivals(logs: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per week: rows, rows delivered more than ``late_after_days`` after the
    week ended, the longest delay in days, and the courses with late rows, to
    judge how late marts of a week can be rebuilt."""
    week_end = F.date_add(F.lit(LOG_YEAR_WEEK_ZERO_END).cast("date"), F.col("num_week") * 7)
    delay = F.datediff(F.to_date("loaded_at"), week_end)
    late = delay > late_after_days
    return (logs.filter(F.col("num_week").isNotNull())
            .groupBy("num_week").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.max(delay).alias("max_delay_days"),
                F.count_distinct(F.when(late, F.col("courseid"))).alias("late_courses")))


LATE_LOG_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT num_week, courseid,
         date_diff('day', DATE '{LOG_YEAR_WEEK_ZERO_END}' + CAST(num_week * 7 AS INTEGER),
                   CAST(loaded_at AS DATE)) AS delay
  FROM user_logs WHERE num_week IS NOT NULL)
SELECT num_week, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > {LATE_AFTER_DAYS}) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_days,
       CAST(count(DISTINCT courseid) FILTER (WHERE delay > {LATE_AFTER_DAYS}) AS BIGINT)
         AS late_courses
FROM r GROUP BY num_week
"""
