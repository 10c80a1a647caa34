"""Weekly summaries of courses that answer questions about any range of weeks.

Students of several weeks can't be added up, and neither can medians. So each
course and week keeps two sketches, one of its students and one of its events.
Sketches can be merged, and the merged one is as exact as if it had seen all
rows of the range at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A standard error of 0.8 % for students, and 0.4 % of all ranks for events.
STUDENT_SKETCH_BITS = 14
EVENT_SKETCH_SIZE = 800


def weekly_summaries(logs: DataFrame) -> DataFrame:
    """Sketches of the students and the events of each course and week."""
    return (logs.where("courseid is not null and num_week is not null").groupBy("courseid", "num_week").agg(
        F.hll_sketch_agg("userid", STUDENT_SKETCH_BITS).alias("students"),
        F.expr(f"kll_sketch_agg_bigint(CAST(s_all AS BIGINT), {EVENT_SKETCH_SIZE})").alias("events")))


def course_activity(summaries: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Estimated number of students and median events per course in a range of weeks, both ends included."""
    merged = (summaries.where(F.col("num_week").between(first_week, last_week)).groupBy("courseid").agg(
        F.hll_union_agg("students").alias("students"), F.collect_list("events").alias("parts")))
    events = F.expr("aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> kll_sketch_merge_bigint(a, b))")
    return merged.withColumn("events", events).select(
        "courseid", F.hll_sketch_estimate("students").cast("double").alias("students"),
        F.expr("CASE WHEN kll_sketch_get_n_bigint(events) > 0 "
               "THEN kll_sketch_get_quantile_bigint(events, 0.5D) END").cast("int").alias("median_events"))
