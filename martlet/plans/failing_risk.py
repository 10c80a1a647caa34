"""Risk of failing for students without a valid grade, from their activity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import written

GRADES = ("2", "3", "4", "5")
FAILED = "2"
FEATURES = ["events_per_week", "active_share"]


def pair_activity(logs: DataFrame) -> DataFrame:
    """Per student and course: both figures and the largest grade text, if it is a valid grade.

    Weeks are summed up first. Grades are compared by their place among the
    valid ones, as Spark would have to sort all rows for the largest text.
    """
    pairs = logs.filter(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
    text = F.col("namer_level")
    # Odd places are the valid grades, even ones all texts between them.
    place = sum(((text >= g).cast("int") + (text > g).cast("int") for g in GRADES), F.lit(0))
    weeks = pairs.groupBy(F.col("userid").alias("student_id"), F.col("courseid").alias("course_id"), "num_week").agg(
        F.sum("s_all").alias("_events"), F.max((F.col("s_all") > 0).cast("int")).alias("_active"),
        F.max(place).alias("_place"))
    grade = F.coalesce(*(F.when(F.max("_place") == 2 * i + 1, g) for i, g in enumerate(GRADES)))
    return (weeks.groupBy("student_id", "course_id").agg(
        F.count("num_week").alias("_weeks"), F.coalesce(F.sum("_events"), F.lit(0)).alias("_events"),
        F.count_if((F.col("_active") == 1) & F.col("num_week").isNotNull()).alias("_active"), grade.alias("grade"))
        .filter("_weeks > 0").select(
            "student_id", "course_id", (F.col("_events") / F.col("_weeks")).alias("events_per_week"),
            (F.col("_active") / F.col("_weeks")).alias("active_share"), "grade"))


def failing_risk_scores(logs: DataFrame) -> DataFrame:
    """Score pairs without a valid grade by a logistic model of the graded ones.

    Null without any graded pair.
    """
    # Read for the fit as well as for the scores.
    activity = written(pair_activity(logs), "pair-activity")
    pairs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(activity)
    has_grade = F.coalesce(F.col("grade").isin(*GRADES), F.lit(False))
    graded = pairs.filter(has_grade).withColumn("label", (F.col("grade") == FAILED).cast("double"))
    open_pairs = pairs.filter(~has_grade)
    if graded.isEmpty():
        return open_pairs.select("student_id", "course_id", *FEATURES, F.lit(None).cast("double").alias("failing_risk"))
    model = LogisticRegression(regParam=0.0, maxIter=500, tol=1e-12).fit(graded.select("features", "label"))
    return model.transform(open_pairs).select(
        "student_id", "course_id", *FEATURES, vector_to_array("probability")[1].alias("failing_risk"))
