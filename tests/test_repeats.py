"""Repeated rows are found without shuffling all rows, and results stay whole."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from martlet.jobs.streams import run_latest_log_rows
from martlet.operators.repeats import distinct_rows, split_repeats
from martlet.plans.failing_risk import pair_activity
from martlet.plans.logs import dedup_rows, quality_report
from martlet.plans.triples import registry_triples
from martlet.sources import schemas
from martlet.sources.schemas import USER_LOGS


def log_rows(spark, rows):
    """Made-up log rows of (student, week, events, day of delivery)."""
    names = USER_LOGS.fieldNames()
    return spark.createDataFrame([tuple(
        {"userid": u, "courseid": 1, "num_week": w, "s_all": e, "loaded_at": datetime(2025, 1, day)}.get(n) for n in names)
        for u, w, e, day in rows], USER_LOGS)


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_rows_with_a_common_key_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e"), (3, None)], "k int, v string")
    single, others = split_repeats(rows, ["k"])
    assert sorted(r.k for r in single.collect()) == [2, 3]
    assert sorted(r.v for r in others.collect()) == ["a", "b", "d", "e"]
    assert distinct_rows(rows.union(rows)).count() == 6


def test_latest_rows_are_kept_without_state(spark):
    folder = tempfile.mkdtemp(prefix="martlet-latest-")
    source, out = os.path.join(folder, "logs"), os.path.join(folder, "out")
    log_rows(spark, [(1, 1, 5, 2), (1, 1, 4, 1), (2, 1, 7, 3)]).coalesce(1).write.parquet(source)
    assert {(r.userid, r.s_all) for r in run_latest_log_rows(spark, source, out).collect()} == {(1, 5), (2, 7)}
    log_rows(spark, [(1, 1, 9, 1), (2, 1, 8, 4), (3, 1, 1, 1)]).coalesce(1).write.mode("append").parquet(source)
    found = run_latest_log_rows(spark, source, out).collect()
    assert sorted((r.userid, r.s_all) for r in found) == [(1, 5), (2, 8), (3, 1)]
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))


def test_quality_report_counts_repeats_among_few_rows(spark):
    logs = log_rows(spark, [(1, 1, 5, 2)] * 3 + [(2, 1, 5, 2), (None, 1, 5, 2)])
    report = quality_report(logs, spark.createDataFrame([(1, "x")], "id int, name string"))
    found = dict(map(tuple, report.collect()))
    assert found["repeated_row"] == 2 and found["null_userid"] == 1
    assert "_bits" in plan_of(report)


def test_dedup_shuffles_only_what_may_be_repeated(spark):
    found = dedup_rows(log_rows(spark, [(1, 1, 5, 2)] * 3 + [(1, 1, 5, 3), (None, 1, 5, 2)]))
    assert found.count() == 3
    assert "Union" in plan_of(found) and "_bits" in plan_of(found)


def test_triples_of_single_rows_are_not_compared(spark):
    tables = [spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in (
        ("owners", []), ("properties", []), ("deals", []), ("price_history", []))]
    assert "Union" in plan_of(registry_triples(*tables)).splitlines()[0]


def test_pair_activity_needs_no_sort(spark):
    logs = log_rows(spark, [(1, 1, 5, 2), (1, 1, 5, 2), (1, 2, 0, 1), (1, None, 4, 1)])
    grades = F.when(F.col("num_week") == 1, "3").when(F.col("num_week") == 2, "25")
    found = pair_activity(logs.withColumn("namer_level", grades))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 7.0, 0.5, "3")]
    assert "SortAggregate" not in plan_of(found) and "Expand" not in plan_of(found)
