"""Activity over the weeks of a year, and the portal's daily run."""

import random
import shutil
from collections import defaultdict
from datetime import date

import pytest
from conftest import assert_same_rows, spark_rows

from martlet.jobs import activity as jobs
from martlet.operators.quality import DataQualityError
from martlet.plans import student_activity, week_summaries
from martlet.sources.tables import Tables


def test_streaks_equal_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(60), draw.choice([1, 2, None]), draw.choice([None, *range(1, 54)]),
             draw.choice([None, 0, -1, 3, 9, 9])) for _ in range(3000)]
    rows += [(900, 1, 5, 0), (901, 1, None, 7), (902, 1, 53, 1), (903, 1, 1, 1), (None, 1, 1, 1)]
    weeks = defaultdict(set)
    for student, course, week, events in rows:
        if student is not None and course is not None:
            weeks[student, course] |= {week} if week and events and events > 0 else set()
    expected = []
    for pair, active in weeks.items():
        runs = [(0, None)]
        for start in active:
            length = 1
            while start + length in active:
                length += 1
            runs.append((length, start))
        length, start = max(runs, key=lambda r: (r[0], -(r[1] or 0)))
        own = sorted(active)
        expected.append((*pair, length, start, max((b - a - 1 for a, b in zip(own, own[1:])), default=0),
                         own[-1] if own else None))
    logs = spark.createDataFrame(rows, "userid int, courseid int, num_week int, s_all int")
    assert_same_rows(spark_rows(student_activity.activity_streaks(logs)), expected)


def test_assessment_days_in_both_notations(spark):
    rows = [(1, 1, " 05.02.2025 "), (1, 2, "2025-02-05"), (1, 2, "05.02.2025"), (1, 3, "2025-02-30"), (2, 1, "5.2.2025"),
            (2, 2, "2025-02-05"), (3, 1, None), (None, 1, "2025-02-05"), (4, None, "2025-02-05"), (4, 1, "2025-02-05\n"),
            (4, 9, "05.02.2025")]
    logs = spark.createDataFrame(rows, "userid int, courseid int, date_vatt string")
    found = spark_rows(student_activity.assessment_clashes(logs))
    assert sorted(found) == [(1, date(2025, 2, 5), [1, 2]), (4, date(2025, 2, 5), [1, 9])]


@pytest.mark.parametrize("weeks", [(36, 52), (7, 7), (1, 52)])
def test_summaries_stay_within_their_error(spark, tmp_path, weeks):
    """A large and a small course, delivered in three parts, one of them twice."""
    draw = random.Random(3)
    rows = [(course, draw.randrange(20_000 if course == 1 else 50), week, int(draw.paretovariate(1)))
            for course, count in ((1, 60_000), (2, 300)) for week in (draw.randrange(1, 53) for _ in range(count))]
    rows += [(3, None, 7, None), (3, None, 40, None), (None, 1, 7, 1), (1, 1, None, 1)]
    logs = spark.createDataFrame(rows, "courseid int, userid int, num_week int, s_all int")
    store = str(tmp_path / "weeks")
    for delivery in (0, 1, 2, 1):
        jobs.add_week_summaries(logs.where(f"coalesce(userid, 0) % 3 = {delivery}"), store, f"day-{delivery}")
    found = {r.courseid: r for r in week_summaries.course_activity(spark.read.parquet(store), *weeks).collect()}
    for course in (1, 2):
        own = [r for r in rows if r[0] == course and r[2] and weeks[0] <= r[2] <= weeks[1]]
        students = len({r[1] for r in own})
        assert abs(found[course].students - students) <= 0.05 * students
        events = [r[3] for r in own]
        assert sum(e < found[course].median_events for e in events) <= 0.52 * len(events) + 1
        assert sum(e > found[course].median_events for e in events) <= 0.52 * len(events) + 1
    assert (found[3].students, found[3].median_events) == (0, None)


def test_daily_run_of_the_portal(spark, small_dir, tmp_path):
    store = str(tmp_path / "portal")
    first = dict(spark_rows(jobs.refresh_portal(spark, small_dir, store)))
    assert first["user_logs"] == Tables(spark, small_dir).user_logs.count()
    assert list(first) == ["departments", "user_logs", "user_logs_quarantine", "logs_quality", "analytics_student",
                           "analytics_student_performance"]
    assert first["logs_quality"] == 7 and min(first.values()) > 0
    assert dict(spark_rows(jobs.refresh_portal(spark, small_dir, store))) == first
    # Made-up departments with a repeated key stop the run before any other table.
    broken = tmp_path / "broken"
    broken.mkdir()
    shutil.copy(f"{small_dir}/user_logs.parquet", broken)
    spark.createDataFrame([(1, "a"), (1, "b")], "id int, name string").write.parquet(str(broken / "departments.parquet"))
    with pytest.raises(DataQualityError):
        jobs.refresh_portal(spark, str(broken), str(tmp_path / "fresh"))
    assert not (tmp_path / "fresh" / "analytics_student").exists()
