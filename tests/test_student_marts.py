"""Student marts on a small hand-built case with every trap, and reruns."""

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from martlet.sources.schemas import USER_LOGS
from martlet.sources.store import TableStore

AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)

# (userid, num_week, s_all, namer_level, depart); every row is course 10.
CASE = [
    (1, 1, 10, "4", 1),
    (1, 2, 0, "4", 1),
    (1, 3, 30, None, 2),
    (2, 1, 5, "5", 1),
    (2, 2, 5, "x", 1),
    (3, 1, None, "3", 99),
    (3, 2, 7, "3", 99),
    (4, 1, 2, "10", 2),
    (5, 1, None, "2", 2),
]


def make_logs(spark, rows):
    base = spark.createDataFrame(
        [(10, u, w, s, g, d, datetime(2025, 1, w + 7)) for u, w, s, g, d in rows],
        "courseid int, userid int, num_week int, s_all int, namer_level string, "
        "depart int, loaded_at timestamp")
    cols = []
    for f in USER_LOGS.fields:
        if f.name in base.columns:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return base.select(*cols)


@pytest.fixture
def departments(spark):
    return spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")


def new_store():
    return os.path.join(tempfile.mkdtemp(prefix="martlet-mart-"), "mart")


def by_student(df, *cols):
    return {r["student_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_rejected_contents_leave_the_stored_table(spark):
    store = TableStore(spark, new_store())
    store.replace(spark.range(3))

    def refuse(df):
        raise ValueError("no")

    with pytest.raises(ValueError):
        store.replace(spark.range(5), check=refuse)
    assert store.read().count() == 3
