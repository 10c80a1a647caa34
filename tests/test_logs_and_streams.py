"""Log cleaning, quality checks and the log streams."""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import  spark_rows
from pyspark.sql import functions as F

from martlet.jobs import logs as log_jobs
from martlet.jobs import streams as stream_jobs
from martlet.plans import logs
from martlet.sources.schemas import USER_LOGS
from martlet.sources.tables import table_path


def test_decimal_comma_repair(spark):
    # Made-up averages, including junk text seen in spreadsheet exports.
    vals = ["12,5", " 3,0 ", "7.25", "", None, "н/д", "#ЗНАЧ!", "1e3", ".5", "-2,"]
    df = spark.createDataFrame([(v,) * 5 for v in vals],
                               ", ".join(f"{c} string" for c in
                                         ["s_all_avg", "s_course_viewed_avg",
                                          "s_q_attempt_viewed_avg",
                                          "s_a_course_module_viewed_avg",
                                          "s_a_submission_status_viewed_avg"]))
    typed = [r[0] for r in logs.typed_logs(df).collect()]
    assert typed == [12.5, 3.0, 7.25, None, None, None, None, None, 0.5, -2.0]
    bad = logs.unreadable_averages(df).collect()
    assert sorted(r.s_all_avg for r in bad) == ["#ЗНАЧ!", "1e3", "н/д"]
    assert len(bad[0].bad_columns) == 5


def test_ingest_keeps_every_row(spark, sf_dir):
    out = log_jobs.user_logs_ingest(spark, sf_dir)
    raw = spark.read.parquet(table_path(sf_dir, "user_logs"))
    assert out.count() == raw.count()
    assert dict(out.dtypes)["s_all_avg"] == "double"


def test_quality_report_strict_mode(spark):
    rows = spark.createDataFrame([(None, 1, "5"), (1, 1, "5")],
                                 "userid int, courseid int, namer_level string")
    full = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                         for c, t in [(f.name, f.dataType) for f in USER_LOGS.fields]])
    deps = spark.createDataFrame([(1, "A")], "id int, name string")
    report = dict(spark_rows(logs.quality_report(full, deps)))
    assert report["null_userid"] == 1 and len(report) == 7
    with pytest.raises(ValueError):
        logs.quality_report(full, deps, strict=True)


def _split_logs(spark, sf_dir, parts):
    """Write the logs as several files in loaded_at order, to stream them."""
    table = pq.read_table(table_path(sf_dir, "user_logs")).sort_by("loaded_at")
    folder = tempfile.mkdtemp(prefix="martlet-stream-src-")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        chunk = table.slice(i * step, step)
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1000 + i, 1000 + i))
    return folder


def test_grade_stream_removes_pair_turned_invalid(spark):
    folder = tempfile.mkdtemp(prefix="martlet-stream-src-")
    names = [f.name for f in USER_LOGS.fields]

    def write(i, grade):
        row = {n: None for n in names}
        row.update(courseid=1, userid=1, num_week=i, namer_level=grade,
                   loaded_at=datetime(2025, 1, i))
        arrays = {n: [row[n]] for n in names}
        schema = pa.schema([(f.name, pa.timestamp("us") if f.name == "loaded_at"
                             else pa.int32() if f.dataType.typeName() == "integer"
                             else pa.string()) for f in USER_LOGS.fields])
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.table(arrays, schema=schema), path)
        os.utime(path, (1000 + i, 1000 + i))

    write(1, "4")
    out = os.path.join(tempfile.mkdtemp(prefix="martlet-stream-"), "g")
    first = stream_jobs.run_grade_mart(spark, folder, out, files_per_batch=1)
    assert [r.final_grade for r in first.collect()] == [4]
    write(2, "н/я")
    second = stream_jobs.run_grade_mart(spark, folder, out, files_per_batch=1)
    assert second.count() == 0


def test_latest_rows_after_replayed_batches(spark, tmp_path):
    from martlet.streaming import log_streams as streams

    table = str(tmp_path / "table")
    schema = spark.createDataFrame([], "k int, v string").schema
    assert streams.latest_rows(spark, table, ["k"], schema).count() == 0
    batches = [[(1, "a"), (2, "b")], [(2, "c")], [(1, None), (3, "d"), (None, "e")]]
    # The second batch fails at first and is written again with other rows.
    for number, rows in ((0, batches[0]), (1, [(2, "half"), (9, "gone")]), (1, batches[1]), (2, batches[2]), (2, batches[2])):
        streams.write_batch(spark.createDataFrame(rows, schema), number, table)
    found = {tuple(r) for r in streams.latest_rows(spark, table, ["k"], schema).collect()}
    assert found == {(1, None), (2, "c"), (3, "d"), (None, "e")}


def test_stream_reads_the_named_table_alone(spark, small_dir, tmp_path):
    import shutil

    from martlet.streaming import log_streams as streams

    for name in ("user_logs.parquet", "user_logs.parquet.old"):
        shutil.copyfile(os.path.join(small_dir, "user_logs.parquet"), tmp_path / name)
    rows = spark.read.parquet(str(tmp_path / "user_logs.parquet")).count()
    query = (streams.read_log_stream(spark, str(tmp_path / "user_logs.parquet")).writeStream
             .format("memory").queryName("named_table").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("named_table").count() == rows
