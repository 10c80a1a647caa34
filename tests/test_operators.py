"""Merges, quality checks and ranks on small built rows."""

import pytest
from conftest import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators import merge, quality, ranking
from martlet.plans import logs


def test_upsert_is_idempotent_and_keeps_absent_keys(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    once = merge.upsert(stored, batch, ["k"])
    twice = merge.upsert(once, batch, ["k"])
    # A new null wins over the stored value.
    assert sorted(spark_rows(once), key=str) == sorted([(1, "a"), (2, None), (3, "c")], key=str)
    assert sorted(spark_rows(twice), key=str) == sorted(spark_rows(once), key=str)


def test_insert_if_absent_and_update_from(spark):
    stored = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    batch = spark.createDataFrame([(2, "x", 0), (3, "c", 30)], "k int, v string, n int")
    kept = merge.insert_if_absent(stored, batch, ["k"])
    assert sorted(spark_rows(kept)) == [(1, "a", 10), (2, "b", 20), (3, "c", 30)]
    src = spark.createDataFrame([(1, 99), (4, 44)], "k int, n int")
    upd = merge.update_from(stored, src, ["k"], ["n"])
    assert sorted(spark_rows(upd)) == [(1, "a", 99), (2, "b", 20)]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "5"), (1, "3"), (None, "10"), (2, None)],
                               "k int, grade string")
    assert sorted(spark_rows(quality.key_violations(df, ["k"])), key=str) == \
        sorted([(1, 2), (None, 1)], key=str)
    bad = quality.check_violations(df, F.col("grade").isin("2", "3", "4", "5"))
    assert [r.grade for r in bad.collect()] == ["10"]
    assert quality.null_violations(df, ["k"]).count() == 1
    parents = spark.createDataFrame([(1,)], "id int")
    assert quality.dangling_references(df, "k", parents, "id").count() == 1
    with pytest.raises(quality.DataQualityError):
        quality.fail_if_any(bad, "bad grade")


def test_strict_retype_fails_on_junk(spark):
    # Made-up averages with one junk value.
    cols = ", ".join(f"{c} string" for c in logs.AVG_COLUMNS)
    df = spark.createDataFrame([("1,5",) * 5, ("н/д",) * 5], cols)
    with pytest.raises(quality.DataQualityError):
        logs.typed_logs(df, strict=True)
    assert [r[0] for r in logs.typed_logs(df).collect()] == [1.5, None]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 41])
def test_distributed_ranks_equal_window_functions(spark, n):
    rows = [(i, (i * 7) % 5 if i % 4 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id")]
    tiles = ranking.ntile_over_all(df, order, 4, "t")
    expected = df.withColumn("t", F.ntile(4).over(Window.orderBy(*order)))
    assert sorted(spark_rows(tiles)) == sorted(spark_rows(expected))
    cuts = ranking.values_at_shares(df, "v", ["id"], [0.25, 0.75])
    ranks = df.withColumn("p", F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_last())))
    for _, value, rank in spark_rows(ranks):
        for cut, share in zip(cuts, [0.25, 0.75]):
            assert (rank <= share) == (cut is None or value is not None and value <= cut)
    assert ranking.values_at_shares(df.limit(0), "v", ["id"], [0.5]) == []


def test_latest_by_breaks_ties_on_payload(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (2, None, "q")],
                               "k int, w int, x string")
    got = dict(spark_rows(ranking.latest_by(df, ["k"], [F.col("w")], ["x"])))
    assert got == {1: "b", 2: "q"}


@pytest.mark.parametrize("chunk_rows", [2, 3, 1000])
def test_asof_join_matches_brute_force(spark, chunk_rows):
    from martlet.operators.asof import asof_latest

    # Key 1 is hot: most rows on both sides; key 3 has no right rows.
    left_rows = [(i, 1, d) for i, d in enumerate([1, 2, 2, 5, 9, 12, 12, 20])]
    left_rows += [(100, 2, 4), (101, 2, 1), (102, 3, 7), (103, None, 5), (104, 1, None)]
    right_rows = [(1, 2, 10, 500), (1, 2, 11, 510), (1, 6, 12, 520), (1, 12, 13, 530),
                  (2, 3, 20, 900), (2, None, 21, 999), (None, 1, 22, 1)]
    left = spark.createDataFrame(left_rows, "id int, k int, t int")
    right = spark.createDataFrame(right_rows, "k int, t int, o int, v int")
    got = {r.id: (r.t_r, r.v) for r in asof_latest(
        left, right.withColumnRenamed("t", "t_r"), "k", "t", "t_r", "o", ["t_r", "v"],
        chunk_rows=chunk_rows).collect()}
    for i, k, t in left_rows:
        cands = [(rt, o, v) for rk, rt, o, v in right_rows
                 if k is not None and rk == k and rt is not None and t is not None and rt <= t]
        want = max(cands)[::2] if cands else (None, None)
        assert got[i] == tuple(want), (i, got[i], want)


def test_ranks_with_a_value_held_by_a_third_of_rows(spark):
    rows = [(i, 0 if i % 3 == 0 else i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id")]
    tiles = ranking.ntile_over_all(df, order, 4, "t")
    expected = df.withColumn("t", F.ntile(4).over(Window.orderBy(*order)))
    assert sorted(spark_rows(tiles)) == sorted(spark_rows(expected))
    # The hot value's rows are spread over several range partitions.
    spread = (df.repartitionByRange(8, *order)
              .filter(F.col("v") == 0)
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1
