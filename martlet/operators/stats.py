"""Exact grouped percentiles and box statistics that scale with hot groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which fails when one group holds a large share of the rows. Here the
values are numbered in (group, value) order with ``global_row_index``; the
rows at the interpolation positions of each group are then fetched with an
equi-join on the unique index, so no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.ranking import global_row_index


def group_percentiles(df: DataFrame, groups: list, value: str, probs: list,
                      names: list | None = None) -> DataFrame:
    """Linearly interpolated percentiles (as SQL ``PERCENTILE_CONT``) of the
    non-null ``value`` per group. One row per group with at least one value:
    groups, then one double column per probability.
    """
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    vals = df.filter(F.col(value).isNotNull()).select(
        *groups, F.col(value).cast("double").alias("_x"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_x")]
    indexed = global_row_index(vals, order, "_i")
    bounds = indexed.groupBy(*groups).agg(
        F.min("_i").alias("_first"), F.count(F.lit(1)).alias("_n"))
    picks = []
    for j, p in enumerate(probs):
        h = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        lo = F.col("_first") + F.floor(h)
        hi = F.col("_first") + F.ceil(h)
        frac = h - F.floor(h)
        picks.append(F.struct(F.lit(j).alias("_p"), F.lit(0).alias("_hi"),
                              lo.cast("long").alias("_i"), frac.alias("_f")))
        picks.append(F.struct(F.lit(j).alias("_p"), F.lit(1).alias("_hi"),
                              hi.cast("long").alias("_i"), frac.alias("_f")))
    wanted = bounds.select(*groups, F.inline(F.array(*picks)))
    at = indexed.select("_i", "_x")
    fetched = wanted.join(at, "_i")
    per_prob = fetched.groupBy(*groups, "_p").agg(
        F.max(F.when(F.col("_hi") == 0, F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_hi") == 1, F.col("_x"))).alias("_hi_x"),
        F.max("_f").alias("_f"))
    per_prob = per_prob.withColumn(
        "_q", F.col("_lo") + F.col("_f") * (F.col("_hi_x") - F.col("_lo")))
    return per_prob.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_p") == j, F.col("_q"))).alias(name)
          for j, name in enumerate(names)])


def box_statistics(df: DataFrame, group: str, value: str,
                   whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the most extreme values within ``whisker`` IQR
    of the box, and the count of values outside, per group.
    """
    q = group_percentiles(df, [group], value, [0.25, 0.5, 0.75],
                          ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(group, "q1", "median", "q3",
                      (F.col("q1") - F.lit(whisker) * iqr).alias("_low"),
                      (F.col("q3") + F.lit(whisker) * iqr).alias("_high"))
    x = F.col(value)
    inside = (x >= F.col("_low")) & (x <= F.col("_high"))
    agg = (df.filter(x.isNotNull()).join(fences, group)
           .groupBy(group, "q1", "median", "q3")
           .agg(F.min(F.when(inside, x)).alias("whisker_low"),
                F.max(F.when(inside, x)).alias("whisker_high"),
                F.count_if(~inside).alias("outliers")))
    return agg
