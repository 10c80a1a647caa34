"""Repeatable samples and top-k rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each row equally likely.

    Rows are ordered by a seeded hash of their key, which is a pseudo-random
    permutation that does not depend on partitioning, and the first ``n`` are
    kept. Spark plans this as a per-partition top-n followed by one merge of
    at most ``n`` rows per partition.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return (df.withColumn("_draw", rank)
            .orderBy(F.col("_draw"), F.col(key))
            .limit(n)
            .drop("_draw"))


def top_k(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows in ``order`` (finish the order with a unique key)."""
    return df.orderBy(*order).limit(k)
