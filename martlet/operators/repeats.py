"""Telling rows that occur once from rows with the same key as another.

Most rows of a log are unlike all others. Only a hash of the key is shuffled
to find the rest, so work on repeated rows doesn't have to move whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 26


def split_repeats(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key no other row has, and all others; null parts are equal.

    Hashes that occur again are kept as bits in a broadcast table of at most
    8 MB. A few single rows share a bit with them and come with the others, so
    the second part must be handled as rows that may be repeated. ``rows`` is
    read three times and must be the same each time.
    """
    place = F.shiftrightunsigned(F.xxhash64(*keys), 64 - PLACE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("_place") % 64).cast("int"))
    cells = (rows.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
             .select(F.shiftrightunsigned("_hash", 64 - PLACE_BITS).alias("_place"))
             .groupBy(F.shiftright("_place", 6).alias("_cell")).agg(F.bit_or(bit).alias("_bits")))
    marked = (rows.withColumn("_place", place).withColumn("_cell", F.shiftright("_place", 6))
              .join(F.broadcast(cells), "_cell", "left"))
    again = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(~again).select(rows.columns), marked.where(again).select(rows.columns)


def distinct_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``rows`` without repeats; equal rows have equal ``keys``, by default all columns."""
    single, others = split_repeats(rows, keys or rows.columns)
    return single.unionByName(others.distinct())
