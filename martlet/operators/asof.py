"""As-of join: for each left row, the latest right row of the same key at or
before the left row's time.

Joining on the key and keeping the latest earlier row would pair every left
row with every earlier right row of its key, which explodes on a hot key.
Instead both sides are merged into one event table and numbered in
(key, time, side, tie-break) order with ``global_row_index``; right rows sort
before left rows of the same time, so "at or before" means "earlier in the
numbering".

The latest right row before each left row is then a running "last seen"
value along the numbering. The numbering is cut into chunks of at most
``chunk_rows`` consecutive rows; inside a chunk it is a window, and each
chunk starts from the last right row of the chunks before it, taken from a
table with one row per chunk. A found right row only counts when its key
equals the left row's key. No task ever holds more than one chunk, however
many rows share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.ranking import global_row_index

DEFAULT_CHUNK_ROWS = 1_000_000


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str,
                right_time: str, right_order: str, payload: list,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``left`` plus the ``payload`` columns of the latest ``right`` row with
    the same ``key`` and ``right_time <= left_time`` (nulls when there is
    none). Among right rows of equal time the larger ``right_order`` wins."""
    lcols = left.columns
    left_type = left.select(F.struct(*lcols)).schema[0].dataType
    right_type = right.select(F.struct(*payload)).schema[0].dataType
    events_left = left.select(
        F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_o"), F.struct(*lcols).alias("_left"),
        F.lit(None).cast(right_type).alias("_right"))
    events_right = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        F.col(right_order).cast("long").alias("_o"), F.lit(None).cast(left_type).alias("_left"),
        F.struct(*payload).alias("_right"))
    order = [F.col("_k").asc_nulls_first(), F.col("_t").asc_nulls_first(),
             F.col("_side"), F.col("_o").asc_nulls_first()]
    indexed = global_row_index(events_left.unionByName(events_right), order, "_i")
    indexed = indexed.withColumn("_chunk", F.floor(F.col("_i") / F.lit(chunk_rows)))

    seen = F.when(F.col("_side") == 0, F.struct(F.col("_k").alias("k"), F.col("_right").alias("r")))
    in_chunk = Window.partitionBy("_chunk").orderBy("_i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    indexed = indexed.withColumn("_seen", F.last(seen, ignorenulls=True).over(in_chunk))

    # One row per chunk: its last right row, then carried forward to the
    # chunks after it. The table has total rows / chunk_rows rows.
    chunk_last = (indexed.filter(F.col("_side") == 0).groupBy("_chunk")
                  .agg(F.max_by(seen, F.col("_i")).alias("_last")))
    chunks = indexed.select("_chunk").distinct().join(chunk_last, "_chunk", "left")
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    lefts = indexed.filter(F.col("_side") == 1).join(carry, "_chunk", "left")
    found = F.coalesce(F.col("_seen"), F.col("_carry"))
    match = F.coalesce(found["k"] == F.col("_k"), F.lit(False))
    return lefts.select(
        *[F.col(f"_left.{c}").alias(c) for c in lcols],
        *[F.when(match, found["r"][c]).alias(c) for c in payload])
