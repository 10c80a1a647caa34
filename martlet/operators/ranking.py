"""Row picking and whole-table ranks without single-partition windows.

A window with no PARTITION BY, or one partitioned by a hot key, sends every
row of that key through one task. The operators here avoid that:

* ``latest_by`` picks the top row of each group with a max over a struct,
  which Spark aggregates partially on the map side, so a hot group costs no
  more than a cold one.
* ``global_row_index`` numbers rows in a total order by range-partitioning on
  the full sort key (which splits even a single dominant value), numbering
  rows inside each partition and adding the row counts of the partitions
  before it. Only one row per partition ever meets in one place.
* ``ntile_over_all`` and ``values_at_shares`` reproduce SQL's NTILE and
  PERCENT_RANK over the whole table from that index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import shared_dir

_POSITION_BITS = 33


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, keys, order: list, payload: list,
              prefix: str = "") -> DataFrame:
    """Per group of ``keys``, the ``payload`` columns of the row that is largest
    by ``order`` (a list of columns compared left to right, nulls smallest).

    Ties on ``order`` are broken by the payload values themselves, so the
    result is deterministic. Output: keys plus payload columns (with
    ``prefix`` prepended to their names).
    """
    order_fields = [_col(c).alias(f"o{i}") for i, c in enumerate(order)]
    names = [c if isinstance(c, str) else None for c in payload]
    payload_fields = [_col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    best = F.max(F.struct(*order_fields, *payload_fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    cols = [F.col(f"_best.p{i}").alias(prefix + (names[i] or f"p{i}"))
            for i in range(len(payload))]
    return out.select(*keys, *cols)


def global_row_index(df: DataFrame, order: list, index_col: str = "row_index",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order``.

    ``order`` should be a total order (end it with a unique key) so the
    numbering is deterministic. The numbered rows are checkpointed to the
    shared checkpoint folder, which makes the numbering stable if a task is
    retried and cuts the lineage of the range partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _POSITION_BITS))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so it is broadcast.
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, F.col("_off") + position)
            .drop("_mid", "_pid", "_off"))


def ntile_over_all(df: DataFrame, order: list, tiles: int,
                   out_col: str = "ntile") -> DataFrame:
    """SQL ``NTILE(tiles) OVER (ORDER BY order)`` over the whole table."""
    indexed = global_row_index(df, order, "_i")
    i = F.col("_i") + F.lit(1)
    n = F.col("_total")
    q = F.floor(n / F.lit(tiles)).cast("long")
    r = (n % F.lit(tiles)).cast("long")
    big = r * (q + F.lit(1))
    tile = (F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))) + 1))
    return indexed.withColumn(out_col, tile.cast("int")).drop("_i", "_total")


def values_at_shares(df: DataFrame, value: str, tie_break: list[str], shares: list[float]) -> list:
    """The values at ``floor(share * (n - 1))`` of the whole table in ascending
    order, nulls last; nothing for an empty table.

    A row's percent rank is at most ``share`` exactly when its value is at most
    the one found here, so rows can be banded without ranking each of them.
    """
    order = [F.col(value).asc_nulls_last(), *[F.col(c) for c in tie_break]]
    indexed = global_row_index(df.select(value, *tie_break), order, "_i")
    wanted = [F.floor(share * (F.col("_total") - 1)) for share in shares]
    found = indexed.filter(reduce(lambda a, b: a | b, [F.col("_i") == w for w in wanted])).select(
        value, F.array(*[F.col("_i") == w for w in wanted]).alias("_at")).collect()
    return [next(row[0] for row in found if row["_at"][k]) for k in range(len(shares))] if found else []
