"""A table of bits that drops most rows which a later join would drop.

The table has one size, whatever the number of keys: more keys only let more
other rows through to the join, which then drops them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 27


def bit_place(key: Column) -> Column:
    """The place of an evenly spread 64-bit key: its first bits."""
    return F.shiftrightunsigned(key, 64 - PLACE_BITS)


def bit_table(keys: DataFrame, key: Column) -> np.ndarray:
    """The bits of all ``keys``, gathered in Spark as 64-bit cells."""
    at = bit_place(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (at % 64).cast("int"))
    cells = keys.groupBy(F.shiftright(at, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << PLACE_BITS - 6, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table


def passes(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is set."""
    return (table[places >> 6] >> (places & 63) & 1).astype(bool)
