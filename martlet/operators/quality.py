"""Key and reference checks that return the violating rows.

Each check is lazy and returns a DataFrame; ``fail_if_any`` turns one into a
guard that stops a job before it writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when a strict check finds violating rows."""


def key_violations(df: DataFrame, keys: list) -> DataFrame:
    """Key values held by more than one row, or with a null part: keys, rows."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter((F.col("rows") > 1) | any_null)


def dangling_references(child: DataFrame, child_col: str, parent: DataFrame,
                        parent_col: str) -> DataFrame:
    """Child rows whose non-null ``child_col`` matches no parent row."""
    parents = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    present = child.filter(F.col(child_col).isNotNull())
    return present.join(parents, F.col(child_col) == F.col("_parent_key"),
                        "left_anti")


def null_violations(df: DataFrame, columns: list) -> DataFrame:
    """Rows where any of ``columns`` is null."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.filter(cond)


def check_violations(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` is false; an unknown (null) result passes."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


def fail_if_any(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` when the check found at least one row."""
    if violations.limit(1).count() > 0:
        raise DataQualityError(message)
