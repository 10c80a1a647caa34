"""Keyed merges of a new batch into a stored table.

Parquet tables cannot be changed in place, so each merge returns the new
state as a DataFrame; ``sources.store.TableStore`` writes it back. All three
merges shuffle both sides once on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, incoming: DataFrame, keys: list) -> DataFrame:
    """New keys are inserted, existing keys take the incoming row whole, and
    stored keys absent from the batch are kept unchanged. Nothing is deleted.
    """
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def insert_if_absent(stored: DataFrame, incoming: DataFrame, keys: list) -> DataFrame:
    """New keys are inserted; existing rows win and stay unchanged."""
    fresh = incoming.join(stored.select(*keys), keys, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def update_from(target: DataFrame, source: DataFrame, keys: list,
                columns: list) -> DataFrame:
    """Rows of ``target`` matched in ``source`` take ``columns`` from it;
    unmatched rows keep their values. ``source`` must be unique on the key.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_src_{c}"))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
