"""Reading the input tables.

Tables live as ``<name>.parquet`` (a file or a folder) under a data folder.
Parquet scans keep filter and column pushdown; the declared schema is applied
by a projection so a table with extra or reordered columns still loads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of a table under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, schemas.TABLES[name])


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns, lower-cased, cast to the declared types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name)
        if src is None:
            raise ValueError(f"column {field.name} is missing; the table has {', '.join(df.columns)}")
        cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).deals``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return load(self.spark, self.data_dir, name)
        raise AttributeError(name)
