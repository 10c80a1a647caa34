"""Raw file sources and sinks: CSV and Parquet.

CSV is read and written with a header, commas and doubled quotes as the
escape, so JSON text, quoted commas, padding blanks and line breaks survive
a round trip. A null is written as an empty field; Spark reads both an empty
field and ``""`` back as null, so an empty string does not survive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               # Microseconds, so timestamps survive a round trip whole.
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_csv(spark: SparkSession, path: str, schema=None,
             strict: bool = False, line_breaks: bool = False) -> DataFrame:
    """Read CSV with a header; declared types when ``schema`` is given, else
    inferred. ``strict`` fails on the first value that does not fit.
    ``line_breaks`` allows them in quoted fields; such a file is read by one
    task, while others are split."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(line_breaks).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV files with a header; fields holding commas or
    quotes are quoted."""
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def read_raw(spark: SparkSession, path: str, schema=None, line_breaks: bool = False) -> DataFrame:
    """Read a raw registry file by its extension (``.csv`` or Parquet).

    A damaged CSV row fails the read, as does a field with a line break
    without ``line_breaks``."""
    if path.endswith(".csv"):
        return read_csv(spark, path, schema, strict=True, line_breaks=line_breaks)
    return spark.read.parquet(path)


def find_raw(spark: SparkSession, folder: str, name: str) -> str | None:
    """Path of ``name.parquet`` or ``name.csv`` under ``folder``, if present.

    A file that is there but cannot be read fails when it is read."""
    for ext in (".parquet", ".csv"):
        path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name + ext))
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return os.path.join(folder, name + ext)
    return None
