"""Relational database source and sink over JDBC.

Reads split a numeric column into ranges so every executor reads its own
slice; writes append in batches from every partition in parallel. The
database, its driver jar and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table or a parenthesised query, in parallel slices when a
    numeric ``partition_column`` and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 1000, max_connections: int | None = None) -> None:
    """Append rows in batches of ``batch_size``; ``max_connections`` caps the
    number of writing partitions so the database is not flooded."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = (out.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_grade_mart(mart: DataFrame, url: str, table: str = "dmr.grade_mart",
                       properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append a refreshed grade mart to an external database table."""
    append_table(mart, url, table, properties, batch_size)
