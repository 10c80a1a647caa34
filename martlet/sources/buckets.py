"""A stored table in buckets, of which a merge rewrites only the touched ones.

Rows are dealt to buckets by their key, and each bucket is a folder of the
table. A merge reads the buckets that the new rows fall into, and Spark's
dynamic partition overwrite replaces these alone. All other files stay as they
are, so a small delivery to a large mart costs little. A merge that a failed
run left half done is completed by running it again, as long as merging the
same rows twice changes nothing, which holds for all users of this module.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from martlet.sources.store import TableStore, written

BUCKETS = 64


class BucketedTable:
    """A table at one path, created empty when absent; ``keys`` decide the bucket.

    The number of buckets belongs to the table and must stay the same.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], buckets: int = BUCKETS):
        self.path, self.columns = path, schema.fieldNames()
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("_bucket")
        # A bucket that a merge empties keeps one row that doesn't count, as an
        # overwrite leaves folders without new rows alone.
        self.schema = StructType([*schema.fields]).add("_counts", BooleanType()).add("_bucket", IntegerType())
        self.spark = spark
        if not TableStore(spark, path).exists():
            self._write(spark.createDataFrame([], self.schema))

    def _write(self, rows: DataFrame) -> None:
        (rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).where("_counts")

    def read(self) -> DataFrame:
        return self._rows().select(self.columns)

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets of ``incoming`` by what ``combine`` makes of their rows and the incoming ones."""
        incoming = written(incoming.select("*", self.bucket), "incoming")
        touched = [row[0] for row in incoming.select("_bucket").distinct().collect()]
        if not touched:
            return
        stored = self._rows().where(F.col("_bucket").isin(touched)).select(self.columns)
        merged = combine(stored, incoming.drop("_bucket")).select(*self.columns, F.lit(True).alias("_counts"), self.bucket)
        unused = self.spark.createDataFrame([(False, b) for b in touched], "_counts boolean, _bucket int")
        self._write(written(merged.unionByName(unused, allowMissingColumns=True).select(self.schema.fieldNames()),
                            "merged"))
