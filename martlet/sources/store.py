"""A stored table at a path: read it, create it when absent, replace it.

The new contents of an existing table are first written whole beside it, to
``<path>.staged``, and may be checked there. Only then is the table
overwritten from that copy. If a run dies while it overwrites the table, the
next one finds the table incomplete and restores it from the copy, so a
stored mart is never lost. It also lets the new contents read the old ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlet.session import run_folder

log = logging.getLogger(__name__)


class TableStore:
    """A Parquet (or other format) table stored at one path."""

    def __init__(self, spark: SparkSession, path: str, schema=None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staged = self.path + ".staged"
        self.schema = schema
        self.fmt = fmt

    def _file(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _complete(self, path: str) -> bool:
        """Whether a write to ``path`` has ended well."""
        files, marker = self._file(path + "/_SUCCESS")
        return files.exists(marker)

    def exists(self) -> bool:
        """Whether the table is there; one that a run left half written is restored."""
        if self._complete(self.path):
            return True
        if self._complete(self.staged):
            log.warning("%s is incomplete; restored from %s", self.path, self.staged)
            self._read(self.staged).write.format(self.fmt).mode("overwrite").save(self.path)
            return True
        files, folder = self._file(self.path)
        return files.exists(folder)

    def _read(self, path: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(path)

    def read(self) -> DataFrame:
        self.exists()
        return self._read(self.path)

    def create_if_absent(self) -> DataFrame:
        """The stored table, created empty with the declared schema if absent."""
        if not self.exists():
            if self.schema is None:
                raise ValueError(f"{self.path}: absent and no schema to create it")
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.format(self.fmt).mode("overwrite").save(self.path)
        return self._read(self.path)

    def replace(self, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Make ``df`` the table's contents and return the written table.

        ``check`` gets the new contents and raises to keep the old ones.
        """
        if check is None and not self.exists():
            df.write.format(self.fmt).save(self.path)
            return self._read(self.path)
        df.write.format(self.fmt).mode("overwrite").save(self.staged)
        staged = self.spark.read.format(self.fmt).load(self.staged)
        if check is not None:
            try:
                check(staged)
            except Exception:
                # Rejected contents must not be taken for a copy to restore.
                files, folder = self._file(self.staged)
                files.delete(folder, True)
                raise
        staged.write.format(self.fmt).mode("overwrite").save(self.path)
        return self._read(self.path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table of this run in the shared folder.

    A lost executor then costs no recomputation, later reads skip columns and
    rows they don't need, and the planner knows the real size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
