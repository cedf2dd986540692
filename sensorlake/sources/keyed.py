"""Keyed Parquet tables that an upsert changes in place of their partitions.

Parquet has no transactions.  So an upsert writes the partitions it touches anew, in a folder of its own, and leaves
all others as they are; readers take each partition from the newest finished upsert that holds it.  An upsert that
fails leaves nothing that readers see.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources import fs


class KeyedTable:
    """A table at ``path`` partitioned by the text column ``partition``; ``merge`` makes one row per key of old and new rows."""

    def __init__(self, spark: SparkSession, path: str, partition: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.partition, self.merge = spark, path, partition, merge

    def _upserts(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, self.path) if fs.exists(self.spark, os.path.join(self.path, n, "_SUCCESS"))]

    def current(self) -> dict[str, str]:
        """The folder of each partition."""
        return {name: os.path.join(self.path, upsert, name) for upsert in self._upserts()
                for name in fs.list_names(self.spark, os.path.join(self.path, upsert)) if name.startswith(f"{self.partition}=")}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders)

    def rows(self) -> DataFrame:
        """The table as it stands."""
        return self._read(list(self.current().values()))

    def upsert(self, new: DataFrame) -> None:
        """Merge rows, which have the partition column and the table's columns, into the partitions they belong to."""
        touched = {f"{self.partition}={r[0]}" for r in new.select(self.partition).distinct().collect()}
        before = [folder for name, folder in self.current().items() if name in touched]
        both = new
        if before:
            old = self._read(before)
            both = new.unionByName(old.withColumn(self.partition, F.regexp_extract("_metadata.file_path", rf"/{self.partition}=([^/]+)/", 1)))
        number = len(fs.list_names(self.spark, self.path))
        self.merge(both).write.partitionBy(self.partition).parquet(os.path.join(self.path, f"u{number:06d}"))
