"""Applying the correction feed as a stream of idempotent upserts.

The table is a *base*, written once, and a *log* of changes.  Each micro-batch appends the newest
change of every id it touches, so its cost follows the batch and not the table.  Readers merge both:
per id the change with the highest number wins, whichever batch brought it.  A replayed batch appends
changes that are there already, and a batch that failed midway is replayed, so neither alters the
result; nothing is ever overwritten that a crash could lose.  ``compact`` drops what newer changes have replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import changes

BASE, LOG = "base", "log"


class UpsertTable:
    """A keyed table at ``path`` that takes changes (key, ``change_id``, ``op`` and the value columns)."""

    def __init__(self, spark: SparkSession, path: str, key: str, values: list[str]):
        self.spark, self.key, self.values = spark, key, values
        self.base, self.log = os.path.join(path, BASE), os.path.join(path, LOG)

    def create(self, target: DataFrame) -> None:
        """Write the starting table (one row per key) and an empty log."""
        rows = target.select(self.key, *self.values)
        rows.write.parquet(self.base)
        self._append(rows.limit(0).select("*", F.lit(0).cast("long").alias("change_id"), F.lit("").alias("op")))

    def _append(self, rows: DataFrame) -> None:
        rows.select(self.key, "change_id", "op", *self.values).write.mode("append").parquet(self.log)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Take one micro-batch of changes; the body of a ``foreachBatch``."""
        newest = changes.latest_changes(batch, self.key, "change_id", "op", self.values)
        self._append(newest.withColumnsRenamed({"__order": "change_id", "__op": "op"}))

    def rows(self) -> DataFrame:
        """The table as it stands: one row per remaining key."""
        return changes.merge_upsert(self.spark.read.parquet(self.base), self.spark.read.parquet(self.log), self.key, self.values)

    def compact(self, path: str) -> UpsertTable:
        """The same table at a new location, with one change per key in its log and no row in its base that the log replaces.

        Changes keep their numbers, those of deleted keys too, so that an older change that arrives later doesn't win.
        """
        table = UpsertTable(self.spark, path, self.key, self.values)
        newest = changes.latest_changes(self.spark.read.parquet(self.log), self.key, "change_id", "op", self.values) \
            .withColumnsRenamed({"__order": "change_id", "__op": "op"})
        table.create(self.spark.read.parquet(self.base).join(newest, self.key, "left_anti"))
        table._append(newest)
        return table


def start_upserts(changes_stream: DataFrame, table: UpsertTable, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    return (changes_stream.writeStream.foreachBatch(table.upsert)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
