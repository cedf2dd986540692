"""Silver and gold as streams over the bronze table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import quality, refine

BATCH_DIR = "_batch"


def batch_folder(table: str, batch_id: int) -> str:
    """Per-micro-batch output folder; replaying a batch overwrites it, so writes are idempotent."""
    return os.path.join(table, f"{BATCH_DIR}={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All micro-batch folders of a table written by a ``foreachBatch`` sink."""
    return spark.read.option("mergeSchema", "true").parquet(table).drop(BATCH_DIR)


def start_silver(bronze_stream: DataFrame, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append cleanly parsed bronze rows with a turbine id, without TORQUE, to silver.

    A stateless filter and projection: the file sink commits each batch once
    and the checkpoint makes a restart add nothing.
    """
    silver = refine.silver_clean(bronze_stream)
    return (silver.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start(table))


class GoldWriter:
    """``foreachBatch`` body labelling silver rows; the status table is re-read on every batch."""

    def __init__(self, read_status: Callable[[], DataFrame], table: str, columns: list[str] | None = None):
        self.read_status, self.table, self.columns = read_status, table, columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        labels = refine.labels_one_per_id(self.read_status())
        gold = refine.attach_status(batch, labels)
        if self.columns:
            gold = gold.select(*self.columns)
        gold.write.mode("overwrite").parquet(batch_folder(self.table, batch_id))


def start_gold(silver_stream: DataFrame, read_status: Callable[[], DataFrame], table: str, checkpoint: str,
               columns: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Left-join turbine labels onto streamed silver rows; fails on conflicting labels."""
    return (silver_stream.writeStream.foreachBatch(GoldWriter(read_status, table, columns))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


class QualityCounter:
    """``foreachBatch`` body writing each micro-batch's passed/failed counts per rule.

    The counts are taken while the batch passes to ``sink`` (by default nowhere), so it is read once.
    """

    def __init__(self, rules: list[quality.Rule], dataset: str, table: str, sink: Callable[[DataFrame, int], None] | None = None):
        self.rules, self.dataset, self.table = rules, dataset, table
        self.sink = sink or (lambda rows, batch_id: rows.write.format("noop").mode("overwrite").save())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = quality.ObservedCounts(self.rules, self.dataset)
        self.sink(counts.watch(batch), batch_id)
        (counts.rows(batch.sparkSession).withColumn("batch_id", F.lit(batch_id).cast("bigint")).coalesce(1)
         .write.mode("overwrite").parquet(batch_folder(self.table, batch_id)))


def start_quality_counts(stream: DataFrame, rules: list[quality.Rule], dataset: str, table: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(QualityCounter(rules, dataset, table))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def summed_counts(spark: SparkSession, table: str) -> DataFrame:
    """Totals per rule over all recorded micro-batches."""
    return (spark.read.parquet(table).groupBy("rule", "action")
            .agg(F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")))


class ExpectationWriter(QualityCounter):
    """``foreachBatch`` body applying expectations: kept rows to the table, counts per rule beside it."""

    def __init__(self, rules: list[quality.Rule], dataset: str, table: str, metrics_table: str,
                 transform: Callable[[DataFrame], DataFrame] = lambda df: df):
        def keep(batch: DataFrame, batch_id: int) -> None:
            kept, _ = quality.split_kept(quality.expect(batch, rules))
            transform(kept).write.mode("overwrite").parquet(batch_folder(table, batch_id))

        super().__init__(rules, dataset, metrics_table, keep)
