"""Streaming jobs over the bronze readings table: silver, gold, corrections and quality counts.

Each job streams a table folder's files (``availableNow``: drain, then stop),
writes its sink under a fresh job folder with its own checkpoint, and
returns the sink read back as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake import config
from sensorlake.functions.columns import GOLD_COLS, READING_IMAGE_COLS, SILVER_COLS
from sensorlake.operators import quality
from sensorlake.plans.corrections import KEY, VALUES, merge_target
from sensorlake.sources.tables import read_table, stream_path, stream_table, table_path
from sensorlake.streaming import corrections, refine


def _await(q) -> None:
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()


def silver_table(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Stream bronze into a silver table under ``root``; returns its location."""
    silver = os.path.join(root, "turbine_silver")
    _await(refine.start_silver(stream_table(spark, tables_dir, "sensor_readings"), silver,
                               os.path.join(root, "_checkpoint_silver")))
    return silver


def silver_refine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = config.job_dir(spark, "silver_stream")
    return spark.read.parquet(silver_table(spark, tables_dir, root)).select(*SILVER_COLS)


def gold_label_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze -> silver -> gold as two chained streams; labels are re-read per micro-batch."""
    root = config.job_dir(spark, "gold_stream")
    silver = silver_table(spark, tables_dir, root)
    schema = spark.read.parquet(silver).schema
    gold = os.path.join(root, "turbine_gold")
    _await(refine.start_gold(stream_path(spark, silver, schema),
                             lambda: read_table(spark, tables_dir, "turbine_status"), gold,
                             os.path.join(root, "_checkpoint_gold"), GOLD_COLS))
    return refine.read_batches(spark, gold).select(*GOLD_COLS)


def stream_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts per micro-batch of the bronze stream, summed over batches."""
    root = config.job_dir(spark, "quality_stream")
    counts = os.path.join(root, "quality_counts")
    _await(refine.start_quality_counts(stream_table(spark, tables_dir, "sensor_readings", max_files_per_trigger=1),
                                       quality.reading_rules(), "sensor_readings", counts,
                                       os.path.join(root, "_checkpoint")))
    return refine.summed_counts(spark, counts)


def corrections_stream_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the correction feed, micro-batch by micro-batch, into the deduplicated readings."""
    root = config.job_dir(spark, "corrections_stream")
    table = corrections.UpsertTable(spark, os.path.join(root, "readings"), KEY, VALUES)
    table.create(merge_target(spark, tables_dir))
    src = stream_path(spark, table_path(tables_dir, "sensor_corrections"),
                      read_table(spark, tables_dir, "sensor_corrections").schema, max_files_per_trigger=1)
    _await(corrections.start_upserts(src, table, os.path.join(root, "_checkpoint")))
    return table.rows().select(*READING_IMAGE_COLS)
