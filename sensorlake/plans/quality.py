"""Data-quality jobs over the bronze readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions.columns import SILVER_COLS
from sensorlake.operators import quality, repair
from sensorlake.plans.readings import readings, unique_readings, write_table

DATASET = "sensor_readings"


def expectations_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every reading, write kept rows onward and quarantine the rest."""
    checked = quality.expect(readings(spark, tables_dir), quality.reading_rules())
    root = config.job_dir(spark, "expectations")
    stored = write_table(checked, os.path.join(root, "checked"))
    kept, quarantined = quality.split_kept(stored)
    kept.write.parquet(os.path.join(root, "kept"))
    quarantined.write.parquet(os.path.join(root, "quarantine"))
    return stored.select("reading_id", "failed_rules", "kept")


def rescued_readings_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair rescued readings; usable ones go on to silver, the others to quarantine with their defects."""
    root = config.job_dir(spark, "repair")
    stored = write_table(repair.repair(unique_readings(spark, tables_dir)), os.path.join(root, "repaired"))
    stored.where(repair.ready_for_silver()).select(*SILVER_COLS).write.parquet(os.path.join(root, "silver"))
    stored.where(~repair.ready_for_silver()).write.parquet(os.path.join(root, "quarantine"))
    return stored


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_metrics(readings(spark, tables_dir), quality.reading_rules(), DATASET,
                                   period=F.to_date("TIMESTAMP"))


def expectations_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day rule counts, written as a queryable table."""
    out = os.path.join(config.job_dir(spark, "quality_metrics"), "quality_metrics")
    return write_table(metrics(spark, tables_dir), out)


def expectations_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_alerts(metrics(spark, tables_dir), quality.ALERT_THRESHOLDS)
