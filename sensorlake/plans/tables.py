"""Catalog and layout jobs: dashboard database, file-size-bounded writes and text statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake import config
from sensorlake.operators import layout, text
from sensorlake.plans.readings import gold
from sensorlake.sources import databases, tables

DASHBOARD_DATABASE = "demo_turbine"
#: Dashboard table name -> source table of the tables folder.
DASHBOARD_TABLES = {
    "turbine_bronze": "sensor_readings",
    "turbine_status": "turbine_status",
    "turbine_power_bronze": "power_output",
    "turbine_power_prediction": "power_forecast",
}


def dashboard_tables_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the dashboard database, make it current and register the tables by location."""
    databases.create(spark, DASHBOARD_DATABASE)
    for name, source in DASHBOARD_TABLES.items():
        tables.register_external(spark, DASHBOARD_DATABASE, name, tables.table_path(tables_dir, source))
    current = tables.current_database(spark)
    rows = [(DASHBOARD_DATABASE, name, spark.table(f"`{DASHBOARD_DATABASE}`.`{name}`").count(), current)
            for name in DASHBOARD_TABLES]
    return spark.createDataFrame(rows, "database string, table_name string, row_count bigint, current_database string")


def reset_dashboard(spark: SparkSession) -> None:
    """Drop the dashboard database with its checkpoints and schemas; registered data stays where it is."""
    databases.reset(spark, DASHBOARD_DATABASE)


def sized_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold with at most 1,000,000 rows per file and read it back."""
    target = os.path.join(config.job_dir(spark, "sized_write"), "turbine_gold")
    return layout.sized_write(gold(spark, tables_dir), target)


def ml_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts and TF-IDF weights of all documents."""
    config.checkpoint_root(spark)
    return text.tfidf(tables.spread(tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")))
