"""Jobs on turbine health: model drift, turbines to repair, energy lost by vibration, and silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import health, refine
from sensorlake.plans import readings
from sensorlake.sources.tables import read_table


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine.status_report(readings.status(spark, tables_dir))


def model_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each model version calls a turbine damaged, day by day, and how often that is wrong."""
    return health.drift_report(read_table(spark, tables_dir, "status_forecasts"), _labels(spark, tables_dir))


def maintenance_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbines that the model now believes damaged, since when, and what that has cost."""
    return health.repair_list(read_table(spark, tables_dir, "status_forecasts"), _labels(spark, tables_dir),
                              readings.power_efficiency(spark, tables_dir))


def power_loss_by_vibration_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy lost against forecast by vibration level and turbine label."""
    return health.loss_by_band(readings.power_efficiency(spark, tables_dir),
                               readings.turbine_daily_profile(spark, tables_dir), _labels(spark, tables_dir))


def turbine_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a turbine sent nothing for over a day, and whether it still produced energy."""
    return health.silences(readings.readings(spark, tables_dir), readings.power_clean_hourly(spark, tables_dir))


def model_promotion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each model version puts more forecasts right than it breaks, against the version before."""
    return health.promotion_check(read_table(spark, tables_dir, "status_forecasts"), _labels(spark, tables_dir))
