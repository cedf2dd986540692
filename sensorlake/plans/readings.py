"""Jobs over the bronze readings and turbine labels: refinement, profiles and KPIs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions.columns import AN_COLS, BRONZE_COLS, GOLD_COLS, SENSOR_COLS
from sensorlake.operators import kpis, profile, refine
from sensorlake.sources.keyed import KeyedTable
from sensorlake.sources.tables import read_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "turbine_status")


def unique_readings(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per reading id, optionally of a few columns only.

    Projecting before the de-duplication keeps the scan and the shuffle to
    the columns a job needs (copies share every column, so the result is
    the same as de-duplicating whole rows and projecting afterwards).
    """
    src = readings(spark, tables_dir)
    if columns is not None:
        src = src.select("reading_id", *[c for c in columns if c != "reading_id"])
    return refine.dedup_readings(src)


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the bronze readings labelled by turbine status (repeats kept)."""
    silver = refine.silver_clean(readings(spark, tables_dir))
    labels = refine.labels_one_per_id(status(spark, tables_dir))
    return refine.attach_status(silver, labels).select(*GOLD_COLS)


def gold_for_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine.gold_for_ml(gold(spark, tables_dir))


def write_table(df: DataFrame, path: str, max_records_per_file: int | None = None) -> DataFrame:
    """Write a table version to a new location and return it read back."""
    w = df.write.mode("errorifexists")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def gold_batch_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the labelled gold table; fails on conflicting labels."""
    out = os.path.join(config.job_dir(spark, "gold"), "turbine_gold")
    return write_table(gold(spark, tables_dir), out)


def gold_for_ml_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the training table: labelled, complete, one row per reading."""
    out = os.path.join(config.job_dir(spark, "gold_for_ml"), "turbine_gold_for_ml")
    return write_table(gold_for_ml(spark, tables_dir), out)


def gold_report_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine.report_columns(gold(spark, tables_dir))


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_readings(spark, tables_dir).select(*BRONZE_COLS)


def status_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine.status_report(status(spark, tables_dir))


def fleet_status_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.fleet_kpis(refine.dedup_readings(gold(spark, tables_dir)))


def turbine_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = refine.silver_clean(readings(spark, tables_dir))
    return kpis.daily_profile(refine.dedup_readings(silver))


def distinct_turbines_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.distinct_turbines_per_day(readings(spark, tables_dir))


def sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.summarize(unique_readings(spark, tables_dir, SENSOR_COLS))


def sensor_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quartiles(refine.dedup_readings(gold(spark, tables_dir)), "status")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(readings(spark, tables_dir))


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(unique_readings(spark, tables_dir, AN_COLS).select(*AN_COLS), AN_COLS, 20)


def feature_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.pair_density(unique_readings(spark, tables_dir, AN_COLS).select(*AN_COLS), AN_COLS, 10)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlations(unique_readings(spark, tables_dir, AN_COLS).select(*AN_COLS), AN_COLS)


def power_clean_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.clean_hourly_power(read_table(spark, tables_dir, "power_output"))


def forecast_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all forecast issues into a table keyed by turbine and day, and return the forecasts in force."""
    path = os.path.join(config.job_dir(spark, "forecast"), "turbine_power_prediction")
    table = KeyedTable(spark, path, "month", kpis.merge_issues)
    table.upsert(kpis.forecast_issues(read_table(spark, tables_dir, "power_forecast")))
    return kpis.forecasts_in_force(table.rows())


def power_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.efficiency(read_table(spark, tables_dir, "power_output"),
                           read_table(spark, tables_dir, "power_forecast"))


def maintenance_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_id = refine.status_report(status(spark, tables_dir))
    damaged = by_id.where(F.col("status") == "damaged").select("id")
    return kpis.maintenance_impact(power_efficiency(spark, tables_dir), damaged)


def fleet_kpi_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_tiles(spark, readings(spark, tables_dir),
                          refine.status_report(status(spark, tables_dir)),
                          power_efficiency(spark, tables_dir))


def turbine_vibration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine-days whose vibration level departs from the turbine's own history (|z| > 3)."""
    return kpis.vibration_anomalies(turbine_daily_profile(spark, tables_dir))
