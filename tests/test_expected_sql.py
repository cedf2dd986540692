"""Each job with an SQL statement of its result returns exactly those rows (DuckDB over the same tables)."""

import os

import duckdb
import pytest

from sensorlake.plans import corrections, expected_sql, health, landing, ml, quality, readings, streams, tables
from tests.compare import same_rows

JOBS = {
    "model_drift_report": health.model_drift_report,
    "model_promotion_check": health.model_promotion_check,
    "maintenance_worklist": health.maintenance_worklist,
    "power_loss_by_vibration_band": health.power_loss_by_vibration_band,
    "turbine_silences": health.turbine_silences,
    "gold_corrections_refresh": corrections.gold_corrections_refresh,
    "gold_batch_build": readings.gold_batch_build,
    "gold_for_ml_build": readings.gold_for_ml_build,
    "gold_report_select": readings.gold_report_select,
    "gold_cutoff_delete": corrections.gold_cutoff_delete,
    "reading_dedup": readings.reading_dedup,
    "status_normalize": readings.status_normalize,
    "fleet_status_kpis": readings.fleet_status_kpis,
    "turbine_daily_profile": readings.turbine_daily_profile,
    "null_profile": readings.null_profile,
    "sensor_summary": readings.sensor_summary,
    "power_clean_hourly": readings.power_clean_hourly,
    "forecast_upsert": readings.forecast_upsert,
    "power_efficiency": readings.power_efficiency,
    "maintenance_impact": readings.maintenance_impact,
    "fleet_kpi_tiles": readings.fleet_kpi_tiles,
    "update_where": corrections.update_where,
    "merge_corrections": corrections.merge_corrections,
    "snapshot_as_of": corrections.snapshot_as_of,
    "change_feed": corrections.change_feed,
    "expectations_metrics": quality.expectations_metrics,
    "expectations_alerts": quality.expectations_alerts,
    "train_test_split": ml.train_test_split,
    "training_row_cap": ml.training_row_cap,
    "ml_group_kfold": ml.ml_group_kfold,
    "ml_index_label": ml.ml_index_label,
    "ml_class_metrics": ml.ml_class_metrics,
    "ml_weighted_f1": ml.ml_weighted_f1,
    "ml_best_run": ml.ml_best_run,
    "landing_line_dedup": landing.landing_line_dedup,
    "feature_correlation": readings.feature_correlation,
    "silver_refine_stream": streams.silver_refine_stream,
    "gold_label_stream": streams.gold_label_stream,
    "sized_write": tables.sized_write,
    "corrections_stream_apply": streams.corrections_stream_apply,
    "clone_table": corrections.clone_table,
    "feature_histogram": readings.feature_histogram,
    "expectations_apply": quality.expectations_apply,
    "stream_quality_metrics": streams.stream_quality_metrics,
    "sample_rows": ml.sample_rows,
    "ml_assemble_scale": ml.ml_assemble_scale,
    "ml_one_hot": ml.ml_one_hot,
    "ml_auroc": ml.ml_auroc,
    "vectorized_udf_scoring": ml.vectorized_udf_scoring,
    "turbine_vibration_anomalies": readings.turbine_vibration_anomalies,
    "dashboard_tables_setup": tables.dashboard_tables_setup,
    "ml_tfidf": tables.ml_tfidf,
}

TABLES = ["sensor_readings", "sensor_landing", "turbine_status", "power_output", "power_forecast",
          "sensor_corrections", "model_runs", "documents", "status_forecasts"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(expected_sql.EXPECTED_SQL))
def test_job_matches_expected_sql(spark, sf001, name):
    con = duck(sf001)
    ok, why = same_rows(JOBS[name](spark, sf001), con.sql(expected_sql.EXPECTED_SQL[name]))
    assert ok, why


def test_every_statement_has_a_job():
    assert set(expected_sql.EXPECTED_SQL) == set(JOBS)
