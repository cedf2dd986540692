"""Model jobs: splits, features, rule metrics, training, run tracking and scoring."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions.columns import AN_COLS, LABELS, rule_forecast, vibration_score
from sensorlake.ml import energy, features, metrics, rules, runs, score, screening, train
from sensorlake.operators import kpis, refine
from sensorlake.plans.readings import gold_for_ml, unique_readings, write_table
from sensorlake.sources import fs
from sensorlake.sources.tables import read_table, stream_table

#: Seed of the exploration sample.
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01
#: Name of the SQL function that applies the chosen model.
FORECAST_FUNCTION = "turbine_status_forecast"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def experiment_dir(spark: SparkSession, tables_dir: str) -> str:
    """Runs and models of the classifier trained on one tables folder."""
    key = hashlib.md5(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    return config.shared_dir(spark, "experiments", key)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_split(gold_for_ml(spark, tables_dir)).select("reading_id", "split")


def training_row_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.cap_rows(gold_for_ml(spark, tables_dir), 1000).select("reading_id", "ID", "status")


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.sample_rows(unique_readings(spark, tables_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def ml_assemble_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.scaled_features(gold_for_ml(spark, tables_dir))


def ml_index_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_index(gold_for_ml(spark, tables_dir))


def ml_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.one_hot(features.label_index(gold_for_ml(spark, tables_dir)))


def ml_group_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.group_kfold(gold_for_ml(spark, tables_dir), "ID", 2)


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_for_ml(spark, tables_dir)
    s = vibration_score()
    return g.select("status", s.alias("score"), rule_forecast(s, rules.RULE_THRESHOLD).alias("predicted"))


def ml_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.class_metrics(_rule_scored(spark, tables_dir), "status", "predicted", LABELS)


def ml_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weighted_summary(ml_class_metrics(spark, tables_dir)).select("rows", "accuracy", "weighted_f1")


def ml_auroc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.auroc(_rule_scored(spark, tables_dir), "score", F.col("status") == "damaged")


def ml_best_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.best_run(read_table(spark, tables_dir, "model_runs"))


def vectorized_udf_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule as a pandas UDF registered for SQL, applied to every reading."""
    name = rules.register_rule(spark)
    r = unique_readings(spark, tables_dir, AN_COLS).selectExpr("reading_id", f"{rules.rule_sql_call(name)} AS r")
    return r.select("reading_id", "r.score", "r.status_forecast")


# --- trained models --------------------------------------------------------------

def _damaged_index(prep: train.Prepared) -> int:
    return list(prep.feature_model.stages[2].labels).index("damaged")


def _auroc_of(model, prep: train.Prepared) -> float | None:
    pred = model.transform(prep.test)
    prob = vector_to_array(F.col("probability"))[_damaged_index(prep)]
    row = metrics.auroc(pred.select(prob.alias("p"), "status"), "p", F.col("status") == "damaged").first()
    return row["auroc"]


def status_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate the depth, refit, evaluate on the holdout, save the model and record a run."""
    prep = train.prepare(gold_for_ml(spark, tables_dir))
    start = _now()
    model, depth = train.train_gbt_cv(prep)
    m = train.evaluate(model, prep.test)
    auc = _auroc_of(model, prep)
    exp = experiment_dir(spark, tables_dir)
    run_id = runs.new_run_id()
    path = os.path.join(exp, "models", run_id)
    train.full_model(prep, model).save(path)
    runs.record_runs(spark, os.path.join(exp, "training_runs"), [{
        "run_id": run_id, "experiment_id": "status_model_training", "status": "FINISHED", "start_time": start,
        "end_time": _now(), "tags": dict([runs.MODEL_TAG]),
        "metrics": {"f1": m["f1"], "precision": m["weightedPrecision"], "recall": m["weightedRecall"],
                    **({"AUROC": auc} if auc is not None else {})},
        "params": {"maxDepth": depth, "maxIter": train.BOOSTING_ROUNDS}, "model_path": path}])
    counts = (prep.train.count(), prep.test.count())
    prep.release()
    return spark.createDataFrame([(counts[0], counts[1], depth, m["f1"], m["accuracy"])],
                                 "train_rows bigint, test_rows bigint, best_max_depth int, test_f1 double, "
                                 "test_accuracy double")


def evaluate_runs(spark: SparkSession, tables_dir: str, depths: list[int] = train.DEPTH_GRID) -> DataFrame:
    """Fit one GBT per depth on train rows, score the holdout, save each model and record each run."""
    prep = train.prepare(gold_for_ml(spark, tables_dir))
    exp = experiment_dir(spark, tables_dir)
    experiment_id = uuid.uuid4().hex
    records, out = [], []
    for depth in depths:
        start = _now()
        model = train.gbt(depth).fit(prep.train)
        m = train.evaluate(model, prep.test)
        auc = _auroc_of(model, prep)
        run_id = runs.new_run_id()
        path = os.path.join(exp, "models", run_id)
        train.full_model(prep, model).save(path)
        records.append({"run_id": run_id, "experiment_id": experiment_id, "status": "FINISHED",
                        "start_time": start, "end_time": _now(), "tags": dict([runs.MODEL_TAG]),
                        "metrics": {"f1": m["f1"], "precision": m["weightedPrecision"],
                                    "recall": m["weightedRecall"], **({"AUROC": auc} if auc is not None else {})},
                        "params": {"maxDepth": depth, "maxIter": train.BOOSTING_ROUNDS}, "model_path": path})
        out.append((run_id, depth, "FINISHED", m["f1"], m["weightedPrecision"], m["weightedRecall"], auc))
    runs.record_runs(spark, os.path.join(exp, "runs"), records)
    prep.release()
    return spark.createDataFrame(out, "run_id string, max_depth int, status string, f1 double, precision double, "
                                      "recall double, auroc double")


def ml_evaluate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_runs(spark, tables_dir)


def chosen_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Model path of the best run recorded by the depth-grid evaluation (run first when none is recorded)."""
    runs_path = os.path.join(experiment_dir(spark, tables_dir), "runs")
    if not fs.exists(spark, runs_path):
        evaluate_runs(spark, tables_dir)
    best = runs.best_run(spark.read.parquet(runs_path)).first()
    if best is None:
        raise RuntimeError("no finished turbine classifier run with a positive F1")
    return best["model_path"]


def best_run_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the training table with the saved model of the best run (label text)."""
    model = score.load(chosen_model_path(spark, tables_dir))
    g = gold_for_ml(spark, tables_dir)
    return score.score(model, g).select("reading_id", "ID", "status", "status_forecast")


def sql_forecast_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the chosen model as a SQL function and call it on every training row."""
    ens = score.TreeEnsemble(spark, chosen_model_path(spark, tables_dir))
    score.register_sql_function(spark, FORECAST_FUNCTION, ens)
    view = f"turbine_gold_for_ml_{uuid.uuid4().hex[:8]}"
    gold_for_ml(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT *, {FORECAST_FUNCTION}(struct({', '.join(AN_COLS)})) AS status_forecast FROM {view}")


def stream_forecast_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score silver readings as a stream with the chosen model, appending forecasts to a table."""
    from sensorlake.streaming import scoring

    ens = score.TreeEnsemble(spark, chosen_model_path(spark, tables_dir))
    root = config.job_dir(spark, "stream_scoring")
    silver = refine.silver_clean(stream_table(spark, tables_dir, "sensor_readings"))
    return scoring.run_scoring_stream(spark, silver, ens, os.path.join(root, "forecasts"),
                                      os.path.join(root, "_checkpoint"))


def turbine_fault_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's label beside the forecast of a model fitted on other turbines."""
    root = config.job_dir(spark, "turbine_screening")
    silver = refine.silver_clean(unique_readings(spark, tables_dir, ["ID", "_rescued_data", *AN_COLS]))
    turbines = write_table(screening.turbine_vibration(silver), os.path.join(root, "turbines"))
    labels = refine.status_report(read_table(spark, tables_dir, "turbine_status"))
    return screening.screen(turbines, labels, os.path.join(root, "models"))


def power_prediction_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn daily energy from each turbine's past, and write the predictions for the latest quarter of days."""
    root = config.job_dir(spark, "power_prediction")
    days = energy.turbine_days(kpis.clean_hourly_power(read_table(spark, tables_dir, "power_output")))
    silver = refine.silver_clean(unique_readings(spark, tables_dir, ["ID", "TIMESTAMP", "_rescued_data", *AN_COLS]))
    labels = refine.status_report(read_table(spark, tables_dir, "turbine_status"))
    known = write_table(energy.known_before(days, silver, labels), os.path.join(root, "turbine_days"))
    return write_table(energy.predict_latest(known, os.path.join(root, "model")), os.path.join(root, "turbine_power_prediction"))


def ml_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = train.prepare(gold_for_ml(spark, tables_dir))
    model = train.train_random_forest(prep)
    m = train.evaluate(model, prep.test)
    model.save(os.path.join(config.job_dir(spark, "random_forest"), "model"))
    counts = (prep.train.count(), prep.test.count())
    prep.release()
    return spark.createDataFrame([(counts[0], counts[1], m["f1"], m["accuracy"])],
                                 "train_rows bigint, test_rows bigint, test_f1 double, test_accuracy double")


def ml_sampled_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = train.prepare(gold_for_ml(spark, tables_dir))
    configs = train.sample_configs(8)
    scores, best = train.sampled_search(prep, configs)
    d, i = configs[best]
    model = train.gbt(d, i, train.SEARCH_MIN_INSTANCES).fit(prep.train)
    test_f1 = train.evaluate(model, prep.test)["f1"]
    prep.release()
    rows = [(k + 1, configs[k][0], configs[k][1], scores[k], k == best, test_f1 if k == best else None)
            for k in range(len(configs))]
    return spark.createDataFrame(rows, "trial int, max_depth int, max_iter int, cv_f1 double, best boolean, "
                                       "test_f1 double")


def fleet_forecast_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet figures per predicted label of the chosen model over the training table."""
    model = score.load(chosen_model_path(spark, tables_dir))
    scored = score.score(model, gold_for_ml(spark, tables_dir)).select(
        "reading_id", "ID", "SPEED", *AN_COLS, "status_forecast")
    return kpis.fleet_kpis(scored, "status_forecast")
