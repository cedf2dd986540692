"""Turbines judged as a whole: on the given tables and on small made-up fleets."""

from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS
from sensorlake.ml import screening
from sensorlake.plans import ml


def fleet(spark, n):
    """A made-up fleet: every third turbine is damaged and vibrates three times as hard; the last has no channel."""
    level = F.when(F.col("ID") % 3 == 0, 3.0).otherwise(1.0) * (1 + F.col("k") % 4)
    return spark.range(n).withColumnRenamed("id", "ID").withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(7)))) \
        .select("ID", *[F.when((F.col("ID") != n - 1) & ((F.col("ID") != 4) | F.lit(c != "AN3")), level).alias(c) for c in AN_COLS])


def test_own_label_never_changes_a_forecast(spark, tmp_path):
    turbines = screening.turbine_vibration(fleet(spark, 60))
    status = F.when(F.col("id") % 3 == 0, "damaged").otherwise("healthy")
    labels = spark.range(50).withColumn("status", status)
    got = {r["ID"]: r for r in screening.screen(turbines, labels, str(tmp_path / "a")).collect()}
    assert len(got) == 60 and got[59]["status_forecast"] is None and {r["readings"] for r in got.values()} == {8}
    assert all(r["status_forecast"] == ("damaged" if i % 3 == 0 else "healthy") for i, r in got.items() if i < 59)
    fold = [i for i, r in got.items() if r["fold"] == 0]
    wrong = labels.withColumn("status", F.when(F.col("id").isin(fold), "healthy").otherwise(F.col("status")))
    again = {r["ID"]: r["status_forecast"] for r in screening.screen(turbines, wrong, str(tmp_path / "b")).collect()}
    assert all(again[i] == got[i]["status_forecast"] for i in fold)
    assert all(again[i] is None for i in got if i not in fold)


def test_forecasts_agree_with_labels(spark, sf001):
    rows = ml.turbine_fault_screening(spark, sf001).collect()
    known = [r for r in rows if r["status"] is not None]
    assert len({r["ID"] for r in rows}) == len(rows) and all(r["status_forecast"] for r in rows)
    assert sum(r["status"] == r["status_forecast"] for r in known) >= 0.9 * len(known)
