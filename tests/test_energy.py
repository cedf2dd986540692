"""Energy predictions: they know the past only, and tell damaged from healthy turbines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS
from sensorlake.ml import energy
from sensorlake.plans import ml, readings

START = dt.date(2024, 1, 1)


def made_up_days(spark, n_days=12, turbines=9, late=0.0):
    """A made-up fleet: every third turbine is damaged and yields half; ``late`` is added on the last two days."""
    rows = [(i, START + dt.timedelta(d), (50.0 if i % 3 == 0 else 100.0) + (i * 7 + d * 5) % 11 + (late if d >= n_days - 2 else 0.0))
            for i in range(turbines) for d in range(n_days) if i != 4 or d == n_days - 3]
    return spark.createDataFrame(rows, "id long, day date, energy double")


def known(spark, days):
    silver = spark.range(9).selectExpr("id AS ID", "timestamp_ntz'2024-01-03 05:00:00' AS TIMESTAMP", *[f"double(id) AS {c}" for c in AN_COLS])
    labels = spark.range(8).select("id", F.when(F.col("id") % 3 == 0, "damaged").otherwise("healthy").alias("status"))
    return energy.known_before(days, silver, labels)


def test_history_holds_earlier_days_only(spark):
    days = made_up_days(spark)
    energies = {(r["id"], r["day"]): r["energy"] for r in days.collect()}
    got = known(spark, days).collect()
    assert {(r["id"], r["day"]) for r in got} == set(energies) and len(got) == len(energies)
    for r in got:
        past = [e for (i, day), e in energies.items() if i == r["id"] and day < r["day"]]
        assert (r["past_days"], r["past_energy"]) == (len(past), pytest.approx(sum(past)))
        assert r["vibration"] == (pytest.approx(r["id"]) if r["day"] > dt.date(2024, 1, 3) else None)


def test_predictions_never_see_their_own_day(spark, tmp_path):
    got = energy.predict_latest(known(spark, made_up_days(spark)), str(tmp_path / "a")).collect()
    # 12 days, so the last 3 are predicted; turbine 4 first reports on one of these.
    assert {r["day"] for r in got} == {START + dt.timedelta(d) for d in (9, 10, 11)} and len(got) == 8 * 3 + 1
    assert all(r["predicted_energy"] < 75 if r["id"] % 3 == 0 else r["predicted_energy"] > 75 for r in got if r["id"] != 4)
    changed = energy.predict_latest(known(spark, made_up_days(spark, late=1e6)), str(tmp_path / "b")).collect()
    before = {(r["id"], r["day"]): r["predicted_energy"] for r in got if r["day"] <= START + dt.timedelta(10)}
    after = {(r["id"], r["day"]): r["predicted_energy"] for r in changed if r["day"] <= START + dt.timedelta(10)}
    assert after == pytest.approx(before)


def test_few_days_and_missing_values(spark, tmp_path):
    assert energy.predict_latest(known(spark, made_up_days(spark, n_days=1)), str(tmp_path / "a")).count() == 0
    odd = spark.createDataFrame([(None, START, 5.0), (1, START + dt.timedelta(1), 7.0)], "id long, day date, energy double")
    got = energy.predict_latest(known(spark, odd), str(tmp_path / "b")).collect()
    assert [(r["id"], r["actual_energy"], r["predicted_energy"]) for r in got] == [(1, 7.0, pytest.approx(5.0))]


def test_predictions_are_no_worse_than_the_average_of_earlier_days(spark, sf001):
    got = ml.power_prediction_training(spark, sf001).toPandas()
    assert len(got) and not got["predicted_energy"].isna().any() and not got.duplicated(["id", "day"]).any()
    days = energy.turbine_days(readings.power_clean_hourly(spark, sf001)).toPandas()
    average = days[days["day"] < got["day"].min()]["energy"].mean()
    error, plain = ((got["actual_energy"] - guess).abs().mean() for guess in (got["predicted_energy"], average))
    assert error <= 1.02 * plain
