"""Predict what each turbine produces in a day from what was known the day before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS, square_sum_and_count

#: Days of average energy that a turbine's own history is diluted with, so that a few odd days don't rule a prediction.
PRIOR_DAYS = 5
#: Penalty on the coefficients as a share of the energy's standard deviation; few training days then stay near the average.
REGULARISATION = 0.1
FEATURES = ["damaged", "healthy", "usual_energy", "vibration"]


def turbine_days(hourly: DataFrame) -> DataFrame:
    """id, day and energy of each turbine-day, from one value per turbine and hour.  Hours without a time belong to no day."""
    return hourly.where(F.col("ts").isNotNull()).groupBy("id", F.to_date("ts").alias("day")).agg(F.sum("energy").alias("energy"))


def known_before(days: DataFrame, silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Turbine-days with the turbine's label and with its energy and vibration on earlier days only.

    ``past_days`` and ``past_energy`` count and add up the earlier turbine-days; ``vibration`` is the root mean square
    of all earlier readings, null where there are none.
    """
    squares, n = square_sum_and_count(AN_COLS)
    shaken = silver.where(F.col("ID").isNotNull() & F.col("TIMESTAMP").isNotNull()) \
        .groupBy(F.col("ID").alias("id"), F.to_date("TIMESTAMP").alias("day")).agg(F.sum(squares).alias("squares"), F.sum(n).alias("n"))
    # One row per turbine and day on both sides, so a turbine's window holds its days and not its readings.
    both = days.unionByName(shaken, allowMissingColumns=True)
    before = Window.partitionBy("id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    past = both.select("id", "day", "energy", F.count("energy").over(before).alias("past_days"),
                       F.coalesce(F.sum("energy").over(before), F.lit(0.0)).alias("past_energy"),
                       F.sqrt(F.try_divide(F.sum("squares").over(before), F.sum("n").over(before))).alias("vibration"))
    return past.where(F.col("energy").isNotNull()).join(labels.select("id", "status"), "id", "left") \
        .select("*", *[F.coalesce(F.col("status") == s, F.lit(False)).cast("double").alias(s) for s in ("damaged", "healthy")])


def first_test_day(days: DataFrame):
    """The first of the latest quarter of all days (one day at least); None with fewer than two days."""
    dates = days.select("day").distinct()
    n = dates.count()
    return None if n < 2 else dates.orderBy(F.desc("day")).limit(max(1, n // 4)).agg(F.min("day")).first()[0]


def predict_latest(known: DataFrame, model_path: str) -> DataFrame:
    """id, day, actual_energy and predicted_energy of the latest quarter of days.

    ``known`` comes from :func:`known_before` and is read several times, so store it first.  The model learns from the days
    before and is saved at ``model_path``.  Turbines without a past count as average.  Fewer than two days give no rows
    and no model.
    """
    start = first_test_day(known)
    if start is None:
        return known.limit(0).select("id", "day", F.col("energy").alias("actual_energy"), F.col("energy").alias("predicted_energy"))
    earlier = F.col("day") < F.lit(start)
    usual = known.where(earlier).agg(F.avg("energy").alias("energy"), F.avg("vibration").alias("vibration"),
                                     F.coalesce(F.stddev("energy"), F.lit(0.0)).alias("spread"),
                                     F.min("energy").alias("least"), F.max("energy").alias("most")).first()
    rows = known.withColumn("usual_energy", (F.col("past_energy") + PRIOR_DAYS * usual["energy"]) / (F.col("past_days") + PRIOR_DAYS)) \
        .withColumn("vibration", F.coalesce("vibration", F.lit(usual["vibration"] or 0.0)))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LinearRegression(labelCol="energy", regParam=REGULARISATION * usual["spread"],
                                              predictionCol="predicted_energy")]).fit(rows.where(earlier))
    model.save(model_path)
    # A line fitted to few days leads far off for turbines unlike those seen; no day is expected outside the range so far.
    within = F.greatest(F.least("predicted_energy", F.lit(usual["most"])), F.lit(usual["least"]))
    return model.transform(rows.where(~earlier)).select("id", "day", F.col("energy").alias("actual_energy"), within.alias("predicted_energy"))
