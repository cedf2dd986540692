"""Judge whole turbines with fault classifiers that never saw them."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS
from sensorlake.ml import features

FOLDS = 2
#: Keeps the coefficients finite where the labels can be separated without error.
REGULARISATION = 0.01


def turbine_vibration(silver: DataFrame) -> DataFrame:
    """One row per turbine: ID, its readings, and mean and root mean square of each vibration channel."""
    means = [F.avg(c).alias(f"{c}_mean") for c in AN_COLS]
    return silver.groupBy("ID").agg(F.count(F.lit(1)).alias("readings"), *means,
                                    *[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(f"{c}_rms") for c in AN_COLS])


def screen(turbines: DataFrame, labels: DataFrame, models_dir: str) -> DataFrame:
    """ID, readings, status, fold and status_forecast of each turbine.

    ``turbines`` comes from :func:`turbine_vibration` and is read several times, so store it first.  ``labels``
    has one row per id; a null status counts as no label.  Each fold is judged by a model of the labelled turbines in
    the other one, saved under ``models_dir``.  A channel that a turbine lacks counts as average.  Turbines without
    any channel get no forecast, nor does a fold for which the other one lacks healthy or damaged turbines.
    """
    values = [c for c in turbines.columns if c not in ("ID", "readings")]
    known = turbines.join(labels.select(F.col("id").alias("ID"), "status"), "ID", "left") \
        .withColumn("fold", features.group_fold("ID", FOLDS)) \
        .withColumn("label", (F.col("status") == "damaged").cast("double"))
    measured = F.coalesce(*values).isNotNull()
    judged = []
    for fold in range(FOLDS):
        others = known.where((F.col("fold") != fold) & F.col("label").isNotNull() & measured)
        own = known.where(F.col("fold") == fold)
        seen = others.agg(F.min("label").alias("low"), F.max("label").alias("high"), *[F.count(c).alias(c) for c in values]).first()
        forecast = F.lit(None).cast("string")
        if seen["low"] != seen["high"]:
            used = [c for c in values if seen[c]]
            filled = [f"{c}_filled" for c in used]
            model = Pipeline(stages=[Imputer(inputCols=used, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
                                     LogisticRegression(regParam=REGULARISATION)]).fit(others)
            model.save(os.path.join(models_dir, f"fold_{fold}"))
            own = model.transform(own)
            forecast = F.when(measured, F.when(F.col("prediction") == 1, "damaged").otherwise("healthy"))
        judged.append(own.select("ID", "readings", "status", "fold", forecast.alias("status_forecast")))
    return judged[0].unionByName(judged[1])
