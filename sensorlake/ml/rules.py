"""The fixed vibration rule, as JVM columns and as a batch-at-a-time (pandas) function."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.columns import AN_COLS, rule_forecast, vibration_score

from sensorlake import config

config.ship_by_value(__name__)

#: Vibration RMS above which the rule calls a reading damaged.
RULE_THRESHOLD = 1.0

RULE_RESULT = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("status_forecast", T.StringType())])


def rule_columns():
    """(score, status_forecast) of the rule as built-in expressions."""
    s = vibration_score()
    return s.alias("score"), rule_forecast(s, RULE_THRESHOLD).alias("status_forecast")


@F.pandas_udf(RULE_RESULT)
def vibration_rule(channels: pd.DataFrame) -> pd.DataFrame:
    """Score = RMS of the eight channels; damaged above the threshold; null if any channel is null."""
    x = channels.to_numpy(dtype=float, na_value=np.nan)
    score = np.sqrt(np.mean(x * x, axis=1))
    forecast = np.where(score > RULE_THRESHOLD, "damaged", "healthy").astype(object)
    missing = np.isnan(x).any(axis=1)
    forecast[missing] = None
    score = np.where(missing, np.nan, score)
    return pd.DataFrame({"score": pd.Series(score).where(~missing, None), "status_forecast": forecast})


def register_rule(spark: SparkSession, name: str = "vibration_rule") -> str:
    """Register the pandas rule for SQL as ``name(struct<AN3..AN10>)``."""
    spark.udf.register(name, vibration_rule)
    return name


def rule_sql_call(name: str = "vibration_rule") -> str:
    return f"{name}(struct({', '.join(AN_COLS)}))"
