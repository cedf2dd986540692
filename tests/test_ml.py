"""Model helpers: metrics against brute force, splits, label indexing, and scoring parity."""

import os
import tempfile

import pytest
from sensorlake.ml import features
from sensorlake.plans import readings


def test_label_index_ties_go_alphabetically_and_one_hot_keeps_all(spark):
    df = spark.createDataFrame([("healthy",), ("damaged",)], "status string")
    idx = {r["status"]: r["label"] for r in features.label_index(df).collect()}
    assert idx == {"damaged": 0.0, "healthy": 1.0}
    oh = {r["status"]: r["one_hot"] for r in features.one_hot(features.label_index(df)).collect()}
    assert oh == {"damaged": [1.0, 0.0], "healthy": [0.0, 1.0]}


def test_split_and_sample_do_not_depend_on_partitioning(spark):
    a = spark.range(0, 5000).withColumnRenamed("id", "reading_id")
    b = a.repartition(7)
    s1 = {r[0]: r[1] for r in features.with_split(a).collect()}
    s2 = {r[0]: r[1] for r in features.with_split(b).collect()}
    assert s1 == s2 and 0.85 < sum(v == "train" for v in s1.values()) / 5000 < 0.95
    k1 = sorted(r[0] for r in features.sample_rows(a, 0.01, 42).collect())
    k2 = sorted(r[0] for r in features.sample_rows(b, 0.01, 42).collect())
    assert k1 == k2 and abs(len(k1) - 50) <= 4 * (5000 * 0.01 * 0.99) ** 0.5 + 1
