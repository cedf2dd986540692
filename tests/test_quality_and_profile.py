"""Expectations, profiles and label handling on small made-up rows, checked by brute force."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import profile, quality, refine


def test_expectations_split_is_complete_and_nulls_fail(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (2, "y"), (None, None)], "k bigint, r string")
    rules = [quality.Rule("has_k", F.col("k").isNotNull(), "drop"),
             quality.Rule("clean", F.col("r") == "y", "warn")]
    checked = quality.expect(df, rules)
    got = sorted(((r["k"], tuple(r["failed_rules"]), r["kept"]) for r in checked.collect()), key=str)
    assert got == sorted([(1, ("clean",), True), (None, ("has_k", "clean"), False), (2, (), True),
                          (None, ("has_k", "clean"), False)], key=str)
    kept, bad = quality.split_kept(checked)
    assert kept.count() + bad.count() == df.count()
    m = {r["rule"]: (r["passed"], r["failed"]) for r in quality.quality_metrics(df, rules, "t").collect()}
    assert m == {"has_k": (2, 2), "clean": (1, 3)}


def test_histogram_and_correlation_on_constant_and_varied_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (4.0, 5.0, None), (None, 5.0, 8.0)],
                               "x double, c double, y double")
    h = {(r["sensor"], r["bin"]): (r["lower"], r["upper"], r["count"])
         for r in profile.histogram(df, ["x", "c"], 3).collect()}
    assert h[("c", 1)] == (5.0, 5.0, 4)
    assert h[("x", 1)] == (1.0, 2.0, 1) and h[("x", 2)] == (2.0, 3.0, 1) and h[("x", 3)] == (3.0, 4.0, 1)
    corr = {(r["sensor_x"], r["sensor_y"]): (r["n"], r["correlation"])
            for r in profile.correlations(df, ["x", "c", "y"]).collect()}
    assert corr[("x", "c")] == (3, None)
    assert corr[("x", "y")][0] == 2 and corr[("x", "y")][1] == pytest.approx(1.0)


def test_summary_matches_brute_force(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "a double")
    r = profile.summarize(df, ["a"]).first()
    s = sorted(values)

    def q(p):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert r["count"] == 8 and r["mean"] == pytest.approx(statistics.mean(values))
    assert r["stddev"] == pytest.approx(statistics.stdev(values))
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q(0.25), q(0.5), q(0.75)))


def test_labels_normalised_and_conflicts_fail(spark):
    status = spark.createDataFrame([(1, " Damaged"), (1, "damaged"), (2, "HEALTHY "), (3, None), (4, "broken")],
                                   "id bigint, status string")
    labels = {r["id"]: r["status"] for r in refine.labels_one_per_id(status).collect()}
    assert labels == {1: "damaged", 2: "healthy"}
    readings = spark.createDataFrame([(1,), (2,), (3,), (5,), (None,)], "ID bigint")
    joined = refine.attach_status(readings, refine.labels_one_per_id(status))
    assert joined.count() == 5
    bad = spark.createDataFrame([(7, "damaged"), (7, "Healthy")], "id bigint, status string")
    with pytest.raises(Exception):
        refine.attach_status(readings, refine.labels_one_per_id(bad)).collect()


def test_exact_quantiles_across_range_partitions(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    data = {"a": rng.integers(0, 50, 3000).astype(float), "b": rng.normal(size=1500), "c": np.array([4.0])}
    rows = [(k, float(v)) for k, vals in data.items() for v in vals]
    long = spark.createDataFrame(rows, "sensor string, v double")
    got = {r["sensor"]: (r["q0"], r["q1"], r["q2"])
           for r in profile.exact_quantiles(long, [0.25, 0.5, 0.75], partitions=5).collect()}
    for k, vals in data.items():
        assert got[k] == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))
