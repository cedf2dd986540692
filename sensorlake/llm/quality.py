"""Quality scores for texts, learnt from trusted good examples and unlabelled web text.

Positive-unlabelled learning: no text need be marked bad.  The share of good texts (the class
prior) is estimated from where good examples and all texts score high.  With it, the risk on
bad texts follows from the unlabelled text minus the good examples.  That difference can't be negative for a sound model, so learning stops where
it would become so.  The model is a logistic one over surface features of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage

SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
FEATURES = len(SIGNS) + 9
#: Weight of the squared coefficients; keeps the solution finite when classes separate.
RIDGE = 1e-4
MAX_STEPS = 25
#: Class prior of the first model, which only ranks texts.  It must be no higher than the true one.
LOW_PRIOR = 0.05
#: Margins are counted in bins of this many to one, from -RANGE to RANGE.
BINS, RANGE = 100, 20


def features(text: str) -> np.ndarray:
    """A constant, shares of character kinds and signs, and measures of repetition."""
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    size, n = max(len(data), 1), max(len(words), 1)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.concatenate([
        count[list(SIGNS)] / n,
        [count[65:91].sum() / size, count[48:58].sum() / size, count[128:].sum() / size],
        [sum(map(bytes.__eq__, words, words[1:])) / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines)],
    ])
    return np.concatenate([[1.0], np.log1p(20 * shares), [np.log1p(len(data)), len(data) / n / 10]])


def with_features(docs: DataFrame, name: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return pd.Series([features(t or "") for t in text])

    return docs.withColumn(name, measured("text"))


@dataclass
class Model:
    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, text: str) -> Column:
        """Probability that the text in a column is good."""
        weights, mean, scale = self.weights, self.mean, self.scale

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            x = (np.reshape([features(t or "") for t in texts], (-1, FEATURES)) - mean) / scale
            return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -500, 500))))

        return scored(F.col(text))


def _totals(rows: DataFrame, measure, size: int) -> np.ndarray:
    """Sum over all rows of a vector that ``measure(features, trusted)`` gives for each batch."""

    def batches(frames):
        total = np.zeros(size)
        for frame in frames:
            if len(frame):
                total += measure(np.vstack(frame["x"]), frame["trusted"].to_numpy(bool))
        yield pd.DataFrame({"at": np.arange(size), "value": total})

    out = np.zeros(size)
    for row in rows.mapInPandas(batches, "at int, value double").groupBy("at").agg(F.sum("value").alias("v")).collect():
        out[row["at"]] = row["v"]
    return out


def fit(rows: DataFrame, prior: float) -> Model:
    """Learn from all ``rows``: features ``x`` and ``trusted``, true for the good examples.

    Every row counts as unlabelled text.  Each Newton step sums its gradient and curvature over
    the cluster.  Without good examples or rows the model gives every text the prior.
    """
    d = FEATURES

    def moments(x, trusted):
        return np.concatenate([[len(x), trusted.sum()], x.sum(0), (x * x).sum(0)])

    sums = _totals(rows, moments, 2 + 2 * d)
    n, good = sums[:2]
    weights = np.zeros(d)
    weights[0] = np.log(prior / (1 - prior))
    mean = sums[2:2 + d] / max(n, 1)
    scale = np.sqrt(np.maximum(sums[2 + d:] / max(n, 1) - mean ** 2, 0))
    mean, scale = np.where(scale > 1e-9, mean, 0), np.where(scale > 1e-9, scale, 1)
    if not good:
        return Model(weights * (np.arange(d) == 0), mean, scale, prior)

    def risk(x, trusted, w):
        x = (x - mean) / scale
        margin = x @ w
        p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        as_bad = np.logaddexp(0, margin)
        curvature = (x * (p * (1 - p))[:, None]).T @ x
        return np.concatenate([[as_bad.sum(), as_bad[trusted].sum(), np.logaddexp(0, -margin[trusted]).sum()],
                               x.T @ p, x[trusted].sum(0), curvature.ravel()])

    best, before = np.inf, weights
    for _ in range(MAX_STEPS):
        sums = _totals(rows, lambda x, trusted, w=weights: risk(x, trusted, w), 3 + 2 * d + d * d)
        bad_risk = sums[0] / n - prior * sums[1] / good
        total = prior * sums[2] / good + bad_risk + RIDGE * weights @ weights
        if bad_risk < 0 or total > best + 1e-12:
            if np.abs(weights - before).max() < 1e-3:
                weights = before
                break
            weights = (weights + before) / 2
            continue
        gradient = sums[3:3 + d] / n - prior * sums[3 + d:3 + 2 * d] / good + 2 * RIDGE * weights
        curvature = sums[3 + 2 * d:].reshape(d, d) / n + 2 * RIDGE * np.eye(d)
        step = np.linalg.solve(curvature, gradient)
        done, best, before = best - total < 1e-5, total, weights
        if done:
            break
        weights = weights - step
    else:
        weights = before
    return Model(weights, mean, scale, prior)


def class_prior(rows: DataFrame) -> float:
    """Estimated share of good texts in ``rows`` (as for ``fit``), of which none need be known as bad.

    A model of one half of the rows ranks the other half.  The higher a text ranks, the less likely it is bad,
    so above the best threshold the share of all texts over that of the good examples is the prior.  The threshold
    weighs purity against the chance error of few rows.  One half without good examples.
    """
    half = F.pmod(F.xxhash64("x"), F.lit(2))
    model, size = fit(rows.where(half == 0), LOW_PRIOR), 2 * RANGE * BINS + 1

    def ranks(x, trusted):
        margin = np.clip((x - model.mean) / model.scale @ model.weights, -RANGE, RANGE)
        at = np.round((margin + RANGE) * BINS).astype(int)
        return np.concatenate([np.bincount(at, minlength=size), np.bincount(at[trusted], minlength=size)])

    every, good = np.reshape(_totals(rows.where(half == 1), ranks, 2 * size), (2, -1))[:, ::-1].cumsum(1)
    if not good[-1]:
        return 0.5
    chance = np.sqrt(np.log(40) / 2 / every[-1]) + np.sqrt(np.log(40) / 2 / good[-1])
    every, good = every / every[-1], good / good[-1]
    every, good = every[good > 0], good[good > 0]
    best = np.argmin((every + chance) / good)
    return float(np.clip(every[best] / good[best], 0.01, 0.99))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good).

    Documents labelled good are the trusted examples; all others, those labelled bad too, are unlabelled text.
    Labels of unknown documents don't count.  Without good examples every text gets a score of one half.
    """
    measured = stage(with_features(docs.select("doc_id", "text"), "x").select("doc_id", "x"), "features")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    rows = stage(measured.join(good, "doc_id", "left").select("x", F.coalesce("good", F.lit(False)).alias("trusted")), "labelled")
    return fit(rows, class_prior(rows))


def with_score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the model's probability that each whole text is good; a null text counts as empty."""
    return docs.withColumn(name, model.score("text"))
