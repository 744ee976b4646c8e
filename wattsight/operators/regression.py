"""Ridge regression fitted from distributed sufficient statistics.

The model minimises ``(1/2m) * SSE + (reg/2) * ||w||^2`` over standardised features
(centred and scaled to unit sample stddev on the training rows), with an unpenalised
intercept. Two aggregate passes over the training rows give the feature means and the
centred cross-product matrix; the ``(k+1) x (k+1)`` system is solved on the driver.
Nothing but ``O(k^2)`` numbers leaves the executors, and predictions are a plain column
expression, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class RidgeModel:
    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float | None
    reg: float

    def predict(self) -> Column:
        expr = F.lit(self.intercept).cast("double")
        for name, mu, sd, w in zip(self.features, self.means, self.scales, self.coefficients):
            if sd > 0 and w != 0:
                expr = expr + F.lit(w) * ((F.col(name) - F.lit(mu)) / F.lit(sd))
        return expr

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RidgeModel":
        return cls(**json.loads(text))


def fit_ridge(train: DataFrame, features: list[str], label: str, reg: float = 0.01) -> RidgeModel:
    """Fit on ``train`` (rows with NULLs in features or label must be removed beforehand).

    Without rows there is nothing to learn, and the model predicts NULL.
    """
    k = len(features)
    first = train.agg(F.count(F.lit(1)).alias("m"), F.avg(label).alias("ybar"),
                      *[F.avg(c).alias(f"mu{i}") for i, c in enumerate(features)]).collect()[0]
    m = int(first["m"])
    if m == 0:
        return RidgeModel(features, [0.0] * k, [0.0] * k, [0.0] * k, None, reg)
    mu = [float(first[f"mu{i}"]) for i in range(k)]
    ybar = float(first["ybar"])
    centred = [F.col(c) - F.lit(mu[i]) for i, c in enumerate(features)]
    yc = F.col(label) - F.lit(ybar)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}"))
        sums.append(F.sum(centred[i] * yc).alias(f"y{i}"))
    second = train.agg(*sums).collect()[0]
    cxx = np.zeros((k, k))
    cxy = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            cxx[i, j] = cxx[j, i] = float(second[f"c{i}_{j}"])
        cxy[i] = float(second[f"y{i}"])
    var = np.diag(cxx) / max(m - 1, 1)
    sd = np.sqrt(np.maximum(var, 0.0))
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    zz = cxx * np.outer(inv, inv) / m
    zy = cxy * inv / m
    w = np.linalg.solve(zz + reg * np.eye(k), zy)
    w = np.where(sd > 0, w, 0.0)
    return RidgeModel(features, mu, [float(s) for s in sd], [float(x) for x in w], ybar, reg)


def regression_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, RMSE, MAE and R^2 (against the mean of the scored rows)."""
    err = F.col(label) - F.col(prediction)
    stats = pred.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("_mse"),
                     F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
                     F.avg(label).alias("_ybar"), F.sum(F.col(label) * F.col(label)).alias("_syy"))
    sst = F.col("_syy") - F.col("rows") * F.col("_ybar") * F.col("_ybar")
    return stats.select("rows", F.sqrt("_mse").alias("rmse"), "mae",
                        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(sst != 0, sst))).alias("r2"))
