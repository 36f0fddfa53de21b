"""The linear model of release year on yearly mean measures.

Examples are per year, not per track: the label is the year and the features
are the year's mean duration, tempo and loudness, unscaled.

Both fits read the examples once.  A single aggregation produces the
moment matrix E[x x'] and the vector E[y x] (x ending in a constant 1), and
every gradient-descent step is then arithmetic on that 4x4 matrix:
``mean((theta.x - y) x) = E[x x'] theta - E[y x]``.  The number of Spark jobs
therefore does not grow with the number of iterations, and only 20 numbers
come back to the driver, whatever the size of the catalogue.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.features import known_years
from cadenza.operators.stats import group_means
from cadenza.schema import MODEL_FEATURES

SEED = 15
TEST_FRACTION = 0.2


def labeled_features(df: DataFrame, label: str = "year",
                     features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One example per known year: ``label`` (double) and ``features`` (array of means)."""
    means = group_means(known_years(df, label), features, key=label)
    return means.select(F.col(label).cast("double").alias("label"),
                        F.array(*[F.col(c) for c in features]).alias("features"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def usable_examples(examples: DataFrame, n_features: int = len(MODEL_FEATURES)) -> DataFrame:
    """Examples whose label and every feature are finite and non-null."""
    ok = _finite(F.col("label"))
    for j in range(n_features):
        ok = ok & _finite(F.col("features")[j])
    return examples.where(ok)


def split_unit(key: Column, seed: int = SEED) -> Column:
    """A number in [0, 1) drawn from a hash of the seed and the key.

    It depends only on the key's value and the seed, never on other rows, their
    order or the partitioning: the first 32 bits of md5("<seed>:<key>").
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def is_test(key: Column, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """True for keys drawn into the test side (probability ``test_fraction``)."""
    return split_unit(key, seed) >= F.lit(1.0 - test_fraction)


def train_test_split(df: DataFrame, key: str, seed: int = SEED,
                     test_fraction: float = TEST_FRACTION) -> tuple[DataFrame, DataFrame]:
    """Deterministic, disjoint and complete split on a seeded hash of ``key``."""
    flag = is_test(F.col(key), seed, test_fraction)
    return df.where(~flag), df.where(flag)


def flag_test_years(examples: DataFrame, seed: int = SEED,
                    test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``is_test`` to yearly examples, drawn from the integer year and the seed."""
    return examples.withColumn("is_test", is_test(F.col("label").cast("int"), seed, test_fraction))


@dataclass
class LinearModel:
    weights: list[float]
    intercept: float
    iterations: int = 0
    trace: list[tuple[int, list[float], float]] = field(default_factory=list)

    def predict(self, features: Column) -> Column:
        """``w . x + b`` as a column expression with literal weights."""
        out = F.lit(self.intercept)
        for j, w in enumerate(self.weights):
            out = out + F.lit(w) * features[j]
        return out


def _moments(examples: DataFrame, n_features: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Example count, E[x x'] and E[y x] with x = (features..., 1), from one aggregation."""
    xs = [F.col("features")[j] for j in range(n_features)] + [F.lit(1.0)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(n_features + 1):
        for j in range(i, n_features + 1):
            aggs.append(F.avg(xs[i] * xs[j]).alias(f"m{i}_{j}"))
        aggs.append(F.avg(F.col("label") * xs[i]).alias(f"b{i}"))
    row = examples.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no usable training examples: every example was empty, null or non-finite")
    d = n_features + 1
    m = np.zeros((d, d))
    b = np.zeros(d)
    for i in range(d):
        b[i] = row[f"b{i}"]
        for j in range(i, d):
            m[i, j] = m[j, i] = row[f"m{i}_{j}"]
    return n, m, b


def fit_gd(examples: DataFrame, n_features: int = len(MODEL_FEATURES), iterations: int = 20,
           step: float = 3.33e-5, tol: float = 1e-3, initial_intercept: float = 1.0) -> LinearModel:
    """Unregularised least squares by full-batch gradient descent.

    theta = (weights..., intercept) starts at (0, ..., 0, ``initial_intercept``).
    At t = 1..iterations: theta -= (step / sqrt(t)) * mean((theta.x - y) x).
    From t = 2 on, it stops after the update once the update's norm is below
    tol * max(norm(theta), 1).  The trace keeps (t, theta, step norm) of every step.
    """
    _, m, b = _moments(examples, n_features)
    theta = np.zeros(n_features + 1)
    theta[-1] = initial_intercept
    trace = []
    t = 0
    for t in range(1, iterations + 1):
        gradient = m @ theta - b
        delta = (step / math.sqrt(t)) * gradient
        theta = theta - delta
        norm = float(np.linalg.norm(delta))
        trace.append((t, [float(v) for v in theta], norm))
        if not np.all(np.isfinite(theta)):
            raise ArithmeticError(f"gradient descent diverged at step {t}; lower the step size")
        if t >= 2 and norm < tol * max(float(np.linalg.norm(theta)), 1.0):
            break
    return LinearModel([float(v) for v in theta[:-1]], float(theta[-1]), t, trace)


def fit_normal(examples: DataFrame, n_features: int = len(MODEL_FEATURES)
               ) -> tuple[LinearModel | None, int]:
    """Exact least squares; ``(None, n)`` when fewer than n_features+1 examples or no unique optimum.

    Uses centred moments from Spark's numerically stable covariance aggregates,
    so the intercept does not make the system ill-conditioned.
    """
    xs = [F.col("features")[j] for j in range(n_features)]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("label").alias("my")]
    for i in range(n_features):
        aggs.append(F.avg(xs[i]).alias(f"mx{i}"))
        aggs.append(F.covar_pop(xs[i], F.col("label")).alias(f"cy{i}"))
        for j in range(i, n_features):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}"))
    row = examples.agg(*aggs).first()
    n = int(row["n"])
    if n < n_features + 1:
        return None, n
    cov = np.zeros((n_features, n_features))
    cy = np.zeros(n_features)
    for i in range(n_features):
        cy[i] = row[f"cy{i}"]
        for j in range(i, n_features):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    scale = np.sqrt(np.diag(cov))
    if np.any(scale == 0) or not np.all(np.isfinite(cov)):
        return None, n
    corr = cov / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-12) < n_features:
        return None, n
    w = np.linalg.solve(corr, cy / scale) / scale
    intercept = row["my"] - sum(w[i] * row[f"mx{i}"] for i in range(n_features))
    return LinearModel([float(v) for v in w], float(intercept)), n


def predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``prediction`` = w . features + intercept."""
    return examples.withColumn("prediction", model.predict(F.col("features")))


def mean_relative_error(predictions: DataFrame, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """One row: ``avg_error`` = mean |label - prediction| / prediction, and ``n``.

    The divisor is the signed prediction, so the value can be negative.  Rows
    predicting exactly 0 are left out; ``avg_error`` is null when none remain.
    """
    p = F.col(prediction)
    used = predictions.where(p != F.lit(0.0))
    return used.agg(F.avg(F.abs(F.col(label) - p) / p).alias("avg_error"),
                    F.count(F.lit(1)).alias("n"))


def model_frame(spark: SparkSession, model: LinearModel | None, names: Sequence[str],
                extra: dict | None = None) -> DataFrame:
    """A one-row DataFrame of a model's weights and intercept (null when there is no model)."""
    values = (model.weights + [model.intercept]) if model else [None] * (len(names) + 1)
    cols = [f"{n} double" for n in names] + ["intercept double"]
    row = list(values)
    for k, (v, dtype) in (extra or {}).items():
        cols.append(f"{k} {dtype}")
        row.append(v)
    return spark.createDataFrame([tuple(row)], ", ".join(cols))
