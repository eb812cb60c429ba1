"""Linear models fitted with Spark ML or from moment sums, and scored as column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit

from tickloom.ml.features import build_feature_vector

# L2 regularisation strength in pseudo-observations, so its effect shrinks as the data grows.
PRIOR_ROWS = 10
# Clamp log odds so that probabilities stay strictly between 0 and 1 in double precision.
MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and weights keyed by feature SQL expression."""

    training_rows: int
    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, limit: float) -> Column:
        """Return the linear predictor, clamped to ``[-limit, limit]``."""
        terms = (f"{weight!r}D * ({expr})" for expr, weight in self.weights.items())
        score_sql = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(f"greatest(least({score_sql}, {limit}), {-limit})")

    def probability(self) -> Column:
        """Return the predicted probability, treating the score as log odds."""
        return to_probability(self.score(MAX_LOG_ODDS))


def to_probability(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    clamped = greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    return 1 / (1 + exp(-clamped))


def moment_sums(array_col: str, size: int) -> Column:
    """Sum the outer products of an array column as ``moments``. Its first element must be 1."""
    rows = (
        ", ".join(
            f"sum({array_col}[{min(i, j)}] * {array_col}[{max(i, j)}])"
            for j in range(size)
        )
        for i in range(size)
    )
    return F.expr(f"array({', '.join(f'array({row})' for row in rows)}) AS moments")


def compute_lda_weights(moments: np.ndarray) -> list[float]:
    """Compute the log-odds intercept and weights using linear discriminant analysis.

    ``moments`` holds the ``moment_sums`` for classes 0 and 1. If either class is missing, fall
    back to an intercept-only model based on the smoothed class prior.
    """
    counts = moments[:, 0, 0]
    log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return [log_odds, *[0.0] * (moments.shape[1] - 1)]
    means = moments[:, 0, 1:] / counts[:, None]
    scatter = moments[:, 1:, 1:].sum(axis=0) - (counts * means.T) @ means
    covariance = (scatter + PRIOR_ROWS * np.eye(len(scatter))) / (
        counts.sum() + PRIOR_ROWS
    )
    weights = np.linalg.solve(covariance, means[1] - means[0])
    return [log_odds - float(weights @ means.mean(axis=0)), *weights.tolist()]


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression on a binary label, ignoring rows where the label is null.

    If either class is missing, the model predicts the smoothed class prior (0.5 with no rows).
    """
    train_df = _build_training_set(df, features, label)
    count, positives = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, count):
        return LinearModel(count, math.log((positives + 1) / (count - positives + 1)))
    model = LogisticRegression(regParam=PRIOR_ROWS / count, maxIter=50).fit(train_df)
    return LinearModel(
        count, model.intercept, _weights_by_input(features, model.coefficients)
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a ridge regression in one pass over the labelled rows. Predict 0 if there are none."""
    train_df = _build_training_set(df, features, label)
    count, mean, stddev = train_df.selectExpr(
        "count(*)", "avg(label)", "stddev_pop(label)"
    ).first()
    if not stddev:
        return LinearModel(count, mean or 0.0)
    # Compensate for Spark ML dividing regParam by the label's standard deviation.
    reg_param = PRIOR_ROWS / count * stddev
    model = LinearRegression(regParam=reg_param, solver="normal").fit(train_df)
    return LinearModel(
        count, model.intercept, _weights_by_input(features, model.coefficients)
    )


def _weights_by_input(
    features: Sequence[str], coefficients: Vector
) -> dict[str, float]:
    return dict(zip(features, coefficients.toArray().tolist()))


def _build_training_set(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    train_df = df.select(
        build_feature_vector(features), F.expr(f"double({label}) AS label")
    )
    return train_df.filter("label IS NOT NULL")
