"""Linear and logistic models: fitted on the cluster and applied as plain column expressions.

Every fit is L2-regularized towards a prior model. With no examples the result is the prior; with
few or one-sided examples the prior is adjusted; with many its influence is negligible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from thermotide.sources.frames import persisted

# Task completion order affects the last digits of a fit. Rounding makes reruns reproducible.
_WEIGHT_DECIMALS = 5

# The weight of the squared distance from the prior, relative to the total loss of the examples.
_LINEAR_L2_PENALTY = 10.0
_LOGISTIC_L2_PENALTY = 0.3

_MAX_ITERATIONS = 60
_STEP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A weight for each feature column, and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def prediction(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.prediction()))

    @property
    def terms(self) -> list[str]:
        """The SQL expression that each of the ``coefficients`` multiplies."""
        return [*self.weights, "1D"]

    @property
    def coefficients(self) -> np.ndarray:
        return np.array([*self.weights.values(), self.intercept])

    def with_coefficients(self, coefficients: np.ndarray) -> LinearModel:
        *weights, intercept = coefficients.tolist()
        return LinearModel(dict(zip(self.weights, weights, strict=True)), intercept)


def _aggregate_loss_terms(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total ``loss``, its negative gradient and its Hessian in one aggregation."""
    upper = np.triu_indices(len(terms))
    exprs = ["loss", *(f"error * {term}" for term in terms)]
    exprs += [f"curvature * {terms[i]} * {terms[j]}" for i, j in zip(*upper)]
    loss, *sums = examples.selectExpr(
        *(f"coalesce(sum({expr}), 0D)" for expr in exprs)
    ).first()
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper] = hessian.T[upper] = sums[len(terms) :]
    return loss, np.array(sums[: len(terms)]), hessian


def fit_linear(examples: DataFrame, label: str, prior: LinearModel) -> LinearModel:
    """Fit a ridge regression on the features of ``prior`` in one pass."""
    error = col(label) - prior.prediction()
    scored = examples.withColumns(
        {"loss": error**2 / 2, "error": error, "curvature": lit(1.0)}
    )
    _, gradient, hessian = _aggregate_loss_terms(scored, prior.terms)
    step = np.linalg.solve(
        hessian + _LINEAR_L2_PENALTY * np.eye(len(gradient)), gradient
    )
    return prior.with_coefficients((prior.coefficients + step).round(_WEIGHT_DECIMALS))


def _with_log_loss(examples: DataFrame, model: LinearModel) -> DataFrame:
    scored = examples.withColumns(
        {"odds": model.prediction(), "chance": model.probability()}
    )
    return scored.selectExpr(
        "*",
        "log1p(exp(-abs(odds))) + greatest(odds, 0D) - outcome * odds AS loss",
        "outcome - chance AS error",
        "chance * (1 - chance) AS curvature",
    )


def fit_logistic(examples: DataFrame, label: str, prior: LinearModel) -> LinearModel:
    """Fit a logistic regression on a boolean label by Newton's method, one pass per iteration."""
    best, best_loss = prior.coefficients, float("inf")
    step = np.zeros_like(best)
    features = examples.select(
        *prior.weights, col(label).cast("double").alias("outcome")
    )
    with persisted(features):
        for _ in range(_MAX_ITERATIONS):
            candidate = prior.with_coefficients(best + step)
            loss, gradient, hessian = _aggregate_loss_terms(
                _with_log_loss(features, candidate), prior.terms
            )
            deviation = candidate.coefficients - prior.coefficients
            if (
                loss := loss + _LOGISTIC_L2_PENALTY * deviation @ deviation / 2
            ) > best_loss:
                step /= 2
            else:
                best, best_loss = candidate.coefficients, loss
                hessian += _LOGISTIC_L2_PENALTY * np.eye(len(best))
                step = np.linalg.solve(
                    hessian, gradient - _LOGISTIC_L2_PENALTY * deviation
                )
            if np.abs(step).max() < _STEP_TOLERANCE:
                break
    return prior.with_coefficients((best + step).round(_WEIGHT_DECIMALS))
