"""Linear models.

Least squares, ridge, lasso and elastic net are solved exactly from the training moments, so any number of them, on any
number of folds, share one Spark aggregation. Huber regression and gradient descent take one pass per iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark import RDD

from fitledger.models.blocks import Block, add_each, total, uniform
from fitledger.models.catalog import ModelSpec
from fitledger.models.convergence import warn_not_converged
from fitledger.models.moments import Moments

CLOSED_FORM = ("linear_regression", "ridge", "lasso", "elastic_net")
# Eigenvalues of a correlation matrix below this threshold indicate collinear features.
RANK_TOLERANCE = 1e-12
# Coordinate descent sweeps over the moments are cheap, so each ``max_iter`` iteration allows this many.
SWEEPS_PER_ITERATION = 100
HUBER_TOLERANCE = 1e-7

# SGD: epsilon for the Huber and epsilon-insensitive losses, and the L1 ratio of each penalty.
SGD_EPSILON = 0.1
SGD_L1_RATIO = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.15}
SGD_STEPS_PER_BLOCK = 256
SGD_PATIENCE = 3


@dataclass(frozen=True)
class Linear:
    weights: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.intercept

    def terms(self, features: Sequence[str]) -> dict[str, float]:
        return dict(zip(features, self.weights.tolist())) | {
            "intercept": self.intercept
        }

    def mean_squared_error(self, moments: Moments) -> float:
        residual_coef = np.append(-self.weights, 1.0)
        variance = residual_coef @ moments.covariance @ residual_coef
        bias = residual_coef @ moments.mean - self.intercept
        return float(max(variance, 0) + bias**2)

    def scores(self, moments: Moments) -> dict[str, float]:
        """Compute R2 and RMSE from the moments, matching ``regression_metrics`` without another pass over the data."""
        mse = self.mean_squared_error(moments)
        variance = float(moments.covariance[-1, -1])
        return {
            "r2_score": 1 - mse / variance if variance else float(mse == 0),
            "rmse": mse**0.5,
        }


def penalties(spec: ModelSpec, n_rows: int) -> tuple[float, float]:
    """Return ``l1`` and ``l2`` such that the model minimises ``SSE / (2n) + l1 * sum(|w|) + l2 / 2 * sum(w^2)``."""
    params = spec.params
    match spec.model_type:
        case "ridge":
            return 0.0, params["alpha"] / n_rows
        case "lasso" | "elastic_net":
            l1_ratio = params.get("l1_ratio", 1.0)
        case "sgd" if params["penalty"] is not None:
            l1_ratio = SGD_L1_RATIO[params["penalty"]]
        case _:
            return 0.0, 0.0
    return params["alpha"] * l1_ratio, params["alpha"] * (1 - l1_ratio)


def penalty(weights: np.ndarray, l1: float, l2: float) -> float:
    return float(l1 * np.abs(weights).sum() + l2 / 2 * weights @ weights)


def solve(moments: Moments, spec: ModelSpec) -> Linear:
    """Solve least squares, ridge, lasso or elastic net exactly on unscaled features. The intercept is not penalised."""
    has_intercept = spec.params.get("fit_intercept", True)
    second_moments = (
        moments.covariance
        if has_intercept
        else moments.covariance + np.outer(moments.mean, moments.mean)
    )
    l1, l2 = penalties(spec, moments.n)
    gram = second_moments[:-1, :-1] + l2 * np.eye(len(second_moments) - 1)
    rhs = second_moments[:-1, -1]
    weights = (
        _coordinate_descent(gram, rhs, l1, spec) if l1 else min_norm_solution(gram, rhs)
    )
    return Linear(
        weights,
        float(moments.mean[-1] - moments.mean[:-1] @ weights) if has_intercept else 0.0,
    )


def min_norm_solution(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm ``w`` with ``gram @ w = rhs``. Rank is computed after scaling to be unit-independent."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    eigenvectors = eigenvectors / scale[:, None]
    above_cutoff = eigenvalues > RANK_TOLERANCE
    weights = eigenvectors[:, above_cutoff] @ (
        rhs @ eigenvectors[:, above_cutoff] / eigenvalues[above_cutoff]
    )
    null_space, _ = np.linalg.qr(eigenvectors[:, ~above_cutoff])
    return (weights - null_space @ (weights @ null_space)) * (np.diag(gram) > 0) + 0.0


def _soft_threshold(values: np.ndarray, threshold: float) -> np.ndarray:
    return values - np.minimum(np.maximum(values, -threshold), threshold)


def _coordinate_descent(
    gram: np.ndarray, rhs: np.ndarray, l1: float, spec: ModelSpec
) -> np.ndarray:
    """Run coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010) until convergence."""
    weights = np.zeros(len(rhs))
    scale = np.sqrt(np.diag(gram))
    for _ in range(spec.params["max_iter"] * SWEEPS_PER_ITERATION):
        previous_weights = weights.copy()
        for j in np.flatnonzero(scale):
            weights[j] = (
                _soft_threshold(
                    rhs[j] - gram[j] @ weights + gram[j, j] * weights[j], l1
                )
                / gram[j, j]
            )
        if (
            np.abs((weights - previous_weights) * scale).max()
            <= 1e-12 * np.abs(weights * scale).max()
        ):
            break
    else:
        warn_not_converged(spec)
    return weights


@dataclass(frozen=True)
class HuberPredictor(Linear):
    scale: float
    objective: float = np.inf


def fit_huber(blocks: RDD[Block], spec: ModelSpec, moments: Moments) -> HuberPredictor:
    """Minimise ``sum(s + s * H(residual / s)) + alpha * sum(w^2)`` over weights, intercept and scale ``s``.

    The problem is convex (Owen, 2007) and is solved by iteratively reweighted least squares. Rows whose absolute
    residual exceeds ``epsilon * s`` are weighted in inverse proportion to it.
    """
    params, n = spec.params, moments.n
    epsilon = params["epsilon"]
    alpha = params["alpha"]
    has_intercept = params["fit_intercept"]
    origin = moments.mean * has_intercept
    min_scale = 1e-12 * (moments.deviation[-1] or 1.0)
    ols = solve(moments, ModelSpec.of("linear_regression", fit_intercept=has_intercept))
    fit = HuberPredictor(
        ols.weights,
        ols.intercept,
        max(ols.mean_squared_error(moments), min_scale**2) ** 0.5,
    )
    best_fit = fit
    for _ in range(params["max_iter"]):
        gram, (inlier_sse, n_outliers, outlier_abs_error) = total(
            blocks, partial(_huber_sums, fit, epsilon, origin), add_each
        )
        scale_coef = n - n_outliers * epsilon**2
        objective = (
            scale_coef * fit.scale
            + inlier_sse / fit.scale
            + 2 * epsilon * outlier_abs_error
            + alpha * fit.weights @ fit.weights
        )
        improvement = best_fit.objective - objective
        best_fit = (
            replace(fit, objective=float(objective)) if improvement > 0 else best_fit
        )
        if abs(improvement) <= HUBER_TOLERANCE * objective:
            break
        # Optimal scale for the current outlier set. Limit the update to a factor of two because that set will change.
        scale = max(
            np.clip(
                np.sqrt(inlier_sse / scale_coef) if scale_coef > 0 else np.inf,
                fit.scale / 2,
                fit.scale * 2,
            ),
            min_scale,
        )
        shift = gram[-1, :-1] / gram[-1, -1] * has_intercept
        scatter = gram[:-1, :-1] - gram[-1, -1] * np.outer(shift, shift)
        weights = min_norm_solution(
            scatter[:-1, :-1] + alpha * scale * np.eye(len(scatter) - 1),
            scatter[:-1, -1],
        )
        centre = origin + shift
        fit = HuberPredictor(
            weights, float(centre[-1] - centre[:-1] @ weights), float(scale)
        )
    else:
        warn_not_converged(spec)
    return best_fit


def _huber_sums(
    fit: HuberPredictor, epsilon: float, origin: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    return reduce(
        add_each,
        (_huber_slice_sums(fit, epsilon, origin, chunk) for chunk in block.slices()),
    )


def _huber_slice_sums(
    fit: HuberPredictor, epsilon: float, origin: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    abs_error = np.abs(block.y - fit.predict(block.x))
    threshold = epsilon * fit.scale
    is_outlier = abs_error > threshold
    design = np.column_stack(
        [block.x - origin[:-1], block.y - origin[-1], np.ones(len(abs_error))]
    )
    gram = (design.T * (threshold / np.maximum(abs_error, threshold))) @ design
    return gram, np.array(
        [
            np.square(abs_error[~is_outlier]).sum(),
            is_outlier.sum(),
            abs_error[is_outlier].sum(),
        ]
    )


def fit_sgd(blocks: RDD[Block], spec: ModelSpec, moments: Moments) -> Linear:
    """Run stochastic gradient descent on standardised features and return weights on the original scale.

    In each pass every block runs SGD on its own rows from the same initial weights, and the results are averaged
    (iterative parameter mixing; McDonald, Hall and Mann, 2010). Training stops when the objective fails to improve by
    ``tol`` for ``SGD_PATIENCE`` consecutive passes.
    """
    params = spec.params
    l1, l2 = penalties(spec, moments.n)
    terms = best_terms = np.append(np.zeros(len(moments.mean) - 1), moments.mean[-1])
    best_objective = np.inf
    consecutive_stalls = 0
    total_stalls = 0
    for pass_no in range(params["max_iter"]):
        train_block = partial(
            _run_block_sgd,
            terms,
            moments,
            params,
            l1,
            l2,
            _step_size(params, pass_no, total_stalls),
            pass_no,
        )
        loss, weighted_terms = total(blocks, train_block, add_each)
        objective = loss / moments.n + penalty(terms[:-1], l1, l2)
        stalled = objective > best_objective - params["tol"]
        consecutive_stalls = (consecutive_stalls + 1) * stalled
        total_stalls = total_stalls + stalled
        if objective < best_objective:
            best_objective, best_terms = objective, terms
        if consecutive_stalls == SGD_PATIENCE:
            break
        terms = weighted_terms / moments.n
    else:
        warn_not_converged(spec)
    weights = best_terms[:-1] / moments.feature_scale
    return Linear(weights, float(best_terms[-1] - moments.mean[:-1] @ weights))


def _step_size(params: dict[str, Any], pass_no: int, n_stalls: int) -> float:
    decay_by_schedule = {
        "constant": 1,
        "invscaling": (pass_no + 1) ** 0.5,
        "optimal": 1 + params["alpha"] * params["eta0"] * SGD_STEPS_PER_BLOCK * pass_no,
        "adaptive": 5.0**n_stalls,
    }
    return params["eta0"] / decay_by_schedule[params["learning_rate"]]


def _loss_and_gradient(
    loss_name: str, error: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if loss_name == "epsilon_insensitive":
        excess_error = _soft_threshold(error, SGD_EPSILON)
        return np.abs(excess_error), np.sign(excess_error)
    gradient = (
        error
        if loss_name == "squared_error"
        else np.clip(error, -SGD_EPSILON, SGD_EPSILON)
    )
    return gradient * (error - gradient / 2), gradient


def _run_block_sgd(
    terms: np.ndarray,
    moments: Moments,
    params: dict,
    l1: float,
    l2: float,
    step: float,
    pass_no: int,
    block: Block,
) -> tuple[float, np.ndarray]:
    """Run mini-batch SGD on a block. Return its loss at ``terms`` and the new coefficients weighted by row count."""
    block = block.take(np.argsort(uniform(block.ids, params["random_state"], pass_no)))
    design = np.column_stack([moments.standardize(block.x), np.ones(len(block.y))])
    loss = _loss_and_gradient(params["loss"], design @ terms - block.y)[0].sum()
    n_batches = min(len(design), SGD_STEPS_PER_BLOCK)
    iterates = []
    for x, y in zip(
        np.array_split(design, n_batches), np.array_split(block.y, n_batches)
    ):
        # Cap the step size so that a batch with extreme feature values does not overshoot.
        row_step = min(step, 1 / np.square(x).sum())
        terms = (
            terms - row_step * _loss_and_gradient(params["loss"], x @ terms - y)[1] @ x
        )
        terms[:-1] = _soft_threshold(terms[:-1], row_step * len(y) * l1) / (
            1 + row_step * len(y) * l2
        )
        iterates.append(terms)
    return loss, np.mean(iterates[n_batches // 2 :], axis=0) * len(design)
