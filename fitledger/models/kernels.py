"""Support vector regression for datasets whose full kernel matrix is too large to compute.

The fitted function is restricted to the span of about ``n_landmarks`` sampled rows (the Nystroem method; Williams and
Seeger, 2001), which makes it an approximation. Every training row still contributes to the loss.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark import RDD

from fitledger.models.blocks import Block, add_each, total, uniform
from fitledger.models.catalog import ModelSpec
from fitledger.models.convergence import warn_not_converged
from fitledger.models.linear import min_norm_solution
from fitledger.models.moments import Moments

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are dropped as numerical noise.
EIGENVALUE_CUTOFF = 1e-9
# Prediction difference considered negligible, in standard deviations of the target.
NEGLIGIBLE_FRACTION = 0.01
# The quadratic upper bounds give small steps. Any factor below 2 still reduces the objective, and over-relaxing halves
# the number of passes.
OVER_RELAXATION = 1.9
TOLERANCE = 1e-5
# Evaluate the kernel in small batches of rows so that the values stay in the CPU cache.
BATCH_ROWS = 512


@dataclass(frozen=True)
class KernelMachine:
    kernel: str
    gamma: float
    degree: int
    landmarks: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def similarity(self, x: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the rows of ``x`` and the landmarks."""
        if self.kernel == "rbf":
            # Compute all squared distances in one matrix product, centring on a landmark to avoid precision loss.
            x = x - self.landmarks[0]
            landmarks = self.landmarks - self.landmarks[0]
            rows = np.column_stack([x, np.square(x).sum(axis=1), np.ones(len(x))])
            columns = np.column_stack(
                [
                    -2 * landmarks,
                    np.ones(len(landmarks)),
                    np.square(landmarks).sum(axis=1),
                ]
            )
            return np.exp(rows @ (-self.gamma * columns.T))
        products = x @ self.landmarks.T
        if self.kernel == "linear":
            return products
        return (
            (self.gamma * products) ** self.degree
            if self.kernel == "poly"
            else np.tanh(self.gamma * products)
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        batches = np.split(x, range(BATCH_ROWS, len(x), BATCH_ROWS))
        return (
            np.concatenate(
                [self.similarity(batch) @ self.coefficients for batch in batches]
            )
            + self.intercept
        )


def fit_svr(blocks: RDD[Block], spec: ModelSpec, moments: Moments) -> KernelMachine:
    """Minimise half the squared kernel norm plus ``C * sum(max(0, |residual| - epsilon))``.

    The loss equals ``(|r - epsilon| + |r + epsilon|) / 2 - epsilon``. Each pass majorises both absolute values with
    quadratics tangent at the current residual and solves the resulting weighted least-squares problem. The intercept
    is not penalised.
    """
    params = spec.params
    sample_block = partial(
        _sample_landmarks, params["n_landmarks"] / moments.n, params["random_state"]
    )
    landmarks = np.unique(
        total(blocks, sample_block, partial(np.append, axis=0)), axis=0
    )
    if not len(landmarks):
        raise ValueError("No row was drawn as a landmark. Raise n_landmarks.")
    gamma = _resolve_gamma(params["gamma"], moments)
    machine = KernelMachine(
        params["kernel"],
        gamma,
        params["degree"],
        landmarks,
        np.zeros(len(landmarks)),
        0.0,
    )
    eigenvalues, eigenvectors = np.linalg.eigh(machine.similarity(landmarks))
    target_mean = moments.mean[-1]
    target_std = moments.deviation[-1] or 1.0
    above_cutoff = eigenvalues > EIGENVALUE_CUTOFF * abs(eigenvalues[-1])
    # In this basis the kernel norm equals the Euclidean norm of the weights.
    basis = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

    terms = solution = np.zeros(basis.shape[1] + 1)
    ridge = np.diag(np.append(np.ones(basis.shape[1]), 0.0)) / params["C"]
    objective = np.inf
    for _ in range(params["max_passes"]):
        sums = partial(
            _weighted_sums,
            machine,
            basis,
            terms,
            target_mean,
            params["epsilon"],
            NEGLIGIBLE_FRACTION * target_std,
        )
        loss, gram, rhs = total(blocks, partial(_sum_over_slices, sums), add_each)
        previous_objective = objective
        objective = loss + terms @ ridge @ terms / 2
        solution = min_norm_solution(gram + ridge, rhs)
        if previous_objective - objective <= TOLERANCE * objective:
            break
        terms = terms + OVER_RELAXATION * (solution - terms)
    else:
        warn_not_converged(spec, "max_passes")
    return replace(
        machine,
        coefficients=basis @ solution[:-1],
        intercept=float(target_mean + solution[-1]),
    )


def _sample_landmarks(share: float, seed: int, block: Block) -> np.ndarray:
    return block.x[uniform(block.ids, seed) < share]


def _resolve_gamma(gamma: str | float, moments: Moments) -> float:
    """Resolve ``gamma`` to a number: 'auto' is 1 / n_features; 'scale' also divides by the variance of all of ``x``."""
    means = moments.mean[:-1]
    variances = np.diag(moments.covariance)[:-1]
    if isinstance(gamma, str):
        overall_variance = variances.mean() + means.var() if gamma == "scale" else 1.0
        return float(1 / (len(means) * overall_variance)) if overall_variance else 1.0
    if gamma < 0:
        raise ValueError(f"gamma must not be negative, but is {gamma}.")
    return gamma


def _sum_over_slices(sums: Callable[[Block], tuple], block: Block) -> tuple:
    starts = range(0, len(block.y), BATCH_ROWS)
    return reduce(
        add_each,
        (sums(block.take(slice(start, start + BATCH_ROWS))) for start in starts),
    )


def _weighted_sums(
    machine: KernelMachine,
    basis: np.ndarray,
    terms: np.ndarray,
    centre: float,
    epsilon: float,
    floor: float,
    block: Block,
) -> tuple[float, np.ndarray, np.ndarray]:
    design = np.column_stack(
        [machine.similarity(block.x) @ basis, np.ones(len(block.y))]
    )
    target = block.y - centre
    residual = target - design @ terms
    upper_weight, lower_weight = (
        0.5 / np.maximum(np.abs(residual - bound), floor)
        for bound in (epsilon, -epsilon)
    )
    weighted_design = design * np.sqrt(upper_weight + lower_weight)[:, None]
    rhs = (
        upper_weight * (target - epsilon) + lower_weight * (target + epsilon)
    ) @ design
    return (
        np.maximum(np.abs(residual) - epsilon, 0).sum(),
        weighted_design.T @ weighted_design,
        rhs,
    )
