"""Gradient-boosted classification trees for small integer features, fitted on a bounded sample and scored in SQL."""

from dataclasses import dataclass

import numpy as np

from fitledger.llm.arrays import logistic

# Larger feature values are clipped to the last bin.
N_BINS = 48
L2_PENALTY = 1.0
CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class Split:
    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts ``logistic(slope * margin + intercept)``, where margin sums the tree outputs."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        weights: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit trees by Newton boosting on the log loss. ``weights`` holds the frequency of each row."""
        bin_ids = np.minimum(x, N_BINS - 1) + N_BINS * np.arange(x.shape[1])
        margins, trees = np.zeros(len(y)), []
        for _ in range(n_trees):
            probs = logistic(margins)
            trees.append(
                _grow_tree(
                    bin_ids,
                    weights * np.array([y - probs, probs * (1 - probs)]),
                    depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], x)
        return cls(tuple(trees))

    def calibrated(
        self, x: np.ndarray, y: np.ndarray, weights: np.ndarray
    ) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows, using Platt scaling with smoothed targets."""
        n_positive = weights[y].sum()
        n_negative = weights[~y].sum()
        targets = np.where(y, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
        inputs = np.array([self._sums(x), np.ones(len(y))])
        coefficients = np.zeros(2)
        for _ in range(CALIBRATION_STEPS):
            probs = logistic(coefficients @ inputs)
            hessian = (
                inputs * weights * probs * (1 - probs)
            ) @ inputs.T + L2_PENALTY * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, inputs @ (weights * (targets - probs))
            )
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self._sums(x) + self.intercept)

    def sql(self, features: str) -> str:
        """Return a SQL expression that computes the predicted probability from the ``features`` array."""
        margin_sql = (
            " + ".join(_tree_to_sql(tree, features) for tree in self.trees) or "0D"
        )
        return (
            f"1 / (1 + exp({-self.intercept!r}D + {-self.slope!r}D * ({margin_sql})))"
        )

    def _sums(self, x: np.ndarray) -> np.ndarray:
        return sum((_predict_tree(tree, x) for tree in self.trees), np.zeros(len(x)))


def _grow_tree(
    bin_ids: np.ndarray, derivatives: np.ndarray, depth: int, learning_rate: float
) -> Split | float:
    residual, hessian = derivatives.sum(axis=1)
    leaf_value = float(learning_rate * residual / (hessian + L2_PENALTY))
    n_features = bin_ids.shape[1]
    if depth == 0:
        return leaf_value
    low_residual, low_hessian = (
        np.bincount(bin_ids.ravel(), np.repeat(row, n_features), n_features * N_BINS)
        .reshape(-1, N_BINS)
        .cumsum(axis=1)
        for row in derivatives
    )
    gains = low_residual**2 / (low_hessian + L2_PENALTY) + (
        residual - low_residual
    ) ** 2 / (hessian - low_hessian + L2_PENALTY)
    if gains.max() <= residual**2 / (hessian + L2_PENALTY) + 1e-3:
        return leaf_value
    feature, threshold = divmod(int(gains.argmax()), N_BINS)
    is_low = bin_ids[:, feature] <= feature * N_BINS + threshold
    return Split(
        feature,
        threshold,
        *(
            _grow_tree(bin_ids[mask], derivatives[:, mask], depth - 1, learning_rate)
            for mask in (is_low, ~is_low)
        ),
    )


def _predict_tree(tree: Split | float, x: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        x[:, tree.feature] <= tree.cut,
        _predict_tree(tree.low, x),
        _predict_tree(tree.high, x),
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, features)
    high_sql = _tree_to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.cut}, {low_sql}, {high_sql})"
