"""Speculative histogram aggregation that grows the first two levels of a boosted tree in a single pass.

Each tree changes the residuals only slightly, and its histograms approximate that change, so the next root split can
be narrowed to a few candidates in advance. The root pass aggregates rows by *cell*: a bitmask of the side a row falls
on for each candidate split. Summing cells gives the root histogram, and also the child histograms if a candidate is
chosen. Otherwise the children fall back to a regular pass. The sums are exact, so speculation never changes a tree.
"""

from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD

from fitledger.models.amounts import gather_sorted
from fitledger.models.blocks import total
from fitledger.models.splitting import N_BINS, GrowthRules, Weighting

N_GUESSES = 3
CELLS_PER_ROOT = 2**N_GUESSES


class Lookahead:
    """Predicts root splits for squared-error fits. The n-th fit uses the n-th root and learning rate."""

    def __init__(self, growth: GrowthRules, learning_rates: np.ndarray):
        self.growth, self.rates = growth, learning_rates
        # Indexed by feature, fit and bin: the weights at the latest root and the estimated residuals after its tree.
        self._weights = self._residuals = None
        self._outputs = self._guesses = self._cells = None

    def histograms(
        self, blocks: RDD, weigh: Weighting, nodes: np.ndarray, frontier: np.ndarray
    ) -> np.ndarray | None:
        """Return the histograms for a whole tree level, or None if they cannot be derived from the cells."""
        depth = frontier["depth"][0]
        if depth == 0 and self._residuals is not None:
            self._guesses = self._likeliest_cuts()[: len(frontier)]
            self._cells = total(
                blocks,
                partial(_count_cells, self.growth, weigh, frontier, self._guesses),
            )
            return self._cells.sum(axis=3)
        return (
            self._of_children(nodes, frontier)
            if depth == 1 and self._cells is not None
            else None
        )

    def follow(
        self, frontier: np.ndarray, histograms: np.ndarray, splits: np.ndarray
    ) -> None:
        """Subtract a level's updates from the estimated residuals. A split's effect is known only for its feature."""
        weights = histograms[0, ..., 0]
        n_features = self.growth.n_features
        is_split_feature = (np.arange(n_features)[:, None] == splits["feature"]) & (
            splits["gain"] > 0
        )
        bin_values = np.where(
            np.arange(N_BINS) > splits["cut"][:, None],
            splits["values"][:, 1:],
            splits["values"][:, :1],
        )
        updates = outputs = np.where(
            is_split_feature[..., None],
            bin_values,
            np.nan_to_num(splits["value"])[:, None],
        )
        if frontier["depth"][0] == 0:
            self._weights, self._residuals = weights, histograms[1:, ..., 0].sum(axis=0)
        else:
            updates = outputs - self._outputs.take(frontier["parent"], axis=1)
        fit_ids, starts = np.unique(frontier["root"], return_index=True)
        self._residuals[:, fit_ids] -= self.rates[fit_ids, None] * np.add.reduceat(
            weights * updates, starts, axis=1
        )
        self._outputs = outputs

    def _likeliest_cuts(self) -> np.ndarray:
        """Return each fit's top candidate splits by estimated gain, encoded as ``feature * N_BINS + cut``."""
        left_weight = self._weights.cumsum(axis=2)
        left_sum = self._residuals.cumsum(axis=2)
        total_weight = left_weight[..., -1:]
        total_sum = left_sum[..., -1:]
        centred_sum = left_sum - left_weight * total_sum / np.maximum(total_weight, 1)
        weight_product = left_weight * (total_weight - left_weight)
        gains = centred_sum**2 / np.where(
            (weight_product > 0) & (self._weights > 0), weight_product, np.inf
        )
        return np.argsort(-np.hstack(gains), axis=1)[:, :N_GUESSES]

    def _of_children(
        self, nodes: np.ndarray, children: np.ndarray
    ) -> np.ndarray | None:
        fit_ids = children["root"]
        roots = nodes.take(children["root"])
        is_chosen = (
            self._guesses[fit_ids]
            == (roots["feature"].astype(np.intp) * N_BINS + roots["cut"])[:, None]
        )
        if not is_chosen.any(axis=1).all():
            return None
        sides = np.arange(CELLS_PER_ROOT) >> is_chosen.argmax(axis=1)[:, None] & 1
        in_child = sides == (children["index"] - fit_ids - roots["jump"])[:, None]
        return self._cells.take(fit_ids, axis=2).sum(
            axis=3, where=in_child[..., None, None]
        )


def _count_cells(
    growth: GrowthRules,
    weigh: Weighting,
    roots: np.ndarray,
    guesses: np.ndarray,
    block: Any,
) -> np.ndarray:
    """Compute a block's histograms with an extra cell axis after the root axis."""
    histograms = []
    weighted_samples = weigh(block, roots["tree"].tolist())
    for root, (codes, sample_rows), features, cuts in zip(
        roots[:, None], weighted_samples, *np.divmod(guesses, N_BINS)
    ):
        sides = (
            codes[:, feature] > cut for feature, cut in zip(features, cuts.tolist())
        )
        cell_ids = sum(
            side.view(np.uint8) * 2**bit for bit, side in enumerate(sides)
        ).astype(np.intp)
        rows, row_stats = sample_rows(np.arange(len(cell_ids)))
        histograms.append(
            growth.histogram(
                root.repeat(CELLS_PER_ROOT),
                gather_sorted(cell_ids, rows),
                codes,
                rows,
                row_stats,
            )
        )
    return np.stack(histograms, axis=2)
