"""Histogram-based split finding for decision tree nodes.

Features are binned, so each node is summarised by the total weight and weighted target per feature and bin.
These statistics are stored as ``ExactSums`` limbs, which makes trees bitwise reproducible regardless of row order or
partitioning.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

from fitledger.models.amounts import WeightedLimbs, gather, cache_sized_slices
from fitledger.models.blocks import uniform

N_BINS = 32
# Random splits quantise a feature's range into equal-width cells, with this many per bin. Each node offsets its bins
# by a random number of cells, so a threshold can fall on any cell boundary.
CELLS_PER_BIN = 2048
N_CELLS = (N_BINS - 1) * CELLS_PER_BIN
ALMOST_ZERO = 1e-100
SPLIT = np.dtype(
    [
        ("gain", "f8"),
        ("feature", "i2"),
        ("cut", "u2"),
        ("value", "f8"),
        ("weights", "f8", 2),
        ("values", "f8", 2),
    ]
)
# Minimum rows per node for aggregating feature pairs in a joint histogram, which halves the work per row.
ROWS_FOR_PAIRS = 1500
# Above this many nodes, a joint histogram would not fit in the CPU cache.
MAX_PAIRED_BINS = 32

# Maps ascending row indices to the subset sampled for a tree and the statistics of those rows.
Sampler = Callable[[np.ndarray], tuple[np.ndarray, WeightedLimbs]]
# Maps a block and tree IDs to each tree's feature codes and sampler.
Weighting = Callable[[Any, Sequence[int]], Iterable[tuple[np.ndarray, Sampler]]]


def bin_edges(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray, n_bins: int = N_BINS
) -> np.ndarray:
    """Return quantile edges between sorted buckets, or every midpoint if there are few, padded with infinity."""
    midpoints = highs[:-1] / 2 + lows[1:] / 2
    if len(counts) > n_bins:
        # Cap each count at one bin's share of the rows, so a frequent value cannot span many quantiles.
        while counts.max() > (max_count := max(counts.sum() // n_bins, 1)):
            counts = np.minimum(counts, max_count)
        midpoints = midpoints[
            np.searchsorted(
                counts.cumsum(), np.arange(1, n_bins) * counts.sum() / n_bins
            )
        ]
    return np.append(midpoints, np.full(n_bins - 1 - len(midpoints), np.inf))


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    codes = np.zeros(x.shape, np.uint8, order="F")
    for code, values, thresholds in zip(codes.T, map(np.ascontiguousarray, x.T), edges):
        (values > thresholds[:, None]).view(np.uint8).sum(
            axis=0, dtype=np.uint8, out=code
        )
    return codes


def to_cells(x: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Quantise values into equal-width cells between each feature's minimum and maximum."""
    codes = np.empty(x.shape, np.uint16, order="F")
    for code, values, (low, high) in zip(codes.T, x.T, ranges):
        code[:] = (
            (values.clip(low, high) - low) / (high - low if low < high else 1) * N_CELLS
        )
    return codes


def to_feature_major(codes: np.ndarray) -> np.ndarray:
    """Transpose to one contiguous row per feature. Codes are stored column-major, so this rarely copies."""
    return np.ascontiguousarray(codes.T)


def take_codes(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return gather(to_feature_major(codes), rows).T


@dataclass(frozen=True)
class GrowthRules:
    """Tree growth parameters and split search. Node sizes are total weights, so a row sampled twice counts twice.

    Each node evaluates ``n_tried`` candidate features, sampled per node or once per tree. With the absolute-error
    criterion, ``target_edges`` also bins the target, since medians cannot be computed from plain sums. The first
    ``weight_limbs`` limbs of a row hold its weight, and the remaining limbs hold its weighted target.
    """

    n_features: int
    n_tried: int
    max_depth: int
    seed: int
    min_split: float = 2
    min_leaf: float = 1
    target_limbs: int = 1
    weight_limbs: int = 1
    random_cuts: bool = False
    features_per_tree: bool = False
    repeat_features: bool = False
    criterion: str = "squared_error"
    target_edges: np.ndarray | None = None

    @property
    def least_weight(self) -> float:
        return max(self.min_split, 2 * self.min_leaf)

    @property
    def tries_every_feature(self) -> bool:
        return self.n_tried == self.n_features and not self.repeat_features

    @property
    def n_levels(self) -> int:
        return len(self.target_edges) + 1 if self.criterion == "absolute_error" else 1

    @property
    def needs_histograms(self) -> bool:
        """Whether histograms are required. If not, ``drawn_cuts`` and ``best_drawn_splits`` match ``best_splits``."""
        return not (
            self.random_cuts and self.tries_every_feature and self.n_levels == 1
        )

    def nodes_within(self, n_bytes: int) -> int:
        """Return the number of nodes whose histograms fit in ``n_bytes``, with a minimum of one."""
        return max(
            1,
            n_bytes
            // (
                N_BINS
                * (self.weight_limbs + self.target_limbs)
                * self.n_tried
                * self.n_levels
                * 8
            ),
        )

    def tried_features(self, frontier: np.ndarray) -> np.ndarray:
        all_features = np.arange(self.n_features)
        if self.tries_every_feature:
            return all_features[None].repeat(len(frontier), axis=0)
        draws = uniform(
            frontier["tree" if self.features_per_tree else "key"][:, None],
            self.seed,
            all_features,
        )
        sampled = (
            (draws * self.n_features).astype(np.intp)
            if self.repeat_features
            else np.argsort(draws, axis=1)
        )
        return sampled[:, : self.n_tried]

    def histogram(
        self,
        frontier: np.ndarray,
        node_idx: np.ndarray,
        codes: np.ndarray,
        rows: np.ndarray,
        stats: WeightedLimbs,
    ) -> np.ndarray:
        """Sum each limb by candidate feature, node, feature bin and target bin.

        ``rows`` holds ascending indices into ``codes``, and ``node_idx`` maps each row to its node in ``frontier``.
        """
        group = node_idx
        batches = self._bins(frontier, node_idx, codes, rows)
        shape = self.n_tried, len(frontier) * self.n_levels
        if self.n_levels > 1:
            weight, weighted_target = self._joined(stats.limbs())
            group = node_idx * self.n_levels + np.searchsorted(
                self.target_edges, weighted_target / weight
            )
        if 2 * len(rows) < N_BINS * shape[1]:
            # Most bins are empty, so unpacking the limbs per row is cheaper than per bin.
            sums = _binned_sums(*shape, group, batches, stats.limbs())
        else:
            sums = stats._replace(
                twins=_binned_sums(*shape, group, batches, stats.twins)
            ).limbs()
        return np.ascontiguousarray(
            sums.reshape(
                -1, self.n_tried, len(frontier), self.n_levels, N_BINS
            ).swapaxes(3, 4)
        )

    def _bins(
        self,
        frontier: np.ndarray,
        node_idx: np.ndarray,
        codes: np.ndarray,
        rows: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice for each batch of rows, with its bin indices per candidate feature."""
        columns = to_feature_major(codes)
        starts = (
            None
            if self.tries_every_feature
            else to_feature_major(self.tried_features(frontier) * len(codes))
        )
        shifts = to_feature_major(self._shifts(frontier)) if self.random_cuts else None
        for batch in cache_sized_slices(len(rows)):
            if starts is not None:
                flat_idx = gather(starts, node_idx[batch])
                flat_idx += rows[batch]
                bins = gather(columns.ravel(), flat_idx)
            else:
                bins = (
                    columns[:, batch]
                    if len(rows) == len(codes)
                    else gather(columns, rows[batch])
                )
            if shifts is not None:
                bins = (
                    bins
                    + (
                        shifts
                        if len(frontier) == 1
                        else gather(shifts, node_idx[batch])
                    )
                ) // CELLS_PER_BIN
            yield batch, bins

    @np.errstate(divide="ignore", invalid="ignore")
    def best_splits(self, frontier: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the best ``SPLIT`` per node, with zero gain if no split reduces the loss.

        Only thresholds above a non-empty bin are evaluated, as most nodes of a deep tree have sparse histograms.
        """
        n_nodes = len(frontier)
        node_sums = sums[:, 0].sum(axis=2)
        bin_idx = np.flatnonzero(
            _sum_over_target_bins(
                sums[0] if self.weight_limbs == 1 else self._joined(sums)[0]
            )
            > 0
        )
        if not len(bin_idx):
            return self._without_cuts(node_sums)

        # A column holds the bins of one (feature, node) pair. ``left`` accumulates the sums up to each threshold.
        column = bin_idx // N_BINS
        column_to_node = np.tile(np.arange(n_nodes), self.n_tried)
        starts = np.flatnonzero(column[1:] > column[:-1]) + 1
        left = sums.reshape(len(sums), -1, self.n_levels).take(
            bin_idx, axis=1, mode="wrap"
        )
        if self.random_cuts:
            thresholds, left = self._drawn_cuts(
                frontier, bin_idx, np.append(0, starts), left
            )
            column = thresholds // N_BINS
        else:
            # All thresholds in a run of empty bins give the same split; the midpoint generalises best to unseen rows.
            thresholds = (bin_idx + np.append(bin_idx[1:], 0) - 1) >> 1
            for cumulative, totals in zip(left, node_sums):
                # Subtract the previous column's total to reset the cumulative sum at each column boundary.
                cumulative[starts] -= totals.take(
                    column_to_node.take(column.take(starts - 1)), axis=0
                )
                cumulative.cumsum(axis=0, out=cumulative)
        return self._best_of(
            frontier, node_sums, gather(column_to_node, column), thresholds, left
        )

    def drawn_cuts(
        self, frontier: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Sample a threshold per feature and node from its code range, as the highest code in the left child."""
        shifts = self._shifts(frontier).T.astype(np.intp)
        lower = (lower + shifts) // CELLS_PER_BIN
        upper = (upper + shifts) // CELLS_PER_BIN
        bins = self._drawn_between(
            frontier["key"], np.arange(self.n_tried)[:, None], lower, upper
        )
        return ((bins + 1) * CELLS_PER_BIN - 1 - shifts).astype(np.uint16)

    @np.errstate(divide="ignore", invalid="ignore")
    def best_drawn_splits(
        self, frontier: np.ndarray, thresholds: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return the best ``SPLIT`` per node among the thresholds from ``drawn_cuts``.

        For each limb, ``sums`` holds the left-child sums of each threshold, followed by the node totals.
        """
        bins = (thresholds + self._shifts(frontier).T).ravel() // CELLS_PER_BIN
        columns = np.arange(thresholds.size)
        left = sums[:, :-1].reshape(len(sums), -1, 1)
        node_sums = sums[:, -1, :, None]
        nonempty = np.flatnonzero(left[0] > 0)
        node_idx = nonempty % len(frontier)
        bin_idx = (columns * N_BINS + bins).take(nonempty)
        return self._best_of(
            frontier, node_sums, node_idx, bin_idx, left.take(nonempty, axis=1)
        )

    def _without_cuts(self, whole: np.ndarray) -> np.ndarray:
        splits = np.zeros(whole.shape[1], SPLIT)
        splits["value"] = _binned_median(self._joined(whole))
        return splits

    def _best_of(
        self,
        frontier: np.ndarray,
        whole: np.ndarray,
        node_idx: np.ndarray,
        thresholds: np.ndarray,
        left: np.ndarray,
    ) -> np.ndarray:
        """Select the best split per node, given each candidate's flat histogram index, node and left-child sums."""
        n_nodes = len(frontier)
        splits = self._without_cuts(whole)
        gain = self._gains(
            self._joined(left), self._joined(whole).take(node_idx, axis=1, mode="wrap")
        )
        split_nodes, best = _argmax_gain_by_node(gain, node_idx, n_nodes)
        child_sums = left.take(best, axis=1).repeat(2, axis=1)
        child_sums[:, 1::2] = whole.take(split_nodes, axis=1) - child_sums[:, 1::2]
        child_sums = self._joined(child_sums)
        threshold = thresholds.take(best) % N_BINS
        feature_idx = thresholds.take(best) // (N_BINS * n_nodes)
        if self.random_cuts:
            threshold = (
                (threshold + 1) * CELLS_PER_BIN
                - 1
                - self._shifts(frontier)[split_nodes, feature_idx]
            )
        splits["gain"][split_nodes], splits["cut"][split_nodes] = (
            gain.take(best),
            threshold,
        )
        splits["feature"][split_nodes] = self.tried_features(frontier)[
            split_nodes, feature_idx
        ]
        splits["weights"][split_nodes] = _sum_over_target_bins(child_sums[0]).reshape(
            -1, 2
        )
        splits["values"][split_nodes] = _binned_median(child_sums).reshape(-1, 2)
        return splits

    def _joined(self, limbs: np.ndarray) -> np.ndarray:
        """Recombine limbs into weights and weighted targets."""
        if (self.weight_limbs, len(limbs)) == (1, 3):
            return np.stack([limbs[0], limbs[1] + limbs[2]])
        return (
            limbs if len(limbs) == 2 else np.add.reduceat(limbs, [0, self.weight_limbs])
        )

    def _shifts(self, frontier: np.ndarray) -> np.ndarray:
        draws = uniform(
            frontier["key"][:, None], self.seed + 2, np.arange(self.n_tried)
        )
        return (draws * CELLS_PER_BIN).astype(np.uint16)

    def _drawn_cuts(
        self,
        frontier: np.ndarray,
        bin_idx: np.ndarray,
        starts: np.ndarray,
        sums: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a random threshold between each column's first and last non-empty bin, and its left-child sums."""
        ends = np.append(starts[1:], len(bin_idx))
        lower = bin_idx.take(starts)
        upper = bin_idx.take(ends - 1)
        feature_idx, node_idx = np.divmod(lower // N_BINS, len(frontier))
        thresholds = self._drawn_between(
            frontier["key"].take(node_idx), feature_idx, lower, upper
        )
        return thresholds, np.add.reduceat(
            sums * (bin_idx <= thresholds.repeat(ends - starts))[:, None],
            starts,
            axis=1,
        )

    def _drawn_between(
        self,
        keys: np.ndarray,
        feature_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        return low + (uniform(keys, self.seed + 1, feature_idx) * (high - low)).astype(
            np.intp
        )

    def _gains(self, left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Compute each split's loss reduction. For one target, Friedman's criterion is equivalent to squared error."""
        (left_weight, left_sum), (weight, total) = _sum_over_target_bins(
            left
        ), _sum_over_target_bins(whole)
        right_weight = weight - left_weight
        if self.criterion == "absolute_error":
            gain = (
                _absolute_deviation(*whole)
                - _absolute_deviation(*left)
                - _absolute_deviation(*(whole - left))
            )
        elif self.criterion == "poisson":
            children = ((left_sum, left_weight), (total - left_sum, right_weight))
            gain = sum(
                np.nan_to_num(y_sum * np.log(y_sum / size / (total / weight)))
                for y_sum, size in children
            )
        else:
            residual_sum = left_sum - left_weight * (total / weight)
            gain = (
                residual_sum
                * residual_sum
                * weight
                / (left_weight * right_weight + ALMOST_ZERO)
            )
        gain *= (np.minimum(left_weight, right_weight) >= self.min_leaf) & (
            weight >= self.min_split
        )
        return gain


def _binned_sums(
    n_columns: int,
    n_groups: int,
    group: np.ndarray,
    batches: Iterable[tuple[slice, np.ndarray]],
    stats: np.ndarray,
) -> np.ndarray:
    """Sum each statistic by column, group and bin. The sums are exact, so summation order does not affect them."""
    n_paired = (
        n_columns // 2 * 2
        if n_groups <= min(len(group) // ROWS_FOR_PAIRS, MAX_PAIRED_BINS)
        else 0
    )
    sums = np.zeros((len(stats), n_columns, n_groups, N_BINS), stats.dtype)
    pair_sums = np.zeros((len(stats), n_paired // 2, n_groups, N_BINS**2), stats.dtype)
    for batch, bins in batches:
        if n_paired:
            _accumulate_histograms(
                pair_sums,
                group[batch],
                bins[:n_paired:2] * np.uint16(N_BINS) + bins[1:n_paired:2],
                stats[:, batch],
            )
        _accumulate_histograms(
            sums[:, n_paired:], group[batch], bins[n_paired:], stats[:, batch]
        )
    if n_paired:
        joint_histograms = pair_sums.reshape(*pair_sums.shape[:-1], N_BINS, N_BINS)
        ones = np.ones(N_BINS)
        sums[:, :n_paired:2], sums[:, 1:n_paired:2] = (
            joint_histograms @ ones,
            ones @ joint_histograms,
        )
    return sums


def _accumulate_histograms(
    tables: np.ndarray, group: np.ndarray, columns: np.ndarray, stats: np.ndarray
) -> None:
    group_offset = group * tables.shape[-1]
    index = np.empty(len(group), np.intp)
    for j, column in enumerate(columns):
        np.add(group_offset, column, out=index)
        for table, stat in zip(tables, stats):
            np.add.at(table[j].ravel(), index, stat)


def _argmax_gain_by_node(
    gain: np.ndarray, node_idx: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes with positive gain and the first index of each node's maximum gain."""
    max_gain = np.full(n_nodes, ALMOST_ZERO)
    # Unpickled arrays carry a copy of their dtype, which would disable NumPy's fast path without the view.
    np.maximum.at(max_gain, node_idx, gain.view(float))
    best = np.flatnonzero(gain == gather(max_gain, node_idx))
    split_nodes, first = np.unique(node_idx.take(best), return_index=True)
    return split_nodes, best.take(first)


def _sum_over_target_bins(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] if sums.shape[-1] == 1 else sums.sum(axis=-1)


def _binned_median(sums: np.ndarray) -> np.ndarray:
    """Approximate the median by the mean of the target bin containing it. With one bin, this is the overall mean."""
    means = sums[1] / sums[0]
    if means.shape[1] == 1:
        return means[:, 0]
    cum_weights = sums[0].cumsum(axis=1)
    return means[
        np.arange(len(means)), (cum_weights < cum_weights[:, -1:] / 2).sum(axis=1)
    ]


def _absolute_deviation(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute the absolute deviation from the median: the sum of the upper half of the targets minus the lower."""
    cum_weights = weights.cumsum(axis=-1)
    upper_fraction = np.clip(
        (cum_weights - cum_weights[..., -1:] / 2) / np.maximum(weights, 1), 0, 1
    )
    return (totals * (2 * upper_fraction - 1)).sum(axis=-1)
