"""Evaluate random split thresholds without building histograms.

Each node samples one threshold per feature within the range of its rows, so it needs only those ranges and the sums at
each threshold. That is 1/30 the size of a histogram, so a single pass can process a whole level of many trees.
"""

import math

import numpy as np

from fitledger.models.amounts import WeightedLimbs, gather, cache_sized_slices
from fitledger.models.splitting import to_feature_major

# Number of a row's left/right split decisions packed into one byte. The highest bit is always 0.
CUTS_PER_BYTE = 7
# Whether a row goes left, indexed by packed byte and bit. The highest bit selects every row, giving the node total.
IS_LEFT = 1.0 - (np.arange(2**CUTS_PER_BYTE)[:, None] >> np.arange(8) & 1)


def code_ranges(
    n_nodes: int, node_idx: np.ndarray, codes: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return the min and bitwise-inverted max code per feature and node, so both can be merged by taking the minimum."""
    order = gather(
        row_idx,
        np.argsort(node_idx.astype(np.min_scalar_type(n_nodes - 1)), kind="stable"),
    )
    node_sizes = np.bincount(node_idx, minlength=n_nodes)
    nonempty_nodes = np.flatnonzero(node_sizes)
    starts = (node_sizes.cumsum() - node_sizes).take(nonempty_nodes)
    ranges = ~np.zeros((2, codes.shape[1], n_nodes), codes.dtype)
    for column, min_codes, inverted_max_codes in zip(to_feature_major(codes), *ranges):
        grouped = gather(column, order)
        min_codes[nonempty_nodes], inverted_max_codes[nonempty_nodes] = (
            np.minimum.reduceat(grouped, starts),
            ~np.maximum.reduceat(grouped, starts),
        )
    return ranges


def pad_to_lanes(codes: np.ndarray) -> np.ndarray:
    """Return the codes in row-major order, padded so that each row's comparison results pack into whole bytes."""
    n_rows, n_features = codes.shape
    padded_codes = np.zeros(
        (n_rows, 8 * math.ceil(n_features / CUTS_PER_BYTE)), codes.dtype
    )
    padded_codes[:, _lane_indices(n_features)] = codes
    return padded_codes


def sums_at_cuts(
    thresholds: np.ndarray,
    node_idx: np.ndarray,
    padded_codes: np.ndarray,
    row_idx: np.ndarray,
    limbs: WeightedLimbs,
) -> np.ndarray:
    """Sum each limb per feature and node over the rows at or below ``thresholds[node, feature]``.

    Node totals follow the last feature. Each row is accumulated once per byte of split decisions, not once per feature.
    """
    (n_nodes, n_features), n_bytes, padded_thresholds = (
        thresholds.shape,
        padded_codes.shape[1] // 8,
        pad_to_lanes(thresholds),
    )
    accumulators = np.zeros((len(limbs.twins), n_bytes, n_nodes, len(IS_LEFT)), complex)
    for chunk in cache_sized_slices(len(row_idx)):
        codes = (
            padded_codes[chunk]
            if len(row_idx) == len(padded_codes)
            else padded_codes.take(row_idx[chunk], axis=0, mode="wrap")
        )
        split_masks = np.packbits(
            codes > padded_thresholds.take(node_idx[chunk], axis=0, mode="wrap"),
            bitorder="little",
        )
        node_offsets = node_idx[chunk] << CUTS_PER_BYTE
        for byte in range(n_bytes):
            flat_idx = node_offsets + split_masks[byte::n_bytes]
            for acc, limb_pair in zip(accumulators, limbs.twins):
                np.add.at(acc[byte].ravel(), flat_idx, limb_pair[chunk])
    lane_sums = (
        (accumulators @ IS_LEFT).swapaxes(2, 3).reshape(len(accumulators), -1, n_nodes)
    )
    return limbs._replace(
        twins=lane_sums[:, np.append(_lane_indices(n_features), CUTS_PER_BYTE)]
    ).limbs()


def _lane_indices(n_features: int) -> np.ndarray:
    feature_idx = np.arange(n_features)
    return feature_idx + feature_idx // CUTS_PER_BYTE
