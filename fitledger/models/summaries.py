"""Distributed sums and quantiles that are bitwise reproducible regardless of row order or partitioning."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark import RDD

from fitledger.models.blocks import total

MANTISSA_BITS = 52
FLOAT_BITS = 64
# Maximum number of buckets per group in each quantile refinement pass.
REFINEMENT_BUCKETS = 512

# Maps a block to the zero-based group indices and values of its rows.
Grouping = Callable[[Any], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ExactSums:
    """Splits values into limbs, each quantised to a grid coarse enough for exact floating-point summation.

    More rows or a wider range add limbs rather than reduce precision. Most tables need only one limb.
    """

    grids: tuple[float, ...]

    @classmethod
    def of(cls, n_terms: int, max_mean: float, resolution: float) -> Self:
        """Choose grids for summing up to ``n_terms`` values averaging at most ``max_mean``, at ``resolution``."""
        max_exp = math.frexp(n_terms * max_mean)[1] - MANTISSA_BITS
        min_exp = math.frexp(resolution)[1] - 1
        exponents = (
            *range(max_exp, min_exp, n_terms.bit_length() - MANTISSA_BITS),
            min_exp,
        )
        return cls(tuple(math.ldexp(1.0, exponent) for exponent in exponents))

    def split(self, values: np.ndarray) -> np.ndarray:
        """Decompose ``values`` into an array with one row per limb."""
        limbs = np.empty((len(self.grids), len(values)))
        limbs[-1] = np.rint(values / self.grids[-1]) * self.grids[-1]
        for i, grid in enumerate(self.grids[:-1]):
            limbs[i] = np.rint(limbs[-1] / grid) * grid
            limbs[-1] -= limbs[i]
        return limbs


class Buckets(NamedTuple):
    """A mergeable histogram with at most ``limit`` ascending buckets per group, each with a count and value range.

    Values share a bucket if they differ only in their low-order bits, and each group truncates as few bits as possible.
    Every value is counted, and a low-cardinality group gets one bucket per distinct value.
    """

    group: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    dropped_bits: np.ndarray
    limit: int

    @classmethod
    def of(
        cls, group: np.ndarray, values: np.ndarray, n_groups: int, limit: int
    ) -> Self:
        zero_normalized = values + 0.0
        counts = np.ones(len(values), np.int64)
        dropped_bits = np.zeros(n_groups, np.int64)
        return cls(
            group.astype(np.intp),
            zero_normalized,
            zero_normalized,
            counts,
            dropped_bits,
            limit,
        )._compacted()

    def merge(self, *others: Self) -> Self:
        *columns, dropped_bits, _ = zip(self, *others)
        return type(self)(
            *map(np.concatenate, columns), np.max(dropped_bits, axis=0), self.limit
        )._compacted()

    def _compacted(self) -> Self:
        if not len(self.group):
            return self
        # Equal values share a bucket, so only the second sort must be stable. Downcasting lets it use radix sort.
        order, downcast_group = np.argsort(self.low), self.group.astype(
            np.min_scalar_type(len(self.dropped_bits))
        )
        order = order.take(np.argsort(downcast_group.take(order), kind="stable"))
        group, low, high, size = (column[order] for column in self[:4])
        diff_bits = _bit_length(low[1:].view(np.uint64) ^ low[:-1].view(np.uint64))
        is_same_group = np.diff(group) == 0
        flat_idx = (group[1:] * (FLOAT_BITS + 1) + diff_bits)[is_same_group]
        n_edges = np.bincount(
            flat_idx, minlength=len(self.dropped_bits) * (FLOAT_BITS + 1)
        ).reshape(-1, FLOAT_BITS + 1)
        remaining_edges = n_edges.sum(axis=1, keepdims=True) - n_edges.cumsum(axis=1)
        dropped_bits = np.maximum(
            self.dropped_bits, (remaining_edges >= self.limit).sum(axis=1)
        )
        starts = np.flatnonzero(
            np.append(True, ~is_same_group | (diff_bits > dropped_bits[group[1:]]))
        )
        high = np.maximum.reduceat(high, starts)
        size = np.add.reduceat(size, starts)
        return type(self)(
            group[starts], low[starts], high, size, dropped_bits, self.limit
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)


def quantiles(
    blocks: RDD, grouped: Grouping, n_groups: int, probability: float
) -> np.ndarray:
    """Return each group's smallest value whose empirical CDF is at least ``probability``, or 0 for an empty group.

    Each pass narrows a group's range to the bucket containing its quantile, until a single value remains.
    """
    low = np.full(n_groups, -np.inf)
    high = np.full(n_groups, np.inf)
    rank = None
    while (low < high).any():
        buckets = total(
            blocks, partial(_buckets_between, grouped, low, high), Buckets.merge
        )
        sizes = np.bincount(buckets.group, buckets.size, n_groups)
        if not sizes.any():
            return np.zeros(n_groups)
        target_rank = (
            sizes.cumsum()
            - sizes
            + (np.ceil(probability * sizes) if rank is None else rank * (sizes > 0))
        )
        cum_counts = buckets.size.cumsum()
        bucket_idx = np.searchsorted(cum_counts, target_rank)
        rank = target_rank - cum_counts[bucket_idx] + buckets.size[bucket_idx]
        low, high = (
            np.where(sizes > 0, bounds[bucket_idx], 0.0)
            for bounds in (buckets.low, buckets.high)
        )
    return low


def _buckets_between(
    grouped: Grouping, low: np.ndarray, high: np.ndarray, block: Any
) -> Buckets:
    group, values = grouped(block)
    in_range = (low[group] <= values) & (values <= high[group])
    return Buckets.of(group[in_range], values[in_range], len(low), REFINEMENT_BUCKETS)
