"""Bootstrap sampling and subsampling of the training rows for each tree in a forest."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np

from fitledger.models.amounts import (
    WeightedLimbs,
    gather,
    cache_sized_slices,
    gather_sorted,
)
from fitledger.models.blocks import Block, leading_bits, hash_keys, uniform
from fitledger.models.splitting import Sampler
from fitledger.models.summaries import ExactSums

# The probability of sampling a row more than this many times is below 1e-13.
MAX_DRAWS = 16
# This many leading bits of a row's random value are almost always enough to determine its sample count.
LOOKUP_BITS = 15
UNRESOLVED_COUNT = 255


@dataclass(frozen=True)
class Resampling:
    """A sampling strategy that determines how many times each row is drawn for each tree."""

    seed: int
    bootstrap: bool
    row_share: float
    sums: ExactSums

    @property
    def takes_all_once(self) -> bool:
        return not self.bootstrap and self.row_share >= 1

    def draws(self, ids: np.ndarray, tree_id: int) -> np.ndarray:
        return self.draws_of_seeded(hash_keys(ids, self.seed), tree_id)

    def draws_of_seeded(self, hashed_ids: np.ndarray, tree_id: int) -> np.ndarray:
        """Like ``draws``, but for IDs already hashed with the seed, so that all trees can reuse the hashes."""
        counts = np.ones(len(hashed_ids), np.uint8)
        if self.takes_all_once:
            return counts
        count_lookup = _counts_by_leading_bits(self.bootstrap, self.row_share)
        for chunk in cache_sized_slices(len(hashed_ids)):
            counts[chunk] = gather(
                count_lookup, leading_bits(hashed_ids[chunk], tree_id, LOOKUP_BITS)
            )
        if len(unresolved_idx := np.flatnonzero(counts == UNRESOLVED_COUNT)):
            counts[unresolved_idx] = _counts(
                self.bootstrap,
                self.row_share,
                uniform(hashed_ids[unresolved_idx], tree_id),
            )
        return counts

    def amounts(self, counts: np.ndarray, y: np.ndarray) -> WeightedLimbs:
        unweighted_limbs = WeightedLimbs.once_each(y, self.sums, int(counts.sum()))
        return (
            unweighted_limbs if self.takes_all_once else unweighted_limbs.times(counts)
        )

    def weigh(
        self, block: Block, tree_ids: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, Sampler]]:
        hashed_ids = hash_keys(block.ids, self.seed)
        unweighted_limbs = WeightedLimbs.once_each(
            block.y, self.sums, MAX_DRAWS * len(block.y)
        )

        def sample_rows(
            tree_id: int, row_idx: np.ndarray
        ) -> tuple[np.ndarray, WeightedLimbs]:
            if self.takes_all_once:
                return row_idx, unweighted_limbs.take(row_idx)
            counts = self.draws_of_seeded(gather_sorted(hashed_ids, row_idx), tree_id)
            sampled_idx = np.flatnonzero(counts > 0)
            row_idx = gather_sorted(row_idx, sampled_idx)
            return row_idx, unweighted_limbs.take(row_idx).times(
                gather_sorted(counts, sampled_idx)
            )

        return ((block.x, partial(sample_rows, tree_id)) for tree_id in tree_ids)


def _counts(bootstrap: bool, row_share: float, random_values: np.ndarray) -> np.ndarray:
    """Map uniform random values to sample counts. Bootstrapping uses Poisson counts, so tasks need no coordination."""
    if not bootstrap:
        return random_values < row_share
    probabilities = [
        math.exp(-row_share) * row_share**k / math.factorial(k)
        for k in range(MAX_DRAWS)
    ]
    return np.searchsorted(np.cumsum(probabilities), random_values)


@lru_cache
def _counts_by_leading_bits(bootstrap: bool, row_share: float) -> np.ndarray:
    boundary_counts = _counts(
        bootstrap, row_share, np.arange(2**LOOKUP_BITS + 1) / 2**LOOKUP_BITS
    ).astype(np.uint8)
    return np.where(
        boundary_counts[:-1] == boundary_counts[1:],
        boundary_counts[:-1],
        UNRESOLVED_COUNT,
    )
