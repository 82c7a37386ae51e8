"""Per-row histogram contributions and fast NumPy row selection helpers."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from fitledger.models.summaries import MANTISSA_BITS, ExactSums

# Chunk size for multi-step row operations, chosen to keep the data in the CPU cache.
CACHE_CHUNK_ROWS = 16_384


def cache_sized_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, min(start + CACHE_CHUNK_ROWS, n_rows))
        for start in range(0, n_rows, CACHE_CHUNK_ROWS)
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select along the last axis. Indices must be in range; bounds checking would double the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def gather_sorted(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Like ``gather`` for strictly increasing indices, but skip the copy when all rows are selected."""
    return values if len(indices) == values.shape[-1] else gather(values, indices)


class WeightedLimbs(NamedTuple):
    """Limbs of each row's weight and weighted target, packed two per complex number so one addition sums both.

    If ``unit`` is set, the last of three limbs is divided by it and packed into the fractional part of an integer
    weight.
    """

    twins: np.ndarray
    n_limbs: int
    unit: float | None = None

    @classmethod
    def of(cls, limbs: Sequence[np.ndarray | float]) -> Self:
        packed = np.zeros((math.ceil(len(limbs) / 2), len(limbs[-1])), complex)
        for i, limb in enumerate(limbs):
            (packed.imag if i % 2 else packed.real)[i // 2] = limb
        return cls(packed, len(limbs))

    @classmethod
    def once_each(cls, targets: np.ndarray, sums: ExactSums, max_weight: int) -> Self:
        """Build limbs for unit-weight rows, for histograms with a total weight of up to ``max_weight``.

        A limb is packed into the weight only if no sum can incur rounding error.
        """
        limbs = sums.split(targets)
        headroom = 2.0 ** max_weight.bit_length()
        if (
            len(limbs) != 2
            or headroom**2 * (sums.grids[0] / sums.grids[1]) > 2**MANTISSA_BITS
        ):
            return cls.of([1.0, *limbs])
        unit = headroom * sums.grids[0]
        return cls(cls.of([1 + limbs[1] / unit, limbs[0]]).twins, 3, unit)

    def take(self, indices: np.ndarray) -> Self:
        return self._replace(twins=gather_sorted(self.twins, indices))

    def times(self, counts: np.ndarray) -> Self:
        return self._replace(twins=self.twins * counts)

    def limbs(self) -> np.ndarray:
        limbs = np.empty((self.n_limbs, *self.twins.shape[1:]))
        limbs[1::2] = self.twins.imag[: self.n_limbs // 2]
        if self.unit is None:
            limbs[::2] = self.twins.real
        else:
            limbs[2] = self.twins.real[0]
            limbs[2] -= np.rint(limbs[2], out=limbs[0])
            limbs[2] *= self.unit
        return limbs
