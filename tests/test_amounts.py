"""Histogram updates pack each row into the fewest values that keep every sum exact."""

import math

import numpy as np
import pytest

from fitledger.models.amounts import WeightedLimbs
from fitledger.models.blocks import uniform
from fitledger.models.resampling import MAX_DRAWS, Resampling
from fitledger.models.summaries import ExactSums


@pytest.mark.parametrize(
    ("n_terms", "n_twins"), [(10**5, 1), (10**7, 1), (10**9, 1), (10**12, 2)]
)
def test_row_packs_into_one_value_when_limb_sums_stay_exact(n_terms, n_twins):
    rng = np.random.default_rng(1)
    sums = ExactSums.of(n_terms, 30.0, 2**-30)
    y = rng.uniform(-10, 30, 40_000)
    sample_counts = rng.integers(1, 4, 40_000).astype(np.uint8)
    weighted_limbs = WeightedLimbs.once_each(y, sums, int(sample_counts.sum())).times(
        sample_counts
    )
    totals = weighted_limbs._replace(
        twins=weighted_limbs.twins.cumsum(axis=1)[:, -1:]
    ).limbs()
    assert list(totals[:, 0]) == [
        sample_counts.sum(),
        *map(math.fsum, sample_counts * sums.split(y)),
    ]
    assert len(weighted_limbs.twins) == n_twins


@pytest.mark.parametrize("bootstrap", [True, False])
@pytest.mark.parametrize("share", [0.3, 0.5, 1.0])
def test_sample_count_lookup_matches_direct_sampling(bootstrap, share):
    ids = np.arange(-50_000, 50_000)
    uniform_values = uniform(ids, 42, 7)
    poisson_pmf = [
        math.exp(-share) * share**k / math.factorial(k) for k in range(MAX_DRAWS)
    ]
    expected = (
        (uniform_values > np.cumsum(poisson_pmf)[:, None]).sum(axis=0)
        if bootstrap
        else uniform_values < share
    )
    assert np.array_equal(
        Resampling(42, bootstrap, share, ExactSums((1.0,))).draws(ids, 7), expected
    )
