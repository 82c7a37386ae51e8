"""Tests that extra trees on large data are grown from feature ranges and split sums, without histograms or subtrees."""

from functools import reduce

import numpy as np
import pytest

from fitledger.models import forests, trees
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.models.resampling import Resampling
from fitledger.models.splitting import N_CELLS, GrowthRules
from fitledger.models.summaries import ExactSums
from tests.support import force_large_data_plans, fit_all, predict


def make_binned_rows(n_rows, n_features):
    """Build a binned block where the first feature uses only the lowest and highest bins and the second is constant."""
    rng = np.random.default_rng(8)
    bins = rng.integers(0, N_CELLS + 1, (n_rows, n_features), np.uint16)
    bins[:, 0], bins[:, 1:2] = N_CELLS * (bins[:, 0] % 2), 0
    return Block(
        np.arange(n_rows), bins, np.sin(bins / 9000).sum(axis=1) + rng.random(n_rows)
    )


def test_extra_trees_on_large_data_are_grown_without_subtrees(spark):
    block = make_binned_rows(600, 13)
    spec = ModelSpec.of("extra_trees", n_estimators=forests.TREES_AT_ONCE)
    block = block._replace(x=block.x.astype(float))
    with force_large_data_plans(spark, rows_per_task=500):
        multipass_model = fit_all(spark, [spec], block)[spec]
    subtree_model = fit_all(spark, [spec], block)[spec]
    assert multipass_model.table.count() == 0 < subtree_model.table.count()
    assert list(predict(spark, multipass_model, block.x)) == list(
        predict(spark, subtree_model, block.x)
    )
    assert multipass_model.importances() == pytest.approx(
        subtree_model.importances(), abs=1e-12
    )


@pytest.mark.parametrize("n_features", [1, 7, 13, 15])
@pytest.mark.parametrize("n_terms", [10**4, 10**8, 10**13])
def test_trees_from_ranges_and_sums_match_histogram_trees(
    monkeypatch, n_features, n_terms
):
    block = make_binned_rows(3000, n_features)
    sums = ExactSums.of(n_terms, 20.0, 2**-30)
    roots = trees.open_roots(range(3), 1)
    growth_rules = GrowthRules(
        n_features, n_features, 8, 1, 6, 2, len(sums.grids), random_cuts=True
    )
    monkeypatch.setattr(
        trees,
        "total",
        lambda blocks, statistic, merge=np.add: reduce(merge, map(statistic, blocks)),
    )

    def grow_trees():
        weight_fn = Resampling(1, False, 1.0, sums).weigh
        return trees.grow_across_blocks(
            list(block.slices(1100)), roots, growth_rules, weight_fn, 2**20
        ).nodes.tobytes()

    with monkeypatch.context() as patch:
        patch.setattr(
            GrowthRules, "histogram", lambda *_: pytest.fail("A histogram was counted.")
        )
        patch.setattr(trees, "HISTOGRAM_BYTES_PER_PASS", 30_000)
        nodes_without_histograms = grow_trees()
    monkeypatch.setattr(GrowthRules, "needs_histograms", True)
    assert nodes_without_histograms == grow_trees()
