"""Test that forest optimisations limit shuffle size, repeated work and memory use without changing the trees."""

import tracemalloc
from functools import reduce

import numpy as np
import pytest

from fitledger.models import branches, forests, trees
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.models.resampling import Resampling
from fitledger.models.splitting import N_CELLS, GrowthRules
from fitledger.models.summaries import ExactSums
from tests.support import force_large_data_plans, fit_all, predict

SUMS = ExactSums.of(10**8, 50.0, 2**-30)
BOOTSTRAP = Resampling(1, True, 1.0, SUMS)


def make_step_data(n_rows, n_bins=32):
    """Generate binned rows whose target has a step large enough that every tree picks the same root split."""
    rng = np.random.default_rng(3)
    bin_indices = rng.integers(0, n_bins, (13, n_rows), np.min_scalar_type(n_bins)).T
    return Block(
        np.arange(n_rows),
        bin_indices,
        20.0 * (bin_indices[:, 0] >= n_bins // 4) + rng.random(n_rows),
    )


def build_crowns(block, n_trees, growth_rules, resampling, max_branch_rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            trees,
            "total",
            lambda blocks, statistic: reduce(np.add, map(statistic, blocks)),
        )
        roots = trees.open_roots(range(n_trees), 1)
        top = trees.grow_across_blocks(
            [block], roots, growth_rules, resampling.weigh, 2**20, max_branch_rows
        )
    return branches.TopTrees(tuple(range(n_trees)), top, 0, growth_rules, resampling)


def collect_parcels(top_trees, block):
    return sorted(
        record
        for batch in block.slices()
        for record in branches._pack_rows_by_group(top_trees, top_trees.teams(), batch)
    )


def measure_peak_memory(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_trees_with_same_top_splits_share_shuffled_rows(monkeypatch):
    block = make_step_data(20_000)
    top_trees = build_crowns(
        block, 8, GrowthRules(13, 13, 4, 1, target_limbs=2), BOOTSTRAP, 20_000
    )

    def grow_and_measure_shuffle():
        shuffle_records = collect_parcels(top_trees, block)
        subtrees = sorted(
            branches._grow_partition(top_trees, top_trees.teams(), shuffle_records)
        )
        return (
            sum(
                len(rows) + len(sample_counts)
                for _, rows, sample_counts in shuffle_records
            ),
            subtrees,
        )

    grouped_bytes, grouped_subtrees = grow_and_measure_shuffle()
    monkeypatch.setattr(branches, "LARGEST_TEAM", 1)
    baseline_bytes, baseline_subtrees = grow_and_measure_shuffle()
    assert (
        grouped_bytes < baseline_bytes / 3
        and grouped_subtrees == baseline_subtrees
        and len(baseline_subtrees) == 16
    )


def test_shallow_forest_on_large_dataset_skips_branch_training(spark):
    rows = make_step_data(600)
    spec = ModelSpec.of(
        "random_forest", n_estimators=forests.TREES_AT_ONCE, max_depth=3
    )
    rows = rows._replace(x=rows.x.astype(float))
    with force_large_data_plans(spark, rows_per_task=500):
        levelwise_model = fit_all(spark, [spec], rows)[spec]
    branch_model = fit_all(spark, [spec], rows)[spec]
    assert levelwise_model.table.count() == 0 < branch_model.table.count()
    assert list(predict(spark, levelwise_model, rows.x)) == list(
        predict(spark, branch_model, rows.x)
    )
    assert levelwise_model.importances() == pytest.approx(
        branch_model.importances(), abs=1e-12
    )


def test_trees_with_same_splits_share_one_traversal_per_pass(monkeypatch):
    original_descend, calls = trees.descend, []
    monkeypatch.setattr(
        trees, "descend", lambda *args: calls.append(1) or original_descend(*args)
    )
    build_crowns(
        make_step_data(5000), 8, GrowthRules(13, 13, 2, 1, target_limbs=2), BOOTSTRAP, 0
    )
    assert len(calls) == 2


def test_largest_branch_uses_less_memory_than_its_rows_as_doubles():
    block = make_step_data(500_000)
    top_trees = build_crowns(
        block,
        1,
        GrowthRules(13, 13, 10, 1, target_limbs=2),
        Resampling(1, False, 1.0, SUMS),
        500_000,
    )
    shuffle_records = collect_parcels(top_trees, block)
    peak = measure_peak_memory(
        lambda: list(
            branches._grow_partition(top_trees, top_trees.teams(), shuffle_records)
        )
    )
    assert peak < 14 * 8 * top_trees.top.left_open["weight"].max()


def test_scoring_memory_does_not_scale_with_tree_count():
    x = np.zeros((10_000, 1))
    stump = trees.Tree(trees.leaves(np.ones(1)), np.zeros((1, 1)))
    small, large = (
        trees.Ensemble.of(np.zeros((1, 31)), [stump] * n, [1.0] * n, "mean")
        for n in (2, 200)
    )
    assert measure_peak_memory(lambda: large.predict(x)) < 1.5 * measure_peak_memory(
        lambda: small.predict(x)
    )
    assert set(large.predict(x)) == {1.0}


def test_branch_partitions_scale_with_cores_and_preserve_leaf_ids(spark, monkeypatch):
    rows, spec = make_step_data(600), ModelSpec.of(
        "random_forest", n_estimators=6, max_features="sqrt"
    )
    rows = rows._replace(x=rows.x.astype(float))
    serial_model = fit_all(spark, [spec], rows)[spec]
    monkeypatch.setattr(branches, "ROWS_PER_TASK", (1, 10**6))
    monkeypatch.setattr(branches.limits, "cores", lambda _: 2)
    parallel_model = fit_all(spark, [spec], rows)[spec]
    assert [
        model.table.rdd.getNumPartitions() for model in (serial_model, parallel_model)
    ] == [1, 6]
    assert np.array_equal(
        *(
            model.remote_predictor()().leaf_ids(rows.x)
            for model in (serial_model, parallel_model)
        )
    )


def test_random_splits_do_not_copy_bin_indices_of_largest_branch():
    block = make_step_data(500_000, N_CELLS)
    growth_rules = GrowthRules(13, 13, 6, 1, target_limbs=2, random_cuts=True)
    top_trees = build_crowns(
        block, 1, growth_rules, Resampling(1, False, 1.0, SUMS), 500_000
    )
    shuffle_records = collect_parcels(top_trees, block)
    peak = measure_peak_memory(
        lambda: list(
            branches._grow_partition(top_trees, top_trees.teams(), shuffle_records)
        )
    )
    assert peak < 14 * 8 * top_trees.top.left_open["weight"].max()
