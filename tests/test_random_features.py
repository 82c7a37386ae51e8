"""Tests for tree traversal and shuffle file cleanup in forests with per-node feature subsampling."""

import time
from pathlib import Path

import numpy as np
import pytest

from fitledger.models import branches, trees
from fitledger.models.catalog import ModelSpec
from fitledger.models.fitting import fit
from fitledger.models.splitting import GrowthRules
from tests.support import make_dataset, predict
from tests.test_forest_work import (
    BOOTSTRAP,
    build_crowns,
    collect_parcels,
    make_step_data,
)


def test_trees_share_split_comparisons_instead_of_traversing_per_row(monkeypatch):
    block = make_step_data(20_003)

    def grow_top_levels_and_route_rows():
        top_levels = build_crowns(
            block, 6, GrowthRules(13, 3, 15, 1, 5, 2, target_limbs=2), BOOTSTRAP, 500
        )
        return top_levels.top.nodes.tobytes(), collect_parcels(top_levels, block)

    with monkeypatch.context() as patch:
        for module in (trees, branches):
            patch.setattr(
                module,
                "descend",
                lambda *_: pytest.fail("A tree was descended row by row."),
            )
        shared_comparison_result = grow_top_levels_and_route_rows()
    for module in (trees, branches):
        monkeypatch.setattr(module, "MOST_NODES", 0)
    assert shared_comparison_result == grow_top_levels_and_route_rows()


def test_shuffle_files_are_deleted_after_subtrees_are_grown(spark, monkeypatch):
    block = make_step_data(2000)
    original_materialize = branches.materialize
    retained_plans = []
    block = block._replace(x=block.x.astype(float))
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    # Keep references to the plans so garbage collection cannot clean up their shuffle files.
    monkeypatch.setattr(
        branches,
        "materialize",
        lambda plan: retained_plans.append(plan) or original_materialize(plan),
    )
    with make_dataset(spark, block) as train:
        train.blocks.whole.count()
        files_before = list_shuffle_files()
        model = fit(
            ModelSpec.of("random_forest", n_estimators=4, max_features="sqrt"), train
        )
        deadline = time.monotonic() + 20
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert retained_plans and not list_shuffle_files() - files_before
    assert np.abs(predict(spark, model, block.x) - block.y).mean() < 2
