"""Boosting scans its cached blocks hundreds of times, so they must contain only the required fields."""

import pickle

import numpy as np
import pytest

from fitledger.models import trees
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from tests.support import fit_all


@pytest.mark.parametrize(("subsample", "row_bytes"), [(1.0, 2 + 8), (0.5, 2 + 8 + 8)])
def test_blocks_store_bins_and_residuals_with_ids_only_when_subsampling(
    spark, monkeypatch, subsample, row_bytes
):
    x = np.random.default_rng(2).random((5000, 2))
    original_total = trees.total
    bytes_per_pass = []

    def spy_total(blocks, *args):
        bytes_per_pass.append(blocks.map(lambda block: len(pickle.dumps(block))).sum())
        return original_total(blocks, *args)

    monkeypatch.setattr(trees, "total", spy_total)
    spec = ModelSpec.of(
        "gradient_boosting", n_estimators=1, max_depth=1, subsample=subsample
    )
    fit_all(spark, [spec], Block(np.arange(len(x)), x, x.sum(axis=1)))
    assert bytes_per_pass[-1] // len(x) == row_bytes
