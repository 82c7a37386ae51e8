"""Test that the fast paths for large blocks produce the same trees as the unoptimized path, with less work."""

import numpy as np
import pytest

from fitledger.models import splitting, trees
from fitledger.models.blocks import Block
from fitledger.models.resampling import Resampling
from fitledger.models.splitting import GrowthRules
from fitledger.models.summaries import ExactSums

N_ROWS = 40_000
SUMS = ExactSums.of(10**8, 50.0, 2**-30)


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(6)
    bin_indices = rng.integers(0, 32, (N_ROWS, 5)).astype(np.uint8)
    return Block(
        np.arange(N_ROWS),
        bin_indices,
        np.sqrt(bin_indices).sum(axis=1) + rng.random(N_ROWS),
    )


def grow_tree(block):
    resampling = Resampling(1, True, 1.0, SUMS)
    rules = GrowthRules(5, 5, 8, 1, target_limbs=len(SUMS.grids))
    row_stats = resampling.amounts(resampling.draws(block.ids, 0), block.y)
    node_indices = np.zeros(N_ROWS, np.intp)
    return trees.grow_within_task(
        trees.open_roots([0], 1), rules, node_indices, block.x, row_stats
    ).nodes


def test_histogram_subtraction_scans_only_smaller_sibling(block, monkeypatch):
    original_histogram = GrowthRules.histogram
    row_counts = []

    def histogram_spy(rules, frontier, slots, *args):
        row_counts.append(len(slots))
        return original_histogram(rules, frontier, slots, *args)

    monkeypatch.setattr(GrowthRules, "histogram", histogram_spy)
    nodes = grow_tree(block)
    assert sum(row_counts) <= (1 + 7 / 2) * N_ROWS
    monkeypatch.setattr(trees, "ROWS_FOR_SUBTRACTION", N_ROWS + 1)
    monkeypatch.setattr(splitting, "ROWS_FOR_PAIRS", N_ROWS + 1)
    assert grow_tree(block).tobytes() == nodes.tobytes()


@pytest.mark.parametrize("steps", [0, 1, 4, trees.UNLIMITED_DEPTH])
def test_shared_root_traversal_matches_per_row_traversal(block, steps):
    nodes = grow_tree(block)
    per_row_nodes = trees.descend(nodes, block.x, np.zeros(N_ROWS, np.intp), steps)
    assert np.array_equal(trees.descend(nodes, block.x, 0, steps), per_row_nodes)
