"""Decision trees, random forests, extra trees and bagging: models that average independently trained trees.

Training follows PLANET (Panda et al., 2009). The *top tree*, made up of the root and all nodes with too many rows for
one task, is split using histograms aggregated by Spark. After a shuffle, its open leaves are grown into subtrees
(*branches*). Branches stay in a DataFrame, since fully grown trees are as large as their training data. Unlike Spark
ML's forests, the result does not depend on partitioning, and random splits, a minimum node size and additional split
criteria are supported.
"""

import math
from functools import reduce
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from fitledger import limits
from fitledger.models.blocks import Block, Blocks, TrainingSubset, kept, total
from fitledger.models.branches import TopTrees, grow_branches
from fitledger.models.catalog import ModelSpec
from fitledger.models.resampling import MAX_DRAWS, Resampling
from fitledger.models.splitting import GrowthRules, bin_edges
from fitledger.models.summaries import Buckets, ExactSums
from fitledger.models.trees import (
    BUCKETS_PER_COLUMN,
    NODE,
    OPEN_NODE,
    UNLIMITED_DEPTH,
    Ensemble,
    BinningMetadata,
    grow_across_blocks,
    open_roots,
)

BAGGING_DEPTH = 30
# Limits the top trees sent to executors per pass, and caps a shuffle at this multiple of the training rows or of the
# per-task row limit, whichever is larger.
TREES_AT_ONCE = 32
# Up to this depth, finishing a batch of trees with distributed passes is cheaper than shuffling their rows.
SHALLOW_DEPTH = 5
# The equivalent threshold for random splits, which have cheaper passes and wider rows.
SHALLOW_RANDOM_DEPTH = 12


def fit_forest(
    blocks: Blocks, subset: TrainingSubset, spec: ModelSpec, metadata: BinningMetadata
) -> tuple[Ensemble, DataFrame]:
    """Fit a forest and return its top trees, which must fit the broadcast limit, and a DataFrame of its branches."""
    params = spec.params
    train_blocks = blocks.training(subset)
    byte_budget = limits.broadcast_bytes(blocks.spark)
    rows_per_task = limits.rows_per_task(blocks.spark)
    sums = ExactSums.of(
        2 * metadata.n_rows + 4 * MAX_DRAWS, metadata.magnitude, metadata.resolution
    )
    growth = _build_growth_rules(train_blocks, spec, metadata, sums)
    resampling = Resampling(
        growth.seed,
        params.get("bootstrap", False),
        params.get("max_samples", 1.0),
        sums,
    )
    encode, edges = (
        (metadata.in_cells, metadata.ranges)
        if growth.random_cuts
        else (metadata.binned, metadata.edges)
    )

    n_trees = params.get("n_estimators", 1)
    top_batches = []
    branch_dfs = []
    max_branch_rows = (
        0
        if metadata.n_rows > rows_per_task
        and _can_skip_branches(growth, n_trees, byte_budget)
        else rows_per_task
    )
    with kept(train_blocks.map(encode)) as encoded_blocks:
        for tree_ids in batched(
            range(n_trees), TREES_AT_ONCE * max(rows_per_task // metadata.n_rows, 1)
        ):
            roots = open_roots(tree_ids, growth.seed)
            top = grow_across_blocks(
                encoded_blocks,
                roots,
                growth,
                resampling.weigh,
                byte_budget,
                max_branch_rows,
            )
            top_trees = TopTrees(
                tree_ids,
                top,
                sum(len(batch.nodes) for batch in top_batches),
                growth,
                resampling,
            )
            branch_dfs.append(grow_branches(blocks.spark, encoded_blocks, top_trees))
            top_batches.append(top._replace(left_open=None))
            byte_budget -= top.nodes.nbytes
    options = {
        "low": metadata.low,
        "high": metadata.high,
        "random_cuts": growth.random_cuts,
    }
    return Ensemble.of(edges, top_batches, [1.0] * n_trees, "mean", **options), reduce(
        DataFrame.union, branch_dfs
    )


def _can_skip_branches(growth: GrowthRules, n_trees: int, byte_budget: int) -> bool:
    """Return whether the forest has enough trees to amortise its passes and is small enough to need no branches."""
    depth_limit = SHALLOW_DEPTH if growth.needs_histograms else SHALLOW_RANDOM_DEPTH
    is_shallow = growth.max_depth <= depth_limit and growth.n_levels == 1
    bytes_per_leaf = 2 * NODE.itemsize + OPEN_NODE.itemsize
    return is_shallow and TREES_AT_ONCE <= n_trees <= byte_budget // (
        bytes_per_leaf * 2**growth.max_depth
    )


def _build_growth_rules(
    train_blocks: RDD[Block],
    spec: ModelSpec,
    metadata: BinningMetadata,
    sums: ExactSums,
) -> GrowthRules:
    params = spec.params
    n_features = len(metadata.edges)
    criterion = spec.params.get("criterion", "squared_error")
    if criterion == "poisson" and metadata.low < 0:
        raise ValueError("The Poisson criterion needs targets that are not negative.")
    return GrowthRules(
        n_features,
        n_tried=_feature_count(params.get("max_features"), n_features),
        max_depth=(
            BAGGING_DEPTH
            if spec.model_type == "bagging"
            else params["max_depth"] or UNLIMITED_DEPTH
        ),
        seed=params["random_state"],
        min_split=params.get("min_samples_split", 2),
        min_leaf=params.get("min_samples_leaf", 1),
        target_limbs=len(sums.grids),
        random_cuts=spec.model_type == "extra_trees"
        or params.get("splitter") == "random",
        features_per_tree=spec.model_type == "bagging",
        repeat_features=params.get("bootstrap_features", False),
        criterion=criterion,
        target_edges=(
            _target_edges(train_blocks, params["target_bins"])
            if criterion == "absolute_error"
            else None
        ),
    )


def _target_edges(train_blocks: RDD[Block], n_bins: int) -> np.ndarray:
    """Compute the target's bin edges. Medians from these bins are exact if each distinct target has its own bin."""
    if n_bins < 2:
        raise ValueError(f"target_bins must be at least 2, not {n_bins}.")
    limit = max(BUCKETS_PER_COLUMN, n_bins)
    buckets = total(
        train_blocks,
        lambda block: Buckets.of(np.zeros_like(block.ids), block.y, 1, limit),
        Buckets.merge,
    )
    return bin_edges(
        buckets.low, buckets.high, buckets.size, min(n_bins, len(buckets.size) + 1)
    )


def _feature_count(max_features: str | float | None, n_features: int) -> int:
    """Resolve ``max_features`` to a count: 'sqrt', 'log2', a fraction up to 1, an integer above 1, or None for all."""
    if max_features is None or isinstance(max_features, str):
        return max(
            1,
            int(
                {None: float, "sqrt": math.sqrt, "log2": math.log2}[max_features](
                    n_features
                )
            ),
        )
    if max_features <= 0 or (max_features > 1 and max_features != int(max_features)):
        raise ValueError(
            f"max_features must be a share above 0 or a whole number of features, not {max_features}."
        )
    return min(
        n_features,
        max(1, int(max_features * n_features if max_features <= 1 else max_features)),
    )
