"""Gradient boosting and AdaBoost: trees are trained sequentially, each on the errors of the previous ones.

The binned features are cached once, and only a residual or weight per row and fit changes between iterations. Each
tree level needs at most one histogram aggregation by fit and node. Fits with the same growth rules, such as the folds
of one model, share that aggregation.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD

from fitledger.models.amounts import WeightedLimbs, gather, gather_sorted
from fitledger.models.blocks import (
    Block,
    FitBlocks,
    TrainingSubset,
    StatefulBlocks,
    total,
    uniform,
)
from fitledger.models.catalog import ModelSpec
from fitledger.models.lookahead import Lookahead
from fitledger.models.splitting import Sampler, GrowthRules
from fitledger.models.summaries import ExactSums, quantiles
from fitledger.models.trees import (
    NODE,
    Ensemble,
    GrowthResult,
    BinningMetadata,
    Tree,
    descend,
    grow_across_blocks,
    leaves,
    open_roots,
)

# Fits with the same values for these parameters can be trained together.
SHARED_PARAMS = ("loss", "max_depth", "min_samples_split", "min_samples_leaf")
# Below this row count, the overhead of launching a task outweighs the gain in parallelism.
MIN_ROWS_PER_TASK = 2**15
# The target quantile of the quantile loss, and the fraction of residuals that the Huber loss treats as inliers.
LOSS_QUANTILE = 0.9
# Losses whose gradient depends only on the sign of the residual.
SIGN_LOSSES = ("absolute_error", "quantile")
# Rounding resolution for values of order 1, such as row weights and absolute-loss gradients.
UNIT_RESOLUTION = 2**-30
ADABOOST_DEPTH = 3
ADABOOST_MIN_WEIGHT = 1e-3
ADABOOST_LOSSES = {
    "linear": np.positive,
    "square": np.square,
    "exponential": lambda error: -np.expm1(-error),
}

# Maps a fit index and its block to each row's group ID and values.
FitGrouping = Callable[[int, Block], tuple[np.ndarray, np.ndarray]]
# A ``Sampler`` that takes a fit index and its block as leading arguments.
FitSampler = Callable[[int, Block, np.ndarray], tuple[np.ndarray, WeightedLimbs]]


class BoostingJob(NamedTuple):
    spec: ModelSpec
    part: TrainingSubset
    outline: BinningMetadata


def max_model_bytes(spec: ModelSpec) -> int:
    """Return the size in bytes of a boosted model, assuming every tree is fully grown."""
    return (
        spec.params["n_estimators"]
        * NODE.itemsize
        * 2 ** (spec.params.get("max_depth", ADABOOST_DEPTH) + 1)
    )


def fit_gradient_boosting(
    whole: RDD[Block], members: Sequence[BoostingJob], room: int
) -> list[Ensemble]:
    """Fit gradient boosting (Friedman, 2001) with squared, absolute, Huber or quantile loss, within ``room`` bytes.

    ``members`` must be sorted by number of trees, descending.
    """
    specs, _, binnings = zip(*members)
    params = specs[0].params
    n_features = len(binnings[0].edges)
    steps = _GradientSteps.of(specs, binnings)
    n_trees, rates = (
        np.array([spec.params[name] for spec in specs])
        for name in ("n_estimators", "learning_rate")
    )
    min_samples = (params["min_samples_split"], params["min_samples_leaf"])
    n_limbs = len(steps.limbs.sums.grids)
    rules = GrowthRules(
        n_features,
        n_features,
        params["max_depth"],
        0,
        *min_samples,
        target_limbs=n_limbs,
    )
    lookahead = (
        Lookahead(rules, rates)
        if params["loss"] == "squared_error" and rules.max_depth > 1
        else None
    )

    unused_fields = ("y", "ids") if set(steps.subsamples) == {1} else ("y",)
    with _build_binned_blocks(whole, members, unused_fields, np.copy) as residuals:
        bases = np.clip(
            steps.start(residuals.blocks),
            *zip(*((binning.low, binning.high) for binning in binnings)),
        )
        trees, update_nodes = [[] for _ in specs], leaves(bases)
        for stage in range(n_trees[0]):
            fits = range(np.count_nonzero(n_trees > stage))
            residuals.update(fits, partial(_residuals, update_nodes))
            result = steps.fit_trees(
                residuals.blocks, rules, stage, fits, room, lookahead
            )
            for model_trees, tree in zip(trees, result.trees()):
                model_trees.append(tree)
            update_nodes, room = result.nodes, room - result.nodes.nbytes
            update_nodes["value"] *= rates[result.roots]
    return [
        Ensemble.of(
            binning.edges, model_trees, [rate] * len(model_trees), "sum", base=base
        )
        for binning, model_trees, rate, base in zip(
            binnings, trees, rates, bases.tolist()
        )
    ]


def _build_binned_blocks(
    whole: RDD[Block],
    members: Sequence[BoostingJob],
    unused_fields: Sequence[str],
    init_state: Callable[[np.ndarray], np.ndarray],
) -> StatefulBlocks:
    """Bin each fit's training rows in every block, and initialize their state by applying ``init_state`` to the targets.

    Every pass rereads the blocks, so ``unused_fields`` are dropped. Fits on the same training subset share blocks.
    """
    binnings = {job.part: job.outline for job in members}

    def bin_per_fit(block: Block) -> list[Block]:
        binned = {
            subset: binning.binned(subset.training(block))
            for subset, binning in binnings.items()
        }
        return [
            binned[job.part]._replace(**dict.fromkeys(unused_fields)) for job in members
        ]

    def build_initial_states(block: Block) -> list[np.ndarray]:
        return [init_state(block.y[job.part.masks(block)[0]]) for job in members]

    coalesced = whole.coalesce(
        math.ceil(sum(job.outline.n_rows for job in members) / MIN_ROWS_PER_TASK)
    )
    return StatefulBlocks(
        coalesced.map(bin_per_fit), coalesced.map(build_initial_states)
    )


def _residuals(nodes: np.ndarray, fit: int, block: Block) -> np.ndarray:
    return block.state - gather(nodes["value"], descend(nodes, block.x, fit))


def _concat_over_fits(
    grouped: FitGrouping, blocks: FitBlocks
) -> tuple[np.ndarray, ...]:
    return tuple(
        np.concatenate(parts, axis=-1)
        for parts in zip(*starmap(grouped, blocks.items()))
    )


def _iter_fit_samplers(
    drawn: FitSampler, blocks: FitBlocks, fits: Sequence[int]
) -> Iterator[tuple[np.ndarray, Sampler]]:
    return ((blocks[fit].x, partial(drawn, fit, blocks[fit])) for fit in fits)


class _PerFitExactSums(NamedTuple):
    """Exact sums for several fits. Each fit rounds to its own grid, so its trees do not depend on the other fits."""

    sums: ExactSums
    grids: np.ndarray

    @classmethod
    def of(
        cls,
        binnings: Sequence[BinningMetadata],
        max_value: float,
        resolutions: Sequence[float],
    ) -> Self:
        sums = ExactSums.of(
            max(binning.n_rows for binning in binnings), max_value, min(resolutions)
        )
        return cls(sums, np.ldexp(0.5, np.frexp(resolutions)[1]))

    def rounded(self, fit: int, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.grids[fit]) * self.grids[fit]

    def split(self, fit: int, values: np.ndarray) -> np.ndarray:
        return self.sums.split(self.rounded(fit, values))


@dataclass(frozen=True)
class _GradientSteps:
    """Loss-specific gradient boosting steps, run on blocks whose ``state`` holds the residuals."""

    loss: str
    subsamples: tuple[float, ...]
    seeds: tuple[int, ...]
    limbs: _PerFitExactSums

    @classmethod
    def of(
        cls, specs: Sequence[ModelSpec], binnings: Sequence[BinningMetadata]
    ) -> Self:
        loss = specs[0].params["loss"]
        max_value = (
            1.0
            if loss in SIGN_LOSSES
            else 4 * max(binning.magnitude for binning in binnings)
        )
        resolutions = [
            UNIT_RESOLUTION if loss in SIGN_LOSSES else binning.resolution
            for binning in binnings
        ]
        subsamples, seeds = (
            tuple(spec.params[name] for spec in specs)
            for name in ("subsample", "random_state")
        )
        return cls(
            loss,
            subsamples,
            seeds,
            _PerFitExactSums.of(binnings, max_value, resolutions),
        )

    @property
    def level(self) -> float:
        return LOSS_QUANTILE if self.loss == "quantile" else 0.5

    def start(self, blocks: RDD[FitBlocks]) -> np.ndarray:
        """Return the optimal constant prediction for each fit. The residuals must still equal the targets."""

        def group_by_fit(fit: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
            return np.full(len(block.state), fit), block.state

        if self.loss == "squared_error":
            return self._means(blocks, group_by_fit, len(self.seeds))
        return quantiles(
            blocks,
            partial(_concat_over_fits, group_by_fit),
            len(self.seeds),
            self.level,
        )

    def fit_trees(
        self,
        blocks: RDD[FitBlocks],
        rules: GrowthRules,
        stage: int,
        fits: range,
        room: int,
        ahead: Lookahead | None,
    ) -> GrowthResult:
        """Grow one tree per fit on the negative gradient, then apply the loss-specific update to its leaf values."""

        def abs_residuals_by_fit(
            fit: int, block: Block
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.full(len(block.state), fit), np.abs(block.state)

        def residuals_by_leaf(fit: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
            sampled = self._drawn(fit, block, np.arange(len(block.state)), stage)
            return gather_sorted(descend(nodes, block.x, fit), sampled), gather_sorted(
                block.state, sampled
            )

        def corrections_by_leaf(
            fit: int, block: Block
        ) -> tuple[np.ndarray, np.ndarray]:
            leaf, residual = residuals_by_leaf(fit, block)
            return leaf, self._slope(residual - nodes["value"][leaf], deltas[fit])

        deltas = [np.inf] * len(fits)
        if self.loss == "huber":
            deltas = quantiles(
                blocks,
                partial(_concat_over_fits, abs_residuals_by_fit),
                len(fits),
                LOSS_QUANTILE,
            )
        make_samplers = partial(
            _iter_fit_samplers, partial(self._slopes, deltas, stage)
        )
        result = grow_across_blocks(
            blocks, open_roots(fits, 0), rules, make_samplers, room, ahead=ahead
        )
        nodes = result.nodes
        if self.loss != "squared_error":
            nodes["value"] = quantiles(
                blocks,
                partial(_concat_over_fits, residuals_by_leaf),
                len(nodes),
                self.level,
            )
        if self.loss == "huber":
            nodes["value"] += self._means(blocks, corrections_by_leaf, len(nodes))
        return result

    def _drawn(
        self, fit: int, block: Block, rows: np.ndarray, stage: int
    ) -> np.ndarray:
        if self.subsamples[fit] == 1:
            return rows
        return rows.compress(
            uniform(gather_sorted(block.ids, rows), self.seeds[fit], stage)
            < self.subsamples[fit]
        )

    def _slope(self, residuals: np.ndarray, delta: float) -> np.ndarray:
        return (
            self.level - (residuals < 0)
            if self.loss in SIGN_LOSSES
            else residuals.clip(-delta, delta)
        )

    def _slopes(
        self,
        deltas: Sequence[float],
        stage: int,
        fit: int,
        block: Block,
        rows: np.ndarray,
    ) -> tuple[np.ndarray, WeightedLimbs]:
        rows = self._drawn(fit, block, rows, stage)
        neg_gradients = self.limbs.rounded(
            fit, self._slope(gather_sorted(block.state, rows), deltas[fit])
        )
        return rows, WeightedLimbs.once_each(neg_gradients, self.limbs.sums, len(rows))

    def _means(
        self, blocks: RDD[FitBlocks], grouped: FitGrouping, n_groups: int
    ) -> np.ndarray:
        def sum_by_group(fit: int, block: Block) -> np.ndarray:
            group, values = grouped(fit, block)
            return np.array(
                [
                    np.bincount(group, limb, n_groups)
                    for limb in (None, *self.limbs.split(fit, values))
                ]
            )

        count, *limbs = total(
            blocks, lambda fits: sum(starmap(sum_by_group, fits.items()))
        )
        return sum(limbs) / np.maximum(count, 1)


def fit_adaboost(
    whole: RDD[Block], members: Sequence[BoostingJob], room: int
) -> list[Ensemble]:
    """Fit AdaBoost.R2 (Drucker, 1997) within ``room`` bytes, using row weights instead of weighted resampling."""
    specs, _, binnings = zip(*members)
    n_features = len(binnings[0].edges)
    builders = list(map(_AdaBoostEnsemble, specs, binnings))
    weights = ExactSums.of(
        max(binning.n_rows for binning in binnings), 2.0, UNIT_RESOLUTION
    )
    targets = _PerFitExactSums.of(
        binnings,
        2 * max(binning.magnitude for binning in binnings),
        [binning.resolution for binning in binnings],
    )
    min_weights = [ADABOOST_MIN_WEIGHT] * 2
    n_limbs = (len(targets.sums.grids), len(weights.grids))
    rules = GrowthRules(
        n_features, n_features, ADABOOST_DEPTH, 0, *min_weights, *n_limbs
    )
    make_samplers = partial(
        _iter_fit_samplers, partial(_adaboost_weighted_limbs, weights, targets)
    )
    fits = tuple(range(len(members)))

    with _build_binned_blocks(whole, members, ("ids",), np.ones_like) as weighted:
        while fits:
            result = grow_across_blocks(
                weighted.blocks, open_roots(fits, 0), rules, make_samplers, room
            )
            losses = _RowLosses(specs[0].params["loss"], fits, result.nodes)
            losses = losses._replace(
                worst=total(weighted.blocks, losses.worst_errors, np.maximum)
            )
            sums = total(weighted.blocks, partial(losses.weight_and_loss, weights)).sum(
                axis=2
            )
            fit_results = zip(fits, result.trees(), losses.worst, *sums.T)
            updates = {
                fit: update
                for fit, *tree_and_stats in fit_results
                if (update := builders[fit].add(*tree_and_stats))
            }
            fits, room = tuple(updates), room - result.nodes.nbytes
            weighted.update(fits, partial(losses.reweighted, updates))
    return [builder.ensemble() for builder in builders]


def _adaboost_weighted_limbs(
    weights: ExactSums,
    targets: _PerFitExactSums,
    fit: int,
    block: Block,
    rows: np.ndarray,
) -> tuple[np.ndarray, WeightedLimbs]:
    weight = weights.split(gather_sorted(block.state, rows))
    return rows, WeightedLimbs.of(
        [
            *weight,
            *targets.split(fit, weight.sum(axis=0) * gather_sorted(block.y, rows)),
        ]
    )


class _RowLosses(NamedTuple):
    """Per-row losses of each fit's latest tree, with errors normalized by the maximum error, ``worst``."""

    loss: str
    fits: tuple[int, ...]
    nodes: np.ndarray
    worst: np.ndarray | None = None

    def worst_errors(self, blocks: FitBlocks) -> np.ndarray:
        return np.array(
            [self._errors(fit, block).max(initial=0) for fit, block in blocks.items()]
        )

    def weight_and_loss(self, sums: ExactSums, blocks: FitBlocks) -> np.ndarray:
        weight_loss_pairs = (
            (block.state, block.state * self._losses(fit, block))
            for fit, block in blocks.items()
        )
        return np.array(
            [
                [sums.split(values).sum(axis=1) for values in pair]
                for pair in weight_loss_pairs
            ]
        )

    def reweighted(
        self, changes: dict[int, tuple[float, float]], fit: int, block: Block
    ) -> np.ndarray:
        tree_weight, mean_weight = changes[fit]
        return (
            block.state
            * np.exp(tree_weight * (self._losses(fit, block) - 1))
            / mean_weight
        )

    def _errors(self, fit: int, block: Block) -> np.ndarray:
        return np.abs(
            block.y
            - self.nodes["value"].take(
                descend(self.nodes, block.x, self.fits.index(fit))
            )
        )

    def _losses(self, fit: int, block: Block) -> np.ndarray:
        return ADABOOST_LOSSES[self.loss](
            self._errors(fit, block) / (self.worst[self.fits.index(fit)] or 1)
        )


class _AdaBoostEnsemble:
    """Accumulates the trees of one AdaBoost fit and their weights."""

    def __init__(self, spec: ModelSpec, binning: BinningMetadata):
        self.params = spec.params
        self.outline = binning
        self.trees = []
        self.weights = []

    def add(
        self, tree: Tree, worst: float, total_weight: float, total_loss: float
    ) -> tuple[float, float] | None:
        """Add a tree and return its weight and the row weight normalizer, or ``None`` if training should stop.

        Training stops early on a perfect tree, or when a tree's mean loss reaches 0.5. The first tree is always kept.
        """
        mean_loss = total_loss / (total_weight or 1)
        is_perfect = worst <= 2 * self.outline.resolution
        should_continue = 0 < mean_loss < 0.5 and not is_perfect
        weight = (
            self.params["learning_rate"] * np.log((1 - mean_loss) / mean_loss)
            if should_continue
            else 1.0
        )
        if should_continue or is_perfect or not self.trees:
            self.trees.append(tree)
            self.weights.append(weight)
        if not should_continue or len(self.trees) == self.params["n_estimators"]:
            return None
        # The new weights are convex in the loss, which bounds their mean without another pass over the data.
        return weight, total_weight / self.outline.n_rows * (
            mean_loss + (1 - mean_loss) * np.exp(-weight)
        )

    def ensemble(self) -> Ensemble:
        bounds = {"low": self.outline.low, "high": self.outline.high}
        return Ensemble.of(
            self.outline.edges, self.trees, self.weights, "median", **bounds
        )
