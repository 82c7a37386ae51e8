"""Regression trees stored as flat node arrays and grown level by level."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark import RDD

from fitledger import limits
from fitledger.models.amounts import (
    WeightedLimbs,
    gather,
    cache_sized_slices,
    gather_sorted,
)
from fitledger.models.bitsets import MOST_NODES, RowBitsets
from fitledger.models.blocks import Block, hash_keys, total
from fitledger.models.lookahead import CELLS_PER_ROOT, Lookahead
from fitledger.models.random_cuts import code_ranges, pad_to_lanes, sums_at_cuts
from fitledger.models.splitting import (
    GrowthRules,
    Weighting,
    bin_edges,
    to_feature_major,
    take_codes,
    to_bins,
    to_cells,
)
from fitledger.models.summaries import Buckets

# ``jump`` is the offset to the left child. Rows whose feature code exceeds ``cut`` go to the right child at
# ``jump + 1``. A leaf has a zero offset and a cut that no code can exceed.
NODE = np.dtype([("feature", "<i2"), ("cut", "<u2"), ("jump", "<i4"), ("value", "<f8")])
NO_CUT = np.iinfo(np.uint16).max
UNLIMITED_DEPTH = np.iinfo(np.int32).max
# A node that may still be split. ``parent`` indexes the previous level's open nodes, and ``key`` is a hash of the
# node's path, used as its random seed. Nodes with the same depth and ``region`` are reached through the same splits.
OPEN_NODE = np.dtype(
    [(name, "i8") for name in ("index", "root", "tree", "depth", "parent", "region")]
    + [("weight", "f8"), ("key", "u8")]
)

BUCKETS_PER_COLUMN = 1024
# Precision of target values, as a fraction of the narrowest target bin.
TARGET_PRECISION = 2**-28
HISTOGRAM_BYTES_PER_PASS = 8 * 2**20
HISTOGRAM_CACHE_BYTES = 2 * 2**20
# Nodes with random cuts need no per-bin sums, so this many times more of them fit in one pass.
RANDOM_NODES_PER_HISTOGRAM = 16
# Minimum rows per node at which histogram subtraction (parent minus sibling) is cheaper than scanning the rows.
ROWS_FOR_SUBTRACTION = 100
# Maximum number of splits, and minimum rows per split, for a level to be evaluated with one column scan per node.
MAX_SWEEP_WIDTH = 16
MIN_SWEEP_ROWS = 2048


@dataclass(frozen=True, eq=False)
class BinningMetadata:
    """Bin edges and value ranges of the features and target, computed over all rows before training."""

    n_rows: int
    edges: np.ndarray
    ranges: np.ndarray
    target_edges: np.ndarray
    low: float
    high: float

    @classmethod
    def of(cls, blocks: RDD[Block]) -> Self:
        buckets = total(blocks, _column_buckets, Buckets.merge)
        offsets = np.flatnonzero(np.diff(buckets.group)) + 1
        columns = list(
            zip(
                *(
                    np.split(values, offsets)
                    for values in (buckets.low, buckets.high, buckets.size)
                )
            )
        )
        edges = np.array([bin_edges(*column) for column in columns])
        ranges = np.array([(lows[0], highs[-1]) for lows, highs, _ in columns])
        return cls(
            int(columns[0][2].sum()),
            edges[:-1],
            ranges[:-1],
            edges[-1],
            *ranges[-1].tolist(),
        )

    @property
    def magnitude(self) -> float:
        return max(-self.low, self.high)

    @property
    def resolution(self) -> float:
        """Tolerance below which target differences are negligible. It does not grow with outliers or row count."""
        widths = np.diff(
            np.unique(
                [
                    0,
                    self.low,
                    self.high,
                    *self.target_edges[np.isfinite(self.target_edges)],
                ]
            )
        )
        return TARGET_PRECISION * (widths.min() if len(widths) else 1.0)

    def binned(self, block: Block) -> Block:
        return block._replace(x=to_bins(block.x, self.edges))

    def in_cells(self, block: Block) -> Block:
        return block._replace(x=to_cells(block.x, self.ranges))


def _column_buckets(block: Block) -> Buckets:
    """Bucket one column at a time, which uses far less memory than sorting all of a block's values at once."""
    columns = [*block.x.T, block.y]
    n_rows = len(block.y)
    buckets = (
        Buckets.of(np.full(n_rows, j), col, len(columns), BUCKETS_PER_COLUMN)
        for j, col in enumerate(columns)
    )
    return Buckets.merge(*buckets)


class Tree(NamedTuple):
    nodes: np.ndarray
    gains: np.ndarray


class GrowthResult(NamedTuple):
    """The nodes (roots first), each node's root, the gain per root and feature, and the remaining open nodes."""

    nodes: np.ndarray
    roots: np.ndarray
    gains: np.ndarray
    left_open: np.ndarray

    def by_root(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes grouped by tree, and the offsets of the tree boundaries."""
        order = np.argsort(self.roots, kind="stable")
        nodes = self.nodes.take(order)
        nodes["jump"] = np.argsort(order)[order + nodes["jump"]] - np.arange(len(nodes))
        return nodes, np.append(0, np.bincount(self.roots).cumsum())

    def trees(self) -> list[Tree]:
        nodes, offsets = self.by_root()
        return [
            Tree(nodes[start:end], gains[None])
            for start, end, gains in zip(offsets, offsets[1:], self.gains)
        ]


class OpenNodeRows(NamedTuple):
    """A block's sampled ``rows`` in one tree's open ``nodes``. ``first`` is the offset of those nodes in the pass."""

    first: int
    nodes: np.ndarray
    slot: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    amounts: WeightedLimbs


# Takes a block and yields its rows for each tree in a pass.
RowFinder = Callable[[Any], Iterator[OpenNodeRows]]


def open_roots(tree_ids: np.ndarray | Sequence[int], seed: int) -> np.ndarray:
    roots = np.zeros(len(tree_ids), OPEN_NODE)
    roots["tree"], roots["key"] = tree_ids, hash_keys(tree_ids, seed)
    return roots


class _TreeBuilder:
    """Grows trees by splitting their ``frontier``. Descendants with weight at most ``leave_up_to`` are left open."""

    def __init__(self, roots: np.ndarray, growth: GrowthRules, leave_up_to: float = 0):
        self.growth = growth
        self.leave_up_to = leave_up_to
        self.frontier = roots.copy()
        self.frontier["index"] = self.frontier["root"] = np.arange(len(roots))
        self.nodes, self._roots = leaves(np.zeros(len(roots))), [self.frontier["root"]]
        self._gains = np.zeros((len(roots), growth.n_features))
        self._left_open = []

    def split(self, splits: np.ndarray) -> None:
        nodes = self.nodes
        nodes["value"][self.frontier["index"]] = splits["value"]
        split_slots = np.flatnonzero(splits["gain"] > 0)
        parents = self.frontier.take(split_slots)
        splits = splits.take(split_slots)
        np.add.at(self._gains, (parents["root"], splits["feature"]), splits["gain"])

        children = parents.repeat(2)
        children["index"] = len(nodes) + np.arange(len(children))
        children["depth"] += 1
        children["parent"], children["weight"] = (
            split_slots.repeat(2),
            splits["weights"].ravel(),
        )
        split_keys = (
            parents["region"] * self.growth.n_features + splits["feature"]
        ) * NO_CUT + splits["cut"]
        side = np.arange(len(children)) % 2
        children["region"] = (
            2 * np.unique_inverse(split_keys).inverse_indices.repeat(2) + side
        )
        children["key"] = hash_keys(children["key"], side)
        parent_ids = parents["index"]
        nodes["feature"][parent_ids], nodes["cut"][parent_ids] = (
            splits["feature"],
            splits["cut"],
        )
        nodes["jump"][parent_ids] = children["index"][::2] - parent_ids
        self.nodes = concat_records([nodes, leaves(splits["values"].ravel())])
        self._roots.append(children["root"])

        weight = children["weight"]
        can_split = (children["depth"] < self.growth.max_depth) & (
            weight >= self.growth.least_weight
        )
        self._left_open.append(
            children.compress(can_split & (weight <= self.leave_up_to))
        )
        self.frontier = children.compress(can_split & (weight > self.leave_up_to))

    @property
    def n_bytes(self) -> int:
        return (
            self.nodes.nbytes
            + self.frontier.nbytes
            + sum(level.nbytes for level in self._left_open)
        )

    def result(self) -> GrowthResult:
        # Only a root can have no rows, which happens when resampling a very small dataset gives an empty sample.
        self.nodes["value"][np.isnan(self.nodes["value"])] = 0
        return GrowthResult(
            self.nodes,
            np.concatenate(self._roots),
            self._gains,
            concat_records(self._left_open),
        )


def leaves(values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODE)
    nodes["cut"], nodes["value"] = NO_CUT, values
    return nodes


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is many times faster than numpy's field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def attach_branches(
    top_nodes: np.ndarray, leaf_ids: np.ndarray, subtrees: Sequence[np.ndarray]
) -> np.ndarray:
    """Append subtrees to ``top_nodes``, replacing each given leaf with a subtree root and fixing its child offset."""
    nodes = concat_records([top_nodes, *subtrees])
    starts = np.cumsum([len(top_nodes), *map(len, subtrees)])[:-1]
    nodes[leaf_ids] = nodes[starts]
    nodes["jump"][leaf_ids] += (starts - leaf_ids) * (nodes["jump"][starts] > 0)
    return nodes


def descend(
    nodes: np.ndarray,
    codes: np.ndarray,
    start: np.ndarray | int,
    steps: int = UNLIMITED_DEPTH,
) -> np.ndarray:
    """Return the node each encoded row reaches from ``start``, stopping at a leaf or after ``steps`` levels."""
    columns = to_feature_major(codes)
    words = nodes.view("<i8")
    node_ids, steps = (
        (start.astype(np.intp), steps)
        if np.ndim(start)
        else _sweep_top_levels(nodes, columns, int(start), steps)
    )
    for chunk in cache_sized_slices(len(node_ids) if steps > 0 else 0):
        current = node_ids[chunk]
        rows = np.arange(chunk.start, chunk.stop)
        for _ in range(steps):
            # The first of a node's two 64-bit words packs its feature, cut and jump.
            headers = gather(words, current + current)
            cuts = headers.view("<u2")[1::4].copy()
            if cuts.min() == NO_CUT:
                break
            current += headers >> 32
            headers &= 0xFFFF
            headers *= len(node_ids)
            headers += rows
            current += gather(columns.ravel(), headers) > cuts
    return node_ids


def _sweep_top_levels(
    nodes: np.ndarray, columns: np.ndarray, root: int, steps: int
) -> tuple[np.ndarray, int]:
    """Traverse a tree's narrow top levels with whole-column comparisons. Return each row's node and the steps left."""
    node_ids = [root]
    row_slots = np.zeros(columns.shape[1], np.uint8)
    while steps > 0:
        splits = [
            (slot, *node[:3])
            for slot, node in enumerate(nodes.take(node_ids).tolist())
            if node[2]
        ]
        if len(splits) > min(
            MAX_SWEEP_WIDTH,
            len(row_slots) // MIN_SWEEP_ROWS,
            np.iinfo(row_slots.dtype).max - len(node_ids),
        ):
            break
        for slot, feature, cut, jump in splits:
            row_slots += ((row_slots == slot) & (columns[feature] > cut)).view(
                np.uint8
            ) * (len(node_ids) - slot)
            node_ids[slot] += jump
            node_ids.append(node_ids[slot] + 1)
        steps = steps - 1 if splits else 0
    return gather(np.array(node_ids), row_slots), steps


def _prune_to_paths(nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return a copy in which all but the ancestors of ``node_ids`` are leaves, so rows on other paths stop early."""
    internal = np.flatnonzero(nodes["jump"])
    parent = np.full(len(nodes), -1)
    pruned = leaves(nodes["value"])
    left = internal + nodes["jump"][internal]
    parent[left] = parent[left + 1] = internal
    while len(node_ids := np.setdiff1d(parent[node_ids], -1)):
        pruned[node_ids] = nodes[node_ids]
    return pruned


def grow_across_blocks(
    blocks: RDD,
    roots: np.ndarray,
    growth: GrowthRules,
    weigh: Weighting,
    max_bytes: int,
    leave_up_to: float = 0,
    ahead: Lookahead | None = None,
) -> GrowthResult:
    """Grow trees from histograms of encoded blocks, batching as many open nodes per pass as the memory budget allows.

    The nodes are sent to the executors on every pass, so training fails as soon as they exceed ``max_bytes``. Trees
    with random cuts that leave no nodes open have wide levels, and use two cheap passes per level instead of
    histograms.
    """
    builder = _TreeBuilder(roots, growth, leave_up_to)
    batch_size = growth.nodes_within(HISTOGRAM_BYTES_PER_PASS)
    histograms = None
    ahead = ahead if len(roots) * CELLS_PER_ROOT <= batch_size else None

    def make_row_finder(batch: np.ndarray) -> RowFinder:
        by_regions = (
            growth.tries_every_feature
            or growth.random_cuts
            or np.bincount(batch["root"]).max() > MOST_NODES
        )
        pruned = _prune_to_paths(builder.nodes, batch["index"])
        return partial(
            _rows_by_regions if by_regions else _rows_by_cuts,
            weigh,
            pruned.tobytes(),
            batch.tobytes(),
        )

    def compute_histograms(batch: np.ndarray) -> np.ndarray:
        return total(blocks, partial(_block_histogram, growth, make_row_finder(batch)))

    def find_random_splits(batch: np.ndarray) -> np.ndarray:
        search = make_row_finder(batch)
        min_codes, inverted_max_codes = total(
            blocks, partial(_block_ranges, search), np.minimum
        )
        cuts = growth.drawn_cuts(batch, min_codes, ~inverted_max_codes)
        return growth.best_drawn_splits(
            batch, cuts, total(blocks, partial(_block_sums_at_cuts, cuts, search))
        )

    while len(frontier := builder.frontier):
        if not growth.needs_histograms and not leave_up_to:
            splits = concat_records(
                list(
                    map(
                        find_random_splits,
                        _chunk_frontier(
                            frontier, batch_size * RANDOM_NODES_PER_HISTOGRAM
                        ),
                    )
                )
            )
        elif (
            len(frontier) > batch_size
            or not growth.tries_every_feature
            or growth.random_cuts
        ):
            histograms, ahead, batches = (
                None,
                None,
                _chunk_frontier(frontier, batch_size),
            )
            splits = concat_records(
                [
                    growth.best_splits(batch, compute_histograms(batch))
                    for batch in batches
                ]
            )
        else:
            precomputed = ahead and ahead.histograms(
                blocks, weigh, builder.nodes, frontier
            )
            histograms = (
                _level_histograms(compute_histograms, frontier, histograms)
                if precomputed is None
                else precomputed
            )
            splits = growth.best_splits(frontier, histograms)
        if ahead:
            ahead.follow(frontier, histograms, splits)
        builder.split(splits)
        limits.check_model_size(builder.n_bytes, max_bytes)
    return builder.result()


def _chunk_frontier(frontier: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(frontier, range(batch_size, len(frontier), batch_size))


def _level_histograms(
    compute_histograms: Callable[[np.ndarray], np.ndarray],
    frontier: np.ndarray,
    parent_sums: np.ndarray | None,
) -> np.ndarray:
    """Compute a level's histograms, using histogram subtraction when ``parent_sums`` is given.

    Only the sibling with the smaller weight is then scanned. The other's histogram is the parent's minus that one.
    """
    left = np.flatnonzero(
        (frontier["parent"][1:] == frontier["parent"][:-1]) & (parent_sums is not None)
    )
    is_left_smaller = frontier["weight"][left] < frontier["weight"][left + 1]
    larger = left + is_left_smaller
    smaller = left + ~is_left_smaller
    needs_scan = np.bincount(larger, minlength=len(frontier)) == 0
    sums = compute_histograms(frontier.compress(needs_scan)).take(
        needs_scan.cumsum() - 1, axis=2
    )
    if len(larger):
        sums[:, :, larger] = parent_sums.take(
            frontier["parent"][larger], axis=2
        ) - sums.take(smaller, axis=2)
    return sums


def _rows_by_regions(
    weigh: Weighting, node_bytes: bytes, open_bytes: bytes, block: Any
) -> Iterator[OpenNodeRows]:
    """Yield the rows in each tree's open nodes. Trees are sorted by region, so identical ones share one traversal."""
    nodes = np.frombuffer(node_bytes, NODE)
    cache_key = (None, None)
    by_region = sorted(
        (open_nodes["region"].tolist(), offset, open_nodes)
        for offset, open_nodes in _group_nodes_by_tree(open_bytes)
    )
    for (regions, offset, open_nodes), (codes, sample_rows) in zip(
        by_region, weigh(block, [int(n["tree"][0]) for *_, n in by_region])
    ):
        if codes is not cache_key[0] or regions != cache_key[1]:
            slot = _frontier_slots(
                open_nodes,
                descend(nodes, codes, open_nodes["root"][0], open_nodes["depth"][0]),
            )
            active_rows = np.flatnonzero(slot >= 0)
            cache_key = (codes, regions)
        rows, amounts = sample_rows(active_rows)
        yield OpenNodeRows(
            offset, open_nodes, gather_sorted(slot, rows), codes, rows, amounts
        )


def _rows_by_cuts(
    weigh: Weighting, node_bytes: bytes, open_bytes: bytes, block: Block
) -> Iterator[OpenNodeRows]:
    """Yield the rows in each tree's open nodes, using bitsets shared between trees.

    Trees with feature subsampling rarely have a region in common, but they do share individual cuts.
    """
    bitsets = RowBitsets(np.frombuffer(node_bytes, NODE), block.x)
    by_tree = _group_nodes_by_tree(open_bytes)
    for (offset, open_nodes), (codes, sample_rows) in zip(
        by_tree, weigh(block, [int(n["tree"][0]) for _, n in by_tree])
    ):
        node_numbers = bitsets.numbers(
            int(open_nodes["root"][0]), open_nodes["index"].tolist()
        )
        rows, amounts = sample_rows(np.flatnonzero(node_numbers > 0))
        yield OpenNodeRows(
            offset,
            open_nodes,
            (gather_sorted(node_numbers, rows) - 1).astype(np.intp),
            codes,
            rows,
            amounts,
        )


def _group_nodes_by_tree(open_bytes: bytes) -> list[tuple[int, np.ndarray]]:
    """Return a (frontier offset, open nodes) pair for each tree."""
    frontier = np.frombuffer(open_bytes, OPEN_NODE)
    offsets = (np.flatnonzero(np.diff(frontier["tree"])) + 1).tolist()
    return list(zip([0, *offsets], np.split(frontier, offsets)))


def _block_histogram(growth: GrowthRules, search: RowFinder, block: Any) -> np.ndarray:
    return _concat_by_node(
        {offset: growth.histogram(*node_rows) for offset, *node_rows in search(block)}
    )


def _block_ranges(search: RowFinder, block: Block) -> np.ndarray:
    return _concat_by_node(
        {
            group.first: code_ranges(
                len(group.nodes), group.slot, group.codes, group.rows
            )
            for group in search(block)
        }
    )


def _block_sums_at_cuts(
    cuts: np.ndarray, search: RowFinder, block: Block
) -> np.ndarray:
    padded_codes = pad_to_lanes(block.x)
    sums_by_offset = {}
    for offset, nodes, slot, _, rows, amounts in search(block):
        sums_by_offset[offset] = sums_at_cuts(
            cuts.T[offset : offset + len(nodes)], slot, padded_codes, rows, amounts
        )
    return _concat_by_node(sums_by_offset)


def _concat_by_node(arrays_by_offset: dict[int, np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [arrays_by_offset[offset] for offset in sorted(arrays_by_offset)], axis=2
    )


def grow_within_task(
    roots: np.ndarray,
    growth: GrowthRules,
    node_ids: np.ndarray,
    codes: np.ndarray,
    amounts: WeightedLimbs,
) -> GrowthResult:
    """Grow the subtrees of open nodes whose rows are all local to one task.

    ``node_ids`` gives each row's root. Rows then advance one level at a time instead of restarting from the root.
    """
    builder = _TreeBuilder(roots, growth)
    batch_size = growth.nodes_within(HISTOGRAM_CACHE_BYTES)
    histograms = None
    can_subtract = growth.tries_every_feature and not growth.random_cuts
    max_width = can_subtract * min(
        growth.nodes_within(HISTOGRAM_BYTES_PER_PASS),
        len(node_ids) // ROWS_FOR_SUBTRACTION,
    )

    def compute_histograms(open_nodes: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero((slot := _frontier_slots(open_nodes, node_ids)) >= 0)
        return growth.histogram(
            open_nodes, gather_sorted(slot, rows), codes, rows, amounts.take(rows)
        )

    while 0 < len(frontier := builder.frontier) <= max_width:
        node_ids = (
            node_ids
            if histograms is None
            else descend(builder.nodes, codes, node_ids, steps=1)
        )
        histograms = _level_histograms(compute_histograms, frontier, histograms)
        builder.split(growth.best_splits(frontier, histograms))
    while len(frontier := builder.frontier):
        node_ids = descend(
            builder.nodes, codes, node_ids, steps=int(len(builder.nodes) > len(roots))
        )
        rows, splits = (
            np.flatnonzero((slot := _frontier_slots(frontier, node_ids)) >= 0),
            [],
        )
        if 2 * len(rows) < len(node_ids):
            # Most rows have reached a final leaf, so drop them from the working set.
            slot, node_ids, codes, amounts = (
                gather(slot, rows),
                gather(node_ids, rows),
                take_codes(codes, rows),
                amounts.take(rows),
            )
            rows = np.arange(len(node_ids))
        offsets = range(0, len(frontier), batch_size)
        rows_by_batch = (
            _split_by_group(rows, gather_sorted(slot, rows) // batch_size, len(offsets))
            if len(offsets) > 1
            else [rows]
        )
        for offset, batch_rows in zip(offsets, rows_by_batch):
            batch = frontier[offset : offset + batch_size]
            sums = growth.histogram(
                batch,
                gather_sorted(slot, batch_rows) - offset,
                codes,
                batch_rows,
                amounts.take(batch_rows),
            )
            splits.append(growth.best_splits(batch, sums))
        builder.split(concat_records(splits))
    return builder.result()


def _split_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Split rows by group, preserving their order within each group."""
    order = np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    return np.split(
        gather(rows, order), np.bincount(group_ids, minlength=n_groups).cumsum()[:-1]
    )


def _frontier_slots(frontier: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return each node's position in ``frontier``, or -1 if it is absent."""
    first, last = frontier["index"][[0, -1]]
    slots = np.full(last - first + 3, -1)
    slots[frontier["index"] - first + 1] = np.arange(len(frontier))
    return slots.take(node_ids - (first - 1), mode="clip")


@dataclass(frozen=True)
class Ensemble:
    """Trees stored in one node array and combined by 'mean', 'sum' (added to ``base``) or weighted 'median'.

    ``edges`` holds each feature's bin edges or, with ``random_cuts``, its value range.
    """

    edges: np.ndarray
    nodes: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    gains: np.ndarray
    combine: str
    base: float = 0.0
    low: float = -np.inf
    high: float = np.inf
    max_depth: int = UNLIMITED_DEPTH
    random_cuts: bool = False

    @classmethod
    def of(
        cls,
        edges: np.ndarray,
        trees: Sequence[Tree | GrowthResult],
        weights: list[float],
        combine: str,
        **more,
    ) -> Self:
        starts = np.cumsum([0] + [len(tree.nodes) for tree in trees])
        roots = np.concatenate(
            [start + np.arange(len(tree.gains)) for start, tree in zip(starts, trees)]
        )
        nodes = concat_records([tree.nodes for tree in trees])
        gains = np.concatenate([tree.gains for tree in trees])
        return cls(edges, nodes, roots, np.array(weights), gains, combine, **more)

    def codes(self, x: np.ndarray) -> np.ndarray:
        return (to_cells if self.random_cuts else to_bins)(x, self.edges)

    def leaf_ids(self, x: np.ndarray) -> np.ndarray:
        codes = self.codes(x)
        return np.array(
            [descend(self.nodes, codes, root, self.max_depth) for root in self.roots]
        ).T

    def outputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.nodes["value"][self.leaf_ids(x)], self.low, self.high)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.combine == "median":
            batches = np.array_split(x, len(x) // (2**22 // len(self.roots)) + 1)
            return np.concatenate(
                [self._weighted_median(self.outputs(batch)) for batch in batches]
            )
        # Accumulate one tree at a time, so predictions do not depend on batching and no per-tree outputs are stored.
        codes = self.codes(x)
        values = self.nodes["value"]
        weighted_sum = np.zeros(len(x))
        for weight, root in zip(self.weights, self.roots):
            weighted_sum += weight * values[
                descend(self.nodes, codes, root, self.max_depth)
            ].clip(self.low, self.high)
        return (
            np.clip(weighted_sum / len(self.roots), self.low, self.high)
            if self.combine == "mean"
            else self.base + weighted_sum
        )

    def _weighted_median(self, outputs: np.ndarray) -> np.ndarray:
        order = np.argsort(outputs, axis=1, kind="stable")
        rows = np.arange(len(outputs))
        cumulative_weights = self.weights[order].cumsum(axis=1)
        return outputs[
            rows,
            order[
                rows, (cumulative_weights < cumulative_weights[:, -1:] / 2).sum(axis=1)
            ],
        ]

    def reduced_to(self, params: dict[str, Any]) -> Self:
        """Return the ensemble as if trained with fewer trees or, for averaged trees, a smaller maximum depth."""
        first_n = slice(params.get("n_estimators"))
        depth = params.get("max_depth") or UNLIMITED_DEPTH
        return replace(
            self,
            roots=self.roots[first_n],
            weights=self.weights[first_n],
            gains=self.gains[first_n],
            max_depth=depth,
        )
