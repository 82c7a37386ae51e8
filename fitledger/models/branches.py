"""Grow subtrees from the open leaves of a forest's top trees, after grouping rows by the leaf they reach.

The more rows there are, the more often trees share their first splits. Leaves that cover the same region then form a
*leaf group* (the ``team`` column), whose rows are shuffled only once.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from fitledger import limits
from fitledger.models.amounts import gather, gather_sorted
from fitledger.models.bitsets import MOST_NODES, RowBitsets
from fitledger.models.blocks import Block, hash_keys, settle_worker
from fitledger.models.resampling import Resampling
from fitledger.models.splitting import GrowthRules
from fitledger.models.trees import (
    GrowthResult,
    descend,
    grow_within_task,
    concat_records,
)
from fitledger.session import materialize

BRANCH_COLUMNS = (
    "tree int, crown_leaf bigint, depth int, nodes binary, gains array<double>"
)
# Small subtrees are grown in batches of about this many rows in total, to amortize numpy's per-call overhead.
GROW_BATCH_ROWS = 40_000
# Capping the leaf group size spreads a region over several tasks and keeps a row's sample counts smaller than the row.
LARGEST_TEAM = 8
# Aim for a few tasks per core, as long as rows per task stay within these bounds. A task reads one group at a time.
TASKS_PER_CORE = 3
ROWS_PER_TASK = (80_000, 4_000_000)

# A leaf group ID, a chunk of its rows, and their sample counts for each tree in the group.
PackedRows = tuple[int, bytes, bytes]


class TopTrees(NamedTuple):
    """The top levels of a batch of trees, the offset of their first node in the forest, and their growth rules."""

    trees: tuple[int, ...]
    top: GrowthResult
    first_node: int
    growth: GrowthRules
    resampling: Resampling

    @property
    def row_type(self) -> np.dtype:
        codes_field = (
            "codes",
            "<u2" if self.growth.random_cuts else "u1",
            (self.growth.n_features,),
        )
        return np.dtype([codes_field, ("y", "<f8")])

    def teams(self) -> list[np.ndarray]:
        """Group open leaves by region, highest weight first. Trees on row subsamples overlap too little to be grouped."""
        open_leaves = self.top.left_open
        by_region = defaultdict(list)
        for index, region in enumerate(open_leaves[["depth", "region"]].tolist()):
            by_region[region].append(index)
        size = LARGEST_TEAM if self.resampling.row_share >= 1 else 1
        groups = (
            open_leaves.take(group)
            for indices in by_region.values()
            for group in batched(indices, size)
        )
        return sorted(groups, key=lambda group: -group["weight"].sum())


class _Rows(NamedTuple):
    """Encoded feature columns, sample counts and targets, each with rows along its last axis."""

    columns: np.ndarray
    draws: np.ndarray
    y: np.ndarray

    @classmethod
    def joined(cls, chunks: Sequence[Self]) -> Self:
        if len(chunks) == 1:
            return cls(*map(np.ascontiguousarray, chunks[0]))
        n_rows = sum(len(chunk.y) for chunk in chunks)
        buffers = (
            np.empty((*field.shape[:-1], n_rows), field.dtype) for field in chunks[0]
        )
        return cls(
            *(
                np.concatenate(fields, axis=-1, out=buffer)
                for buffer, *fields in zip(buffers, *chunks)
            )
        )


def grow_branches(
    spark: SparkSession, coded: RDD[Block], crowns: TopTrees
) -> DataFrame:
    """Grow the subtrees and return one row per open leaf. ``coded`` holds the training rows with encoded features.

    Packed chunks are few and large, so they are sent as plain rows. An Arrow batch would hold the data of many
    subtrees at once.
    """
    groups = crowns.teams()
    n_rows = crowns.top.left_open["weight"].sum()
    broadcast = spark.sparkContext.broadcast((crowns, groups))
    rows_per_task = np.clip(
        math.ceil(n_rows / (TASKS_PER_CORE * limits.cores(spark))), *ROWS_PER_TASK
    )
    n_tasks = max(min(math.ceil(n_rows / rows_per_task), len(groups)), 1)
    packed_rdd = coded.flatMap(
        lambda block: _pack_rows_by_group(*broadcast.value, block)
    )
    packed_df = spark.createDataFrame(
        packed_rdd, "team int, rows binary, draws binary", verifySchema=False
    )
    partitioned_df = packed_df.repartitionById(n_tasks, "team").sortWithinPartitions(
        "team"
    )
    subtrees_rdd = partitioned_df.rdd.mapPartitions(
        lambda partition: _grow_partition(*broadcast.value, partition)
    )
    subtrees_df = materialize(
        spark.createDataFrame(subtrees_rdd, BRANCH_COLUMNS, verifySchema=False)
    )
    # The shuffle data for all trees is many times the table size, so clean it up without waiting for garbage collection.
    subtrees_rdd.cleanShuffleDependencies()
    broadcast.destroy()
    return subtrees_df


def _pack_rows_by_group(
    crowns: TopTrees, groups: Sequence[np.ndarray], block: Block
) -> Iterator[PackedRows]:
    """Serialize a block's rows per leaf group, skipping rows that no tree in the group sampled."""
    settle_worker()
    nodes = crowns.top.nodes
    rows = np.empty(len(block.ids), crowns.row_type)
    groups_by_root = defaultdict(list)
    rows["codes"], rows["y"], key_hashes = (
        block.x,
        block.y,
        hash_keys(block.ids, crowns.resampling.seed),
    )
    get_sample_counts = cache(
        lambda root: crowns.resampling.draws_of_seeded(key_hashes, crowns.trees[root])
    )
    for group_id, group in enumerate(groups):
        groups_by_root[int(group["root"][0])].append(group_id)
    bitsets = None if crowns.growth.random_cuts else RowBitsets(nodes, block.x)
    for root, group_ids in groups_by_root.items():
        # Find a group's rows using its first tree. Labels restart at 1 for each tree, as narrow integer types sort fast.
        labels = np.arange(len(group_ids) + 1, dtype=np.min_scalar_type(len(group_ids)))
        leaf_indices = [int(groups[group_id]["index"][0]) for group_id in group_ids]
        if bitsets and len(leaf_indices) <= MOST_NODES:
            row_labels = bitsets.numbers(root, leaf_indices)
        else:
            node_labels = np.zeros(len(nodes), labels.dtype)
            node_labels[leaf_indices] = labels[1:]
            row_labels = gather(node_labels, descend(nodes, block.x, root))
        order = np.argsort(row_labels, kind="stable")
        for group_id, indices in zip(
            group_ids,
            np.split(order, np.searchsorted(row_labels, labels, "right", order))[1:],
        ):
            counts = np.array(
                [
                    gather(get_sample_counts(member), indices)
                    for member in groups[group_id]["root"].tolist()
                ]
            )
            if len(sampled := np.flatnonzero(counts.any(axis=0))):
                yield group_id, gather(
                    rows, gather_sorted(indices, sampled)
                ).tobytes(), gather_sorted(counts, sampled).tobytes()


def _grow_partition(
    crowns: TopTrees, groups: Sequence[np.ndarray], partition: Iterable[PackedRows]
) -> Iterator[tuple]:
    settle_worker()
    roots = []
    batch = []
    n_rows = 0
    row_type = crowns.row_type
    for group_id, chunks in groupby(partition, itemgetter(0)):
        group_rows = _Rows.joined(
            [
                _unpack_rows(np.frombuffer(rows, row_type), counts)
                for _, rows, counts in chunks
            ]
        )
        for member, root in enumerate(groups[group_id][:, None]):
            roots.append(root)
            batch.append(_select_sampled_rows(member, group_rows))
            if (n_rows := n_rows + len(batch[-1].y)) >= GROW_BATCH_ROWS:
                yield from _grow_batch(crowns, concat_records(roots), batch)
                roots, batch, n_rows = [], [], 0
        del group_rows
    if batch:
        yield from _grow_batch(crowns, concat_records(roots), batch)


def _unpack_rows(rows: np.ndarray, sample_counts: bytes) -> _Rows:
    return _Rows(
        rows["codes"].T,
        np.frombuffer(sample_counts, np.uint8).reshape(-1, len(rows)),
        rows["y"],
    )


def _select_sampled_rows(member: int, group: _Rows) -> _Rows:
    sampled = np.flatnonzero(group.draws[member] > 0)
    return _Rows(
        gather_sorted(group.columns, sampled),
        gather_sorted(group.draws[member], sampled),
        gather_sorted(group.y, sampled),
    )


def _grow_batch(
    crowns: TopTrees, roots: np.ndarray, rows_by_root: Sequence[_Rows]
) -> Iterator[tuple]:
    rows = _Rows.joined(rows_by_root)
    sizes = [len(root_rows.y) for root_rows in rows_by_root]
    row_stats = crowns.resampling.amounts(rows.draws, rows.y)
    result = grow_within_task(
        roots,
        crowns.growth,
        np.arange(len(roots)).repeat(sizes),
        rows.columns.T,
        row_stats,
    )
    for (tree, index, depth), subtree in zip(
        roots[["tree", "index", "depth"]].tolist(), result.trees()
    ):
        yield tree, crowns.first_node + index, depth, subtree.nodes.tobytes(), subtree.gains[
            0
        ].tolist()
