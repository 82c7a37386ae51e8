"""Nearest-neighbour regression as a spatial join, avoiding a cross join.

Feature space is partitioned into cells with roughly equal numbers of training rows. Each query row first searches its
home cell, which gives an upper bound on the distance to its neighbours, and then only the other cells within that radius.
The result is exact: the nearest rows by Minkowski distance, with ties broken by the lower key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitledger.functions.numbers import all_finite
from fitledger.models.base import RegressionModel
from fitledger.models.blocks import Block, to_list_array, to_matrix
from fitledger.models.boxes import Box
from fitledger.models.data import ColumnRoles
from fitledger.operators.joins import (
    replicate_to_shards,
    assign_shards,
    find_hot_keys,
    repartition_across_cores,
)
from fitledger.operators.ranking import top_k
from fitledger.session import materialize, distribute_package

NEIGHBORS = "array<struct<distance double, neighbor_id bigint, target double>>"
LEAF_ROWS = 128
# Limits the size of both the broadcast cell tree and the sample it is built from. Oversized cells are sharded.
MAX_CELLS = 32_768
MIN_CELLS = 16
CELL_ROWS = 125_000
SAMPLE_PER_CELL = 32
# These batch sizes limit the candidates a task holds in memory and the size of its distance matrix for one leaf.
ROWS_SEARCHED_AT_ONCE = 16_384
DISTANCE_BATCH_ROWS = 512
# Distance bounds are widened by this factor before pruning, to allow for floating-point error.
MARGIN = 1 + 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the ``k`` nearest neighbours by Minkowski distance of order ``p``.

    A ``slack`` above 1 makes the search approximate by pruning regions that could reduce the k-th distance only by less
    than that factor. No neighbour is then more than ``slack`` times as far as the true one (Arya et al., 1998).
    """

    k: int = 5
    p: int = 2
    slack: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.k <= 100 and 1 <= self.p <= 5 and self.slack >= 1):
            raise ValueError(
                f"Ask for 1 to 100 neighbours, a power from 1 to 5 and a slack of 1 or more, not {self}."
            )

    def reach(self, powered_distance: np.ndarray) -> np.ndarray:
        return powered_distance * (MARGIN / self.slack) ** self.p


class NeighborIndex:
    """A spatial index over one task's training rows. If rows have folds (``state``), same-fold matches are excluded."""

    def __init__(self, rows: Block, config: SearchConfig):
        self.rows, self.search = rows, config
        self.boxes = Box.around(
            rows.x, np.argsort(rows.ids), max(LEAF_ROWS, 4 * config.k)
        )
        for leaf in self.boxes.leaves():
            if (leaf.low == leaf.high).all():
                # Among duplicate points, only the k lowest keys per fold can ever be selected.
                folds = (
                    np.zeros(len(leaf.members))
                    if rows.state is None
                    else rows.state[leaf.members]
                )
                leaf.members = np.concatenate(
                    [
                        leaf.members[folds == fold][: config.k]
                        for fold in np.unique(folds)
                    ]
                )

    def nearest(
        self,
        x: np.ndarray,
        folds: np.ndarray | None = None,
        within: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's index in ``x``, training row index and distance, sorted by query and then distance.

        Queries are processed in bounded batches of nearby points.
        """
        within = np.broadcast_to(within, len(x))
        matches = []
        for batch_idx in self._close_together(x):
            query_idx, neighbor_idx, distances = self._nearest(
                x[batch_idx],
                None if folds is None else folds[batch_idx],
                within[batch_idx],
            )
            matches.append((batch_idx[query_idx], neighbor_idx, distances))
        query_idx, neighbor_idx, distances = map(np.concatenate, zip(*matches))
        order = np.argsort(query_idx, kind="stable")
        return query_idx[order], neighbor_idx[order], distances[order]

    def _close_together(self, x: np.ndarray) -> list[np.ndarray]:
        idx_by_leaf = np.concatenate(
            [row_idx for _, row_idx in self.boxes.homes(x, np.arange(len(x)))]
        )
        return np.array_split(idx_by_leaf, math.ceil(len(x) / ROWS_SEARCHED_AT_ONCE))

    def _nearest(
        self, x: np.ndarray, folds: np.ndarray | None, within: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        k = self.search.k
        p = self.search.p
        all_idx = np.arange(len(x))
        best_powered = np.zeros((len(x), k)) + np.reshape(
            (within * MARGIN) ** p, (-1, 1)
        )
        powered_radius = self.search.reach(best_powered[:, -1])
        home_leaf_ids = np.zeros(len(x), np.intp)
        candidates = [(all_idx[:0], all_idx[:0], np.zeros(0))]

        def search_leaf(leaf: Box, row_idx: np.ndarray) -> None:
            for start in range(0, len(row_idx), DISTANCE_BATCH_ROWS):
                update_candidates(leaf, row_idx[start : start + DISTANCE_BATCH_ROWS])

        def update_candidates(leaf: Box, batch_idx: np.ndarray) -> None:
            powered = _powered_distances(x[batch_idx], self.rows.x[leaf.members], p)
            if folds is not None:
                powered[folds[batch_idx, None] == self.rows.state[leaf.members]] = (
                    np.nan
                )
            best_powered[batch_idx] = np.partition(
                np.hstack([best_powered[batch_idx], powered]), k - 1, axis=1
            )[:, :k]
            powered_radius[batch_idx] = self.search.reach(best_powered[batch_idx, -1])
            query_idx, neighbor_idx = np.nonzero(
                powered <= best_powered[batch_idx, -1:] * MARGIN
            )
            candidates.append(
                (
                    batch_idx[query_idx],
                    leaf.members[neighbor_idx],
                    powered[query_idx, neighbor_idx],
                )
            )

        for leaf, row_idx in self.boxes.homes(x, all_idx):
            home_leaf_ids[row_idx] = leaf.members[0]
            search_leaf(leaf, row_idx)
        for leaf, row_idx in self.boxes.in_reach(x, all_idx, powered_radius, p):
            search_leaf(leaf, row_idx[home_leaf_ids[row_idx] != leaf.members[0]])

        query_idx, neighbor_idx, powered = map(np.concatenate, zip(*candidates))
        in_range = powered <= best_powered[query_idx, -1] * MARGIN
        query_idx, neighbor_idx, distances = (
            query_idx[in_range],
            neighbor_idx[in_range],
            powered[in_range] ** (1 / p),
        )
        order = np.lexsort((self.rows.ids[neighbor_idx], distances, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_idx[order], neighbor_idx[order], distances[order]

    def neighbor_lists(
        self, x: np.ndarray, folds: pa.Array, within: np.ndarray | float = np.inf
    ) -> pa.Array:
        query_folds = (
            None if self.rows.state is None else folds.to_numpy(zero_copy_only=False)
        )
        query_idx, neighbor_idx, distances = self.nearest(x, query_folds, within)
        fields = {
            "distance": distances,
            "neighbor_id": self.rows.ids[neighbor_idx],
            "target": self.rows.y[neighbor_idx],
        }
        offsets = np.searchsorted(query_idx, np.arange(len(x) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    def answers(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield query batches with their ``neighbors``, in search order to avoid holding a second copy of the results."""
        (all_queries,) = (
            queries.select(["x", "fold", "cell", "within"])
            .combine_chunks()
            .to_batches()
        )
        for batch in map(
            all_queries.take, self._close_together(to_matrix(all_queries["x"]))
        ):
            x = to_matrix(batch["x"])
            neighbors = self.neighbor_lists(
                x, batch["fold"], batch["within"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "x": to_list_array(x),
                    "fold": batch["fold"],
                    "cell": batch["cell"],
                    "neighbors": neighbors,
                }
            )


def _powered_distances(
    queries: np.ndarray, candidates: np.ndarray, p: int
) -> np.ndarray:
    """Compute pairwise distances to the power ``p``. Uses differences, not dot products, so equal points give exactly 0."""
    total = np.zeros((len(queries), len(candidates)))
    for query_values, candidate_values in zip(queries.T, candidates.T.copy()):
        diff = query_values[:, None] - candidate_values
        total += np.square(diff, out=diff) if p == 2 else np.abs(diff, out=diff) ** p
    return total


def _build_index(rows: pa.Table, config: SearchConfig) -> NeighborIndex:
    folds = None if rows["fold"].null_count else rows["fold"].to_numpy()
    return NeighborIndex(
        Block(
            rows["id"].to_numpy(),
            to_matrix(rows["x"].combine_chunks()),
            rows["y"].to_numpy(),
            folds,
        ),
        config,
    )


def with_neighbors(
    rows: DataFrame,
    train_df: DataFrame,
    columns: ColumnRoles,
    config: SearchConfig,
    fold: str | None = None,
) -> DataFrame:
    """Add ``neighbors``: each row's nearest training rows in order, as ``distance``, ``neighbor_id`` and ``target``.

    The column is null for rows with a non-finite feature, or if there are no training rows. If ``fold`` names a column in
    both DataFrames, neighbours come only from other folds, which cross-validates all folds in one join. ``rows`` needs no
    key column: the search runs once per distinct feature vector.
    """
    if train_df.isEmpty():
        return rows.withColumn("neighbors", lit(None).cast(NEIGHBORS))
    distribute_package(rows.sparkSession)
    fold_col = (col(fold) if fold else lit(None)).cast("int").alias("fold")
    point_cols = columns.vector().alias("x"), fold_col
    key_col = col(columns.key).cast("bigint").alias("id")
    target_col = col(columns.target).cast("double").alias("y")
    queries_df = rows.where(all_finite(columns.features)).select(*point_cols).distinct()
    neighbors_df = _join_by_cells(
        queries_df, train_df.select(key_col, *point_cols, target_col), config
    )
    return (
        rows.drop("neighbors")
        .withColumn("_point", struct(*point_cols))
        .join(neighbors_df, "_point", "left")
        .drop("_point")
    )


def _join_by_cells(
    queries_df: DataFrame, candidates_df: DataFrame, config: SearchConfig
) -> DataFrame:
    # Keep the k lowest keys among duplicate points: the rest can never be selected, and no split could separate them.
    candidates_df = materialize(
        top_k(candidates_df, ["x", "fold"], ["id"], config.k, "copy_no").drop("copy_no")
    )
    cells = _plan_cells(candidates_df)

    @arrow_udf("int")
    def find_home_cell(vectors: pa.Array) -> pa.Array:
        cell_ids = np.zeros(len(vectors), np.int32)
        for cell, row_idx in cells.value.homes(
            to_matrix(vectors), np.arange(len(vectors))
        ):
            cell_ids[row_idx] = cell.members[0]
        return pa.array(cell_ids)

    @arrow_udf("array<int>")
    def find_cells_in_radius(vectors: pa.Array, within: pa.Array) -> pa.Array:
        powered_radius = config.reach(within.to_numpy() ** config.p)
        matches = list(
            cells.value.in_reach(
                to_matrix(vectors), np.arange(len(vectors)), powered_radius, config.p
            )
        )
        row_idx = np.concatenate([row_idx for _, row_idx in matches])
        cell_ids = np.repeat(
            [cell.members[0] for cell, _ in matches],
            [len(row_idx) for _, row_idx in matches],
        ).astype(np.int32)
        offsets = np.append(
            0, np.bincount(row_idx, minlength=len(vectors)).cumsum()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cell_ids[np.argsort(row_idx)])

    cell_candidates_df = candidates_df.withColumn("cell", find_home_cell("x"))
    home_queries_df = queries_df.withColumns(
        {"cell": find_home_cell("x"), "within": lit(math.inf)}
    )
    home_results_df = materialize(
        _search_cells(home_queries_df, cell_candidates_df, config)
    )
    radius = coalesce(get("neighbors", config.k - 1).distance, lit(math.inf))
    other_cell = explode(array_remove(find_cells_in_radius("x", "within"), col("cell")))
    nearby_queries_df = (
        home_results_df.withColumn("within", radius)
        .withColumn("cell", other_cell)
        .drop("neighbors")
    )
    all_results_df = home_results_df.unionByName(
        _search_cells(materialize(nearby_queries_df), cell_candidates_df, config)
    )
    # Each query collects one list of at most k neighbours per cell searched.
    nearest = F.slice(
        sort_array(array_distinct(flatten(collect_list("neighbors")))), 1, config.k
    )
    results_by_point = all_results_df.where(size("neighbors") > 0).groupBy(
        struct("x", "fold").alias("_point")
    )
    return results_by_point.agg(nearest.alias("neighbors"))


def _plan_cells(candidates_df: DataFrame) -> Broadcast:
    """Build and broadcast the cell tree from a sample of training rows. A cell's ID is the index of its first sample row."""
    spark = candidates_df.sparkSession
    n_rows = candidates_df.count()
    n_cells = min(max(n_rows // CELL_ROWS, MIN_CELLS), MAX_CELLS)
    sample_df = candidates_df.where(
        pmod(xxhash64("id"), lit(n_rows)) < n_cells * SAMPLE_PER_CELL
    )
    sample = to_matrix(
        sample_df.select("id", "x").toArrow().sort_by("id")["x"].combine_chunks()
    )
    cells = Box.around(sample, np.arange(len(sample)), SAMPLE_PER_CELL)
    cells.stretch(np.full(sample.shape[1], -np.inf), np.full(sample.shape[1], np.inf))
    return spark.sparkContext.broadcast(cells)


def _search_cells(
    queries_df: DataFrame, candidates_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Search each query row's ``cell``. To handle skew, a cell with too many rows on either side is sharded on that side."""
    join_keys = ["cell"]
    hot_candidate_cells = find_hot_keys(candidates_df, join_keys, ["id"])
    hot_query_cells = find_hot_keys(queries_df, join_keys, ["x"])
    candidates_df = replicate_to_shards(
        assign_shards(candidates_df, hot_candidate_cells, join_keys, ["id"], "part"),
        hot_query_cells,
        join_keys,
        "shard",
    )
    queries_df = replicate_to_shards(
        assign_shards(queries_df, hot_query_cells, join_keys, ["x"], "shard"),
        hot_candidate_cells,
        join_keys,
        "part",
    )

    def search_cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table({})
        if len(rows):
            return pa.Table.from_batches(_build_index(rows, config).answers(queries))
        x = to_matrix(queries["x"].combine_chunks())
        neighbors = pa.nulls(len(queries), to_arrow_type(neighbors_type))
        return pa.table(
            {
                "x": to_list_array(x),
                "fold": queries["fold"],
                "cell": queries["cell"],
                "neighbors": neighbors,
            }
        )

    neighbors_type = DataType.fromDDL(NEIGHBORS)
    group_keys = ["cell", "part", "shard"]
    cogrouped = (
        repartition_across_cores(queries_df, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            repartition_across_cores(candidates_df, *group_keys).groupBy(*group_keys)
        )
    )
    return cogrouped.applyInArrow(
        search_cell, f"x array<double>, fold int, cell int, neighbors {NEIGHBORS}"
    )


def predict_from_neighbors(params: dict[str, Any]) -> Column:
    """Predict the mean target of the first ``n_neighbors`` in ``neighbors``, weighted uniformly or by inverse distance.

    With distance weighting, if any neighbours are at distance 0, only those contribute.
    """
    neighbors = F.slice("neighbors", 1, params["n_neighbors"])

    def get_weight(neighbor: Column) -> Column:
        if params["weights"] == "uniform":
            return lit(1.0)
        has_exact_match = get("neighbors", 0).distance == 0
        return when(has_exact_match, (neighbor.distance == 0).cast("double")).otherwise(
            1 / neighbor.distance
        )

    weighted_sum = aggregate(
        neighbors,
        lit(0.0),
        lambda acc, neighbor: acc + get_weight(neighbor) * neighbor.target,
    )
    return try_divide(
        weighted_sum,
        aggregate(
            neighbors, lit(0.0), lambda acc, neighbor: acc + get_weight(neighbor)
        ),
    )


class NeighborModel(RegressionModel):
    """A k-nearest-neighbours regressor that stores its training rows in ``table``."""

    is_broadcast = False

    def _with_predictions(self, rows: DataFrame) -> DataFrame:
        params = self.spec.params
        neighbors_df = with_neighbors(
            rows,
            self.table,
            self.columns,
            SearchConfig(params["n_neighbors"], params["p"]),
        )
        return neighbors_df.withColumn(
            "predicted", predict_from_neighbors(params)
        ).drop("neighbors")
