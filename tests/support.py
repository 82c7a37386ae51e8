"""Helpers shared by the tests."""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fitledger import limits
from fitledger.models.base import RegressionModel
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, Dataset
from fitledger.models.fitting import fit
from fitledger.session import create_local_df
from fitledger.sources.schemas import FEATURES, SCHEMAS, TARGET


def make_table_df(
    spark: SparkSession, name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def index_by_key(df: DataFrame, *key: str) -> dict[Any, dict[str, Any]]:
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_data_plans(
    spark: SparkSession, rows_per_task: int, broadcast_bytes: int = 2**28
) -> AbstractContextManager[None]:
    """Force large-data query plans on small inputs: hot-key handling, many partitions and no automatic broadcasts."""
    return settings(
        spark,
        {
            limits.ROWS_PER_TASK: rows_per_task,
            limits.BROADCAST_BYTES_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        },
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: dict[str, Any]) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(value: Any, wanted: Any) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return type(value) is type(wanted) and value == wanted


def is_test_row(key: object, seed: int = 42, share: float = 0.2) -> bool:
    return (
        int(hashlib.md5(f"{key}:{seed}".encode()).hexdigest()[:8], 16) % 1000
        < share * 1000
    )


def split_in_memory(
    data_dir: str, features: Sequence[str] = FEATURES, target: str = TARGET
) -> tuple[Block, Block]:
    """Compute the default train/test split of a feature table without Spark."""
    tracts = (
        pq.read_table(f"{data_dir}/tracts.parquet").to_pandas().sort_values("tract_id")
    )
    tracts = tracts[np.isfinite(tracts[[*features, target]]).all(axis=1)]
    block = Block(
        tracts.tract_id.to_numpy(),
        tracts[list(features)].to_numpy(),
        tracts[target].to_numpy(),
    )
    is_test = np.array([is_test_row(key) for key in block.ids])
    return block.take(~is_test), block.take(is_test)


def make_dataset(spark: SparkSession, block: Block) -> Dataset:
    features = {f"x{i}": values for i, values in enumerate(block.x.T)}
    table = pa.table({"id": block.ids, **features, "y": block.y})
    return Dataset(
        spark.createDataFrame(table), ColumnRoles("id", tuple(features), "y")
    )


def fit_all(
    spark: SparkSession, specs: Sequence[ModelSpec], block: Block
) -> dict[ModelSpec, RegressionModel]:
    with make_dataset(spark, block) as train:
        return {spec: fit(spec, train, specs) for spec in specs}


def predict(spark: SparkSession, model: RegressionModel, x: np.ndarray) -> np.ndarray:
    """Return the predictions of a model trained by ``fit_all``, in input row order."""
    df = make_dataset(
        spark, Block(np.arange(len(x)), x, np.zeros(len(x)))
    ).rows.coalesce(1)
    return model.transform(df).toArrow().sort_by("id")["predicted"].to_numpy()


def brute_force_tree_predict(
    x,
    y,
    depth,
    loss=lambda y: y.var() * len(y),
    leaf_value_fn=np.mean,
    min_split=2,
    min_leaf=1,
    asked=None,
):
    """Fit a tree by exhaustive split search and return predictions for ``asked`` (default: the training rows)."""
    asked = x if asked is None else asked
    splits = [
        (j, (low + high) / 2)
        for j in range(x.shape[1])
        for low, high in pairwise(np.unique(x[:, j]))
    ]
    splits = [
        (j, threshold)
        for j, threshold in splits
        if min_leaf <= (x[:, j] <= threshold).sum() <= len(y) - min_leaf
    ]
    predicted = np.full(len(asked), leaf_value_fn(y))
    if depth and splits and len(y) >= min_split:
        j, threshold = min(
            splits,
            key=lambda split: loss(y[x[:, split[0]] <= split[1]])
            + loss(y[x[:, split[0]] > split[1]]),
        )
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, j], threshold)
            query_mask = compare(asked[:, j], threshold)
            predicted[query_mask] = brute_force_tree_predict(
                x[train_mask],
                y[train_mask],
                depth - 1,
                loss,
                leaf_value_fn,
                min_split,
                min_leaf,
                asked[query_mask],
            )
    return predicted


def brute_force_knn_predict(
    train: Block, x: np.ndarray, k: int, weights: str
) -> np.ndarray:
    """Compute k-nearest-neighbour regression predictions from all pairwise distances."""
    distances = np.linalg.norm(x[:, None] - train.x, axis=2)
    knn_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    distance_weights = np.where(
        knn_distances[:, :1] == 0,
        knn_distances == 0,
        1 / np.maximum(knn_distances, 1e-300),
    )
    knn_weights = (
        distance_weights if weights == "distance" else np.ones_like(knn_distances)
    )
    return (knn_weights * train.y[knn_indices]).sum(axis=1) / knn_weights.sum(axis=1)


def split_into_folds(block: Block, n_folds: int) -> list[tuple[Block, Block]]:
    """Return a (train, validation) pair for each contiguous fold."""
    folds = np.array_split(np.arange(len(block.y)), n_folds)
    return [
        (block.take(np.delete(np.arange(len(block.y)), fold)), block.take(fold))
        for fold in folds
    ]


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.square(actual - predicted).mean() / np.var(actual)


def fit_ridge_coefficients(block: Block, alpha: float = 0.0) -> np.ndarray:
    """Fit ridge regression by least squares on the design matrix and return the weights followed by the intercept."""
    n_features = block.x.shape[1]
    mean = block.x.mean(axis=0)
    design = np.vstack([block.x - mean, math.sqrt(alpha) * np.eye(n_features)])
    weights = np.linalg.lstsq(
        design, np.append(block.y - block.y.mean(), np.zeros(n_features)), rcond=1e-10
    )[0]
    return np.append(weights, block.y.mean() - mean @ weights)


def predict_linear(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ coefficients[:-1] + coefficients[-1]
