import tracemalloc
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest

from fitledger import limits
from fitledger.models import neighbors, queries
from fitledger.models.blocks import Block, to_list_array
from fitledger.models.data import ColumnRoles
from fitledger.models.neighbors import NeighborIndex, SearchConfig, with_neighbors
from tests.support import force_large_data_plans, index_by_key, split_in_memory

COLUMNS = ColumnRoles("id", ("a", "b", "c"), "y")


@pytest.fixture(scope="module")
def points():
    """Return points on a coarse grid to force frequent distance ties. A third of the points are identical."""
    x = np.random.default_rng(7).integers(0, 9, (900, 3)).astype(float)
    x[::3] = 4.0
    return x


@pytest.mark.parametrize("sharded", [False, True])
@pytest.mark.parametrize(
    ("k", "p", "fold"), [(1, 1, None), (7, 2, "fold"), (100, 5, None)]
)
def test_neighbors_match_brute_force(spark, points, sharded, k, p, fold):
    keys = np.arange(len(points))
    records = [
        (key, *point, float(key), key % 4) for key, point in enumerate(points.tolist())
    ]
    df = spark.createDataFrame(
        records, "id bigint, a double, b double, c double, y double, fold int"
    )
    invalid_df = spark.createDataFrame([(-1, None, 1.0, 1.0, 1.0, 0)], df.schema)
    with force_large_data_plans(spark, rows_per_task=100) if sharded else nullcontext():
        actual = index_by_key(
            with_neighbors(df.union(invalid_df), df, COLUMNS, SearchConfig(k, p), fold),
            "id",
        )
    assert actual[-1]["neighbors"] is None
    for key in keys:
        distances_pow_p = (np.abs(points - points[key]) ** p).sum(axis=1)
        expected = [
            idx
            for idx in np.argsort(distances_pow_p, kind="stable")
            if not fold or idx % 4 != key % 4
        ][:k]
        assert [
            neighbor["neighbor_id"] for neighbor in actual[key]["neighbors"]
        ] == expected
        assert actual[key]["neighbors"][-1]["distance"] == pytest.approx(
            distances_pow_p[expected[-1]] ** (1 / p)
        )


@pytest.mark.parametrize("sharded", [False, True])
def test_fewer_training_rows_than_neighbors(spark, sharded):
    df = spark.range(3).selectExpr(
        "id", "double(id) AS a", "0d AS b", "0d AS c", "1d AS y"
    )
    with force_large_data_plans(spark, rows_per_task=1) if sharded else nullcontext():
        assert [
            len(row.neighbors)
            for row in with_neighbors(df, df, COLUMNS, SearchConfig(5)).collect()
        ] == [3, 3, 3]


def test_approximate_search_has_high_recall_regardless_of_cluster_size(
    spark, medium_dir, monkeypatch
):
    train, test = split_in_memory(medium_dir)
    actual = (
        queries.knn_approximate(spark, medium_dir)
        .sort("tract_id", "neighbor_no")
        .toPandas()
    )
    monkeypatch.setattr(limits, "cores", lambda _: 3)
    with force_large_data_plans(spark, rows_per_task=2000):
        assert actual.equals(
            queries.knn_approximate(spark, medium_dir)
            .sort("tract_id", "neighbor_no")
            .toPandas()
        )
    exact_distances = np.linalg.norm(test.x[:, None] - train.x, axis=2)
    distances = actual.distance.to_numpy().reshape(len(test.y), 5)
    kth_distance = np.sort(exact_distances, axis=1)[:, 4:5]
    neighbor_indices = np.searchsorted(train.ids, actual.neighbor_id).reshape(-1, 5)
    assert distances == pytest.approx(
        np.take_along_axis(exact_distances, neighbor_indices, axis=1)
    )
    assert not actual.duplicated(["tract_id", "neighbor_id"]).any()
    assert (distances <= kth_distance + 1e-9).mean() > 0.96 and (
        distances <= 1.5 * kth_distance + 1e-9
    ).all()


@pytest.mark.parametrize(("k", "p"), [(0, 2), (101, 2), (5, 0), (5, 6)])
def test_search_config_rejects_out_of_range_values(k, p):
    with pytest.raises(ValueError):
        SearchConfig(k, p)


def test_many_queries_against_one_leaf_use_bounded_memory():
    rng = np.random.default_rng(8)
    train = rng.random((128, 2))
    query_points = rng.random((50_000, 2))
    index = NeighborIndex(Block(np.arange(128), train, np.zeros(128)), SearchConfig(2))
    tracemalloc.start()
    query_indices, neighbor_indices, _ = index.nearest(query_points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = np.argsort(
        np.square(query_points[::50, None] - train).sum(axis=2), axis=1
    )[:, :2]
    assert np.array_equal(
        query_indices, np.arange(50_000).repeat(2)
    ) and np.array_equal(neighbor_indices.reshape(-1, 2)[::50], expected)
    assert peak_bytes < 20 * 2**20


def test_cell_search_does_not_duplicate_neighbors_in_memory(monkeypatch):
    monkeypatch.setattr(neighbors, "ROWS_SEARCHED_AT_ONCE", 1000)
    rng = np.random.default_rng(9)
    n_rows = 50_000
    k = 10
    train = rng.random((128, 2))
    query_points = rng.random((n_rows, 2))
    zeros = np.zeros(n_rows, np.int32)
    index = NeighborIndex(Block(np.arange(128), train, np.zeros(128)), SearchConfig(k))
    query_table = pa.table(
        {
            "x": to_list_array(query_points),
            "fold": zeros,
            "cell": zeros,
            "within": np.full(n_rows, np.inf),
        }
    )
    tracemalloc.start()
    results = pa.Table.from_batches(index.answers(query_table))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sorted(results["x"].to_pylist()) == sorted(query_points.tolist())
    for row in results.take(np.arange(0, n_rows, 500)).to_pylist():
        expected = np.argsort(np.square(train - row["x"]).sum(axis=1))[:k]
        assert [neighbor["neighbor_id"] for neighbor in row["neighbors"]] == list(
            expected
        )
    assert peak_bytes < 1.5 * results["neighbors"].nbytes
