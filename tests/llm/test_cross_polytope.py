import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from fitledger.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    nearest_neighbors,
)
from fitledger.session import create_local_df
from tests.llm.corpora import with_clashing_columns

INVALID_EMBEDDINGS = [
    (5000, None),
    (5010, []),
    (5020, [0.0, 0.0]),
    (5030, [1.0, None]),
    (5040, [math.nan]),
    (5050, [math.inf]),
]


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_clashing_columns(
        create_local_df(
            spark, records, "vec_id long, embedding array<double>"
        ).coalesce(2)
    )


def test_hadamard_transform_matches_matrix_multiplication():
    hadamard_matrix = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    column_vectors = np.random.default_rng(0).normal(size=(16, 3))
    assert hadamard_transform(column_vectors) == pytest.approx(
        hadamard_matrix @ column_vectors / 4
    )


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    lsh = CrossPolytopeHash.sized_for(n_rows=6400, length=7, tables=2, bucket_rows=100)
    vectors = pa.array(list(np.random.default_rng(1).normal(size=(50, 7))))
    probes = lsh.probe(vectors, 1000)
    assert lsh.axes == (8, 2) and (probes[:, :, :1] == lsh.probe(vectors, 1)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(128)).all()


@pytest.mark.parametrize("tile_rows", [24, 500])
def test_recall_against_brute_force_with_one_third_duplicate_vectors(spark, tile_rows):
    vectors = np.random.default_rng(2).normal(size=(3000, 24))
    vectors[1::3] = vectors[1]
    embeddings = make_embeddings_df(spark, [*enumerate(vectors), *INVALID_EMBEDDINGS])
    queries = embeddings.where("vec_id % 10 = 0")
    neighbors = nearest_neighbors(
        embeddings, queries, 5, tuning_queries=100, bucket_rows=8, tile_rows=tile_rows
    )
    neighbors = neighbors.sort("query_id", "rank").toPandas()
    assert (
        list(neighbors.query_id) == list(np.arange(0, 3000, 10).repeat(5))
        and neighbors.probes[0] < 100
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors[::10] @ unit_vectors.T
    actual_ids = neighbors.vec_id.to_numpy().reshape(-1, 5)
    cosines[np.arange(300), np.arange(0, 3000, 10)] = -2
    expected_ids = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :5]
    recalls = np.array(
        [
            len(set(actual) & set(expected)) / 5
            for actual, expected in zip(actual_ids, expected_ids)
        ]
    )
    holdout_indices = [
        row.id for row in spark.range(300).orderBy(xxhash64(col("id") * 10)).tail(200)
    ]
    assert recalls.mean() > 0.92 and recalls[holdout_indices].mean() >= 0.9
    assert neighbors.score.to_numpy() == pytest.approx(
        np.take_along_axis(cosines, actual_ids, 1).ravel(), abs=1e-14
    )
    assert list(actual_ids[1]) == [1, 4, 7, 13, 16]


def test_small_edge_case_input_returns_all_valid_neighbors(spark):
    embeddings = make_embeddings_df(
        spark,
        [
            (0, [1e300, 0.0]),
            (1, [1e-300]),
            *[(2, [-1.0, 0.0])] * 2,
            (None, [1.0]),
            *INVALID_EMBEDDINGS,
        ],
    )
    neighbors = nearest_neighbors(
        embeddings, embeddings.where("vec_id % 10 = 0"), 5
    ).select("query_id", "rank", "vec_id", "score")
    assert sorted(neighbors.collect()) == [
        (0, 1, 1, pytest.approx(1)),
        (0, 2, 2, pytest.approx(-1)),
    ]
    assert nearest_neighbors(embeddings.limit(0), embeddings, 5).isEmpty()
