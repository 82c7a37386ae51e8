import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from fitledger.operators import queries
from fitledger.operators.hierarchy import find_roots
from fitledger.operators.joins import salted_join
from fitledger.operators.metrics import regression_metrics
from fitledger.operators.profile import fingerprint
from fitledger.operators.ranking import exact_quantiles, add_row_numbers, top_k
from fitledger.operators.scaling import Standardizer
from fitledger.operators.splits import contiguous_folds, exact_split, hash_split
from tests.support import force_large_data_plans, index_by_key, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where about 90% of rows have key 0 and most scores are tied."""
    return spark.range(4000, numPartitions=5).selectExpr(
        "id", "if(id % 10 = 0, id % 70, 0) AS key", "id % 3 AS score"
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(
        df.select(spark_partition_id().alias("part"), "*").toArrow()["part"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_add_row_numbers_matches_window_without_partition_skew(spark, skewed):
    expected_df = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY score DESC, id) AS row_no",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    with force_large_data_plans(spark, 100), settings(
        spark, {"spark.sql.shuffle.partitions": 16}
    ):
        numbered_df = add_row_numbers(
            skewed, ["key"], [desc("score"), "id"], totals={"size": (F.sum, lit(1))}
        )
        assert index_by_key(numbered_df, "id") == index_by_key(expected_df, "id")
        assert (
            largest_partition_fraction(numbered_df)
            < 0.3
            < 0.9
            < largest_partition_fraction(expected_df)
        )


def test_add_row_numbers_treats_null_keys_as_one_group(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a")], "id int, key string")
    assert sorted(
        add_row_numbers(df, ["key"], ["id"]).select("id", "row_no").collect()
    ) == [(1, 1), (2, 2), (3, 1)]


def test_top_k_above_window_group_limit_threshold(skewed):
    top_rows = top_k(skewed, ["key"], ["id"], 1500).filter("key = 0").collect()
    assert sorted(row.rank_no for row in top_rows) == list(range(1, 1501))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 40, 20).selectExpr("id AS key", "id + 1 AS label")
    with force_large_data_plans(spark, 100):
        joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
        assert index_by_key(joined_df, "id") == index_by_key(
            skewed.join(lookup_df, "key", how), "id"
        )
        assert how == "anti" or largest_partition_fraction(joined_df) < 0.45


def test_salted_join_distributes_null_keys_across_partitions(spark, skewed):
    mostly_null_df = skewed.selectExpr("id", "nullif(key, 0) AS key")
    with force_large_data_plans(spark, 100):
        joined_df = salted_join(
            mostly_null_df, spark.range(20).toDF("key"), ["key"], ["id"], "left"
        )
        assert (
            joined_df.count() == 4000 and largest_partition_fraction(joined_df) < 0.45
        )


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(3)
    rows = [(n, n % 2 if n else 9, rng.choice([0.5, rng.random()])) for n in range(301)]
    probabilities = {"low": 0.0, "third": 1 / 3, "high": 0.9}
    with force_large_data_plans(spark, 10):
        actual = exact_quantiles(
            spark.createDataFrame(rows, "id int, g int, v double"),
            ["g"],
            "v",
            "id",
            probabilities,
        ).collect()
    assert len(actual) == 3
    for row in actual:
        assert row[2:] == pytest.approx(
            np.quantile(
                [v for _, g, v in rows if g == row.g], list(probabilities.values())
            )
        )


def test_find_roots_resolves_long_chain_and_excludes_cycle(spark):
    edges = [(n, n - 1) for n in range(300)] + [
        (1000, 1001),
        (1001, 1000),
        (1002, 1001),
    ]
    roots_df = find_roots(
        spark.createDataFrame(edges, "id bigint, parent bigint"), "id", "parent"
    )
    assert sorted(roots_df.collect()) == [(n, 0, n) for n in range(300)]


def test_constant_offset_changes_only_mape(spark):
    df = spark.range(1, 200).selectExpr(
        "double(id) AS actual", "id + double(id % 7) / 4 AS predicted"
    )
    baseline = regression_metrics(df).first()
    shifted = regression_metrics(
        df.selectExpr("actual + 1e9 AS actual", "predicted + 1e9 AS predicted")
    ).first()
    assert shifted[:5] == pytest.approx(baseline[:5], rel=1e-9)
    assert shifted.mape < baseline.mape and baseline.mae <= baseline.rmse


@pytest.mark.parametrize(
    ("n", "share", "expected"),
    [(15, 0.2, 3), (16, 0.2, 4), (1, 0.05, 1), (100, 0.07, 7)],
)
def test_exact_split_sizes(spark, n, share, expected):
    split_df = exact_split(spark.range(n), "id", share, shuffle=False)
    assert sorted(
        row.id for row in split_df.filter("split = 'test'").collect()
    ) == list(range(n - expected, n))


def test_shuffled_split_is_exact_uniform_and_independent_of_partitioning(
    spark, medium_dir
):
    split_df = queries.exact_size_split(spark, medium_dir)
    rows = sorted(split_df.collect())
    n_test = math.ceil(len(rows) / 5)
    assert [row.ordered_split for row in rows] == ["train"] * (len(rows) - n_test) + [
        "test"
    ] * n_test
    is_test = np.array([row.shuffled_split == "test" for row in rows])
    assert is_test.sum() == n_test and all(
        0.14 < quarter.mean() < 0.26 for quarter in np.array_split(is_test, 4)
    )
    with force_large_data_plans(spark, 100):
        repartitioned_rows = sorted(
            exact_split(
                split_df.select("tract_id").repartition(7), "tract_id"
            ).collect()
        )
    assert [row.split for row in repartitioned_rows] == [
        row.shuffled_split for row in rows
    ]


@pytest.mark.parametrize(("n", "k"), [(3, 5), (404, 5), (40, 20), (7, 2)])
def test_fold_sizes(spark, n, k):
    folds = [
        row.fold for row in sorted(contiguous_folds(spark.range(n), "id", k).collect())
    ]
    assert folds == [
        fold
        for fold, indices in enumerate(np.array_split(range(n), k))
        for _ in indices
    ]


def test_splits_reject_out_of_range_parameters(spark):
    for test_fraction in (0.049, 0.51):
        with pytest.raises(ValueError, match="test share"):
            hash_split(spark.range(1), "id", test_fraction)
    for n_folds in (1, 21):
        with pytest.raises(ValueError, match="folds"):
            contiguous_folds(spark.range(1), "id", n_folds)


def test_fingerprint_depends_on_content_not_order_or_partitioning(spark):
    def compute_fingerprint(rows, n_partitions=1):
        df = spark.createDataFrame(rows, "a double, b double, m map<string, int>")
        return fingerprint(df.repartition(n_partitions)).first().fingerprint

    first = (1.0, None, {"x": 1, "y": 2})
    second = (2.0, 3.0, None)
    assert compute_fingerprint([first, second]) == compute_fingerprint(
        [second, (1.0, None, {"y": 2, "x": 1})], 3
    )
    variants = [
        [],
        [first],
        [first] * 3 + [second],
        [(None, 1.0, first[2]), second],
        [(1.0, math.nan, first[2]), second],
    ]
    assert (
        len({compute_fingerprint(rows) for rows in ([first, second], *variants)}) == 6
    )


def test_standardizer_centers_constant_feature_without_scaling(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1d AS same", "double(id) AS rising"
    )
    scaler = Standardizer(["same", "rising"]).fit(df)
    assert scaler.transform(
        spark.sql("SELECT 1.1d AS same, 499.5d AS rising")
    ).first() == (1.0, 0.0)
