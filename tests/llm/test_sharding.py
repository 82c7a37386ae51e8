import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from fitledger.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_of,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, assert_retains_documents, documents

WEIGHTED_SHARDS = [
    Shard(n, "north" if n < 5 else "south", f"rack-{n % 2}", weight=1 + n % 3)
    for n in range(9)
]


def compute_shard_assignments(spark, *layouts):
    return (
        spark.range(20_000)
        .select(*(shard_of(col("id"), layout) for layout in layouts))
        .toPandas()
        .to_numpy()
        .T
    )


def test_shard_sizes_follow_weights_and_reweighting_moves_rows_only_into_affected_subtrees(
    spark,
):
    before, after = compute_shard_assignments(
        spark,
        WEIGHTED_SHARDS,
        [*WEIGHTED_SHARDS[:8], replace(WEIGHTED_SHARDS[8], weight=9)],
    )
    assert np.bincount(before) / 20_000 == pytest.approx(
        [shard.weight / 18 for shard in WEIGHTED_SHARDS], abs=0.008
    )
    assert (after == 8).mean() == pytest.approx(9 / 24, abs=0.01)
    for old, new in {
        (WEIGHTED_SHARDS[old], WEIGHTED_SHARDS[new])
        for old, new in zip(before, after)
        if old != new
    }:
        assert new.region == "south"
        assert old.region == "north" or (
            new.rack == "rack-0" and (old.rack == "rack-1" or new.number == 8)
        )


@pytest.mark.parametrize("n_shards", [1, 24, 31])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, n_shards):
    before, after = compute_shard_assignments(
        spark, build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    )
    assert set(before) == set(range(n_shards)) and set(after[before != after]) == {
        n_shards
    }
    assert np.bincount(after) == pytest.approx(20_000 / (n_shards + 1), rel=0.15)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [*((n, "same") for n in range(500)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows).withColumn("slot", lit("taken"))
    sharded_df = assign_shards(docs, build_uniform_layout(5))
    repartitioned_df = assign_shards(
        docs.repartition(3), build_uniform_layout(5), range_bits=2
    )
    assert_retains_documents(sharded_df.drop("shard", "slot"), rows)
    assignments = [
        df.select("shard", "slot", "doc_id").sort("shard", "slot").toPandas()
        for df in (sharded_df, repartitioned_df)
    ]
    assert assignments[0].equals(assignments[1]) and list(assignments[0].slot) == list(
        assignments[0].groupby("shard").cumcount()
    )
    assert assign_shards(docs.limit(0), build_uniform_layout(5)).isEmpty()


def test_equal_keys_are_colocated_and_files_are_ordered_by_slot(spark, tmp_path):
    docs = documents(
        spark, ((n, f"text {min(n % 30, 20)}") for n in range(600))
    ).select("doc_id", "text")
    write_shards(
        assign_shards(docs, build_uniform_layout(3), key_col="text"), f"{tmp_path}/out"
    )
    files_by_shard = [
        sorted(shard_dir.glob("*.parquet")) for shard_dir in tmp_path.glob("*/shard=*")
    ]
    shards = [
        pd.concat(map(pd.read_parquet, shard_files)) for shard_files in files_by_shard
    ]
    assert all(list(pdf.slot) == list(range(len(pdf))) for pdf in shards)
    assert (
        sum(map(len, shards)) == 600 and sum(pdf.text.nunique() for pdf in shards) == 21
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard(0, "r", "k", 0)],
        [Shard(0, "r", "k", in_service=False)],
        WEIGHTED_SHARDS * 2,
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_of(col("id"), layout)


def test_shard_assignment_matches_python_reference(spark):
    layout = [
        replace(shard, in_service=shard.number not in (2, 7))
        for shard in WEIGHTED_SHARDS
    ]

    def chain_hash(value, suffix):
        return xxh64_intdigest(suffix, xxh64_intdigest(value.to_bytes(8, "little"), 42))

    def select_shard(key, attempt=1):
        seed = chain_hash(
            xxh64_intdigest(str(key).encode(), 42), attempt.to_bytes(4, "little")
        )
        path, candidates = "", layout
        for level in ("region", "rack", "number"):
            children = {}
            for shard in candidates:
                children.setdefault(f"{path}/{getattr(shard, level)}", []).append(shard)
            log_draws = {
                name: math.log(((chain_hash(seed, name.encode()) >> 11) + 1) / 2**53)
                for name in children
            }
            path = max(
                children,
                key=lambda name: log_draws[name]
                / sum(shard.weight for shard in children[name]),
            )
            candidates = children[path]
        return (
            candidates[0].number
            if candidates[0].in_service
            else select_shard(key, attempt + 1)
        )

    actual = spark.range(-50, 950).select("id", shard_of(col("id"), layout)).collect()
    assert dict(actual) == {key: select_shard(key) for key in range(-50, 950)}
