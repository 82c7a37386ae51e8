"""Weighted hierarchical sharding over regions, racks and shards, based on CRUSH (Weil et al., 2006).

At each level, every child is scored as ``log(u) / weight``, where ``u`` is a hash of the key and the child's name, and
the highest score is selected. Selection is therefore proportional to weight, and changing a weight only moves rows into
or out of the subtrees that contain it. An out-of-service shard keeps its weight and its rows are retried from the root,
so activating it only moves rows to that shard. Only built-in Spark SQL functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    get,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from fitledger.llm.frames import broadcast_if_fits, constant, let

TREE_SCHEMA = (
    "array<struct<name: string, weight: double, children: "
    "array<struct<name: string, weight: double, children: "
    "array<struct<name: string, weight: double, number: int>>>>>>"
)
# Retry until the probability of hitting only out-of-service shards is this low, then select among active shards only.
FALLBACK_PROBABILITY = 1e-12


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    n_shards: int, regions: int = 4, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Distribute equally weighted shards round-robin across regions and racks, with the first ``n_shards`` in service.

    The rest are spare capacity: activating another shard only moves rows to that shard.
    """
    capacity = regions * racks_per_region * shards_per_rack
    if not 0 < n_shards <= capacity:
        raise ValueError(f"This tree has room for 1 to {capacity} shards.")
    return [
        Shard(
            n,
            f"region-{n % regions}",
            f"rack-{n // regions % racks_per_region}",
            in_service=n < n_shards,
        )
        for n in range(capacity)
    ]


def shard_of(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. It depends only on the key and layout, and null is a valid key."""
    active_shards = [shard for shard in layout if shard.in_service]
    if not active_shards or min(shard.weight for shard in layout) <= 0:
        raise ValueError("A layout needs positive weights and a shard in service.")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique.")
    miss_rate = sum(shard.weight for shard in layout if not shard.in_service) / sum(
        shard.weight for shard in layout
    )
    max_attempts = (
        math.ceil(math.log(FALLBACK_PROBABILITY, miss_rate)) if miss_rate else 1
    )

    def select_with_retries(key_hash: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(max_attempts)),
            lit(None).cast("int"),
            lambda acc, attempt: coalesce(
                acc, _select_shard(layout, xxhash64(key_hash, attempt))
            ),
            lambda acc: coalesce(acc, _select_shard(active_shards, key_hash)),
        )

    # Hash the key as a string so that a number maps to the same shard regardless of its integer type.
    return let(xxhash64(key.cast("string")), select_with_retries)


def _select_shard(layout: Sequence[Shard], seed: Column) -> Column:
    def score_node(node: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, node["name"]), 11) + 1) / float(
            2**53
        )
        return log(uniform) / node["weight"]

    def select_node(nodes: Column) -> Column:
        scores = transform(
            nodes,
            lambda node, position: struct(score_node(node), position.alias("position")),
        )
        return get(nodes, array_max(scores)["position"])

    region = select_node(
        constant(_build_subtrees(layout, ("region", "rack")), TREE_SCHEMA)
    )
    rack = let(region["children"], select_node)
    return let(rack["children"], select_node)["number"]


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent: str = ""
) -> list[dict]:
    if not levels:
        return [
            {
                "name": f"{parent}/{s.number}",
                "weight": s.weight,
                "number": s.number if s.in_service else None,
            }
            for s in shards
        ]
    shards_by_node: dict[str, list[Shard]] = {}
    for shard in shards:
        shards_by_node.setdefault(f"{parent}/{getattr(shard, levels[0])}", []).append(
            shard
        )
    return [
        {
            "name": name,
            "weight": sum(s.weight for s in members),
            "children": _build_subtrees(members, levels[1:], name),
        }
        for name, members in shards_by_node.items()
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    id_col: str = "doc_id",
    key_col: str | None = None,
    range_bits: int = 12,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots are consecutive from 0 within each shard, in pseudo-random order.

    The shard is determined by ``key_col`` (the id by default), so rows with equal keys are co-located. The slot is
    determined by the id. Each shard is numbered in ``2 ** range_bits`` hash ranges, so neither a shard nor a key has to
    fit in a single task.

    Null ids and keys are treated like any other value. Rows with duplicate ids are all kept, in consecutive slots.
    Existing ``shard`` or ``slot`` columns are overwritten. Empty input returns no rows.
    """
    sort_key = xxhash64(lit("slot"), col(id_col).cast("string"))
    sharded = df.select(
        struct("*").alias("row"),
        shard_of(col(key_col or id_col), layout).alias("shard"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - range_bits).alias("range"),
    )
    window = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_counts = sharded.groupBy("shard", "range").count()
    offsets = range_counts.select(
        "shard", "range", (F.sum("count").over(window) - col("count")).alias("start")
    )
    offsets = broadcast_if_fits(offsets, len(layout) * 2**range_bits * 24)
    slot = (
        col("start")
        + row_number().over(Window.partitionBy("shard", "range").orderBy("order"))
        - 1
    )
    numbered = sharded.join(offsets, ["shard", "range"], "left").withColumn(
        "slot", slot
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, with a sorted, contiguous slot range per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
