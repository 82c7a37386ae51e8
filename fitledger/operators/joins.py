"""Join and repartitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fitledger import limits

# Caps the broadcast list of hot keys. A key excluded by the cap holds at most 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
SAMPLES_PER_SHARD = 500


def find_hot_keys(
    df: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that exceed the per-task row limit, each with the number of ``_shards`` it needs.

    Counts are estimated from a hash-based sample, which is deterministic and keeps the shuffle small. The estimates
    only affect partitioning: a misestimated key is still joined in full.
    """
    rows_per_shard = limits.rows_per_task(df.sparkSession)
    sample_modulus = max(rows_per_shard // SAMPLES_PER_SHARD, 1)
    n_shards = (
        ceil(count("*") * sample_modulus / rows_per_shard).cast("int").alias("_shards")
    )
    shard_counts = (
        df.filter(xxhash64(*on, *salt_cols) % sample_modulus == 0)
        .groupBy(*on)
        .agg(n_shards)
    )
    hot_keys = (
        shard_counts.filter(col("_shards") > 1)
        .orderBy(desc("_shards"), *on)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(struct(*on).alias("_key"), "_shards")


def assign_shards(
    df: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    shard_col: str,
) -> DataFrame:
    """Assign each row to one of its key's shards, using a hash so that task retries are deterministic."""
    return _with_shard(
        df, hot_keys, on, shard_col, pmod(F.hash(*salt_cols), _shard_count())
    )


def replicate_to_shards(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], shard_col: str
) -> DataFrame:
    """Replicate each row to every shard of its key."""
    return _with_shard(
        df, hot_keys, on, shard_col, explode(sequence(lit(0), _shard_count() - 1))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of any size with one row per join key, salting only the hot keys.

    ``salt_cols`` are columns of ``facts`` that vary within a key. ``how`` is inner, left, semi or anti. ``facts`` is
    scanned twice, so use this for skewed joins that adaptive query execution (AQE) cannot split: those where one side
    comes directly from an aggregation on the join key.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched lookup rows.")
    hot_keys = find_hot_keys(facts, on, salt_cols)
    salted_facts = assign_shards(facts, hot_keys, on, salt_cols, "_shard")
    return salted_facts.join(
        replicate_to_shards(lookup, hot_keys, on, "_shard"), [*on, "_shard"], how
    ).drop("_shard")


def repartition_across_cores(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition to use all cores. AQE sizes tasks by bytes, which under-parallelises work that is slow per row."""
    return df.repartition(limits.task_count(df.sparkSession), *partition_cols)


def _shard_count() -> Column:
    return coalesce("_shards", lit(1))


def _with_shard(
    df: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    shard_col: str,
    shard_expr: Column,
) -> DataFrame:
    # Join on a struct for null-safe equality, since a null key can be hot too.
    with_shard_counts = df.withColumn("_key", struct(*on)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return with_shard_counts.select(*df.columns, shard_expr.alias(shard_col))
