"""DataFrame and column helpers shared by the corpus operators."""

import json
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from fitledger import limits
from fitledger.session import new_scratch_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so check the page size frequently and keep row groups small.
PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 * 2**20),
}
# A broadcast join's hash table is several times larger than the raw rows.
HASH_TABLE_OVERHEAD = 8

_cleanup_lock = threading.Lock()
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent writers, the last to exit restores the original value."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings[spark].pop())


def saved(df: DataFrame, folder: str | None = None, by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table under ``folder`` (default: shared scratch space) and read it back.

    Like a checkpoint, the table survives executor loss. It is also compressed and supports column pruning and
    partition pruning on the ``by`` column. Upstream shuffle files are cleaned up after the write.
    """
    spark = df.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())


def max_broadcast_join_bytes(spark: SparkSession) -> int:
    """Return the maximum raw size, in bytes, of the broadcast side of a join."""
    return limits.broadcast_bytes(spark) // HASH_TABLE_OVERHEAD


def broadcast_if_fits(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the limit. Otherwise leave ``df`` unchanged for a shuffle join."""
    return broadcast(df) if n_bytes <= max_broadcast_join_bytes(df.sparkSession) else df


def materialize_join_side(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits, to avoid shuffling the larger side."""
    df = saved(df)
    return broadcast_if_fits(df, df.agg(F.sum(lit(row_bytes))).first()[0] or 0)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, which identifies a document even if its id is null or duplicated."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def constant(value: Any, data_type: str) -> Column:
    """Build a literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers with a prefix scan in O(log n) passes."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def prefix_scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, prefix_scan)
