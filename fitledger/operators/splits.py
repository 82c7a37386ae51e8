"""Reproducible train/test splits and cross-validation folds.

``randomSplit`` depends on the partitioning of its input. These splits depend only on the row keys and the seed.
"""

from collections.abc import Iterable
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    conv,
    desc,
    expr,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

from fitledger.operators.ranking import add_row_numbers

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2
TEST_FRACTION_RANGE = (0.05, 0.5)
FOLD_RANGE = (2, 20)


def hash_split(
    df: DataFrame,
    key_col: str,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    name: str = "split",
) -> DataFrame:
    """Label approximately ``test_fraction`` of the rows 'test' and the rest 'train', without a shuffle.

    A row's label depends only on the MD5 of ``<key>:<seed>``, so adding rows never reassigns existing ones.
    """
    return df.withColumn(
        name, split_label(is_hash_test_row(key_col, test_fraction, seed))
    )


def is_hash_test_row(key_col: str, test_fraction: float, seed: int) -> Column:
    """Return a predicate that matches the test rows of ``hash_split``."""
    _check_range("The test share", test_fraction, TEST_FRACTION_RANGE)
    bucket = (
        conv(substring(_hash_key(key_col, seed), 1, 8), 16, 10).cast("bigint") % 1000
    )
    return bucket < round(test_fraction * 1000)


def exact_split(
    df: DataFrame,
    key_col: str,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    shuffle: bool = True,
    name: str = "split",
) -> DataFrame:
    """Label exactly ``ceil(n * test_fraction)`` rows 'test': a seeded sample if ``shuffle``, else the highest keys.

    Only the keys are sorted, to find the test set boundary; full rows are compared with it without being shuffled.
    """
    return df.withColumn(
        name, split_label(is_exact_test_row(df, key_col, test_fraction, seed, shuffle))
    )


def is_exact_test_row(
    df: DataFrame,
    key_col: str,
    test_fraction: float,
    seed: int = DEFAULT_SEED,
    shuffle: bool = True,
) -> Column:
    """Return a predicate that matches the test rows of ``exact_split``."""
    _check_range("The test share", test_fraction, TEST_FRACTION_RANGE)
    sort_hash = (xxhash64(lit(seed), key_col) if shuffle else lit(0)).alias("draw")
    numbered = add_row_numbers(
        df.select(sort_hash, key_col),
        [],
        [desc("draw"), desc(key_col)],
        totals={"_n": (F.sum, lit(1))},
    )
    # Use decimal arithmetic, because 15 * 0.2 is slightly above 3 in floating point.
    boundary_rows = numbered.filter(
        col("row_no") == ceil(col("_n") * lit(Decimal(str(test_fraction))))
    ).collect()
    boundary_hash, boundary_key = (
        boundary_rows[0][:2] if boundary_rows else (None, None)
    )
    return (sort_hash > boundary_hash) | (
        (sort_hash == boundary_hash) & (col(key_col) >= boundary_key)
    )


def contiguous_folds(df: DataFrame, key_col: str, n_folds: int = 5) -> DataFrame:
    """Add ``row_no`` (from 1, by ascending key) and a contiguous ``fold``; the first n mod k folds get an extra row."""
    validate_fold_count(n_folds)
    numbered = add_row_numbers(df, [], [key_col], totals={"_n": (F.sum, lit(1))})
    base_size = f"(_n div {n_folds})"
    remainder = f"(_n % {n_folds})"
    fold = expr(
        f"CASE WHEN row_no <= {remainder} * ({base_size} + 1) THEN (row_no - 1) div ({base_size} + 1)"
        f" ELSE (row_no - 1 - {remainder}) div {base_size} END"
    )
    return numbered.select(*df.columns, "row_no", fold.cast("int").alias("fold"))


def fold_ranges(
    df: DataFrame, key_col: str, fold_counts: Iterable[int]
) -> dict[int, list[tuple[int, int]]]:
    """Map each fold count to the first and last key of every non-empty fold of ``contiguous_folds``, sorting once."""
    numbered = add_row_numbers(df.select(key_col), [], [key_col])
    row_ranges = {}
    n_rows = numbered.count()
    for n_folds in fold_counts:
        validate_fold_count(n_folds)
        offsets = [
            fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
            for fold in range(min(n_folds, n_rows) + 1)
        ]
        row_ranges[n_folds] = [
            (prev_end + 1, end) for prev_end, end in pairwise(offsets)
        ]
    is_boundary = col("row_no").isin(
        {
            row_no
            for folds in row_ranges.values()
            for bounds in folds
            for row_no in bounds
        }
    )
    keys = dict(numbered.filter(is_boundary).select("row_no", key_col).collect())
    return {
        n_folds: [(keys[first], keys[last]) for first, last in folds]
        for n_folds, folds in row_ranges.items()
    }


def fold_for_key(key_col: str, key_ranges: Iterable[tuple[int, int]]) -> Column:
    return sum(
        ((col(key_col) >= first).cast("int") for first, _ in key_ranges), lit(-1)
    )


def with_fold(df: DataFrame, key_col: str, n_folds: int = 5) -> DataFrame:
    """Add only the ``fold`` column of ``contiguous_folds``, using each fold's first key to avoid shuffling full rows."""
    return df.withColumn(
        "fold", fold_for_key(key_col, fold_ranges(df, key_col, [n_folds])[n_folds])
    )


def validate_fold_count(n_folds: int) -> None:
    _check_range("The number of folds", n_folds, FOLD_RANGE)


def _hash_key(key_col: str, seed: int) -> Column:
    return md5(concat(col(key_col).cast("string"), lit(f":{seed}")))


def split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _check_range(label: str, value: float, bounds: tuple[float, float]) -> None:
    if not bounds[0] <= value <= bounds[1]:
        raise ValueError(
            f"{label} must be from {bounds[0]} to {bounds[1]}, not {value}."
        )
