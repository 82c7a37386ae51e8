"""Build training and test datasets from a feature table."""

import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from fitledger.functions.numbers import all_finite, expand_sql_template
from fitledger.models.blocks import Block, Blocks, TrainingSubset
from fitledger.models.moments import Moments, moments_by
from fitledger.operators.profile import DataQualityError, content_hash
from fitledger.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    is_exact_test_row,
    is_hash_test_row,
    split_label,
)
from fitledger.session import distribute_package
from fitledger.sources.schemas import FEATURES, KEY_COLUMN, TARGET
from fitledger.sources.stored import Table


class ColumnRoles(NamedTuple):
    """The key, feature and target columns of a table. The key is a unique integer."""

    key: str = KEY_COLUMN
    features: tuple[str, ...] = FEATURES
    target: str = TARGET

    @classmethod
    def choose(
        cls,
        available: Sequence[str],
        target: str = TARGET,
        features: Sequence[str] | None = None,
        key: str = KEY_COLUMN,
    ) -> Self:
        """Validate a column selection. ``features`` defaults to all columns except the key and the target."""
        value_cols = [name for name in available if name != key]
        features = (
            [name for name in value_cols if name != target]
            if features is None
            else features
        )
        if unknown := [name for name in (*features, target) if name not in value_cols]:
            raise ValueError(
                f"Unknown columns: {', '.join(unknown)}. Choose from: {', '.join(value_cols)}."
            )
        if target in features:
            raise ValueError(f"The target {target} cannot be a feature as well.")
        if not features or len(set(features)) < len(features):
            raise ValueError("List at least one feature, and none twice.")
        return cls(key, tuple(features), target)

    @property
    def values(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    def vector(self) -> Column:
        return expr(f"array({expand_sql_template('double({0})', self.features)})")

    def usable(self, df: DataFrame) -> DataFrame:
        """Select the key, features and target, keeping only rows whose features and target are all finite."""
        return df.select(self.key, *self.values).filter(all_finite(self.values))


class Dataset:
    """Valid rows and the derived representations that learners read. Each is computed once and shared across fits.

    ``splits`` holds one predicate per train/test split, true for its training rows, so that fits on different splits
    can share passes over the data. By default every row is a training row.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: ColumnRoles = ColumnRoles(),
        splits: Sequence[Column] = (),
    ):
        self.rows = rows.select(columns.key, *columns.values)
        self.columns = columns
        self.splits = splits or [lit(True)]
        self.spark = rows.sparkSession
        self._forms: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @property
    def size(self) -> int:
        return self.once(
            "size",
            lambda: (
                self._forms["moments"].n
                if "moments" in self._forms
                else self.rows.count()
            ),
        )

    @property
    def moments(self) -> Moments:
        def compute() -> Moments:
            moments_by_group = moments_by(self.rows, self.columns.values)
            require_rows(len(moments_by_group))
            return moments_by_group[()]

        return self.once("moments", compute)

    @property
    def blocks(self) -> Blocks:
        def compute() -> Blocks:
            distribute_package(self.spark)
            key = col(self.columns.key).cast("bigint")
            target = col(self.columns.target).cast("double")
            typed_df = self.rows.select(
                key, self.columns.vector(), target, array(*self.splits)
            )
            return Blocks(
                typed_df.toDF("id", "x", "y", "splits"), require_rows(self.size)
            )

        return self.once("blocks", compute)

    def summary(
        self, summarize: Callable[[RDD[Block]], Any], subset: TrainingSubset
    ) -> Any:
        """Apply ``summarize`` to the blocks of a training subset and cache the result. The subset must not be empty."""

        def compute() -> Any:
            training_blocks = self.blocks.training(subset)
            try:
                return summarize(training_blocks)
            except ValueError:
                require_rows(training_blocks.count())
                raise

        return self.once((summarize, subset), compute)

    def release(self) -> None:
        """Free the executor memory held by the cached blocks."""
        if blocks := self._forms.pop("blocks", None):
            blocks.release()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def once(self, cache_key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the cached value for ``cache_key``, computing it on first use. Concurrent callers wait for the result."""
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._forms:
                self._forms[cache_key] = compute()
            return self._forms[cache_key]


def require_rows(count: int) -> int:
    if not count:
        raise DataQualityError("There are no training rows.")
    return count


@dataclass(frozen=True)
class Split:
    """A training set and a test set. When used as a context manager, it releases both on exit."""

    train: Dataset
    test: Dataset

    @classmethod
    def of(cls, split_df: DataFrame, columns: ColumnRoles = ColumnRoles()) -> Self:
        """Separate rows into training and test sets by their ``split`` column."""
        return cls(
            *(
                Dataset(split_df.filter(col("split") == label), columns)
                for label in ("train", "test")
            )
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.train.release()
        self.test.release()


@dataclass(frozen=True)
class SplitConfig:
    """Column selection and train/test split settings. Without ``shuffle``, the highest keys form the test set."""

    columns: ColumnRoles = ColumnRoles()
    test_share: float = DEFAULT_TEST_FRACTION
    seed: int = DEFAULT_SEED
    shuffle: bool = True

    def is_test(self, valid_df: DataFrame) -> Column:
        if self.shuffle:
            return is_hash_test_row(self.columns.key, self.test_share, self.seed)
        return is_exact_test_row(
            valid_df, self.columns.key, self.test_share, shuffle=False
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with a ``split`` column that labels each as train or test."""
        valid_df = self.columns.usable(df)
        return valid_df.withColumn("split", split_label(self.is_test(valid_df)))


def build_multi_split_dataset(df: DataFrame, configs: Sequence[SplitConfig]) -> Dataset:
    """Build a dataset of the valid rows with one split per config. All configs must use the same columns."""
    (columns,) = {config.columns for config in configs}
    valid_df = columns.usable(df)
    return Dataset(valid_df, columns, [~config.is_test(valid_df) for config in configs])


def split_table(df: DataFrame, config: SplitConfig = SplitConfig()) -> Split:
    return Split.of(config.mark(df), config.columns)


def store_split(
    df: DataFrame, path: str, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Write the rows partitioned by ``split``, unless the stored content is identical, and return the stored rows."""
    table = Table(df.sparkSession, path, partition_by=["split"])
    split_df = config.mark(df)
    if not table.exists() or content_hash(table.read()) != content_hash(split_df):
        table.replace(split_df)
    return table.read()
