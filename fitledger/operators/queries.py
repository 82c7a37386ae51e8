"""Queries that profile, split and scale the feature table in a directory of the project's tables."""

from pyspark.sql import DataFrame, SparkSession

from fitledger.models.data import ColumnRoles, SplitConfig, store_split
from fitledger.operators import splits
from fitledger.operators.profile import DataQualityError, column_profile
from fitledger.operators.scaling import ScalingParams, Standardizer
from fitledger.session import new_scratch_path
from fitledger.sources.schemas import FEATURES, KEY_COLUMN, TARGET, VALUE_COLUMNS, load


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, missing-value counts and summary statistics for every feature and the target."""
    return column_profile(load(spark, data_dir, "tracts"), VALUE_COLUMNS, TARGET)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split and read back the split label of every usable row."""
    return store_split(
        load(spark, data_dir, "tracts"), new_scratch_path(spark, "split")
    ).select(KEY_COLUMN, "split", TARGET)


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two splits with an exact 20% test set: one takes the highest keys, the other a seeded random sample."""
    keys = ColumnRoles().usable(load(spark, data_dir, "tracts")).select(KEY_COLUMN)
    ordered_split = splits.exact_split(
        keys, KEY_COLUMN, shuffle=False, name="ordered_split"
    )
    return splits.exact_split(ordered_split, KEY_COLUMN, name="shuffled_split")


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the usable rows to five unshuffled, evenly sized folds."""
    return splits.contiguous_folds(
        ColumnRoles().usable(load(spark, data_dir, "tracts")).select(KEY_COLUMN),
        KEY_COLUMN,
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all usable rows with a saved scaler fitted on the training set; return no rows if that is empty."""
    split_df = (
        SplitConfig()
        .mark(load(spark, data_dir, "tracts"))
        .select(KEY_COLUMN, "split", *FEATURES)
    )
    path = new_scratch_path(spark, "scaling")
    try:
        Standardizer(FEATURES).fit(split_df.filter("split = 'train'")).write().session(
            spark
        ).save(path)
    except DataQualityError:
        return split_df.limit(0)
    return ScalingParams.read().session(spark).load(path).transform(split_df)
