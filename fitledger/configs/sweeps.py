"""Compare two sweeps as multisets of configurations, ignoring order but counting duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    inline_outer,
    least,
    lit,
    map_concat,
    struct,
)

from fitledger.functions.maps import prefix_keys, sorted_entries
from fitledger.operators.joins import salted_join
from fitledger.session import materialize

SECTIONS = ("model", "data", "training")
COUNT_COLUMNS = ("n_both", "n_only_a", "n_only_b")


def canonical_settings() -> Column:
    """Build a configuration's comparison key: the entries of all three sections, prefixed by section and sorted.

    A null section is treated as empty, but entries with null values are kept. Defaults are not applied, and strings are
    compared exactly.
    """
    return sorted_entries(
        map_concat(*(prefix_keys(f"{name}_cfg", f"{name}.") for name in SECTIONS))
    ).alias("settings")


def compare_sweeps(
    sweep_a: DataFrame, sweep_b: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct configuration's lowest id and its counts in both sweeps and in only one, per group.

    The counts match ``intersectAll`` and ``exceptAll`` in both directions, but come from a single aggregation that
    counts duplicates before the shuffle. ``sweeps_equal`` is true if the sweeps have no differences within the group.
    Nulls in ``group_cols`` form their own group.
    """
    tagged_dfs = (
        df.select(
            *group_cols, "config_id", canonical_settings(), lit(is_a).alias("is_a")
        )
        for df, is_a in ((sweep_a, True), (sweep_b, False))
    )
    n_a = count_if("is_a")
    n_b = count_if(~col("is_a"))
    n_both = least(n_a, n_b)
    count_exprs = map(Column.alias, (n_both, n_a - n_both, n_b - n_both), COUNT_COLUMNS)
    counts = (
        DataFrame.union(*tagged_dfs)
        .groupBy(*group_cols, "settings")
        .agg(F.min("config_id").alias("first_config_id"), *count_exprs)
    )
    counts = materialize(counts.withColumn("_group", struct(lit(0), *group_cols)))
    group_equality = counts.groupBy("_group").agg(
        bool_and(col("n_only_a") + col("n_only_b") == 0).alias("sweeps_equal")
    )
    comparison = salted_join(counts, group_equality, ["_group"], ["first_config_id"])
    return comparison.select(
        "first_config_id", *group_cols, *COUNT_COLUMNS, "sweeps_equal", "settings"
    )


def surplus_settings(comparison: DataFrame) -> DataFrame:
    """Explode configurations whose counts differ into one row per ``setting``, or one null setting if there are none."""
    surplus = comparison.filter(col("n_only_a") + col("n_only_b") > 0)
    return surplus.select("*", inline_outer("settings").alias("setting", "value")).drop(
        "settings", "sweeps_equal"
    )
