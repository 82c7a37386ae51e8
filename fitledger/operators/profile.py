"""Profiling, data quality checks and fingerprinting of feature tables. Each takes a single pass over the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    map_from_entries,
    md5,
    posexplode,
    stddev_samp,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, MapType, StructField

from fitledger.functions.maps import sorted_entries
from fitledger.functions.numbers import (
    IS_FINITE_SQL,
    finite_or_null,
    expand_sql_template,
)


class DataQualityError(ValueError):
    """Raised when the data is not suitable for training."""


def column_profile(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return one row per column with its missing (null or NaN) and infinite counts, and statistics of finite values."""
    # One wide aggregate over all columns would generate too much code to compile, so unpivot and group instead.
    unpivoted = df.selectExpr(
        f"posexplode(array({expand_sql_template('double({0})', columns)})) AS (place, value)"
    )
    value = col("value")
    stats = unpivoted.groupBy("place").agg(
        count("*").alias("n_rows"),
        count_if(value.isNull() | isnan(value)).alias("n_missing"),
        count_if(F.abs(value) == math.inf).alias("n_infinite"),
        avg(finite_or_null(value)).alias("mean_value"),
        stddev_samp(finite_or_null(value)).alias("std_value"),
        F.min(finite_or_null(value)).alias("min_value"),
        F.max(finite_or_null(value)).alias("max_value"),
    )
    # One map entry per column. Exploding the names from this single row yields a row per column even for empty input.
    summary = stats.agg(
        map_from_entries(collect_list(struct("place", struct("*")))).alias("by_place"),
        zeroifnull(F.sum("n_missing")).alias("total_missing"),
    )
    column_stats = col("by_place")[col("place")]
    return summary.select(
        "*", posexplode(lit(list(columns))).alias("place", "column_name")
    ).select(
        "column_name",
        (col("column_name") == target).alias("is_target"),
        *(
            zeroifnull(column_stats[name]).alias(name)
            for name in ("n_rows", "n_missing", "n_infinite")
        ),
        "total_missing",
        *(
            column_stats[name].alias(name)
            for name in ("mean_value", "std_value", "min_value", "max_value")
        ),
    )


def count_non_finite(columns: Sequence[str]) -> Column:
    """Count the null, NaN or infinite values across ``columns`` in each row."""
    return F.expr(expand_sql_template(f"int(NOT {IS_FINITE_SQL})", columns, " + "))


def with_quality_checks(profiles: DataFrame, expected_features: int) -> DataFrame:
    """Validate ``n_samples``, ``missing_values`` and ``n_features``, adding ``failed_rule`` and ``passed``."""
    failed_rule = (
        when(col("n_samples") == 0, "empty")
        .when(col("missing_values") > 0, "missing_values")
        .when(col("n_features") != expected_features, "feature_count")
    )
    return profiles.withColumns(
        {"failed_rule": failed_rule, "passed": failed_rule.isNull()}
    )


def check_table_quality(
    df: DataFrame, features: Sequence[str], target: str, expected_features: int
) -> DataFrame:
    """Return a single-row profile of the table with the result of the pre-training quality checks."""
    profile = df.agg(
        count("*").alias("n_samples"),
        lit(len(features)).alias("n_features"),
        coalesce(F.sum(count_non_finite([*features, target])), lit(0)).alias(
            "missing_values"
        ),
        avg(finite_or_null(col(target))).alias("target_mean"),
        stddev_samp(finite_or_null(col(target))).alias("target_std"),
    )
    return with_quality_checks(profile, expected_features)


def fingerprint(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and a 32-digit hex ``fingerprint`` of the multiset of rows, for the table or per group.

    Two independent 64-bit hashes per row are summed exactly. A sum is independent of order and partitioning and, unlike
    XOR, detects an even number of extra copies of a row. Column names and types are also hashed.
    """
    fields = sorted(
        (field for field in df.schema if field.name not in group_cols),
        key=lambda field: field.name,
    )
    # xxhash64 skips nulls, so without null flags a value could move to an adjacent null column and hash the same.
    hash_inputs = [
        expr for field in fields for expr in (isnull(field.name), _hashable(field))
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20, 0)"))
        for seed in (1, 2)
    ]
    schema_str = lit(",".join(field.simpleString() for field in fields))
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        md5(concat_ws("|", schema_str, count("*"), *hash_sums)).alias("fingerprint"),
    )


def content_hash(df: DataFrame) -> str:
    """Return the ``fingerprint`` of the whole table."""
    return fingerprint(df).first().fingerprint


def _hashable(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType):
        return col(field.name)
    return to_json(
        sorted_entries(field.name)
        if isinstance(field.dataType, MapType)
        else field.name
    )
