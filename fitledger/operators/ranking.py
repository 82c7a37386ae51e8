"""Ranking within groups of any size.

A plain window sorts each group in one task, so one large experiment or job would cause a straggler. ``top_k`` prunes
groups before the shuffle; operators that need a total order range-partition each group instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fitledger.session import materialize

Order = Sequence[Column | str]
# An aggregate function (F.min, F.max or F.sum) and the column to apply it to.
GroupTotal = tuple[Callable[[Column | str], Column], Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Each task shuffles at most ``k`` rows per group."""
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > group_limit_threshold:
        return (
            add_row_numbers(df, group_cols, order_by, name)
            .filter(col(name) <= k)
            .withColumn(name, col(name).cast("int"))
        )
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ).filter(col(name) <= k)


def lowest(value: Column, score: Column, tie_break: Column | str) -> Column:
    """Aggregate to the ``value`` of the row with the lowest non-null score, breaking ties by lowest ``tie_break``."""
    return min_by(value, when(score.isNotNull(), struct(score, tie_break)))


def highest(value: Column, score: Column, tie_break: Column | str) -> Column:
    """Aggregate to the ``value`` of the row with the highest non-null score, breaking ties by lowest ``tie_break``."""
    return lowest(value, -score, tie_break)


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    name: str = "row_no",
    totals: Mapping[str, GroupTotal] | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and sorted once. A segment (``_piece``) is the part of a group within one partition; a
    window over the segments, at most one per partition and group, computes the row offset of each. ``totals`` adds
    group-level minima, maxima or sums to every row through the same aggregation and join.
    """
    totals = totals or {}
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    # Range boundaries are sampled, so materialize to pin the partitioning before the data is read twice.
    partitioned = materialize(
        sorted_df.withColumns(
            {
                "_piece": struct(*group_cols, spark_partition_id().alias("_part")),
                "_slot": monotonically_increasing_id(),
            }
        )
    )
    segments = partitioned.groupBy("_piece").agg(
        F.min("_slot").alias("_first"),
        count("*").alias("_size"),
        *(
            agg_func(value).alias(total_col)
            for total_col, (agg_func, value) in totals.items()
        ),
    )
    group_window = Window.partitionBy(*(col("_piece")[column] for column in group_cols))
    n_preceding = F.sum("_size").over(group_window.orderBy("_piece._part")) - col(
        "_size"
    )
    offsets = segments.select(
        "_piece",
        (n_preceding - col("_first") + 1).alias("_offset"),
        *(
            agg_func(total_col).over(group_window).alias(total_col)
            for total_col, (agg_func, _) in totals.items()
        ),
    )
    row_number = (col("_slot") + col("_offset")).alias(name)
    # Without grouping columns there is one segment per partition, so the offsets are small enough to broadcast.
    return partitioned.join(
        offsets if group_cols else broadcast(offsets), "_piece"
    ).select(*df.columns, row_number, *totals)


def with_previous_values(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the previous row's ``columns`` as ``prev_<column>`` (a lag of 1), dropping the first row of each group."""
    numbered = add_row_numbers(df, group_cols, order_by, "_place")
    lagged = numbered.select(
        *group_cols,
        (col("_place") + 1).alias("_place"),
        *(col(column).alias(f"prev_{column}") for column in columns),
    )
    return numbered.join(lagged, [*group_cols, "_place"]).drop("_place")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    key_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_rows`` and the named quantiles of a non-null column per group, using linear interpolation.

    The built-in ``percentile`` holds all of a group's distinct values in one buffer. This numbers the sorted rows
    instead (the unique ``key_col`` spreads ties across partitions) and uses only those adjacent to a quantile position.
    """
    numbered = add_row_numbers(
        df.select(*group_cols, value, key_col),
        group_cols,
        [value, key_col],
        totals={"n_rows": (F.sum, lit(1))},
    )

    def interpolate_quantile(q: float) -> Column:
        position = (col("n_rows") - 1) * q + 1
        lower = F.max(when(col("row_no") == floor(position), col(value)))
        upper = F.max(when(col("row_no") == ceil(position), col(value)))
        return lower + (upper - lower) * (position - floor(position))

    return numbered.groupBy(*group_cols, "n_rows").agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
