"""Aggregate the per-step metric points logged by runs and merge them into the runs table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_zip_with,
    struct,
    transform_values,
    when,
)

from fitledger.functions.maps import map_or_empty, merge_maps
from fitledger.functions.numbers import finite_or_null
from fitledger.session import materialize
from fitledger.sources.stored import Table


def latest_point() -> Column:
    """Return an aggregate selecting the latest point by step (null counts as 0), then timestamp, then value.

    Because it is a maximum, the result is unaffected by duplicates or arrival order.
    """
    return F.max(
        struct(coalesce("step", lit(0)).alias("step"), "logged_at", "metric_value")
    )


def latest_points(points: DataFrame) -> DataFrame:
    """Return the ``latest_point`` and min/max finite values per run and metric, for batch or streaming input."""
    value = finite_or_null(col("metric_value"))
    return (
        points.groupBy("run_id", "metric")
        .agg(
            latest_point().alias("latest"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .select("run_id", "metric", "latest.*", "min_value", "max_value")
    )


def merge_into_runs(runs: DataFrame, points: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each logged metric's latest value into its run's ``metrics`` and write the runs to ``<output_dir>/runs``.

    Points with no matching run are written to ``<output_dir>/unknown_run_points``. Returns one row per run and metric,
    with an ``action`` of 'kept', 'updated' or 'inserted'.
    """
    # Collects one entry per metric name, which the run's metrics map has to hold anyway.
    entries = collect_list(struct("metric", struct("metric_value", "step")))
    latest_by_run = (
        latest_points(points)
        .groupBy("run_id")
        .agg(map_from_entries(entries).alias("logged"))
    )
    values = transform_values("logged", lambda _, point: point.metric_value)
    merged = materialize(
        runs.join(latest_by_run, "run_id", "left").withColumn(
            "merged", merge_maps("metrics", values)
        )
    )

    Table(runs.sparkSession, f"{output_dir}/runs").replace(
        merged.withColumn("metrics", col("merged")).select(*runs.columns)
    )
    Table(runs.sparkSession, f"{output_dir}/unknown_run_points").replace(
        points.join(runs, "run_id", "anti")
    )

    def build_outcome(_: Column, existing: Column, point: Column) -> Column:
        value = when(point.isNull(), existing.value).otherwise(point.metric_value)
        action = (
            when(point.isNull(), "kept")
            .when(existing.isNull(), "inserted")
            .otherwise("updated")
        )
        return struct(
            value.alias("metric_value"),
            point.step.alias("step"),
            action.alias("action"),
        )

    # Wrap values in a struct to distinguish a null value from a missing key.
    old_metrics = transform_values(
        map_or_empty("metrics"), lambda _, value: struct(value.alias("value"))
    )
    outcomes = explode(
        map_zip_with(old_metrics, map_or_empty("logged"), build_outcome)
    ).alias("metric", "outcome")
    return merged.select("run_id", outcomes).select("run_id", "metric", "outcome.*")
