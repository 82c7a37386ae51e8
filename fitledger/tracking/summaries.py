"""Aggregates and quality bands for tracked runs, by run, parent, tree, experiment and model family."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from fitledger.functions.numbers import DIGITS_PATTERN, seconds_between
from fitledger.models.catalog import with_catalog
from fitledger.operators.hierarchy import find_roots
from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import exact_quantiles, highest, top_k
from fitledger.tracking.fields import (
    FAILED,
    best_first_order,
    is_finished,
    metric,
    model_type,
)

# Thresholds for the excellent, good and acceptable bands. Higher is better for R2, lower for the error metrics.
QUALITY_BANDS = {
    "r2_band": ("r2_score", (0.9, 0.8, 0.7)),
    "rmse_band": ("rmse", (2.5, 3.5, 4.5)),
    "mae_band": ("mae", (2.0, 2.5, 3.5)),
    "mape_band": ("mape", (10.0, 15.0, 20.0)),
}
OVERFIT_TRAIN_R2 = 0.95
GOOD_R2 = 0.8
BOX_PLOT_QUANTILES = {
    "min_r2": 0.0,
    "q1": 0.25,
    "median_r2": 0.5,
    "q3": 0.75,
    "max_r2": 1.0,
}


def _metric_if_finished(name: str) -> Column:
    return when(is_finished(), metric(name))


def experiment_summary(runs: DataFrame) -> DataFrame:
    """Return run counts per experiment, with the best, worst and average R2 and RMSE of its finished runs."""
    r2_score = _metric_if_finished("r2_score")
    rmse = _metric_if_finished("rmse")
    return runs.groupBy("experiment").agg(
        count("*").alias("total_runs"),
        count_if(is_finished()).alias("finished_runs"),
        F.max(r2_score).alias("best_r2"),
        F.min(r2_score).alias("worst_r2"),
        avg(r2_score).alias("avg_r2"),
        stddev_samp(r2_score).alias("std_r2"),
        F.min(rmse).alias("best_rmse"),
        F.max(rmse).alias("worst_rmse"),
        avg(rmse).alias("avg_rmse"),
    )


def experiment_outcomes(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return each experiment's success rate, ``top_runs`` (best finished runs in rank order) and alert level."""
    counts = runs.groupBy("experiment").agg(
        count("*").alias("total"),
        count_if(is_finished()).alias("successful"),
        count_if(col("status") == FAILED).alias("failed"),
        (100 * count_if(is_finished()) / count("*")).alias("success_rate"),
        seconds_between(F.min("start_time"), F.max("end_time")).alias(
            "duration_seconds"
        ),
    )
    run_cols = ["run_id", "run_name", "r2_score", "rmse", "mae"]
    scores = runs.filter(is_finished()).select(
        "experiment", *run_cols[:2], *map(metric, run_cols[2:])
    )
    top_runs = (
        top_k(
            scores.filter(isnotnull("r2_score")),
            ["experiment"],
            best_first_order("r2_score"),
            limit,
        )
        .groupBy("experiment")
        .agg(sort_array(collect_list(struct("rank_no", *run_cols))).alias("top_runs"))
    )
    best_run = get("top_runs", 0)
    return counts.join(top_runs, "experiment", "left").withColumns(
        {
            "top_runs": coalesce("top_runs", array()),
            "best_run_id": best_run.run_id,
            "best_r2": best_run.r2_score,
            "alert": when(best_run.r2_score > GOOD_R2, "SUCCESS").otherwise("WARNING"),
        }
    )


def assign_quality_bands(runs: DataFrame) -> DataFrame:
    """Assign a quality band to each metric of every finished run and flag likely overfitting."""
    train_r2 = metric("train_r2")
    r2_score = metric("r2_score")
    is_overfit = when(
        train_r2.isNotNull() & r2_score.isNotNull(),
        (train_r2 > OVERFIT_TRAIN_R2) & (r2_score < GOOD_R2),
    )
    bands = [
        _quality_band(metric(name), thresholds).alias(column)
        for column, (name, thresholds) in QUALITY_BANDS.items()
    ]
    return runs.filter(is_finished()).select(
        "run_id", *bands, is_overfit.alias("is_overfit")
    )


def _quality_band(value: Column, thresholds: tuple[float, float, float]) -> Column:
    excellent, good, acceptable = thresholds
    if excellent > acceptable:
        return _quality_band(-value, (-excellent, -good, -acceptable))
    return (
        when(value < excellent, "excellent")
        .when(value <= good, "good")
        .when(value <= acceptable, "acceptable")
        .when(value.isNotNull(), "poor")
    )


def enrich(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each run's model family, model description, duration and predictions per second."""
    test_size = col("params")["test_size"]
    inference_seconds = metric("inference_time_seconds")
    # Some runs log test_size as a fraction such as 0.2, which cannot be used to compute throughput.
    n_predicted = when(test_size.rlike(DIGITS_PATTERN), test_size.try_cast("double"))
    throughput = when(inference_seconds > 0, n_predicted / inference_seconds).when(
        n_predicted.isNotNull() & inference_seconds.isNotNull(), 0.0
    )
    return with_catalog(runs.select("*", model_type()), catalog).select(
        *("run_id", "model_type", "model_family", "description"),
        seconds_between(col("start_time"), col("end_time")).alias("duration_seconds"),
        throughput.alias("predictions_per_second"),
    )


def family_quartiles(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of R2 over the finished runs of each model family."""
    scores = (
        runs.filter(is_finished())
        .select("run_id", model_type(), metric("r2_score"))
        .filter(isnotnull("r2_score"))
    )
    quantiles = exact_quantiles(
        with_catalog(scores, catalog),
        ["model_family"],
        "r2_score",
        "run_id",
        BOX_PLOT_QUANTILES,
    )
    return quantiles.withColumnRenamed("n_rows", "n_runs")


def child_rollup(runs: DataFrame) -> DataFrame:
    """Aggregate the scores of each parent's direct child runs, such as CV folds or grid search trials.

    ``std_r2`` is the population standard deviation.
    """
    r2_score = _metric_if_finished("r2_score")
    child_stats = (
        runs.filter(col("parent_run_id") != col("run_id"))
        .groupBy("parent_run_id")
        .agg(
            count("*").alias("n_children"),
            count_if(is_finished()).alias("n_finished"),
            avg(r2_score).alias("mean_r2"),
            stddev_pop(r2_score).alias("std_r2"),
            highest(col("run_id"), r2_score, "run_id").alias("best_child_id"),
        )
        .withColumnRenamed("parent_run_id", "run_id")
    )
    return runs.select("run_id", "experiment", "run_name").join(child_stats, "run_id")


def run_trees(runs: DataFrame) -> DataFrame:
    """Return each run's root and depth, with the size and best finished run of its tree.

    These are null for runs that are part of a cycle or descend from one.
    """
    run_roots = find_roots(runs, "run_id", "parent_run_id")
    scores = runs.select("run_id", _metric_if_finished("r2_score").alias("r2_score"))
    tree_stats = (
        run_roots.join(scores, "run_id")
        .groupBy("root")
        .agg(
            count("*").alias("tree_size"),
            highest(col("run_id"), col("r2_score"), "run_id").alias("best_run_id"),
        )
    )
    return (
        runs.select("run_id")
        .join(
            salted_join(run_roots, tree_stats, ["root"], ["run_id"]), "run_id", "left"
        )
        .select(
            "run_id",
            col("root").alias("root_run_id"),
            "depth",
            "tree_size",
            "best_run_id",
        )
    )
