"""Analyze stored predictions, the largest table. Uploads may be repeated, so each analysis deduplicates first.

Each analysis scans the table once. Joins shuffle both sides, so AQE can split the skewed partition of a very large run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, sqrt

from fitledger.functions.numbers import all_finite, floor_to_multiple
from fitledger.models.catalog import with_catalog
from fitledger.operators.metrics import is_scorable, regression_metrics, with_errors
from fitledger.sources.schemas import KEY_COLUMN
from fitledger.sources.stored import GroupedTable
from fitledger.tracking.fields import model_type

PREDICTION_KEY = ["run_id", KEY_COLUMN]
# percentile_approx has a relative rank error of at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep one row per run and tract. Shuffling on both keys avoids skew from very large runs."""
    return predictions.dropDuplicates(PREDICTION_KEY)


def scorable_errors(predictions: DataFrame) -> DataFrame:
    return with_errors(deduplicate_predictions(predictions.filter(is_scorable())))


def error_table(spark: SparkSession, path: str) -> GroupedTable:
    """Return the table of prediction errors for all runs. Filtering on ``run_id`` reads only that run."""
    return GroupedTable(spark, path, ["run_id"], KEY_COLUMN)


def store_errors(predictions: DataFrame, path: str) -> DataFrame:
    """Upsert prediction errors, replacing only the rows of the input runs, and return the full table."""
    table = error_table(predictions.sparkSession, path)
    table.upsert(with_errors(table.arrange(deduplicate_predictions(predictions))))
    return table.read()


def metrics_by_run(predictions: DataFrame) -> DataFrame:
    return regression_metrics(deduplicate_predictions(predictions), ["run_id"])


def errors_by_segment(
    predictions: DataFrame,
    tracts: DataFrame,
    runs: DataFrame,
    catalog: DataFrame,
    segment_cols: tuple[str, ...] = ("rad", "chas"),
) -> DataFrame:
    """Aggregate errors by model family and the tract features in ``segment_cols``.

    Errors are pre-aggregated per run and segment before joining the runs table. This avoids skewed join keys and
    reduces the distinct run count to a plain count.
    """
    segments = tracts.filter(all_finite(segment_cols)).select(KEY_COLUMN, *segment_cols)
    segment_errors = scorable_errors(predictions).join(segments, KEY_COLUMN)
    per_run = segment_errors.groupBy("run_id", *segment_cols).agg(
        count("*").alias("n_rows"),
        F.sum("error").alias("error"),
        F.sum(F.abs("error")).alias("abs_error"),
        F.sum(col("error") * col("error")).alias("squared_error"),
    )
    n_rows = F.sum("n_rows")
    return (
        with_catalog(
            per_run.join(runs.select("run_id", model_type()), "run_id"), catalog
        )
        .groupBy("model_family", *segment_cols)
        .agg(
            n_rows.alias("n_rows"),
            count("*").alias("n_runs"),
            (F.sum("error") / n_rows).alias("mean_error"),
            (F.sum("abs_error") / n_rows).alias("mae"),
            sqrt(F.sum("squared_error") / n_rows).alias("rmse"),
        )
    )


def residual_profile(predictions: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Aggregate each run's residuals by predicted-value bin, for residual and predicted-vs-actual plots."""
    bin_start = floor_to_multiple(col("predicted"), bin_width).alias("band_start")
    return (
        scorable_errors(predictions)
        .groupBy("run_id", bin_start)
        .agg(
            count("*").alias("n_rows"),
            avg("predicted").alias("mean_predicted"),
            avg("actual").alias("mean_actual"),
            F.min("error").alias("min_residual"),
            F.max("error").alias("max_residual"),
            sqrt(avg(col("error") * col("error"))).alias("rmse"),
        )
    )


def error_quantiles(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per model type, using sketches merged across tasks."""
    model_types = runs.select("run_id", model_type())
    model_errors = scorable_errors(predictions).join(model_types, "run_id", "left")
    quantiles = percentile_approx("abs_error", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        model_errors.fillna({"model_type": "unknown"})
        .groupBy("model_type")
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max("abs_error").alias("max_abs_error"),
        )
    )
