"""Validation checks to run before using stored models."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from fitledger.models.base import RegressionModel, SignatureError
from fitledger.models.store import ModelStore
from fitledger.operators.metrics import TOLERANCE, regression_metrics
from fitledger.session import create_local_df, run_concurrently


def check_inputs(model: RegressionModel, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each named input against the model's signature, reporting its RMSE or the offending column."""

    def check_input(name: str) -> dict[str, Any]:
        try:
            scored_df = model.transform(inputs[name])
        except SignatureError as error:
            return {
                "input_name": name,
                "accepted": False,
                "problem_column": error.column,
                "n_scored": 0,
            }
        metrics = regression_metrics(
            scored_df.select(col(model.columns.target).alias("actual"), "predicted")
        ).first()
        return {
            "input_name": name,
            "accepted": True,
            "n_scored": metrics.n_rows,
            "rmse": metrics.rmse,
        }

    spark = SparkSession.active()
    schema = "input_name string, accepted boolean, problem_column string, n_scored bigint, rmse double"
    return create_local_df(spark, run_concurrently(spark, check_input, inputs), schema)


def check_store(
    store: ModelStore, original_models: Mapping[str, RegressionModel], df: DataFrame
) -> DataFrame:
    """Load every model in a store and score ``df``. Return one row per model, with status 'loaded' or 'failed'.

    ``n_different`` counts the predictions that differ from those of the original model of the same name, if given.
    """
    loaded_models, failures = store.load_all()

    def check_model(name: str) -> dict[str, Any]:
        baseline_df = (
            original_models.get(name, loaded_models[name])
            .transform(df)
            .withColumnRenamed("predicted", "before")
        )
        is_close = F.abs(col("predicted") - col("before")) < TOLERANCE
        is_different = ~coalesce(is_close, col("predicted").eqNullSafe(col("before")))
        counts = (
            loaded_models[name]
            .transform(baseline_df)
            .agg(count("predicted"), count_if(is_different))
            .first()
        )
        return {
            "model_name": name,
            "status": "loaded",
            "n_scored": counts[0],
            "n_different": counts[1],
        }

    failure_rows = [
        {
            "model_name": name,
            "status": "failed",
            "n_scored": 0,
            "n_different": 0,
            "error_message": reason,
        }
        for name, reason in failures.items()
    ]
    schema = "model_name string, status string, n_scored bigint, n_different bigint, error_message string"
    return create_local_df(
        store.spark,
        run_concurrently(store.spark, check_model, loaded_models) + failure_rows,
        schema,
    )
