"""Match configurations against existing runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    lit,
    sha2,
    to_json,
    transform,
    unhex,
    when,
)

from fitledger.configs.params import with_model_type
from fitledger.functions.maps import format_entries
from fitledger.models.catalog import with_catalog
from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import top_k
from fitledger.tracking.fields import is_finished, model_type


def build_resume_plan(
    configs: DataFrame, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Mark each configuration 'reuse', with the id of the latest matching finished run, or 'train' if none matches.

    Runs match on experiment, model and settings. Catalog defaults are applied first, so setting a default explicitly
    does not affect the match. Models missing from the catalog are marked 'unknown_model'.
    """
    hashed_configs = with_catalog(with_model_type(configs), catalog).select(
        "config_id", "in_catalog", _config_hash("model_cfg").alias("identity")
    )
    finished_runs = with_catalog(
        runs.filter(is_finished()).select("*", model_type()), catalog
    ).filter("in_catalog")
    candidates = finished_runs.select(
        "run_id", "start_time", _config_hash("params").alias("identity")
    )
    latest_runs = top_k(
        candidates, ["identity"], [desc("start_time"), "run_id"], 1
    ).select("identity", "run_id")
    action = (
        when(~col("in_catalog"), "unknown_model")
        .when(isnotnull("run_id"), "reuse")
        .otherwise("train")
    )
    joined = salted_join(
        hashed_configs, latest_runs, ["identity"], ["config_id"], "left"
    )
    return joined.select("config_id", action.alias("action"), "run_id")


def _config_hash(params_col: str) -> Column:
    """Hash the experiment, model and effective settings into a compact join key to reduce shuffle size."""
    # Only parameters with a rule can be set, so their values, in rule order, uniquely identify the settings.
    values = transform(
        "param_rules.param",
        lambda name: coalesce(col(params_col)[name], col("default_params")[name]),
    )
    return unhex(sha2(to_json(concat(array("experiment", "model_type"), values)), 256))


def summarize_catalog_usage(
    catalog: DataFrame, configs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count configurations and runs per model, including models missing from the catalog."""
    model_refs = (
        catalog.select("model_type", lit("catalog").alias("source"))
        .union(with_model_type(configs).select("model_type", lit("config")))
        .union(runs.select(model_type(), lit("run")).filter(isnotnull("model_type")))
    )
    counts = model_refs.groupBy("model_type").agg(
        count_if(col("source") == "config").alias("n_configs"),
        count_if(col("source") == "run").alias("n_runs"),
    )
    default_settings = array_join(format_entries("default_params"), ",").alias(
        "default_settings"
    )
    return with_catalog(counts, catalog).select(
        "model_type",
        "in_catalog",
        "model_family",
        "description",
        default_settings,
        "n_configs",
        "n_runs",
    )
