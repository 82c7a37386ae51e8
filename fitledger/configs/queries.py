"""Queries over the submitted configurations in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from fitledger.configs import grids, reuse, sweeps
from fitledger.session import new_scratch_path
from fitledger.sources.schemas import load
from fitledger.sources.stored import Table

SECOND_SWEEP_START_DATE = "2025-04-15"


def expand_config_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one job per combination of override values, with the overrides formatted as command-line arguments."""
    jobs = grids.expand_grids(load(spark, data_dir, "configs"))
    return jobs.select(
        "config_id", "job_no", array_join("choices", " ").alias("assignment"), "n_jobs"
    )


def compare_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's configurations submitted before 2025-04-15 with those submitted on or after it."""
    configs = load(spark, data_dir, "configs")
    is_earlier = col("submitted_at") < SECOND_SWEEP_START_DATE
    return sweeps.compare_sweeps(
        configs.filter(is_earlier), configs.filter(~is_earlier), ["experiment"]
    ).drop("settings")


def sweep_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which configurations can reuse a finished run and which need training."""
    return reuse.build_resume_plan(
        *(load(spark, data_dir, name) for name in ("configs", "runs", "model_catalog"))
    )


def model_catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model catalog with configuration and run counts per model."""
    return reuse.summarize_catalog_usage(
        *(load(spark, data_dir, name) for name in ("model_catalog", "configs", "runs"))
    )
