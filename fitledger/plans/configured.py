"""Training jobs driven by composed configurations, run individually or as a grid."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitledger.configs.presets import Configuration, validate
from fitledger.models.catalog import format_param_value
from fitledger.models.data import Split, SplitConfig, split_table
from fitledger.models.fitting import evaluate_all, fit
from fitledger.models.tuning import cross_validate, rank_by_folds
from fitledger.operators.metrics import METRIC_COLUMNS, METRICS
from fitledger.plans.training import FEATURE_RANK_COLUMNS, rank_features
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Execution, Workspace
from fitledger.session import create_local_df, run_concurrently
from fitledger.sources.feature_tables import TextLayout, read_feature_table
from fitledger.tracking.run_log import Run, tracking

MAX_CONCURRENT_DATASETS = 4
RESULT_COLUMNS = f"""
    job_no int, model_type string, settings map<string, string>, train_size bigint, test_size bigint,
    cv_r2_mean double, cv_r2_std double, {METRIC_COLUMNS}, top_features array<string>,
    features array<struct<{FEATURE_RANK_COLUMNS}>>"""


def train_configured(
    spark: SparkSession,
    output: str,
    default_data_path: str,
    preset: str | None = None,
    overrides: Sequence[str] = (),
) -> DataFrame:
    """Train one configuration, write its resolved parameters, metrics and model to ``output``, and return one row.

    The run is tracked under the configured experiment and run name, which defaults to the model and its parameters.
    Tree models also report feature importances. The configuration is validated before any data is read. Falls back to
    ``default_data_path`` if the configured data path does not exist.
    """
    job = Configuration.compose(preset, overrides)
    return _train_all(Workspace(spark, output), {output: job}, default_data_path)


def train_multirun(
    spark: SparkSession,
    output: str,
    default_data_path: str,
    preset: str | None = None,
    overrides: Sequence[str] = (),
) -> DataFrame:
    """Train every combination of comma-separated override values, as in ``train_configured``.

    Each job writes to ``<output>/<job_no>``. Use each row's ``r2_score`` as the hyperparameter tuning objective.
    """
    return train_several(
        spark, output, default_data_path, Configuration.compose_grid(preset, overrides)
    )


def train_several(
    spark: SparkSession,
    output: str,
    default_data_path: str,
    jobs: Sequence[Configuration],
) -> DataFrame:
    """Train each job as in ``train_configured``, writing to ``<output>/<job_no>`` and logging runs in ``output``."""
    jobs_by_dir = {f"{output}/{job_no}": job for job_no, job in enumerate(jobs)}
    return _train_all(Workspace(spark, output), jobs_by_dir, default_data_path)


def _train_all(
    workspace: Workspace, jobs: dict[str, Configuration], default_data_path: str
) -> DataFrame:
    spark = workspace.spark
    jobs_by_dataset = defaultdict(dict)

    def train_on_dataset(
        key: tuple[str, TextLayout, SplitConfig],
    ) -> list[tuple[str, dict[str, Any]]]:
        data_path, layout, split_config = key
        df = read_feature_table(spark, data_path, default_data_path, layout=layout)
        with split_table(df, split_config) as split:
            counts = {"n_rows": df.count()}
            return [
                (job_dir, row | counts)
                for job_dir, row in _train_on_split(split, jobs_by_dataset[key]).items()
            ]

    validate(spark, list(jobs.values()))
    for job_dir, job in jobs.items():
        jobs_by_dataset[job.settings["data.raw_path"], job.layout, job.split_rule][
            job_dir
        ] = job
    with workspace.execution("configured", jobs=jobs) as execution:
        runs = {
            job_dir: _new_run(execution, job_no, job)
            for job_no, (job_dir, job) in enumerate(jobs.items())
        }
        with tracking(runs.values(), workspace.runs.record):
            results = dict(
                chain(
                    *run_concurrently(
                        spark,
                        train_on_dataset,
                        jobs_by_dataset,
                        MAX_CONCURRENT_DATASETS,
                    )
                )
            )
            for job_dir, run in runs.items():
                run.params |= {
                    name: results[job_dir][name]
                    for name in ("n_rows", "train_size", "test_size")
                }
                run.metrics = {
                    name: results[job_dir].get(name)
                    for name in (*METRICS, "cv_r2_mean", "cv_r2_std")
                }
                run.artifact_uri = results[job_dir]["artifact_uri"]
    return create_local_df(
        spark,
        [results[job_dir] | {"job_no": i} for i, job_dir in enumerate(jobs)],
        RESULT_COLUMNS,
    )


def _new_run(execution: Execution, job_no: int, job: Configuration) -> Run:
    """Create a run for a job. Its key includes ``job_no`` because jobs in a grid can share a run name."""
    experiment = job.settings.get("training.experiment_name") or DEFAULT_EXPERIMENT
    run_name = job.settings.get("training.run_name") or job.spec.run_name
    return Run(experiment, run_name, f"{execution.id}/{job_no}").use_model(job.spec)


def _train_on_split(
    split: Split, jobs: dict[str, Configuration]
) -> dict[str, dict[str, Any]]:
    """Train all jobs on one split, sharing data scans and fitting each distinct model spec once."""
    spark = split.train.spark
    specs = list(dict.fromkeys(job.spec for job in jobs.values()))
    models = dict(
        zip(
            specs,
            run_concurrently(spark, lambda spec: fit(spec, split.train, specs), specs),
        )
    )
    scores = dict(zip(specs, evaluate_all(list(models.values()), split.test)))
    cv_scores = {}
    for n_folds in {job.n_folds for job in jobs.values()} - {None}:
        cv_specs = list(
            dict.fromkeys(job.spec for job in jobs.values() if job.n_folds == n_folds)
        )
        for row in rank_by_folds(
            cross_validate(split.train, cv_specs, n_folds)
        ).collect():
            cv_scores[cv_specs[row.trial_no], n_folds] = {
                "cv_r2_mean": row.mean_r2,
                "cv_r2_std": row.std_r2,
            }

    def write_artifacts(job_dir: str) -> dict[str, Any]:
        job = jobs[job_dir]
        workspace = Workspace(spark, job_dir)
        resolved_params = {
            key: value
            for key, value in job.settings.items()
            if not key.startswith("model.")
        }
        resolved_params["model.name"] = job.spec.model_type
        resolved_params |= {
            f"model.{name}": format_param_value(value)
            for name, value in job.spec.params.items()
        }
        metrics = (
            {"train_size": split.train.size}
            | scores[job.spec]
            | cv_scores.get((job.spec, job.n_folds), {})
        )
        workspace.write_json("params.json", resolved_params)
        workspace.write_json("metrics.json", metrics)
        workspace.write_json(
            "importances.json", features := rank_features(models[job.spec])
        )
        return metrics | {
            "model_type": job.spec.model_type,
            "settings": resolved_params,
            "features": features,
            "top_features": [
                feature["feature"] for feature in features if feature["is_top5"]
            ],
            "artifact_uri": workspace.models.save(
                job.spec.model_type, models[job.spec]
            ).removesuffix("/model"),
        }

    return dict(zip(jobs, run_concurrently(spark, write_artifacts, jobs)))
