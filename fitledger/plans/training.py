"""Single-model jobs that load data, train and evaluate a model, and save the results."""

import logging
from typing import Any

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, concat_ws, count, count_if

from fitledger.functions.numbers import all_finite
from fitledger.models.base import RegressionModel
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, Split, SplitConfig, split_table
from fitledger.models.fitted import TreeModel
from fitledger.models.fitting import evaluate, fit
from fitledger.monitoring.monitor import JobMonitor
from fitledger.operators.metrics import METRIC_COLUMNS, METRICS
from fitledger.operators.profile import (
    DataQualityError,
    content_hash,
    check_table_quality,
)
from fitledger.operators.splits import hash_split
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from fitledger.session import create_local_df
from fitledger.sources import raw_files
from fitledger.sources.feature_tables import read_feature_table
from fitledger.sources.ingest import gate_files
from fitledger.sources.schemas import FEATURES, TARGET, VALUE_COLUMNS
from fitledger.tracking.run_log import Run, tracking

logger = logging.getLogger(__name__)

STANDARD_FOREST = ModelSpec.of(
    "random_forest",
    n_estimators=100,
    max_depth=10,
    min_samples_split=5,
    min_samples_leaf=2,
)
LEAST_SQUARES = ModelSpec.of("linear_regression")
FEATURE_RANK_COLUMNS = "feature string, importance double, rank_no int, is_top5 boolean"


def train_and_record(
    workspace: Workspace,
    data_path: str,
    spec: ModelSpec = STANDARD_FOREST,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Validate the data, train and save a model, evaluate the reloaded model, and log the metrics and run record.

    Rows with a missing or infinite value are quarantined. The run is logged as soon as it starts; a tracking failure
    only emits a warning. After an interruption, rerunning with the same settings and data resumes from the first
    incomplete step. Returns one row with the data profile and test metrics.
    """
    df = read_feature_table(workspace.spark, data_path)

    def validate_data() -> dict[str, Any]:
        observation = Observation()
        invalid_df = df.filter(~all_finite(VALUE_COLUMNS)).observe(
            observation, count("*").alias("n_quarantined")
        )
        workspace.table("quarantine").replace(invalid_df)
        return (
            _enforce_quality_gate(
                check_table_quality(
                    ColumnRoles().usable(df), FEATURES, TARGET, len(FEATURES)
                ).first()
            )
            | observation.get
        )

    def train_model() -> dict[str, Any]:
        return {
            "path": workspace.models.save(spec.model_type, fit(spec, split.train)),
            "train_size": split.train.size,
        }

    def record_or_warn(run: Run) -> None:
        try:
            workspace.runs.record(run)
        except Exception as error:
            logger.warning("The run could not be recorded as %s: %s", run.status, error)
            execution.has_work_left = run.end_time is not None

    settings = {"data": content_hash(df), "spec": spec, "name": experiment}
    with workspace.execution("training", **settings) as execution, split_table(
        df
    ) as split:
        run = execution.run(experiment, spec.run_name).use_model(spec)
        with tracking([run], record_or_warn):
            profile = execution.step("validate", validate_data)
            train_result = execution.step("train", train_model)
            scores = execution.step(
                "evaluate",
                lambda: evaluate(workspace.models.load(spec.model_type), split.test),
            )

            run.params |= {
                "train_size": train_result["train_size"],
                "test_size": scores["test_size"],
            }
            run.metrics = {name: scores[name] for name in METRICS}
            run.artifact_uri = train_result["path"].removesuffix("/model")
            workspace.write_json(
                "metrics.json", {"metrics": run.metrics, "params": run.params}
            )
    schema = f"""
        n_samples bigint, n_quarantined bigint, target_mean double, target_std double, train_size bigint,
        test_size bigint, {METRIC_COLUMNS}"""
    return create_local_df(workspace.spark, [profile | train_result | scores], schema)


def _enforce_quality_gate(quality_result: Row) -> dict[str, Any]:
    if not quality_result.passed:
        raise DataQualityError(
            f"The data breaks the rule '{quality_result.failed_rule}': {quality_result.n_samples} rows,"
            f" {quality_result.n_features} features, {quality_result.missing_values} missing values."
        )
    return quality_result.asDict()


def train_and_explain(
    workspace: Workspace,
    data_path: str,
    spec: ModelSpec = STANDARD_FOREST,
    rule: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Train a tree model, log its parameters and metrics as plain files, and rank the features by importance.

    Writes ``params.json``, ``metrics.json`` and one ``plots/<metric>.tsv`` per metric. Each run overwrites these files
    and the saved model.
    """
    with split_table(read_feature_table(workspace.spark, data_path), rule) as split:
        model = fit(spec, split.train)
        scores = evaluate(model, split.test)
        split_sizes = {
            "train_size": split.train.size,
            "test_size": scores.pop("test_size"),
        }
    stats = split_sizes | {
        "n_samples": sum(split_sizes.values()),
        "n_features": len(rule.columns.features),
    }
    workspace.write_json(
        "params.json",
        spec.params | {"test_share": rule.test_share, "split_seed": rule.seed} | stats,
    )
    workspace.write_json("metrics.json", scores)
    for name, value in scores.items():
        workspace.write_text(
            f"plots/{name}.tsv",
            f"step\t{name}\n" + ("" if value is None else f"0\t{value}\n"),
        )
    workspace.models.save(spec.model_type, model)

    rows = [feature | split_sizes for feature in rank_features(model)]
    return create_local_df(
        workspace.spark, rows, f"{FEATURE_RANK_COLUMNS}, train_size bigint"
    )


def rank_features(model: RegressionModel) -> list[dict[str, Any]]:
    """Rank features by descending importance, breaking ties by name. Returns an empty list for non-tree models."""
    importances = model.importances() if isinstance(model, TreeModel) else {}
    return [
        {
            "feature": feature,
            "importance": importances[feature],
            "rank_no": rank,
            "is_top5": rank <= 5,
        }
        for rank, feature in enumerate(
            sorted(importances, key=lambda name: (-importances[name], name)), 1
        )
    ]


def train_baseline_from_files(
    workspace: Workspace, source_files: DataFrame
) -> DataFrame:
    """Train a least-squares baseline from raw text files, resuming from the first incomplete step.

    Files that fail the quality gate are excluded and listed in the ``gate`` table with the rule they failed.
    Records have no IDs, so the train/test split is keyed on file ID and line number.
    """
    quality_table = workspace.table("gate")
    train_test_table = workspace.table("split", partition_by=("split",))
    columns = ColumnRoles(key="record_key")

    def validate_files() -> dict[str, int]:
        count_cols = [
            count_if("passed").alias("files_passed"),
            count_if(~col("passed")).alias("files_failed"),
        ]
        return (
            gate_files(source_files, workspace.folder).agg(*count_cols).first().asDict()
        )

    def split_records() -> None:
        valid_files_df = source_files.join(
            quality_table.read().filter("passed"), "file_id", "semi"
        )
        records_df = raw_files.typed_records(raw_files.plain_lines(valid_files_df))
        keyed_df = records_df.select(
            concat_ws(":", "file_id", "line_no").alias(columns.key), *VALUE_COLUMNS
        )
        train_test_table.replace(hash_split(keyed_df, columns.key))

    def train_model() -> dict[str, Any]:
        split = Split.of(train_test_table.read(), columns)
        model = fit(LEAST_SQUARES, split.train)
        scores = {"train_size": split.train.size} | evaluate(model, split.test)
        workspace.models.save(LEAST_SQUARES.model_type, model)
        workspace.write_json("metrics.json", scores)
        return scores

    with workspace.execution("baseline", data=content_hash(source_files)) as execution:
        file_counts = execution.step("gate", validate_files)
        execution.step("split", split_records)
        scores = execution.step("train", train_model)
    schema = f"files_passed bigint, files_failed bigint, train_size bigint, test_size bigint, {METRIC_COLUMNS}"
    return create_local_df(workspace.spark, [file_counts | scores], schema)


def train_monitored(
    monitor: JobMonitor,
    data_path: str,
    run_key: str,
    skip_unusable: bool = False,
    spec: ModelSpec = LEAST_SQUARES,
) -> None:
    """Load, validate, train and evaluate as monitored stages. Invalid rows fail the run unless ``skip_unusable``."""
    with monitor.run("training", run_key, model=spec.run_name) as run:
        with run.stage("load") as metrics:
            df = read_feature_table(monitor.spark, data_path)
            df = ColumnRoles().usable(df) if skip_unusable else df
            metrics["n_samples"] = df.count()
        with run.stage("validate") as metrics:
            quality_result = check_table_quality(
                df, FEATURES, TARGET, len(FEATURES)
            ).first()
            metrics["missing_values"] = quality_result.missing_values
            _enforce_quality_gate(quality_result)
        with split_table(df) as split:
            with run.stage("train") as metrics:
                metrics["train_size"] = split.train.size
                model = fit(spec, split.train)
            with run.stage("evaluate") as metrics:
                metrics["r2_score"] = evaluate(model, split.test)["r2_score"]
