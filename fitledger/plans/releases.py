"""Model releases: register trained models and run batch scoring with the version in a given registry stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fitledger.models.base import RegressionModel
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import SplitConfig, require_rows, split_table
from fitledger.models.store import load_model
from fitledger.plans.workspace import Workspace
from fitledger.session import run_concurrently
from fitledger.sources.stored import Table
from fitledger.tracking.fields import FINISHED
from fitledger.tracking.registry import ModelRegistry
from fitledger.tracking.run_log import Run, RunLog


def train_versions(
    workspace: Workspace,
    registry: ModelRegistry,
    model_name: str,
    df: DataFrame,
    specs: Sequence[ModelSpec],
    split_config: SplitConfig = SplitConfig(),
) -> list[int]:
    """Train, save and track models, then register them in order as new versions. Registers none if any fit fails."""

    def train_model(spec: ModelSpec) -> Run:
        return workspace.train_tracked(
            execution.run(model_name, spec.run_name), spec, split, among=specs
        )

    with workspace.execution(
        "release", specs=specs, rule=split_config, name=model_name
    ) as execution:
        with split_table(df, split_config) as split:
            require_rows(split.train.size)
            runs = run_concurrently(workspace.spark, train_model, specs)
        for failed_run in (run for run in runs if run.status != FINISHED):
            raise ValueError(
                f"{failed_run.run_name} could not be trained. {failed_run.tags['error']}"
            )
        return [registry.register(model_name, run.run_id) for run in runs]


def load_released_model(
    registry: ModelRegistry, runs: RunLog, model_name: str, stage: str
) -> tuple[int, RegressionModel]:
    """Return the version number and saved model for ``model_name`` in ``stage``."""
    version = registry.version_in(model_name, stage)
    if (artifact_uri := runs.get(version.run_id).artifact_uri) is None:
        raise LookupError(
            f"The run behind version {version.version_no} of '{model_name}' saved no model."
        )
    return version.version_no, load_model(runs.spark, f"{artifact_uri}/model")


def score_released(
    registry: ModelRegistry,
    runs: RunLog,
    model_name: str,
    stage: str,
    df: DataFrame,
    output_path: str,
) -> DataFrame:
    """Score all rows, labelled or not, with the model in ``stage`` and write the predictions with its version."""
    version_no, model = load_released_model(registry, runs, model_name, stage)
    output_table = Table(runs.spark, output_path)
    version_col = lit(version_no).cast("bigint").alias("version_no")
    output_table.replace(
        model.transform(df).select(model.columns.key, version_col, "predicted")
    )
    return output_table.read()
