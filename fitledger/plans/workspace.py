"""A job's output directory, containing its models, run records and execution state."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from fitledger.models.base import RegressionModel
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import Dataset, Split
from fitledger.models.fitting import evaluate, fit
from fitledger.models.store import ModelStore
from fitledger.operators.metrics import METRICS
from fitledger.sources import files
from fitledger.sources.stored import Revisions, Table
from fitledger.tracking.run_log import Run, RunLog

logger = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "valuation"


class Execution:
    """A resumable job execution that tracks completed steps. Its ``id`` is stable across restarts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.id = folder.rpartition("=")[2]
        # Set by a job that exits with pending work, such as failed fits, so that a restart resumes this execution.
        self.has_work_left = False

    def run(self, experiment: str, run_name: str, **fields: Any) -> Run:
        """Create a run scoped to this execution. Restarts reuse its record; other executions get their own."""
        return Run(experiment, run_name, self.id, **fields)

    def step(
        self,
        name: str,
        work: Callable[[], Any],
        is_done: Callable[[Any], bool] = lambda _: True,
    ) -> Any:
        """Return the step's checkpointed result, or call ``work`` and checkpoint its result if ``is_done`` accepts it.

        Results are stored as JSON and should be small.
        """
        try:
            return files.read_json(self.spark, self._step_path(name))["result"]
        except (FileNotFoundError, json.JSONDecodeError):
            logger.info("Starting the step %s.", name)
        if is_done(result := work()):
            files.write_text(
                self.spark, self._step_path(name), json.dumps({"result": result})
            )
        return result

    def has_done(self, name: str) -> bool:
        return files.exists(self.spark, self._step_path(name))

    def _step_path(self, name: str) -> str:
        return f"{self.folder}/steps/{quote(name, safe='=')}.json"


class Workspace:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.models = ModelStore(spark, f"{folder}/models")
        self.runs = RunLog(spark, f"{folder}/tracking")

    def table(
        self,
        name: str,
        file_format: str = "parquet",
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", file_format, partition_by)

    def write_json(self, name: str, document: Any) -> None:
        files.write_json(self.spark, f"{self.folder}/{name}", document)

    def write_text(self, name: str, text: str) -> None:
        files.write_text(self.spark, f"{self.folder}/{name}", text)

    @contextmanager
    def execution(self, job: str, **settings: Any) -> Iterator[Execution]:
        """Resume the latest execution if it is unfinished and its settings match; otherwise start a new one.

        Jobs that checkpoint step results must include the ``content_hash`` of their data in the settings.
        """
        executions = Revisions(self.spark, f"{self.folder}/executions")
        requested_settings = _stringify_settings(job=job, **settings)
        execution_dir = next(reversed(executions.complete()), None)
        is_unfinished = execution_dir is not None and not files.exists(
            self.spark, f"{execution_dir}/finished"
        )
        if (
            not is_unfinished
            or files.read_json(self.spark, f"{execution_dir}/settings.json")
            != requested_settings
        ):
            with executions.create(job) as execution_dir:
                files.write_json(
                    self.spark, f"{execution_dir}/settings.json", requested_settings
                )
        yield (execution := Execution(self.spark, execution_dir))
        if not execution.has_work_left:
            files.write_bytes(self.spark, f"{execution_dir}/finished", b"")

    def claim(self, **settings: Any) -> None:
        """Record the settings on first use and raise if they change, for jobs that accumulate results across executions."""
        requested_settings = _stringify_settings(**settings)
        if (
            stored_settings := Execution(self.spark, self.folder).step(
                "settings", lambda: requested_settings
            )
        ) != requested_settings:
            raise ValueError(
                f"{self.folder} holds a job with other settings, {stored_settings}. Choose a new output folder."
            )

    def train(
        self,
        run: Run,
        spec: ModelSpec,
        split: Split,
        score: Callable[[RegressionModel, Dataset], dict] = evaluate,
        among: Sequence[ModelSpec] = (),
    ) -> Run:
        """Fit, score and save a model under the run's name, and update the run. Errors are recorded, not raised."""
        run.use_model(spec).params["n_features"] = len(split.train.columns.features)
        try:
            fit_start = time.perf_counter()
            model = fit(spec, split.train, among)
            fit_end = time.perf_counter()
            scores = score(model, split.test)
            inference_seconds = time.perf_counter() - fit_end
            run.params |= {
                "train_size": split.train.size,
                "test_size": scores["test_size"],
            }
            run.metrics |= {name: scores[name] for name in METRICS} | {
                "train_time_seconds": fit_end - fit_start,
                "inference_time_seconds": inference_seconds,
                "predictions_per_second": scores["test_size"] / inference_seconds,
            }
            configuration = {
                "params": run.params,
                "features": model.columns.features,
                "metrics": run.metrics,
            }
            run.artifact_uri = self.models.save(
                run.run_name, model, configuration=configuration
            ).removesuffix("/model")
        except Exception as error:
            logger.warning("The run %s failed: %s", run.run_name, error)
            run.end(error)
            run.params |= {"train_size": split.train.size, "test_size": split.test.size}
        run.end()
        return run

    def train_tracked(
        self, run: Run, spec: ModelSpec, split: Split, **options: Any
    ) -> Run:
        """Call ``train``, persisting the run and its parameters before training starts."""
        with self.runs.track(run.use_model(spec)):
            return self.train(run, spec, split, **options)


def _stringify_settings(**settings: Any) -> dict[str, str]:
    return {name: repr(value) for name, value in settings.items()}
