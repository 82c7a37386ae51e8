"""Run logging, using the same schema as the runs table that the rest of this package analyses."""

import hashlib
import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from fitledger.models.catalog import ModelSpec, format_param_value
from fitledger.session import create_local_df
from fitledger.sources.schemas import SCHEMAS
from fitledger.sources.stored import KeyedTable, Table
from fitledger.tracking.fields import (
    FAILED,
    FINISHED,
    KILLED,
    RUNNING,
    best_first_order,
    is_finished,
    metric,
)
from fitledger.tracking.points import latest_point


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


@dataclass
class Run:
    """A training run. ``attempt`` identifies the execution that created it, distinguishing reruns from restarts."""

    experiment: str
    run_name: str
    attempt: str = ""
    parent_run_id: int | None = None
    status: str = FINISHED
    start_time: datetime = field(default_factory=utc_now)
    end_time: datetime | None = None
    params: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    artifact_uri: str | None = None

    @property
    def run_id(self) -> int:
        """Deterministic hash of the run's natural key, so recording the run again overwrites its row."""
        natural_key = json.dumps(
            [self.experiment, self.run_name, self.attempt, self.parent_run_id]
        )
        return int.from_bytes(hashlib.sha256(natural_key.encode()).digest()[:8]) >> 1

    def child(self, run_name: str, **fields: Any) -> Self:
        return type(self)(
            self.experiment, run_name, self.attempt, self.run_id, **fields
        )

    def use_model(self, spec: ModelSpec) -> Self:
        self.params |= {"model_type": spec.model_type, **spec.params}
        self.tags["algorithm_family"] = spec.family
        return self

    def begin(self) -> None:
        self.status, self.start_time, self.end_time = RUNNING, utc_now(), None

    def end(self, error: BaseException | None = None) -> None:
        """Mark the run as failed or killed if ``error`` is given, otherwise as finished if it is still running."""
        if error is not None:
            self.status, self.tags["error"] = (
                FAILED if isinstance(error, Exception) else KILLED
            ), format_error(error)
        elif self.status == RUNNING:
            self.status = FINISHED
        self.end_time = self.end_time or utc_now()

    def as_row(self) -> dict[str, Any]:
        return vars(self) | {
            "run_id": self.run_id,
            "end_time": None if self.status == RUNNING else self.end_time or utc_now(),
            "params": {
                name: format_param_value(value)
                for name, value in self.params.items()
                if value is not None
            },
            "metrics": {
                name: float(value)
                for name, value in self.metrics.items()
                if value is not None
            },
        }


@contextmanager
def tracking(runs: Collection[Run], record: Callable[..., None]) -> Iterator[None]:
    """Track runs that execute together: ``record`` them as running on entry, and again on exit with any error."""
    for run in runs:
        run.begin()
    record(*runs)
    failure = None
    try:
        yield
    except BaseException as error:
        failure = error
        raise
    finally:
        for run in runs:
            run.end(failure)
        record(*runs)


class ActiveRun:
    """A run in progress. Logging calls write synchronously, so no logged data is lost if the job is killed."""

    def __init__(self, log: "RunLog", run: Run):
        self.log = log
        self.run = run

    def log_params(self, params: Mapping[str, Any]) -> None:
        self.run.params |= params
        self.log.record(self.run)

    def set_tags(self, tags: Mapping[str, str]) -> None:
        self.run.tags |= tags
        self.log.record(self.run)

    def log_point(self, name: str, value: float, step: int | None = None) -> None:
        self.log_points({name: value}, step)

    def log_points(self, metrics: Mapping[str, float], step: int | None = None) -> None:
        """Log one point per metric in a single write. The last values logged become the run's metrics."""
        common_fields = {
            "run_id": self.run.run_id,
            "step": step,
            "logged_at": utc_now(),
        }
        points = [
            common_fields | {"metric": name, "metric_value": value}
            for name, value in metrics.items()
        ]
        self.log.points.append(
            create_local_df(self.log.spark, points, SCHEMAS["metric_points"]).coalesce(
                1
            )
        )
        self.run.metrics |= metrics

    def end(self, error: BaseException | None = None) -> None:
        """End the run and upsert its final state."""
        self.run.end(error)
        self.log.record(self.run)


class RunLog:
    """Reads and writes the runs and metric points tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.runs = KeyedTable(spark, f"{folder}/runs", ["run_id"])
        self.points = Table(spark, f"{folder}/metric_points")

    def record(self, *runs: Run) -> None:
        self.runs.upsert(
            create_local_df(
                self.spark, [run.as_row() for run in runs], SCHEMAS["runs"]
            ).coalesce(1)
        )

    def start(self, run: Run) -> ActiveRun:
        """Record a run as running. It keeps that status until it is explicitly ended."""
        run.begin()
        self.record(run)
        return ActiveRun(self, run)

    @contextmanager
    def track(self, run: Run) -> Iterator[ActiveRun]:
        """Start a run and end it when the block exits, recording any exception raised."""
        with tracking([run], self.record):
            yield ActiveRun(self, run)

    def progress(self, metric_name: str) -> DataFrame:
        """Return each run's current state with ``n_points``, ``last_step`` and ``last_value`` for the given metric."""
        points = (
            self.points.read()
            if self.points.exists()
            else create_local_df(self.spark, [], SCHEMAS["metric_points"])
        )
        latest_cols = latest_point().step.alias(
            "last_step"
        ), latest_point().metric_value.alias("last_value")
        point_stats = (
            points.filter(col("metric") == metric_name)
            .groupBy("run_id")
            .agg(count("*").alias("n_points"), *latest_cols)
        )
        return self.read().join(point_stats, "run_id", "left").fillna(0, "n_points")

    def read(self) -> DataFrame:
        return (
            self.runs.read()
            if self.runs.exists()
            else create_local_df(self.spark, [], SCHEMAS["runs"])
        )

    def get(self, run_id: int) -> Row:
        if (run := self.read().filter(col("run_id") == run_id).first()) is None:
            raise LookupError(f"There is no run {run_id} in {self.runs.root}.")
        return run

    def best_with_model(
        self, experiment: str, order_by: str = "r2_score", ascending: bool = False
    ) -> Row:
        """Return the experiment's best finished run with a saved model.

        Ties are broken by the lowest ``place`` tag, which is the run's position in its comparison.
        """
        score_order, id_order = best_first_order("score", ascending)
        best_run = (
            self.read()
            .filter(
                (col("experiment") == experiment)
                & is_finished()
                & isnotnull("artifact_uri")
            )
            .withColumn("score", metric(order_by))
            .orderBy(score_order, col("tags")["place"].try_cast("int"), id_order)
            .first()
        )
        if best_run is None:
            raise LookupError(
                f"The experiment '{experiment}' has no finished run with a model in {self.runs.root}."
            )
        return best_run
