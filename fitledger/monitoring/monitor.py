"""Run a job as named stages, recording their timings, metrics and failures in the job history."""

import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from fitledger.monitoring import notifications
from fitledger.monitoring.history import HistoryStore
from fitledger.session import create_local_df
from fitledger.sources.schemas import SCHEMAS
from fitledger.tracking.run_log import format_error, utc_now


@contextmanager
def _timed(record: dict[str, Any]) -> Iterator[None]:
    """Record the start time, end time, duration and status of a run or stage."""
    record.update(start_time=utc_now(), status="failed")
    started = time.perf_counter()
    try:
        yield
        record["status"] = "success"
    finally:
        record.update(
            end_time=utc_now(), duration_seconds=time.perf_counter() - started
        )


class MonitoredRun:
    def __init__(self) -> None:
        self.stages: list[dict[str, Any]] = []

    @contextmanager
    def stage(self, name: str) -> Iterator[dict[str, float]]:
        """Time a stage and yield a dictionary for its metrics, which are recorded even if the stage fails."""
        stage: dict[str, Any] = {"stage_name": name, "metrics": {}}
        self.stages.append(stage)
        with _timed(stage):
            try:
                yield stage["metrics"]
            except Exception as error:
                stage["error_message"] = format_error(error)
                raise


class JobMonitor:
    """Records runs in ``<folder>/history`` and writes their status notifications to ``<folder>/notifications``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.history = HistoryStore(spark, f"{folder}/history")
        self.outbox = f"{folder}/notifications"

    @contextmanager
    def run(
        self, job_name: str, run_key: str, **details: str
    ) -> Iterator[MonitoredRun]:
        """Monitor the block as one run. Always save the run and send a notification, and re-raise any exception."""
        run = MonitoredRun()
        document = {
            "job_name": job_name,
            "run_key": run_key,
            "stages": run.stages,
            "details": details,
        }
        try:
            with _timed(document):
                yield run
        except Exception as error:
            details.update(
                error_type=type(error).__name__, traceback=traceback.format_exc()
            )
            raise
        finally:
            document.update(save_id=time.time_ns(), saved_at=utc_now())
            run_df = create_local_df(self.spark, [document], SCHEMAS["job_history"])
            self.history.upsert(run_df)
            notifications.send(
                notifications.build_job_run_notifications(run_df), self.outbox
            )
