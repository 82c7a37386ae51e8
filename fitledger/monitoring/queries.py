"""Monitoring queries over a directory of the project's tables. Any output is written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitledger.monitoring import events, history, notifications, reports
from fitledger.session import materialize, new_scratch_path
from fitledger.sources.schemas import load
from fitledger.tracking.summaries import experiment_outcomes


def job_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each job's latest 100 runs and return whether each input record was kept, replaced or expired."""
    updates = load(spark, data_dir, "job_history")
    history.HistoryStore(spark, new_scratch_path(spark, "history")).upsert(updates)
    return history.save_outcomes(updates)


def recent_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest 10 runs with their stage counts, duration and first failure."""
    return history.recent_runs(load(spark, data_dir, "job_history"))


def job_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's success rate, durations and last run over its retained history."""
    return history.job_statistics(load(spark, data_dir, "job_history"))


def stage_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration and failure statistics per job and stage."""
    return history.stage_statistics(load(spark, data_dir, "job_history"))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success, failure and retry statistics and the most common error for each scheduler task."""
    return events.task_reliability(load(spark, data_dir, "task_events"))


def experiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Markdown report for every results summary and return its summary statistics."""
    return reports.write_reports(
        load(spark, data_dir, "report_files"), new_scratch_path(spark, "reports")
    )


def experiment_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a summary notification for every experiment and return the reported outcomes."""
    outcomes = materialize(experiment_outcomes(load(spark, data_dir, "runs")))
    notifications.send(
        notifications.build_experiment_notifications(outcomes),
        new_scratch_path(spark, "outbox"),
    )
    return outcomes.select(
        *(
            "experiment",
            "total",
            "successful",
            "failed",
            "success_rate",
            "best_run_id",
            "best_r2",
        ),
        col("top_runs.run_id").alias("top_run_ids"),
        "alert",
    )


def job_run_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success or error notification for every completed job run, in all three formats."""
    rendered = notifications.build_job_run_notifications(
        history.latest_saves(load(spark, data_dir, "job_history"))
    )
    return rendered.select(
        "job_name",
        "run_key",
        "notification_type",
        "failed_stage",
        *notifications.FORMATS,
    )


def failure_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report for every error notification, with its message, context and traceback."""
    return notifications.write_failure_reports(
        load(spark, data_dir, "report_files"), new_scratch_path(spark, "failures")
    )
