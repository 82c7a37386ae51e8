import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from fitledger.monitoring import history, notifications, reports
from fitledger.monitoring.monitor import JobMonitor
from fitledger.monitoring.queries import job_run_notifications
from fitledger.sources.report_files import parse_notifications
from fitledger.sources.schemas import load
from fitledger.sources.stored import Table
from fitledger.tracking import points, queries, rankings, summaries
from fitledger.tracking.registry import ModelRegistry
from fitledger.tracking.run_log import Run, RunLog
from tests import awkward
from tests.support import index_by_key


@pytest.fixture(scope="module")
def runs(spark, awkward_dir):
    return load(spark, awkward_dir, "runs")


def as_report_files(notifications_df):
    return notifications_df.select(
        xxhash64("json").alias("report_id"),
        lit("notification").alias("kind"),
        col("json").alias("body"),
    )


def test_search_applies_filters_sort_order_and_limit(runs):
    run_filter = rankings.RunFilter(
        experiments=["main"],
        metrics=[("rmse", ">=", 3.4)],
        started_after=awkward.at(10),
    )
    result_df = rankings.search(
        runs, run_filter, order_by="rmse", ascending=True, limit=3, show=["rmse"]
    )
    assert [
        (row.run_id, row.rmse) for row in result_df.orderBy("rank_no").collect()
    ] == [(16, 3.4), (19, 3.4), (21, 3.4)]


def test_prune_deletes_only_when_dry_run_is_disabled(spark, runs, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(runs)
    prunable_ids = index_by_key(rankings.prune(table), "run_id").keys()
    assert table.read().count() == 60
    assert (
        index_by_key(rankings.prune(table, dry_run=False), "run_id").keys()
        == prunable_ids
    )
    assert sorted([*index_by_key(table.read(), "run_id"), *prunable_ids]) == list(
        range(60)
    )
    assert rankings.prune(table).isEmpty()


def test_register_best_is_idempotent_per_execution(spark, runs, awkward_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.adopt(load(spark, awkward_dir, "model_versions"))

    def register_and_get_version(execution_id):
        return (
            registry.register_best(runs, execution_id)
            .where("is_new AND model_name = 'main'")
            .first()
            .version_no
        )

    assert [
        register_and_get_version(execution_id)
        for execution_id in ("monday", "monday", "tuesday")
    ] == [23, 23, 24]
    assert registry.without_run.read().collect() == [("lonely 58",)]


def test_applying_stage_requests_is_idempotent(spark, awkward_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    requests_df = load(spark, awkward_dir, "stage_requests")
    registry.adopt(load(spark, awkward_dir, "model_versions"))
    assert (
        not registry.apply_requests(requests_df)
        .where("old_stage != new_stage")
        .isEmpty()
    )
    reapplied = registry.apply_requests(requests_df).collect()
    assert all(row.old_stage == row.new_stage for row in reapplied)
    rejected = index_by_key(registry.rejected_requests.read(), "request_id")
    assert {row["reason"] for row in rejected.values()} == {
        "unknown version",
        "unknown stage",
    }
    assert len(rejected) + sum(row.n_applied for row in reapplied) == 60


def test_merging_metric_points_is_idempotent(spark, runs, awkward_dir, tmp_path):
    points_df = load(spark, awkward_dir, "metric_points")
    merged_table = Table(spark, f"{tmp_path}/runs")
    first_df = points.merge_into_runs(runs, points_df, str(tmp_path)).drop("action")
    assert merged_table.read().dtypes == runs.dtypes
    assert index_by_key(merged_table.read().drop("metrics"), "run_id") == index_by_key(
        runs.drop("metrics"), "run_id"
    )
    second_df = points.merge_into_runs(
        merged_table.read(), points_df, str(tmp_path)
    ).drop("action")
    assert repr(sorted(first_df.collect())) == repr(sorted(second_df.collect()))
    assert [
        row.run_id
        for row in Table(spark, f"{tmp_path}/unknown_run_points").read().collect()
    ] == [999] * 8


def test_run_documents_are_complete_and_strict_json(spark, awkward_dir):
    documents = index_by_key(queries.export_run_documents(spark, awkward_dir), "run_id")
    for run in awkward.runs():
        map_fields = {
            name: {
                key: value
                for key, value in (run[name] or {}).items()
                if value is not None
            }
            for name in ("params", "metrics", "tags")
        }
        map_fields["metrics"] = {
            key: value
            for key, value in map_fields["metrics"].items()
            if math.isfinite(value)
        }
        scalar_fields = {
            name: run[name] for name in ("run_id", "experiment", "run_name", "status")
        }
        actual = documents[run["run_id"]]
        expected = (
            scalar_fields
            | map_fields
            | {"timestamp": run["start_time"].isoformat(timespec="microseconds")}
        )
        assert json.loads(actual["document"], parse_constant=pytest.fail) == expected
        assert [actual[f"n_{name}"] for name in map_fields] == list(
            map(len, map_fields.values())
        )


def test_approximate_error_quantiles_are_within_rank_tolerance(spark, medium_dir):
    run_records = pq.read_table(f"{medium_dir}/runs.parquet").to_pylist()
    model_types = {
        run["run_id"]: dict(run["params"] or []).get("model_type")
        for run in run_records
    }
    predictions = pd.read_parquet(f"{medium_dir}/predictions.parquet").drop_duplicates()
    predictions = predictions[
        np.isfinite(predictions.actual) & np.isfinite(predictions.predicted)
    ]
    errors = (
        (predictions.actual - predictions.predicted)
        .abs()
        .groupby(predictions.run_id.map(model_types).fillna("unknown"))
    )
    quantiles = index_by_key(
        queries.error_quantiles_approx(spark, medium_dir), "model_type"
    )
    assert len(quantiles) == len(errors)
    for model_type, values in errors:
        row = quantiles[model_type]
        assert (row["n_rows"], row["max_abs_error"]) == (len(values), values.max())
        for name, probability in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_fingerprints_match_only_for_runs_with_identical_predictions(
    spark, medium_dir, awkward_dir
):
    for data_dir in (medium_dir, awkward_dir):
        fingerprints, first_run_ids = (
            index_by_key(queries.prediction_fingerprints(spark, data_dir), "run_id"),
            {},
        )
        predictions = pd.read_parquet(f"{data_dir}/predictions.parquet")
        for run_id, run_predictions in predictions[
            np.isfinite(predictions.predicted)
        ].groupby("run_id"):
            prediction_set, row = (
                frozenset(zip(run_predictions.tract_id, run_predictions.predicted)),
                fingerprints[run_id],
            )
            assert (row["n_rows"], row["first_run_id"]) == (
                len(prediction_set),
                first_run_ids.setdefault(prediction_set, run_id),
            )
        assert (
            len({row["fingerprint"] for row in fingerprints.values()})
            == len(first_run_ids)
            < len(fingerprints)
        )


def test_run_log_records_metric_points_and_failures(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), run_log.track(
        Run("trial", "fit", params={"bootstrap": True, "depth": None})
    ) as run:
        for step in (2, 1, 0):
            run.log_point("loss", 1 / step, 2 - step)
    (record,) = run_log.read().collect()
    assert (record.status, record.params, record.metrics) == (
        "FAILED",
        {"bootstrap": "true"},
        {"loss": 1.0},
    )
    assert (
        record.tags["error"].startswith("ZeroDivisionError")
        and run_log.points.read().count() == 2
    )


def test_run_progress_is_visible_while_active_and_persists_when_killed(spark, tmp_path):
    def read_progress():
        (row,) = RunLog(spark, str(tmp_path)).progress("loss").collect()
        return (
            row.status,
            row.end_time is not None,
            row.params,
            row.tags.get("by"),
            *row[-3:],
        )

    with pytest.raises(KeyboardInterrupt), RunLog(spark, str(tmp_path)).track(
        Run("trial", "fit")
    ) as active_run:
        assert read_progress() == ("RUNNING", False, {}, None, 0, None, None)
        active_run.log_params({"depth": 3})
        active_run.set_tags({"by": "ada"})
        active_run.log_points({"loss": 0.5, "r2_score": 0.1}, step=7)
        active_run.log_point("loss", 0.9, step=2)
        assert read_progress() == ("RUNNING", False, {"depth": "3"}, "ada", 2, 7, 0.5)
        raise KeyboardInterrupt
    assert read_progress() == ("KILLED", True, {"depth": "3"}, "ada", 2, 7, 0.5)


def test_history_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    history_df = load(spark, awkward_dir, "job_history")
    store = history.HistoryStore(spark, str(tmp_path))
    for condition in ("save_id % 2 = 0", "save_id % 2 = 1", "true"):
        store.upsert(history_df.where(condition))
    expected_df = history_df.join(
        history.save_outcomes(history_df).where("outcome = 'kept'"), "save_id", "semi"
    )
    assert repr(sorted(store.read().collect())) == repr(sorted(expected_df.collect()))


def test_monitor_records_notifies_and_reraises_on_failure(spark, tmp_path):
    monitor = JobMonitor(spark, str(tmp_path))
    with pytest.raises(KeyError), monitor.run("refit", "7") as run, run.stage(
        "load"
    ) as metrics:
        metrics["n_samples"] = 3
        raise KeyError("rm")
    (record,) = monitor.history.read().collect()
    assert (record.status, record.stages[0].metrics) == ("failed", {"n_samples": 3.0})
    sent_df = (
        Table(spark, monitor.outbox, "text")
        .read()
        .where("format = 'json'")
        .selectExpr("notification AS json")
    )
    (notification,) = parse_notifications(as_report_files(sent_df)).rows.collect()
    assert (notification.subject, notification.run_key) == ("refit", "7")
    assert (notification.failed_stage, notification.error_type) == ("load", "KeyError")


def test_every_finished_job_run_has_a_parseable_notification(spark, awkward_dir):
    finished_df = history.latest_saves(load(spark, awkward_dir, "job_history")).where(
        "status != 'running'"
    )
    parsed = index_by_key(
        parse_notifications(
            as_report_files(job_run_notifications(spark, awkward_dir))
        ).rows,
        "subject",
        "run_key",
    )
    type_by_status = {"success": "pipeline_complete", "failed": "pipeline_error"}
    assert {run: row["notification_type"] for run, row in parsed.items()} == {
        (row.job_name, row.run_key): type_by_status[row.status]
        for row in finished_df.collect()
    }


def test_consecutive_sends_do_not_overwrite_notifications(runs, tmp_path):
    notifications_df = notifications.build_experiment_notifications(
        summaries.experiment_outcomes(runs)
    )
    for _ in range(2):
        notifications.send(notifications_df, str(tmp_path))

    def read_outbox(file_format):
        return "".join(
            path.read_text() for path in tmp_path.glob(f"*/format={file_format}/*.txt")
        )

    assert len([json.loads(line) for line in read_outbox("json").splitlines()]) == 10
    assert (
        read_outbox("markdown").count("# WARNING: experiment lonely 58")
        == read_outbox("text").count("experiment lonely 58")
        == 2
    )
    assert (
        index_by_key(
            parse_notifications(as_report_files(notifications_df)).rows, "subject"
        )["main"]["r2_score"]
        == 0.95
    )


def test_reports_rank_runs_highlight_best_and_list_skipped_files(
    spark, awkward_dir, tmp_path
):
    reports.write_reports(
        load(spark, awkward_dir, "report_files"), str(tmp_path), "Spring sweep"
    )
    lines = (
        next(Path(tmp_path).glob("reports/*/report_id=3/*.txt"))
        .read_text()
        .splitlines()
    )
    assert lines[0] == "# Spring sweep"
    assert lines[-3:] == [
        "| n/a | **0.5000** | n/a | n/a | n/a |",
        "| c\\|d | **0.5000** | **1.000** | n/a | n/a |",
        '| a, "b" | n/a | 2.000 | n/a | n/a |',
    ]
    skipped_df = (
        Table(spark, f"{tmp_path}/skipped").read().select("report_id", "reason")
    )
    assert sorted(skipped_df.collect()) == [
        (0, "missing"),
        (1, "no readable line"),
        (2, "no readable line"),
    ]
