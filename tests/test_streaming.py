"""Tests that streams stopped midway and restarted produce the same result as batch SQL over the full table."""

import json
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitledger import limits
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import split_table
from fitledger.models.fitting import fit
from fitledger.models.store import ModelStore
from fitledger.sources.schemas import load
from fitledger.sources.stored import Table
from fitledger.streaming import jobs, queries
from fitledger.streaming.folders import StreamFolders
from tests.awkward import make_event
from tests.support import (
    predict_linear,
    assert_same_rows,
    index_by_key,
    fit_ridge_coefficients,
    run_sql,
    settings,
    split_in_memory,
)


@pytest.fixture
def folders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield StreamFolders(
            *(str(tmp_path / name) for name in ("in", "out", "checkpoint"))
        )


def write_input_batch(data_dir, table_name, folders, batch_index):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    pq.write_table(
        table.take(np.arange(batch_index, len(table), 2)),
        f"{folders.input}/{batch_index}.parquet",
    )


def expected(query_name, data_dir):
    return run_sql(
        Path(jobs.__file__).with_name("sql").joinpath(f"{query_name}.sql").read_text(),
        data_dir,
    )


def test_stream_scoring_uses_pretrained_ridge_model(spark, small_dir):
    train, test = split_in_memory(small_dir)
    rows = index_by_key(queries.stream_scoring(spark, small_dir), "tract_id")
    expected_errors = test.y - predict_linear(
        fit_ridge_coefficients(train, 1.0), test.x
    )
    assert [rows[key]["error"] for key in test.ids] == pytest.approx(
        expected_errors, abs=1e-8
    )


@pytest.mark.parametrize("model_type", ["decision_tree", "knn"])
def test_join_based_stream_scoring_recovers_from_crash(
    spark, awkward_dir, folders, tmp_path, monkeypatch, model_type
):
    tracts_df = load(spark, awkward_dir, "tracts")
    with split_table(tracts_df) as split:
        model = fit(ModelSpec.of(model_type), split.train)
    model_path = ModelStore(spark, f"{tmp_path}/models").save("model", model)
    original_append_once = Table.append_once

    def append_then_crash(*args):
        original_append_once(*args)
        raise InterruptedError("crashed")

    with settings(spark, {limits.BROADCAST_BYTES_KEY: 100}):
        write_input_batch(awkward_dir, "tracts", folders, 0)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
            patch.setattr(Table, "append_once", append_then_crash)
            jobs.score_arrivals(spark, folders, model_path).awaitTermination()
        write_input_batch(awkward_dir, "tracts", folders, 1)
        jobs.score_arrivals(spark, folders, model_path).awaitTermination()
    expected_df = (
        model.transform(tracts_df)
        .filter("predicted IS NOT NULL")
        .select("tract_id", "predicted")
    )
    assert_same_rows(
        folders.appended(spark).select("tract_id", "predicted").toArrow(),
        expected_df.toArrow(),
    )
    quarantined = folders.appended(spark, "quarantined").collect()
    assert {row.reason.split()[0] for row in quarantined} == {
        "rad",
        "crim",
        "b",
        "chas",
    }


def test_failure_events_raise_alerts_exactly_once(spark, folders):
    task = {"dag_id": "d", "run_id": "r", "task_id": "t", "try_number": 1}
    error = {"type": "OSError", "message": 'two\n"lines" of größe' + "!" * 5000}
    task_event = {
        "event_type": "task_failed",
        "timestamp": "2025-03-04T08:00:01",
        "task_context": task,
        "error": error,
    }
    dag_event = {
        "event_type": "dag_failed",
        "timestamp": "2025-03-01T00:00:00",
        "dag_context": task,
    }
    batches = [
        {
            "first": json.dumps(task_event, indent=2),
            "ok": json.dumps(task_event | {"event_type": "task_success"}),
            "cut": "{",
        },
        {
            "copy": json.dumps(task_event),
            "_retry": json.dumps(task_event | {"event_type": "task_retry"}),
        },
        {".late": json.dumps(dag_event), "empty": "", "_cut": "["},
    ]
    for batch in batches:
        for name, body in batch.items():
            Path(folders.input, f"{name}.json").write_text(body)
        jobs.raise_failure_alerts(spark, folders).awaitTermination()
    alerts = (
        folders.appended(spark)
        .select("event_type", "alert_level", "task_id", "error_message")
        .collect()
    )
    assert sorted(alerts) == [
        ("dag_failed", "ERROR", "", None),
        ("task_failed", "ERROR", "t", error["message"]),
        ("task_retry", "WARNING", "t", error["message"]),
    ]
    quarantined = [
        (Path(row.file_path).name, row.reason)
        for row in folders.appended(spark, "quarantined").collect()
    ]
    assert sorted(quarantined) == [
        ("_cut.json", "malformed JSON"),
        ("cut.json", "malformed JSON"),
    ]


def test_running_stream_ingests_hidden_files(spark, folders):
    query = jobs.raise_failure_alerts(spark, replace(folders, poll_interval="1 second"))
    try:
        Path(folders.input, "draft").write_text(make_event("task_failed", 0))
        Path(folders.input, "draft").rename(Path(folders.input, "_sweep_train.json"))
        deadline = time.monotonic() + 120
        while not (
            Table(spark, folders.output).exists() and folders.appended(spark).count()
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()


def test_alert_stream_checkpoints_manifests_instead_of_individual_files(spark, folders):
    for file_index in range(40):
        # Synthetic input: every file except the first contains truncated JSON.
        Path(folders.input, f"{file_index}.json").write_text(
            "{" if file_index else make_event("task_failed", 0)
        )
    query = jobs.raise_failure_alerts(spark, replace(folders, files_per_batch=20))
    query.awaitTermination()
    source_logs = Path(folders.checkpoint).glob("sources/*/[0-9]*")
    assert sum(log.read_text().count('"path"') for log in source_logs) == 2
    assert len([batch for batch in query.recentProgress if batch.numInputRows]) == 2
    assert (
        folders.appended(spark).count(),
        folders.appended(spark, "quarantined").count(),
    ) == (1, 39)
