"""Tests for bounded-state streams: output contents and timing, and correctness with late events and restarts."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitledger.monitoring.events import ATTEMPT
from fitledger.sources import stored
from fitledger.sources.stored import KeyedTable, Table
from fitledger.streaming import deadlines, jobs
from fitledger.streaming.digests import DailyDigests
from fitledger.streaming.folders import StreamFolders
from tests.awkward import at, make_event
from tests.support import settings

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_MICROSECOND = 1 / 60e6
# The first midnight after ``at(0)``.
MINUTES_TO_MIDNIGHT = MINUTES_PER_DAY - 90


@pytest.fixture
def folders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield StreamFolders(
            *(str(tmp_path / name) for name in ("in", "out", "checkpoint"))
        )


def write_input_batch(folders, *bodies):
    path = f"{folders.input}/{(file_index := len(os.listdir(folders.input)))}.parquet"
    pq.write_table(pa.table({"delivery_id": range(len(bodies)), "body": bodies}), path)
    os.utime(path, (10**9 + file_index,) * 2)


def state_sizes(query):
    query.awaitTermination()
    return [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]


def crash_after(monkeypatch, target, method_name, start_query):
    original_method = getattr(target, method_name)

    def call_then_crash(*args):
        original_method(*args)
        raise InterruptedError("crashed")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
        patch.setattr(target, method_name, call_then_crash)
        start_query().awaitTermination()


def test_digest_is_published_once_on_window_close_and_late_events_emit_corrections(
    spark, folders, monkeypatch
):
    digests = DailyDigests(spark, folders)

    def run_and_collect_digests():
        digests.start().awaitTermination()
        rows = digests.published().collect()
        return sorted(
            ((row.event_day - at(0).date()).days, row.kind, row.n_events, row.n_retries)
            for row in rows
        )

    first_event = make_event("dag_started", 0)
    retry_event = make_event(
        "task_retry", MINUTES_TO_MIDNIGHT - MINUTES_PER_MICROSECOND
    )
    write_input_batch(
        folders,
        first_event,
        first_event,
        make_event("dag_started", MINUTES_TO_MIDNIGHT + 60),
        "{",
    )
    assert run_and_collect_digests() == []
    write_input_batch(
        folders,
        first_event,
        retry_event,
        make_event("dag_success", MINUTES_TO_MIDNIGHT + 61),
    )
    assert run_and_collect_digests() == [(0, "digest", 2, 1)]

    write_input_batch(
        folders,
        retry_event,
        *[make_event("task_retry", 5)] * 2,
        make_event("task_failed", -3 * MINUTES_PER_DAY),
    )
    crash_after(monkeypatch, Table, "append", digests.start)
    expected = [(-3, "correction", 1, 0), (0, "correction", 1, 1), (0, "digest", 2, 1)]
    assert run_and_collect_digests() == expected

    digests.close_open_days()
    write_input_batch(
        folders,
        make_event("task_retry", 5),
        make_event("task_retry", MINUTES_PER_DAY),
        make_event("dag_started", 3 * MINUTES_PER_DAY),
    )
    assert run_and_collect_digests() == [
        *expected,
        (1, "correction", 1, 1),
        (1, "digest", 2, 0),
    ]


def test_closed_daily_windows_are_evicted_from_state(spark, folders):
    for day in range(5):
        write_input_batch(
            folders,
            *(
                make_event("task_started", day * MINUTES_PER_DAY + minute)
                for minute in range(20)
            ),
            make_event("task_started", 0),
        )
    digests = DailyDigests(spark, replace(folders, files_per_batch=1))
    sizes = state_sizes(digests.start())
    assert sizes[0] < sizes[2] == sizes[3] == sizes[4] > sizes[5]
    digests.close_open_days()
    assert [row.n_events for row in digests.corrected().collect()] == [20] * 5


def test_replayed_batch_keeps_late_events_and_deduplicates_beyond_watermark(
    spark, folders, monkeypatch
):
    write_input_batch(
        folders,
        make_event("task_started", 0),
        make_event("task_started", 9 * MINUTES_PER_DAY),
    )
    assert state_sizes(jobs.ingest_events(spark, folders)) == [2, 1]
    write_input_batch(
        folders, make_event("task_started", 0), make_event("task_success", 1)
    )
    crash_after(
        monkeypatch,
        type(folders.ledger(spark)),
        "admit",
        lambda: jobs.ingest_events(spark, folders),
    )
    assert state_sizes(jobs.ingest_events(spark, folders)) == [1]
    assert sorted(row.event_time for row in folders.appended(spark).collect()) == [
        at(0),
        at(1),
        at(9 * MINUTES_PER_DAY),
    ]


def test_timers_raise_alerts_across_restarts_and_late_end_events_close_them(
    spark, folders, monkeypatch
):
    def start_query():
        return jobs.raise_hung_task_alerts(spark, folders, timedelta(minutes=30))

    def run_and_collect_alerts():
        n_pending = state_sizes(start_query())[-1]
        rows = folders.upserted(spark, ATTEMPT).collect()
        return n_pending, {
            row.task_id: (row.alert_state, row.outcome, row.overdue_seconds)
            for row in rows
        }

    start_events = [
        make_event("task_started", MINUTES_PER_MICROSECOND, task)
        for task in ("hung", "slow", "quick", "done", "reopened")
    ]
    on_time_events = [
        make_event("task_success", 30 + MINUTES_PER_MICROSECOND, task)
        for task in ("done", "reopened")
    ]
    write_input_batch(folders, *start_events, *on_time_events)
    assert run_and_collect_alerts() == (3, {})

    write_input_batch(
        folders,
        make_event("task_failed", 30 + 2 * MINUTES_PER_MICROSECOND, "never started"),
    )
    crash_after(monkeypatch, KeyedTable, "upsert", start_query)
    assert run_and_collect_alerts() == (
        0,
        dict.fromkeys(("hung", "slow", "quick"), ("open", "timeout", None)),
    )

    end_events = {
        "slow": ("task_failed", 32),
        "quick": ("task_success", 29),
        "reopened": ("task_retry", 31),
    }
    write_input_batch(
        folders,
        *start_events,
        *(
            make_event(kind, minute + MINUTES_PER_MICROSECOND, task)
            for task, (kind, minute) in end_events.items()
        ),
    )
    expected = {
        "hung": ("open", "timeout", None),
        "slow": ("resolved", "failed", 120),
        "quick": ("withdrawn", "success", -60),
        "reopened": ("resolved", "retry", 60),
    }
    assert run_and_collect_alerts() == (0, expected)


def test_attempt_scan_is_pruned_by_batch_dag_runs(spark, folders, monkeypatch):
    attempts = deadlines.AttemptTable(spark, folders.output, timedelta(hours=1))

    def make_starts_df(*run_ids):
        return spark.range(50, numPartitions=1).selectExpr(
            *(
                "'sweep' AS dag_id",
                f"explode(array({', '.join(map(repr, run_ids))})) AS dag_run_id",
            ),
            *(
                "string(id) AS task_id",
                "1 AS try_number",
                f"timestamp_ntz'{at(0)}' AS started_at",
            ),
            *(
                "cast(null AS timestamp_ntz) AS ended_at",
                "int(null) AS ending",
                "false AS is_overdue",
            ),
        )

    def count_returned_and_scanned():
        df = attempts.rows_around(make_starts_df("manual_3", "scheduled_3"))
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(df.collect()), scan.metrics().apply("numOutputRows").value()

    for run_id in ("scheduled_1", "scheduled_2", "manual_3", "scheduled_3"):
        attempts.upsert(attempts.merged(make_starts_df(run_id)))
    assert count_returned_and_scanned() == (100, 100)

    monkeypatch.setattr(stored, "COMPACT_AFTER", 4)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 50}):
        attempts.upsert(attempts.merged(make_starts_df("manual_3", "scheduled_4")))
    assert attempts.superseded() and count_returned_and_scanned() == (100, 100)

    monkeypatch.setattr(deadlines, "MOST_RUNS_BY_NAME", 1)
    assert count_returned_and_scanned() == (250, 250)


def test_timers_work_when_session_uses_hdfs_state_store(spark, folders):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    write_input_batch(
        folders,
        make_event("task_started", 0, "hung"),
        make_event("task_started", 61, "busy"),
    )
    with settings(spark, {provider_key: hdfs_provider}):
        jobs.pair_attempts(spark, folders).awaitTermination()
        assert spark.conf.get(provider_key) == hdfs_provider
    outcomes = folders.upserted(spark, ATTEMPT).select("task_id", "outcome").collect()
    assert dict(outcomes) == {"hung": "timeout", "busy": "running"}
