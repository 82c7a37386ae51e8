"""Test data directory versioning and history file imports. All files, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import math
import os
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from fitledger.cli import main
from fitledger.monitoring.history import recent_runs
from fitledger.monitoring.history_files import file_name, read_history_files
from fitledger.sources import versions
from fitledger.sources.stored import Table
from fitledger.sources.versions import VersionStore
from tests.awkward import at
from tests.support import assert_same_rows, make_table_df


def write_files(directory, contents):
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def read_files(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_restore_raises_on_corrupt_content(spark, tmp_path):
    store = VersionStore(spark, f"{tmp_path}/store")
    store.record(write_files(tmp_path / "data", {"a": b"sound"}), "first")
    next(tmp_path.glob("store/contents/*/*")).write_bytes(b"rot")
    with pytest.raises(Exception, match="has changed since"):
        store.restore("first", f"{tmp_path}/back")


JOBS = ("refit", "refit_eu", "_a/b+c%41", "refit_20250309")


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write six history files per job and return the directory with the corresponding records.

    The directory also contains corrupt files that are either newer or older than all valid runs.
    """
    history_dir = tmp_path_factory.mktemp("history")
    records = []

    def write_file(name, content, saved_at):
        (history_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        os.utime(history_dir / name, (saved_at.replace(tzinfo=UTC).timestamp(),) * 2)

    for index in range(6 * len(JOBS)):
        job_name, saved_at = JOBS[index % len(JOBS)], at(index * 7 % 24)
        run_key = (
            f"by_hand_{index}" if index in (3, 20) else f"{at(index):%Y%m%d_%H%M%S}"
        )
        stage = {
            "stage_name": "fit",
            "status": "failed",
            "duration_seconds": 0.1,
            "metrics": {"r2_score": math.nan},
        }
        run = {
            "start_time": at(index + 0.0000001),
            "duration_seconds": index / 3,
            "status": "success",
        }
        stages = [None, stage | {"error": 'größe "\n'}][: index % 3]
        document = run | {
            "pipeline_name": job_name,
            "run_id": run_key,
            "stages": stages,
            "metadata": {"rows": 506},
        }
        name = (
            f"{job_name}_{run_key}.json"
            if index == 20
            else file_name(job_name, run_key)
        )
        write_file(
            name, json.dumps(document, indent=2, default=datetime.isoformat), saved_at
        )
        metadata = {
            "save_id": index,
            "job_name": job_name,
            "run_key": run_key,
            "saved_at": saved_at,
        }
        records.append(
            run
            | metadata
            | {"stages": [None, stage | {"error_message": 'größe "\n'}][: index % 3]}
        )
    for index, content in enumerate(
        ("", b"\xff", '{"pipeline_name": "refit", "run_id"', "{}")
    ):
        write_file(f"refit_20250401_00000{index}.json", content, at(100))
    write_file("refit_eu_20250101_000000.json", "{", at(-100))
    write_file("notes.txt", "no history file", at(0))
    return str(history_dir), records


def test_limit_reads_only_latest_files(spark, history):
    result = read_history_files(spark, history[0], limit=3)
    expected_df = recent_runs(make_table_df(spark, "job_history", history[1]), 3)
    assert_same_rows(recent_runs(result.runs).toArrow(), expected_df.toArrow())
    reasons = [row.reason for row in sorted(result.damaged.collect())]
    assert reasons == [
        "empty file",
        "not UTF-8",
        "malformed JSON",
        "no job name or run key",
    ]


def test_import_history_excludes_other_jobs_with_same_prefix(spark, history, tmp_path):
    assert (
        main(
            ["import-history", history[0], "--job", "refit", "--output", str(tmp_path)]
        )
        == 0
    )
    rows = Table(spark, f"{tmp_path}/stages").read().collect()
    job_runs = [run for run in history[1] if run["job_name"] == "refit"]
    expected = [
        (run["run_key"], len(run["stages"]) // 2, run["saved_at"], run["start_time"])
        for run in job_runs
    ]
    assert sorted(row[1:5] for row in rows) == sorted(expected)
    assert {row[6:] for row in rows} == {
        (None,) * 5,
        ("fit", "failed", 0.1, None, 'größe "\n'),
    }
    assert Table(spark, f"{tmp_path}/quarantine").read().count() == 4
