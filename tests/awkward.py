"""Small edge-case tables for the tests. All rows, including the deliberately malformed text, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitledger.models.catalog import catalog_rows
from fitledger.sources.schemas import SCHEMAS, VALUE_COLUMNS

Rows = list[dict[str, Any]]
RECORD = " ".join(str(number) for number in range(1, 15))


def at(minutes: float) -> datetime:
    """Return a timestamp offset by ``minutes`` from just before New York's March 2025 DST gap."""
    return datetime(2025, 3, 9, 1, 30) + timedelta(minutes=minutes)


def tracts() -> Rows:
    rng = random.Random(1)
    rows = [
        {
            "tract_id": 3 * n - 20,
            **{name: float(rng.randint(0, 3)) for name in VALUE_COLUMNS},
        }
        for n in range(90)
    ]
    for row in rows:
        row["chas"] = 0.1
    for row in rows[30:60]:
        row.update(rows[30] | {"tract_id": row["tract_id"], "medv": row["medv"]})
    for row, (name, value) in zip(
        rows, [("medv", None), ("rad", nan), ("crim", inf), ("b", -inf), ("chas", None)]
    ):
        row[name] = value
    return rows


def source_files() -> Rows:
    rows = [
        (1, 1, "plain", None),
        (1, 2, "csv", ""),
        (1, 3, "paired", "Only prose\n1995\n"),
        (2, 1, "plain", f"\n  {RECORD}\r\n\t\r\n{RECORD.replace(' ', '\t')}\n"),
        (2, 1, "csv", "a,b\n1,2"),
        (3, 1, "csv", "only,a,header"),
        (3, 2, "paired", "Notes 1\n7\n1 2 3\n4 5\nstray words\n6\n.7 8\r\n9e1 10\n"),
        (4, 1, "csv", "a,b\r\n1,,2\r\n,\r\n3,4"),
        (5, 1, "csv", "1 2\n3,4"),
        (6, 1, "plain", "+6.1 .45 2e-3 5. nan inf NA 1d 0x10 1e ١ 1,5 - 14"),
        (7, 1, "plain", f"{RECORD} 15\n{RECORD} 15"),
        (8, 1, "plain", f"{RECORD}\n1 2 3"),
        (9, 1, "plain", " \n\t"),
        (10, 1, "paired", "1 2"),
        *((11 + n, 1, "plain", RECORD) for n in range(9)),
    ]
    columns = ("dataset_id", "source_rank", "layout", "body")
    return [
        {"file_id": 50 - n, "fetched_at": at(n % 2), **dict(zip(columns, row))}
        for n, row in enumerate(rows)
    ]


def configs() -> Rows:
    sections = [
        (None, None, None),
        (
            {},
            {"_secret": "x", "raw_path": "a.csv\n"},
            {"_owner": "u", "cv_folds": "+20"},
        ),
        (
            {"name": None, "max_depth": None, "n_estimators": None},
            {"raw_path": None},
            {"cv_folds": "2.0"},
        ),
        (
            {"name": "ridge", "alpha": "0"},
            {"test_size": "5e-1"},
            {"test_size": "0.051", "random_state": "9" * 30},
        ),
        (
            {"name": "ridge", "alpha": "1000", "extra": None},
            {"random_state": "-0"},
            {"random_state": "-1"},
        ),
        ({"name": "ridge", "alpha": " 1", "solver": "AUTO"}, {"test_size": "NaN"}, {}),
        ({"name": "Ridge"}, {}, {}),
        ({"name": "knn", "p": "2.0", "n_neighbors": "+5"}, {}, {}),
        ({"name": "svr", "gamma": "auto", "C": "1e999"}, {}, {}),
        ({"name": "lasso", "a": "1_b=2"}, {}, {}),
        ({"name": "lasso", "b": "2", "a": "1"}, {}, {}),
        ({"name": "linear_regression"}, {}, {}),
        *(({"name": "ridge", "alpha": "1.0"}, {}, {}) for _ in range(4)),
        *(({"alpha": "1.0", "name": "ridge"}, {}, {}) for _ in range(4)),
    ]
    overrides = [
        None,
        [],
        [None, "x", "=1"],
        ["a=1,2", "b=x=y,,z", "a=3,3,4"],
        ["a="],
        [f"{c}=0,1,2,3,4" for c in "abcdef"],
    ]
    tags = [None, [], [None], ["", None], ["a", None, "a"]]
    return [
        {
            "config_id": 100 - n,
            "experiment": None if n == 5 else "main" if n % 6 else "main ",
            "submitted_at": at(n // 3),
            **dict(zip(("model_cfg", "data_cfg", "training_cfg"), row)),
            "tags": tags[n % len(tags)],
            "overrides": overrides[n] if n < len(overrides) else None,
        }
        for n, row in enumerate(sections)
    ]


def runs() -> Rows:
    scores = [0.9, 0.9, 0.85, nan, inf, None, -3.0, 0.8, 0.7, 0.0, -0.0, 0.95]
    # A chain of depth 19, a self-reference, a cycle with a descendant, an orphan and a parent with many children.
    parent_ids = {n: n + 1 for n in range(19)} | {
        20: 20,
        21: 22,
        22: 23,
        23: 21,
        24: 23,
        25: 999,
    }
    parent_ids |= dict.fromkeys(range(30, 50), 26)
    rows = []
    for n in range(60):
        metrics = {
            "r2_score": scores[n % 12],
            "rmse": [2.5, 3.4, nan, 4.5, 3.4][n % 5],
            "train_r2": [0.96, 0.95, nan][n % 3],
        }
        metrics |= (
            {
                "mae": 2.0,
                "mape": 15.0,
                "inference_time_seconds": [0.0, 0.5, -1.0, inf, 2.0][n % 5],
            }
            if n % 4
            else {}
        )
        model_type = [
            "random_forest",
            "ridge",
            "random_forest",
            "Ridge",
            None,
            "knn",
            "random_forest",
        ][n % 7]
        rows.append(
            {
                "run_id": n,
                "experiment": (
                    "main" if n < 45 else "main " if n < 57 else f"lonely {n}"
                ),
                "run_name": [None, "a", "A", "a"][n % 4],
                "parent_run_id": parent_ids.get(n),
                "status": (
                    "FAILED" if n % 11 == 4 else "RUNNING" if n == 30 else "FINISHED"
                ),
                "start_time": at(n // 8 * 10) - timedelta(days=30 * (n == 0)),
                "end_time": at(100.001) if n % 9 else None,
                "params": (
                    None
                    if n == 13
                    else {
                        "model_type": model_type,
                        "test_size": ["100", "0.2", "100"][n % 3],
                    }
                ),
                "metrics": None if n in (17, 58) else metrics,
                "tags": (
                    None
                    if n == 6
                    else {
                        "environment": "development",
                        "note": 'say "größe"\n',
                        "empty": None,
                    }
                ),
                "artifact_uri": None if n == 11 else f"artifacts/{n}",
            }
        )
    return rows


def metric_points() -> Rows:
    points = [
        *((1, "loss", step, 1 / (step + 1), 50 - step) for step in range(20)),
        *((2, "rmse", 3, value, 5) for value in (1.0, nan, None, inf)),
        (3, "rmse", None, 2.0, 9),
        (3, "rmse", 0, 7.0, 8),
        (3, "RMSE", -1, None, 1),
        (17, "loss", 1, 1.0, 1),
        *((999, "loss", 1, 1.0, 1) for _ in range(8)),
    ]
    return [
        dict(
            zip(
                ("run_id", "metric", "step", "metric_value", "logged_at"),
                (*row[:4], at(row[4])),
            )
        )
        for row in points
    ]


def predictions() -> Rows:
    rows = [
        (run_id, 3 * n - 20, 1.0 + n, n - 2.5)
        for run_id in (1, 3, 5)
        for n in range(30)
    ]
    rows += [(7, 3 * n - 20, 1.0 + n, n - 2.5 + 1e-5) for n in range(30)] + [
        (9, 1, 8.0, 4.5),
        (9, 500, 1.0, 1.0),
    ]
    rows += [
        (2, 1, 0.1, 0.1),
        (2, 4, 0.1, 0.1),
        (4, 1, 0.0, 1.0),
        (4, 4, 2.0, 5.0),
        (6, 1, None, 1.0),
        (6, 4, 1.0, nan),
    ]
    rows += [
        (10, 700, 5.0, 1e150),
        (11, 1, 1.0, inf),
        (13, 900, 3.0, -5.0),
        (999, 1, 3.0, 2.0),
    ]
    return [
        dict(zip(("run_id", "tract_id", "actual", "predicted"), row))
        for row in rows + rows[::3]
    ]


def model_versions() -> Rows:
    stages = ["None", "Staging", "Production", "Production", "Archived"]
    return [
        {
            "model_name": name,
            "version_no": 2 * n,
            "stage": stages[n % 5],
            "run_id": [11, None, 999][n % 3],
            "created_at": at(-n),
        }
        for name, n_versions in {
            "main": 12,
            "Main": 4,
            "other": 1,
            "untouched": 4,
            "more": 1,
        }.items()
        for n in range(n_versions)
    ]


def stage_requests() -> Rows:
    rng = random.Random(2)
    rows = [
        {
            "request_id": n,
            "model_name": rng.choice(["main", "main", "Main", "other", "unknown"]),
            "version_no": rng.choice([0, 0, 2, 4, 6, 7, 10]),
            "stage": rng.choice(
                [
                    "Staging",
                    "Production",
                    "Production",
                    "None",
                    "Archived",
                    "production",
                    None,
                ]
            ),
            "archive_existing": rng.choice([True, False, False, None]),
            "requested_at": at(rng.randint(0, 8)),
        }
        for n in range(60)
    ]
    return rows + rows[::4]


def job_history() -> Rows:
    def make_stage(
        name: str | None, status: str, seconds: float | None
    ) -> dict[str, Any]:
        return {
            "stage_name": name,
            "status": status,
            "duration_seconds": seconds,
            "metrics": {"n": seconds},
            "error_message": name,
        }

    stage_lists = [
        None,
        [],
        [None, make_stage("load", "success", 0.0)],
        [
            make_stage("load", "success", 1.5),
            make_stage(None, "failed", nan),
            make_stage("load", "failed", None),
            make_stage("fit", "running", inf),
        ],
    ]
    return [
        {
            "save_id": n,
            "job_name": "nightly" if n < 130 else f"nightly_{n % 4}",
            "run_key": f"run {n % 110}",
            "saved_at": at(n * 7 % 50),
            "start_time": at(0.000_01),
            "duration_seconds": [0.0, None, nan, 2.5, 4.0][n % 5],
            "status": ["success", "failed", "running"][n % 3],
            "stages": stage_lists[n % 4],
        }
        for n in range(138)
    ]


def make_event(
    event_type: str,
    minutes: float,
    task_id: str = "train",
    try_number: int | None = 1,
    run: str = "r1",
    **overrides: Any,
) -> str:
    context = {
        "dag_id": "sweep",
        "run_id": run,
        "task_id": task_id,
        "try_number": try_number,
        "duration": overrides.pop("duration", 2),
    }
    context_key = "dag_context" if event_type.startswith("dag") else "task_context"
    return json.dumps(
        {
            "event_type": event_type,
            "timestamp": at(minutes).isoformat(),
            context_key: context,
        }
        | overrides
    )


def task_events() -> Rows:
    start_event = make_event("task_started", 0)
    bodies = [
        *(
            None,
            "",
            "null",
            "[]",
            "{}",
            start_event[:-1],
            f"{start_event} x",
            f"[{start_event}]",
            start_event.replace('"', "'"),
        ),
        *(
            make_event("task_started", 0, timestamp=timestamp)
            for timestamp in ("2025-13-40T25:00:00", "2025-03-09", None, 5)
        ),
        make_event("TASK_STARTED", 0),
        make_event("task_started", 0, try_number=None),
        make_event("dag_started", 0, dag_context="lost"),
        *(
            start_event,
            start_event,
            json.dumps(json.loads(start_event), indent=2, sort_keys=True),
        ),
        make_event("task_started", 1.5),
        *(
            make_event(event_type, 45, error={"type": "b"})
            for event_type in ("task_success", "task_retry", "task_failed")
        ),
        *(
            make_event("task_retry", minutes, try_number=2, error={"type": "B"})
            for minutes in (60, 61)
        ),
        make_event("task_success", 61, try_number=2, duration="3", error="none"),
        make_event("task_started", 59.99, "hung"),
        make_event("task_started", 60, "busy"),
        make_event("task_success", 120, "orphan", run="r2"),
        *(
            make_event("dag_started", 5),
            make_event("dag_started", -5),
            make_event("dag_success", 500),
            make_event("dag_failed", 500),
        ),
        *(
            make_event("dag_failed", 1, run="r3"),
            make_event("dag_success", 2, run="r3"),
        ),
    ]
    return [
        {"delivery_id": n, "received_at": at(n), "body": body}
        for n, body in enumerate(bodies)
    ]


def report_files() -> Rows:
    bodies_by_kind = {
        "results": [
            None,
            "",
            "run_name,r2_score\n",
            'run_name,model,r2_score,test_r2,rmse\r\nx,"a, ""b""",0.1,,2\r\n\r\n'
            "x,,0.2,.5,nan\nshort,line\nx,c|d,0,5e-1,1\n",
            "mae,run_name\n1,only\n",
        ],
        "metrics": [
            '{"a": 1, "b": "2.5", "c": true, "d": null, "e": {"f": 1}, "A": 1e-7, "a": 2.5}',
            '{"a": 1',
            "[1]",
            "{}",
            None,
        ],
        "steps": [
            "step\tR2\r\n0\t1\r\n\r\n0\t2e1\n-1\t3\n4\tnan\n5\t6\t7\n8",
            "Step\tr2\n0\t1",
            "step\ta\tb\n0\t1",
            None,
        ],
        "notification": [
            '{"notification_type": "pipeline_complete", "timestamp": "2025-03-09T02:30:00", "best_model": "ridge",'
            ' "pipeline": {"name": "größe", "run_id": 7, "duration_seconds": 3}, "metrics": {"r2_score": "0.9"}}',
            '{"notification_type": "pipeline_error", "timestamp": "soon", "pipeline": "lost", "error": {"type": "E"},'
            ' "best_model": {"name": "x"}}',
            '{"best_model": {"name": "x", "r2_score": 0.5}, "error": {"type": "E"}, "pipeline": {"run_id": "r"},'
            ' "notification_type": "experiment_summary"}',
            '{"notification_type": "experiment_summary", "best_model": "x"}',
            '{"notification_type": "other"}',
            '{"notification_type": "pipeline_error"}}',
        ],
        "health": [
            '{"services": []}',
            '{"services": [{"status": "degraded"}, {"status": "Healthy"}, null, 5, {"status": "healthy"}]}',
            '{"services": [{"status": "unhealthy"}, {"status": "degraded"}]}',
            '{"services": {"status": "healthy"}}',
            '{"services": null}',
            '{"services": [',
        ],
    }
    reports = [
        (kind, body) for kind, bodies in bodies_by_kind.items() for body in bodies
    ]
    path_templates = [
        "e/r/{}",
        "e/r/same",
        "e/R/é/{}",
        "e/{}",
        "e/../{}",
        "e//{}",
        "e/r/{}/",
    ]
    return [
        {
            "report_id": n,
            "kind": kind,
            "file_path": path_templates[n % 7].format(n),
            "modified_at": at(n % 2),
            "body": body,
        }
        for n, (kind, body) in enumerate(reports)
    ]


def write_tables(output_dir: Path, empty: bool = False) -> str:
    factories = [
        tracts,
        source_files,
        configs,
        runs,
        metric_points,
        predictions,
        model_versions,
        stage_requests,
    ]
    tables = {
        factory.__name__: [] if empty else factory()
        for factory in (*factories, job_history, task_events, report_files)
    }
    for name, rows in (tables | {"model_catalog": catalog_rows()}).items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
