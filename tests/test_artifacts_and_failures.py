import hashlib
import json
from datetime import datetime
from pathlib import Path

import pytest

from fitledger.functions.documents import with_parsed_json
from fitledger.monitoring.monitor import JobMonitor
from fitledger.monitoring.notifications import write_failure_reports
from fitledger.sources.report_files import parse_health_checks, parse_metrics
from fitledger.sources.stored import Table
from fitledger.tracking.artifacts import ArtifactStore
from fitledger.tracking.rankings import compare_params, param_table
from fitledger.tracking.run_log import Run, RunLog
from tests.support import index_by_key, make_table_df


def make_report_files_df(spark, kind, bodies):
    rows = [
        {"report_id": n, "kind": kind, "body": body} for n, body in enumerate(bodies)
    ]
    return make_table_df(spark, "report_files", rows)


def test_files_folders_and_documents_are_attached_and_replaced(spark, tmp_path):
    store = ArtifactStore(RunLog(spark, f"{tmp_path}/tracking"))
    run = Run("homes", "first")
    store.log.record(run)
    (nested_dir := tmp_path / "the plots" / "deep").mkdir(parents=True)
    (nested_dir / "a b%20.bin").write_bytes(b"\xff\r\n")
    (nested_dir.parent / "empty.txt").touch()
    (nested_dir.parent / "_meta").mkdir()
    for name in (hidden_files := ("__init__.py", ".env", "_meta/x.json")):
        (nested_dir.parent / name).write_text(name)
    store.attach_files(run.run_id, str(nested_dir.parent), under="plots")
    store.attach_files(run.run_id, str(nested_dir / "a b%20.bin"))
    for depth in (3, 4):
        store.attach_document(run.run_id, "config.json", {"depth": depth})

    artifacts = index_by_key(store.listing(run.run_id), "artifact_path")
    assert [artifacts.pop(f"plots/{name}")["n_bytes"] for name in hidden_files] == list(
        map(len, hidden_files)
    )
    assert artifacts.keys() == {
        "plots/deep/a b%20.bin",
        "plots/empty.txt",
        "a b%20.bin",
        "config.json",
    }
    assert artifacts["a b%20.bin"]["checksum"] == hashlib.md5(b"\xff\r\n").hexdigest()
    assert store.read(run.run_id, "plots/empty.txt") == b""
    assert json.loads(store.read(run.run_id, "config.json")) == {"depth": 4}
    with pytest.raises(LookupError, match="no run 5"):
        store.attach_document(5, "config.json", {})
    with pytest.raises(ValueError, match="relative"):
        store.attach_document(run.run_id, "../config.json", {})


def test_import_matches_files_to_runs_and_keeps_latest_version(spark, tmp_path):
    files = [
        ("e/r/a/b", 2, "new"),
        ("e/r/a/b", 1, "older"),
        ("e/R/c", 1, ""),
        ("e/r", 1, "x"),
        ("e/./c", 1, "x"),
    ]
    rows = [
        {
            "report_id": n,
            "file_path": path,
            "modified_at": datetime(2025, 3, day),
            "body": body,
        }
        for n, (path, day, body) in enumerate([*files, ("e/r/d", 1, None)])
    ]
    store = ArtifactStore(RunLog(spark, str(tmp_path)))
    store.import_files(make_table_df(spark, "report_files", rows))
    artifacts = store.listing().select("run_name", "artifact_path", "n_bytes").collect()
    assert sorted(artifacts) == [("R", "c", 0), ("r", "a/b", 3)]
    assert [row.report_id for row in sorted(store.rejected.read().collect())] == [
        3,
        4,
        5,
    ]
    assert store.log.read().filter("artifact_uri IS NOT NULL").count() == 2


def test_param_comparison_infers_param_names(spark):
    params_and_scores = [
        ({"alpha": "1", "same": "x"}, 0.5),
        ({"alpha": "1.0", "same": "x", "a.b": "2"}, 0.9),
        ({"z": "1"}, None),
    ]
    rows = [
        {
            "run_id": n,
            "experiment": "e",
            "params": params,
            "metrics": {"r2_score": score},
        }
        for n, (params, score) in enumerate(params_and_scores)
    ]
    runs_df = make_table_df(spark, "runs", rows)
    assert sorted(compare_params(runs_df, limit=2).drop("experiment").collect()) == [
        *[
            (0, "a.b", 2, None, True),
            (0, "alpha", 2, "1", True),
            (0, "same", 2, "x", False),
        ],
        *[
            (1, "a.b", 1, "2", True),
            (1, "alpha", 1, "1.0", True),
            (1, "same", 1, "x", False),
        ],
    ]
    assert param_table(runs_df, "e", limit=2).columns[-3:] == [
        "param_a.b",
        "param_alpha",
        "param_same",
    ]


def test_failure_reports_include_error_details_verbatim(spark, tmp_path):
    traceback = 'File "x"\n  ```größe```\n'
    context = {"model": "a|b\nc", "rows": 7}
    failure = {
        "notification_type": "pipeline_error",
        "pipeline": {"name": "refit", "run_id": 5},
        "context": context,
    }
    bodies = [
        json.dumps(failure | {"error": {"message": "no\nrows", "traceback": text}})
        for text in (traceback, "")
    ]
    other_bodies = [json.dumps({"notification_type": "pipeline_complete"}), "{"]
    reports_df = write_failure_reports(
        make_report_files_df(spark, "notification", bodies + other_bodies),
        str(tmp_path),
    )
    full_report, no_traceback_report = sorted(reports_df.collect())
    assert full_report[1:7] == ("refit", None, None, None, "no\nrows", traceback)
    assert all(
        part in rendered
        for rendered in full_report[-2:]
        for part in ("refit", "no\nrows", "model", "a|b\nc", "rows")
    )
    assert (
        f"Traceback:\n{traceback}" in full_report.plain_text
        and f"# Traceback\n\n````\n{traceback}\n````" in full_report.markdown
    )
    assert (
        "Traceback" not in no_traceback_report.plain_text + no_traceback_report.markdown
    )
    assert [
        row.report_id for row in Table(spark, f"{tmp_path}/quarantine").read().collect()
    ] == [3]


def test_failed_job_sends_traceback_in_every_format(spark, tmp_path):
    monitor = JobMonitor(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), monitor.run("refit", "1") as run, run.stage(
        "train"
    ):
        raise ZeroDivisionError("no rows")
    for fmt in ("json", "markdown", "text"):
        content = "".join(
            path.read_text()
            for path in Path(monitor.outbox).glob(f"*/format={fmt}/part-*")
        )
        assert (
            content.count("most recent call last") == 1
            and Path(__file__).name in content
        )


# Deliberately malformed JSON bodies.
MALFORMED = [
    '{"a":1}],"x":[',
    '1],"bodies":[{"a":1}',
    '{"a":1}]',
    '{"a":1},{"_seal":""}]',
    '{"a":1},{}',
    "",
    "[{}]",
]


@pytest.mark.parametrize("schema", ["map<string, double>", "a double"])
def test_bracket_injection_does_not_bypass_json_validation(spark, schema):
    assert (
        with_parsed_json(make_report_files_df(spark, "metrics", MALFORMED), schema)
        .filter("doc IS NOT NULL")
        .isEmpty()
    )


def test_allows_duplicate_keys_in_nested_objects(spark):
    metrics_df = parse_metrics(
        make_report_files_df(spark, "metrics", ['{"a":1,"n":{"k":1,"k":2},"b":2}'])
    ).rows
    assert sorted(metrics_df.select("metric", "metric_value").collect()) == [
        ("a", 1),
        ("b", 2),
    ]
    body = '{"services":[{"status":"degraded","details":{"k":1,"k":2}}]}'
    assert (
        parse_health_checks(make_report_files_df(spark, "health", [body]))
        .rows.first()
        .overall_status
        == "degraded"
    )
