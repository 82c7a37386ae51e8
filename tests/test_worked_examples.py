"""Test analytics queries against hand-computed expected rows."""

from datetime import datetime
from fitledger.configs.reuse import build_resume_plan
from fitledger.models.catalog import catalog_frame
from fitledger.monitoring.history import stage_statistics
from tests.support import make_table_df


def day(day_of_month):
    return datetime(2025, 3, day_of_month)


def test_config_reuses_latest_finished_run_with_matching_params(spark):
    ridge_cfg = {"name": "ridge"}
    requested_configs = [
        ("e", ridge_cfg),
        ("e", ridge_cfg | {"alpha": "1.0", "note": "x"}),
        ("e", ridge_cfg | {"alpha": "1"}),
    ]
    requested_configs += [(None, ridge_cfg), ("e", {"name": "Ridge"})]
    configs = [
        {"config_id": n, "experiment": name, "model_cfg": cfg}
        for n, (name, cfg) in enumerate(requested_configs)
    ]
    runs = [
        {
            "run_id": n,
            "experiment": "e",
            "status": status,
            "start_time": day(d),
            "params": {"model_type": "ridge"},
        }
        for n, status, d in [
            (10, "FINISHED", 1),
            (12, "FINISHED", 2),
            (11, "FINISHED", 2),
            (13, "FAILED", 3),
        ]
    ]
    plan_df = build_resume_plan(
        make_table_df(spark, "configs", configs),
        make_table_df(spark, "runs", runs),
        catalog_frame(spark),
    )
    assert sorted(plan_df.collect()) == [
        (0, "reuse", 11),
        (1, "reuse", 11),
        (2, "train", None),
        (3, "train", None),
        (4, "unknown_model", None),
    ]


def test_stage_statistics_use_only_latest_snapshot_per_run(spark):
    def make_snapshot(save_id, run_key, *stages):
        stage_records = [
            dict(zip(("stage_name", "status", "duration_seconds"), stage))
            for stage in stages
        ]
        return {
            "save_id": save_id,
            "job_name": "j",
            "run_key": run_key,
            "saved_at": day(1),
            "stages": stage_records,
        }

    snapshots = [
        make_snapshot(1, "a", ("load", "success", 100.0)),
        make_snapshot(
            2,
            "a",
            ("load", "success", 1.0),
            ("load", "failed", 0.0),
            (None, "success", 50.0),
        ),
        make_snapshot(
            3,
            "b",
            ("train", "success", 3.0),
            ("train", "running", float("nan")),
            ("test", "failed", None),
        ),
    ]
    assert sorted(
        stage_statistics(make_table_df(spark, "job_history", snapshots)).collect()
    ) == [
        ("j", "load", 2, 1, 1, 1.0, 0.5, 1.0, 0.25),
        ("j", "test", 1, 0, 1, 0.0, None, None, 0.0),
        ("j", "train", 2, 1, 0, 3.0, 3.0, 3.0, 0.75),
    ]
