"""Test that every training job logs its runs before fitting and keeps one record per run regardless of outcome."""

import pytest

from fitledger.models.catalog import ModelSpec
from fitledger.plans import configured, releases, selection, sweeps, training
from fitledger.plans import workspace as workspace_module
from fitledger.plans.workspace import Workspace
from fitledger.sources.schemas import load
from fitledger.tracking.registry import ModelRegistry
from fitledger.tracking.run_log import RunLog

RIDGE = ModelSpec.of("ridge", alpha=2.0)


def basic(workspace, table, path):
    training.train_and_record(workspace, path, RIDGE)


def from_configuration(workspace, table, path):
    configured.train_configured(
        workspace.spark, workspace.folder, path, None, ["model=ridge", "model.alpha=2"]
    )


def sweep(workspace, table, path):
    sweeps.parallel_sweep(workspace, table, [RIDGE])


def tracked_sweep(workspace, table, path):
    sweeps.tracked_sweep(workspace, table, [RIDGE])


def comparison(workspace, table, path):
    sweeps.compare_models(workspace, table, {"line": RIDGE})


def folds(workspace, table, path):
    selection.cross_validate_tracked(workspace, table, [RIDGE])


def grid(workspace, table, path):
    selection.grid_search(workspace, table, "ridge", {"alpha": (1, 2, 3)})


def release(workspace, table, path):
    registry = ModelRegistry(workspace.spark, f"{workspace.folder}/registry")
    releases.train_versions(workspace, registry, "homes", table, [RIDGE])


@pytest.mark.parametrize(
    ("job", "fitting", "param"),
    [
        (basic, (training, "fit"), ("alpha", "2.0")),
        (from_configuration, (configured, "fit"), ("alpha", "2.0")),
        (sweep, (workspace_module, "fit"), ("n_models", "1")),
        (tracked_sweep, (workspace_module, "fit"), ("alpha", "2.0")),
        (comparison, (workspace_module, "fit"), ("alpha", "2.0")),
        (folds, (selection, "cross_validate"), ("alpha", "2.0")),
        (grid, (selection, "cross_validate"), ("n_combinations", "3")),
        (release, (workspace_module, "fit"), ("alpha", "2.0")),
    ],
)
def test_run_status_is_running_then_killed_then_finished_after_restart(
    spark, small_dir, tmp_path, monkeypatch, job, fitting, param
):
    job_args = (
        Workspace(spark, str(tmp_path)),
        load(spark, small_dir, "tracts"),
        f"{small_dir}/tracts.parquet",
    )
    snapshots = []

    def snapshot_run():
        (run,) = (
            RunLog(spark, f"{tmp_path}/tracking")
            .read()
            .filter("parent_run_id IS NULL")
            .collect()
        )
        snapshots.append(run)

    def snapshot_and_interrupt(*_):
        snapshot_run()
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(*fitting, snapshot_and_interrupt)
        job(*job_args)
    snapshot_run()
    job(*job_args)
    snapshot_run()

    assert [(run.status, run.end_time is None) for run in snapshots] == [
        ("RUNNING", True),
        ("KILLED", False),
        ("FINISHED", False),
    ]
    assert len({run.run_id for run in snapshots}) == 1 and all(
        param in run.params.items() for run in snapshots
    )
    assert snapshots[-1].metrics and "error" not in snapshots[-1].tags
