import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.operators.profile import DataQualityError
from fitledger.plans import configured, queries, releases, selection, sweeps, training
from fitledger.plans import workspace as workspace_module
from fitledger.plans.workspace import Workspace
from fitledger.sources.formats import write_table
from fitledger.sources.schemas import load
from fitledger.tracking.registry import ModelRegistry
from fitledger.tracking.reruns import compare_records
from fitledger.tracking.run_log import RunLog
from fitledger.tracking.summaries import child_rollup
from tests.support import (
    predict_linear,
    index_by_key,
    split_into_folds,
    is_test_row,
    brute_force_knn_predict,
    r2,
    fit_ridge_coefficients,
    split_in_memory,
    make_table_df,
)

SMALL_SWEEP = [
    ModelSpec.of("ridge", alpha=1.0),
    ModelSpec.of("decision_tree", max_depth=3),
    ModelSpec.of("knn"),
    ModelSpec.of("random_forest", max_features=0),
]


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture(scope="module")
def tracts(spark, small_dir):
    return load(spark, small_dir, "tracts")


@pytest.fixture
def fitted(monkeypatch):
    """Record the model type of every fit call made by a workspace."""
    model_types = []
    original_fit = workspace_module.fit

    def fit_spy(spec, *args):
        model_types.append(spec.model_type)
        return original_fit(spec, *args)

    monkeypatch.setattr(workspace_module, "fit", fit_spy)
    return model_types


def stop(*_):
    raise InterruptedError


def ridge_fold_scores(train, alpha, n_folds=5):
    folds = split_into_folds(train, n_folds)
    return np.array(
        [
            r2(
                held_out.y,
                predict_linear(fit_ridge_coefficients(fold_train, alpha), held_out.x),
            )
            for fold_train, held_out in folds
        ]
    )


def test_forest_job_resumes_after_interruption_and_records_one_run(
    workspace, medium_dir, monkeypatch
):
    data_path, (train, test) = f"{medium_dir}/tracts.parquet", split_in_memory(
        medium_dir
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "evaluate", stop)
        training.train_and_record(workspace, data_path)
    monkeypatch.setattr(training, "fit", stop)
    with monkeypatch.context() as patch:
        patch.setattr(RunLog, "record", stop)
        result = training.train_and_record(workspace, data_path).first()
    assert training.train_and_record(workspace, data_path).first() == result

    assert (result.train_size, result.test_size, result.n_samples) == (
        len(train.y),
        len(test.y),
        len(train.y) + len(test.y),
    )
    assert result.n_quarantined == workspace.table("quarantine").read().count() > 0
    assert result.target_std == pytest.approx(np.append(train.y, test.y).std(ddof=1))
    assert 0.83 < result.r2_score == pytest.approx(1 - result.rmse**2 / test.y.var())
    (run,) = workspace.runs.read().collect()
    assert (
        run.metrics
        == json.loads(Path(workspace.folder, "metrics.json").read_text())["metrics"]
    )
    with pytest.raises(InterruptedError):
        training.train_and_record(workspace, data_path)


def test_forest_job_raises_without_valid_rows(workspace, tracts):
    write_table(tracts.where("medv IS NULL"), f"{workspace.folder}/unvalued.parquet")
    with pytest.raises(DataQualityError, match="empty"):
        training.train_and_record(workspace, f"{workspace.folder}/unvalued.parquet")


def test_feature_importances(spark, medium_dir):
    rows = index_by_key(queries.forest_command_line_job(spark, medium_dir), "feature")
    assert {rows["rm"]["rank_no"], rows["lstat"]["rank_no"]} == {1, 2} and rows["b"][
        "importance"
    ] < 0.03
    assert sum(row["importance"] for row in rows.values()) == pytest.approx(1)
    assert sum(row["is_top5"] for row in rows.values()) == 5


def test_baseline_trains_only_on_valid_files(spark, workspace):
    values = np.random.default_rng(2).random((2, 60, 14)).round(3)
    bodies = [
        "\n" + "\n".join(" ".join(map(str, record)) for record in file)
        for file in values
    ] + ["1 2 3", None]
    files_df = make_table_df(
        spark,
        "source_files",
        [
            {"file_id": n, "layout": "plain", "body": body}
            for n, body in enumerate(bodies)
        ],
    )
    result = training.train_baseline_from_files(workspace, files_df).first()

    is_test = np.array(
        [is_test_row(f"{n}:{line + 2}") for n in (0, 1) for line in range(60)]
    )
    records = values.reshape(-1, 14)
    rows = Block(np.arange(120), records[:, :-1], records[:, -1])
    expected = r2(
        rows.y[is_test],
        predict_linear(fit_ridge_coefficients(rows.take(~is_test)), rows.x[is_test]),
    )
    assert result[:5] == pytest.approx(
        (2, 2, (~is_test).sum(), is_test.sum(), expected)
    )
    rejected_df = (
        workspace.table("gate")
        .read()
        .where("NOT passed")
        .select("file_id", "failed_rule")
    )
    assert sorted(rejected_df.collect()) == [(2, "feature_count"), (3, "empty")]
    assert (
        training.train_baseline_from_files(workspace, files_df.where("file_id != 1"))
        .first()
        .files_passed
        == 1
    )


def test_monitored_runs_record_failed_stage(spark, small_dir):
    train, test = split_in_memory(small_dir)
    rows = sorted(queries.monitored_training_job(spark, small_dir).collect())
    assert [
        (row.run_no, row.stage_name, row.stage_status, row.run_status) for row in rows
    ] == [
        (1, "load", "success", "failed"),
        (1, "validate", "failed", "failed"),
        *(
            (2, stage, "success", "success")
            for stage in ("load", "validate", "train", "evaluate")
        ),
    ]
    score = r2(test.y, predict_linear(fit_ridge_coefficients(train), test.x))
    assert [row.metric_value for row in rows[2:]] == pytest.approx(
        [len(train.y) + len(test.y), 0, len(train.y), score]
    )
    assert rows[1].metric_value > 0 and [row for row in rows if row.error_message] == [
        rows[1]
    ]


def test_linear_preset_cross_validates_on_training_rows(spark, small_dir):
    train, test = split_in_memory(small_dir)
    result = queries.configured_training_job(spark, small_dir).first()
    fold_scores = ridge_fold_scores(train, 1.0)
    assert (result.cv_r2_mean, result.cv_r2_std) == pytest.approx(
        (fold_scores.mean(), fold_scores.std())
    )
    assert result.r2_score == pytest.approx(
        r2(test.y, predict_linear(fit_ridge_coefficients(train, 1.0), test.x))
    )


def test_multirun_numbers_jobs_and_falls_back_to_default_data(
    spark, small_dir, tmp_path
):
    overrides = [
        "model=ridge",
        "model.alpha=0.1,10",
        "training.cross_validation=true,false",
    ]
    rows = sorted(
        configured.train_multirun(
            spark, str(tmp_path), f"{small_dir}/tracts.parquet", None, overrides
        ).collect()
    )
    low_alpha_r2, high_alpha_r2 = (
        ridge_fold_scores(split_in_memory(small_dir)[0], alpha).mean()
        for alpha in (0.1, 10)
    )
    assert [row.cv_r2_mean for row in rows] == pytest.approx(
        [low_alpha_r2, None, high_alpha_r2, None]
    )
    assert rows[0].r2_score == rows[1].r2_score != rows[2].r2_score
    assert json.loads((tmp_path / "3/params.json").read_text())["model.alpha"] == "10.0"
    assert (
        Workspace(spark, f"{tmp_path}/3").models.load("ridge").spec.params["alpha"]
        == 10
    )


def test_configured_run_applies_csv_options_and_run_names(spark, tmp_path):
    records = np.random.default_rng(8).random((90, 14)).round(4)
    (tmp_path / "data.csv").mkdir()
    for name, part in zip("ab", np.split(records, 2)):
        lines = [
            "A made-up delivery; see below.",
            "",
            "header",
            *(";".join(map(str, record)) for record in part),
        ]
        (tmp_path / "data.csv" / name).write_text("\n".join(lines))
    overrides = [
        f"data.raw_path={tmp_path}/data.csv",
        "data.separator=;",
        "data.header=2",
        "model=ridge",
    ]
    for name_overrides in (
        ["training.experiment_name=layouts", "training.run_name=first"],
        [],
    ):
        result = configured.train_configured(
            spark, f"{tmp_path}/out", "none.csv", None, [*overrides, *name_overrides]
        ).first()
    runs = index_by_key(
        Workspace(spark, f"{tmp_path}/out").runs.read(), "experiment", "run_name"
    )
    assert runs.keys() == {("layouts", "first"), ("valuation", "ridge")}
    assert (
        dict(runs["layouts", "first"]["params"])["n_rows"] == "90"
        and result.top_features == []
    )
    rows = Block(np.arange(90), records[:, :-1], records[:, -1])
    is_test = np.vectorize(is_test_row)(range(1, 91))
    expected = predict_linear(
        fit_ridge_coefficients(rows.take(~is_test), 1.0), rows.x[is_test]
    )
    assert result.r2_score == pytest.approx(r2(rows.y[is_test], expected))


def test_releases_promote_and_roll_back(spark, small_dir, tracts):
    train, test = split_in_memory(small_dir)
    predictions_pdf = queries.model_release_job(spark, small_dir).toPandas()
    row_counts = (
        predictions_pdf.groupby(["release_no", "stage", "version_no"]).size().to_dict()
    )
    expected_releases = [
        (1, "Production", 1),
        (1, "Staging", 2),
        (2, "Production", 2),
        (3, "Production", 1),
    ]
    assert row_counts == dict.fromkeys(expected_releases, tracts.count())
    assert (
        predictions_pdf.groupby(["version_no", "tract_id"])
        .predicted.nunique(dropna=False)
        .max()
        == 1
    )
    rollback_predictions = (
        predictions_pdf[predictions_pdf.release_no == 3]
        .set_index("tract_id")
        .predicted[test.ids]
    )
    assert rollback_predictions.to_numpy() == pytest.approx(
        predict_linear(fit_ridge_coefficients(train, 1.0), test.x)
    )


def test_registry_raises_for_empty_stage_or_unknown_version(workspace):
    registry = ModelRegistry(workspace.spark, f"{workspace.folder}/registry")
    assert [registry.register("homes", run_id) for run_id in (7, 8, 7)] == [1, 2, 1]
    with pytest.raises(LookupError, match="no version in the stage 'Production'"):
        releases.load_released_model(registry, workspace.runs, "homes", "Production")
    with pytest.raises(LookupError, match="no version 3"):
        registry.move("homes", 3, "Production")


def test_sweep_continues_after_failure_and_retries_only_failed_model(
    workspace, tracts, fitted
):
    first_results = index_by_key(
        sweeps.parallel_sweep(workspace, tracts, SMALL_SWEEP), "rank_no"
    )
    assert (
        first_results[None]["status"] == "FAILED"
        and "max_features" in first_results[None]["error"]
        and len(first_results) == 4
    )
    assert (
        index_by_key(sweeps.parallel_sweep(workspace, tracts, SMALL_SWEEP), "rank_no")
        == first_results
    )
    assert fitted[4:] == ["random_forest"] and workspace.runs.read().count() == 1
    assert workspace.models.load("best").spec.run_name == first_results[1]["run_name"]
    assert (
        f"| 1 | {first_results[1]['run_name']} |"
        in Path(workspace.folder, "report.md").read_text()
    )


def test_sweep_does_not_resume_when_input_changes(workspace, tracts):
    specs = [SMALL_SWEEP[0], SMALL_SWEEP[-1]]
    results = [
        sweeps.parallel_sweep(workspace, df, specs)
        for df in (tracts.where("tract_id < 200"), tracts)
    ]
    subset_test_size, full_test_size = (
        index_by_key(result, "rank_no")[1]["test_size"] for result in results
    )
    assert subset_test_size < full_test_size and workspace.runs.read().count() == 2


def test_new_execution_appends_runs_and_restart_is_idempotent(
    workspace, tracts, monkeypatch
):
    specs = {"line": SMALL_SWEEP[0]}
    original_record = RunLog.record

    def record_then_interrupt(*args):
        original_record(*args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunLog, "record", record_then_interrupt)
        sweeps.compare_models(workspace, tracts, specs)
    sweeps.compare_models(workspace, tracts, specs)
    assert workspace.runs.read().count() == 1
    sweeps.compare_models(workspace, tracts.where("tract_id > 50"), specs)
    assert {"train_size", "rmse"} <= {
        row.entry for row in compare_records(workspace.runs.read()).collect()
    }


def test_tracked_sweep_does_not_record_duplicate_runs(
    workspace, tracts, small_dir, fitted
):
    train, test = split_in_memory(small_dir)
    for _ in range(2):
        rows = index_by_key(
            sweeps.tracked_sweep(workspace, tracts, SMALL_SWEEP), "run_name", "tract_id"
        )
    assert len(rows) == 3 * len(test.y) and fitted[4:] == ["random_forest"]
    errors = [rows["ridge_alpha=1.0", key]["error"] for key in test.ids]
    assert errors == pytest.approx(
        test.y - predict_linear(fit_ridge_coefficients(train, 1.0), test.x), abs=1e-8
    )
    assert (
        sorted(run.status for run in workspace.runs.read().collect())
        == ["FAILED"] + ["FINISHED"] * 3
    )
    latest_revision_dir = max(
        Path(workspace.folder, "results_summary").glob("revision=*")
    )
    summary = pd.concat(map(pd.read_csv, sorted(latest_revision_dir.glob("*.csv"))))
    assert len(summary) == 3 and summary.r2_score.is_monotonic_decreasing


def test_folds_are_recorded_as_nested_runs(workspace, tracts, small_dir):
    expected = ridge_fold_scores(split_in_memory(small_dir)[0], 1.0)
    scores_df = selection.cross_validate_tracked(workspace, tracts, SMALL_SWEEP[:1])
    assert [row.r2_score for row in sorted(scores_df.collect())] == pytest.approx(
        expected
    )
    (rollup,) = child_rollup(workspace.runs.read()).collect()
    (parent,) = workspace.runs.read().where("parent_run_id IS NULL").collect()
    assert parent.metrics == pytest.approx(
        {"cv_r2_mean": rollup.mean_r2, "cv_r2_std": expected.std()}
    )


def test_grid_search_evaluates_only_best_model_on_test_set(
    workspace, tracts, small_dir
):
    train, test = split_in_memory(small_dir)
    rows = index_by_key(
        selection.grid_search(
            workspace, tracts, "decision_tree", {"max_depth": (1, 3, 40, 50)}, 4
        ),
        "rank_no",
    )
    assert [rows[rank]["test_r2"] is None for rank in sorted(rows)] == [
        False,
        True,
        True,
        True,
    ]
    rank_by_depth = {
        dict(row["params"])["max_depth"]: rank for rank, row in rows.items()
    }
    assert rank_by_depth["50"] == rank_by_depth["40"] + 1
    predictions = index_by_key(
        workspace.models.load("grid_search_decision_tree").transform(tracts), "tract_id"
    )
    assert rows[1]["test_r2"] == pytest.approx(
        r2(test.y, [predictions[key]["predicted"] for key in test.ids])
    )
    assert rows[1]["train_size"] == len(train.y)
    assert (
        workspace.table("fold_scores").read().count() == 16
        and workspace.runs.read().count() == 1
    )


def test_knn_grid_search_matches_brute_force(spark, small_dir):
    train, test = split_in_memory(small_dir)
    rows = sorted(
        queries.grid_search_knn(spark, small_dir).collect(),
        key=lambda row: -row.mean_r2,
    )
    for row in rows:
        scores = [
            r2(held_out.y, brute_force_knn_predict(fold_train, held_out.x, *row[:2]))
            for fold_train, held_out in split_into_folds(train, 5)
        ]
        assert (row.mean_r2, row.std_r2) == pytest.approx(
            (np.mean(scores), np.std(scores))
        )
    assert [row.rank_no for row in rows] == list(range(1, 7))
    assert rows[0].test_r2 == pytest.approx(
        r2(test.y, brute_force_knn_predict(train, test.x, *rows[0][:2]))
    )


def test_grid_search_raises_without_training_rows(workspace, tracts):
    with pytest.raises(DataQualityError, match="no training rows"):
        selection.grid_search(
            workspace, tracts.where("tract_id < 0"), "knn", {"n_neighbors": (1, 2)}
        )


def test_best_stored_model_scores_every_row(spark, small_dir, tracts):
    train, test = split_in_memory(small_dir)
    rows = index_by_key(queries.score_with_best_model(spark, small_dir), "tract_id")
    assert len(rows) == tracts.count() and {
        row["model_type"] for row in rows.values()
    } == {"ridge"}
    assert [rows[key]["predicted"] for key in test.ids] == pytest.approx(
        predict_linear(fit_ridge_coefficients(train, 1.0), test.x)
    )
    assert (
        len(train.y) + len(test.y)
        < sum(row["predicted"] is not None for row in rows.values())
        < len(rows)
    )


def test_scoring_raises_without_finished_run(workspace, tracts):
    with pytest.raises(LookupError, match="no finished run"):
        selection.score_with_best(
            workspace.runs, "valuation", tracts, f"{workspace.folder}/out"
        )
