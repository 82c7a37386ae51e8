import json

import numpy as np
import pytest

from fitledger.cli import main
from fitledger.models.store import ModelStore
from fitledger.sources.report_files import parse_metrics, read_report_files
from fitledger.sources.stored import Table
from fitledger.tracking.run_log import RunLog


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_command(command: str) -> int:
        return main(
            [
                arg.format(
                    tables=small_dir, tracts=f"{small_dir}/tracts.parquet", out=tmp_path
                )
                for arg in command.split()
            ]
        )

    return run_command


def test_forest_command_writes_loadable_artifacts(spark, run, tmp_path):
    for n_trees in (4, 3):
        assert (
            run(
                f"forest --data {{tracts}} --output {{out}} --n-estimators {n_trees} --max-depth 0 --test-size 0.3"
            )
            == 0
        )
    params = json.loads((tmp_path / "params.json").read_text())
    assert (params["n_estimators"], params["max_depth"], params["test_share"]) == (
        3,
        None,
        0.3,
    )
    assert (
        len(
            ModelStore(spark, f"{tmp_path}/models")
            .load("random_forest")
            .predictor.roots
        )
        == 3
    )
    logged = (
        parse_metrics(read_report_files(spark, str(tmp_path)))
        .rows.select("metric", "metric_value")
        .collect()
    )
    assert len(logged) == 8 and dict(logged) == json.loads(
        (tmp_path / "metrics.json").read_text()
    )


def test_invalid_input_exits_with_error_message(run, caplog):
    assert run("forest --data {out}/missing.csv --output {out}") == 1
    assert run("train --data {tracts} --output {out} model=ridge model.alpha=-1") == 1
    assert "There is no data at" in caplog.text and "model.alpha=-1" in caplog.text


def test_sweep_register_score_and_prune_end_to_end(spark, run, tmp_path):
    assert run("sweep --kind quick --data {tracts} --output {out}/job") == 0
    assert (
        run(
            "register --tracking {out}/job/tracking --registry {out}/registry --execution first"
        )
        == 0
    )
    assert (
        run(
            "apply-stages --registry {out}/registry --requests {tables}/stage_requests.parquet"
        )
        == 0
    )
    assert (
        run("score --tracking {out}/job/tracking --data {tracts} --output {out}/scores")
        == 0
    )
    score_cmd = "score-released --registry {out}/registry --tracking {out}/job/tracking --data {tracts} --output {out}/p"
    assert [
        run(score_cmd),
        run("move --registry {out}/registry --version 1"),
        run(score_cmd),
    ] == [1, 0, 0]
    assert run("compare --tracking {out}/job/tracking --top 2") == 0
    assert run("prune --tracking {out}/job/tracking --keep 1 --apply") == 0
    (retained_run,) = RunLog(spark, f"{tmp_path}/job/tracking").read().collect()
    version = Table(spark, f"{tmp_path}/registry/versions").read().first()
    assert version[:4] == ("valuation", 1, "Production", retained_run.run_id)
    assert (
        Table(spark, f"{tmp_path}/scores").read().first().model_type
        == retained_run.params["model_type"]
    )


@pytest.mark.parametrize(
    "command",
    [
        "ingest --sources {tables}/source_files.parquet --output {out} --force",
        "baseline --sources {tables}/source_files.parquet --output {out}",
        "pipeline --data {tracts} --output {out}",
        "train --multirun --data {tracts} --output {out} model=ridge,lasso",
        "cached --data {tracts} --cache {out} model=ridge",
        "monitored --data {tracts} --output {out} --run-key 1 --skip-unusable",
        "grid-search --data {tracts} --output {out} --folds 3 ridge alpha=0.1,10",
        "compare-sweeps {tables}/configs.parquet {tables}/configs.parquet --where-b config_id>3 --output {out}",
        "load-results --files {tables}/report_files.parquet --output {out}",
        "report --files {tables}/report_files.parquet --output {out} --title Results",
        "failures --files {tables}/report_files.parquet --output {out}",
        "query leaderboard --tables {tables} --output {out}/leaders.csv",
    ],
)
def test_commands_write_their_output(run, tmp_path, command):
    assert run(command) == 0 and any(tmp_path.iterdir())


def test_stream_command_writes_accepted_events(spark, run, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/task_events.parquet").write.parquet(
        f"{tmp_path}/in"
    )
    assert (
        run(
            "stream events --input {out}/in --output {out}/events --checkpoint {out}/progress"
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/events").filter("outcome = 'accepted'").count()
        > 0
    )


def test_watch_and_search_find_cross_validation_run(run, capsys, caplog):
    assert (
        run("cross-validate --data {tracts} --tracking {out} --folds 2 model=ridge")
        == 0
    )
    assert run("watch --tracking {out}") == 0 and "FINISHED" in capsys.readouterr().out
    assert (
        run("search --runs {out} --limit 1 metrics.cv_r2>0") == 0
        and "valuation" in capsys.readouterr().out
    )
    assert (
        run("search --runs {out}/nowhere metrics.cv_r2>>0") == 1
        and "position 14" in caplog.text
    )


def test_lists_queries_and_models(run, capsys):
    assert run("queries") == run("models") == 0
    assert {"leaderboard", "|", "fit_ridge"} <= set(capsys.readouterr().out.split())


def test_pipeline_trains_on_raw_file_without_key_column(run, tmp_path):
    records = np.random.default_rng(3).random((80, 14)) + 1
    np.savetxt(tmp_path / "raw.csv", records, "%9.4f")
    assert run("pipeline --data {out}/raw.csv --output {out}/job") == 0
    params = json.loads((tmp_path / "job/metrics.json").read_text())["params"]
    assert params["train_size"] + params["test_size"] == 80
