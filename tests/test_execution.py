"""Test query execution rather than results: physical plans, scratch storage and recovery from executor loss."""

import pickle
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD

from fitledger.models import blocks
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, Dataset
from fitledger.models.fitting import evaluate, fit
from fitledger.queries import all_queries
from fitledger.session import materialize, new_scratch_path, run_concurrently
from fitledger.sources.schemas import load
from fitledger.tracking.predictions import error_quantiles, store_errors
from fitledger.tracking.reruns import compare_predictions
from tests.support import (
    force_large_data_plans,
    make_dataset,
    brute_force_tree_predict,
    fit_all,
    predict,
    settings,
    make_table_df,
)


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        **dict.fromkeys(
            ["standardize_features", "exact_size_split", "fit_extra_trees"], 0
        ),
        **dict.fromkeys(
            [
                "experiment_summary",
                "best_per_family",
                "compare_top_runs",
                "expand_config_grids",
            ],
            1,
        ),
        **dict.fromkeys(
            ["regression_metrics", "residual_profile", "job_statistics"], 2
        ),
    }.items(),
)
def test_shuffle_counts(spark, small_dir, name, shuffles):
    plan = get_physical_plan(all_queries()[name](spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )


def test_search_runs_limits_before_shuffle_and_pushes_down_filter(spark, small_dir):
    plan = get_physical_plan(all_queries()["search_runs"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "EqualTo(status,FINISHED)" in plan and "artifact_uri" not in plan


def test_event_bodies_are_parsed_once(spark, small_dir):
    assert (
        get_physical_plan(all_queries()["task_reliability"](spark, small_dir)).count(
            "from_json"
        )
        == 1
    )


def test_run_id_filter_is_pushed_down_to_stored_errors(spark, small_dir, tmp_path):
    errors_df = store_errors(load(spark, small_dir, "predictions"), str(tmp_path))
    assert "EqualTo(run_id,1)" in get_physical_plan(errors_df.where("run_id = 1"))


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": f"file://{tmp_path}/"}):
            assert materialize(spark.range(3)).count() == 3
            assert new_scratch_path(spark, "job").startswith(f"file:{tmp_path}/")
    assert len(list(tmp_path.iterdir())) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")


@pytest.mark.parametrize(
    "name", ["errors_by_segment", "error_quantiles_approx", "compare_rerun_predictions"]
)
def test_joins_scan_predictions_once(spark, small_dir, name):
    assert (
        get_physical_plan(all_queries()[name](spark, small_dir)).count(
            "predictions.parquet"
        )
        == 1
    )


def test_large_run_triggers_adaptive_skew_join(spark):
    actuals_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS run_id", "id AS tract_id", "1d AS actual"
    )
    runs_df = make_table_df(
        spark, "runs", [{"run_id": 0, "params": {"model_type": "ridge"}}]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, skew_join_conf):
        quantiles_df = error_quantiles(
            actuals_df.selectExpr("*", "sin(tract_id) AS predicted"), runs_df
        )
        assert {row.model_type: row.n_rows for row in quantiles_df.collect()} == {
            "ridge": 10_000,
            "unknown": 20_000,
        }
    assert "skew=true" in get_physical_plan(quantiles_df)


def test_rerun_comparison_scales_partitions_with_prediction_count(spark):
    predictions_df = spark.range(2000).selectExpr(
        "id % 2 AS run_id", "id DIV 2 + id % 2 AS tract_id", "1d AS predicted"
    )
    runs_df = make_table_df(
        spark,
        "runs",
        [{"run_id": run_id, "experiment": "e", "run_name": "n"} for run_id in (0, 1)],
    )
    with force_large_data_plans(spark, rows_per_task=200):
        diff_df = compare_predictions(runs_df, predictions_df)
        assert re.findall(
            r"hashpartitioning\([^)]*tract_id#\d+L, (\d+)\)", get_physical_plan(diff_df)
        ) == ["20", "20"]
        assert diff_df.collect() == [(1, 0, 999, 1, 1, 0.0, False)]


def test_training_rows_are_not_collected_to_driver(spark, monkeypatch):
    """No action returns more than a fraction of the dataset's bytes, even when it would fit in driver memory."""
    n_rows, result_sizes = 50_000, []
    df = spark.range(n_rows).selectExpr(
        "id", "double(id % 97) AS a", "double(id % 89) AS b", "double(id % 83) AS y"
    )

    def track_result_size(action):
        def wrapper(*args):
            result_sizes.append(len(pickle.dumps(result := action(*args))))
            return result

        return wrapper

    for cls, name in [
        (RDD, "collect"),
        *((type(df), name) for name in ("collect", "toArrow", "toPandas")),
    ]:
        monkeypatch.setattr(cls, name, track_result_size(getattr(cls, name)))
    monkeypatch.delattr(type(df), "toLocalIterator")
    specs = [
        *(
            ModelSpec.of(model_type, n_estimators=2, max_depth=3)
            for model_type in ("random_forest", "extra_trees")
        ),
        ModelSpec.of("gradient_boosting", n_estimators=2, max_depth=3),
        ModelSpec.of("adaboost", n_estimators=2),
        ModelSpec.of("svr", n_landmarks=16, kernel="linear"),
        *map(ModelSpec.of, ("huber", "ridge", "knn")),
    ]
    with Dataset(df, ColumnRoles("id", ("a", "b"), "y")) as train:
        test = Dataset(df.where("id < 10"), train.columns)
        run_concurrently(
            spark, lambda spec: evaluate(fit(spec, train, specs), test), specs
        )
    assert max(result_sizes) < n_rows * 4 * 8 / 10


@pytest.fixture(scope="module")
def stepped_rows():
    x = np.random.default_rng(4).integers(0, 9, (300, 2)).astype(float)
    return Block(np.arange(300), x, np.sin(x[:, 0]) + x[:, 1])


def test_boosted_models_share_jobs_and_later_trees_need_one_fewer_pass(
    spark, stepped_rows
):
    shared_params = {"n_estimators": 4, "max_depth": 3}
    specs = [
        ModelSpec.of("gradient_boosting", learning_rate=rate, **shared_params)
        for rate in (0.1, 0.2, 0.3)
    ]
    with make_dataset(spark, stepped_rows) as train:
        fit(ModelSpec.of("decision_tree", max_depth=1), train)
        spark.sparkContext.setJobGroup("boosting", "three boosted models")
        for spec in specs:
            fit(spec, train, specs)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    n_passes, n_checkpoints = 3 + 2 + 2 + 2, 1
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
        == 1 + n_passes + n_checkpoints
    )


def test_boosting_recovers_from_cache_eviction(spark, stepped_rows, monkeypatch):
    spec = ModelSpec.of("gradient_boosting", n_estimators=6, max_depth=1)
    x = stepped_rows.x
    y = stepped_rows.y
    original_collect, evicted_rdds = RDD.collect, []

    def evict_cache_and_collect(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(cached_rdd.unpersist(True))
        return original_collect(*args)

    monkeypatch.setattr(RDD, "collect", evict_cache_and_collect)
    monkeypatch.setattr(blocks, "CHANGES_PER_CHECKPOINT", 4)
    expected = np.full(len(y), y.mean())
    for _ in range(6):
        expected += 0.1 * brute_force_tree_predict(x, y - expected, 1)
    assert predict(
        spark, fit_all(spark, [spec], stepped_rows)[spec], x
    ) == pytest.approx(expected, abs=1e-9)
    assert len(evicted_rdds) > 6
