"""Every query with a reference SQL statement must match DuckDB's result for that statement."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import fitledger
from fitledger.queries import all_queries
from tests import awkward
from tests.support import force_large_data_plans, assert_same_rows, run_sql

STATEMENTS = {
    path.stem: path.read_text()
    for path in sorted(Path(fitledger.__file__).parent.glob("*/sql/*.sql"))
}


def run_all(spark, data_dir) -> dict[str, Future]:
    """Run the queries concurrently, since query planning dominates the runtime on small tables."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: all_queries()[name](spark, data_dir).toArrow(), name
            )
            for name in STATEMENTS
        }


@pytest.fixture(scope="module")
def on_generated_tables(spark, small_dir):
    return run_all(spark, small_dir)


@pytest.fixture(scope="module")
def on_edge_cases(spark, awkward_dir):
    with force_large_data_plans(spark, rows_per_task=3):
        return run_all(spark, awkward_dir)


def check(results, name, data_dir):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert len(expected)
    assert_same_rows(results[name].result(), expected)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "prediction_errors",
            "knn_uniform",
            "stream_task_events",
            "stream_latest_metrics",
            "export_run_documents",
        ),
        *(
            "stream_daily_digests",
            "stream_hung_task_alerts",
            "compare_sweeps",
            "search_by_filter_string",
        ),
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).count() == 0


def test_dataset_profile_handles_empty_table(spark, empty_dir):
    profile = all_queries()["dataset_profile"](spark, empty_dir).collect()
    assert [(row.n_rows, row.total_missing, row.mean_value) for row in profile] == [
        (0, 0, None)
    ] * 14


@pytest.mark.parametrize(
    "other", [[1.0], [1.0, 2.000001], [1.0, None], [1.0, 2.0, 2.0], [1, 2]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table({"x": other}))
