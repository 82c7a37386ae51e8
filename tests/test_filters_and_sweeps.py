import math
import operator
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array

from fitledger.configs.sweeps import (
    COUNT_COLUMNS,
    canonical_settings,
    compare_sweeps,
    surplus_settings,
)
from fitledger.sources.schemas import load
from fitledger.tracking.filters import (
    FilterError,
    matches,
    parse_filter,
    search_by_text,
)
from tests.support import settings, make_table_df

COMPARISON_OPERATORS = {
    "=": "eq",
    "!=": "ne",
    "<": "lt",
    "<=": "le",
    ">": "gt",
    ">=": "ge",
}
# Each filter is a list of (field, operator, value) comparisons.
FILTER_CASES = [
    [],
    [("metrics.r2_score", ">", 0.85)],
    [("metrics.rmse", "<", 3.0)],
    [("metrics.r2_score", ">", 0.8), ("metrics.rmse", "<", 3.5)],
    [("metrics.r2_score", "!=", 0)],
    [("params.model_type", "=", "random_forest")],
    [("params.n_estimators", ">=", "100")],
    [("tags.author", "!=", "data_scientist")],
    [("attributes.status", "=", "FINISHED")],
    [("attributes.start_time", ">", 1747699200000)],
    [("attributes.end_time", "!=", 0), ("attributes.parent_run_id", "<=", 25.5)],
    [
        ("tags.environment", "=", "development"),
        ("metrics.r2_score", ">", 0.85),
        ("attributes.status", "=", "FINISHED"),
    ],
]


def holds(run, field, op, value):
    scope, _, key = field.partition(".")
    actual = run[key] if scope == "attributes" else dict(run[scope] or ()).get(key)
    if isinstance(actual, datetime):
        actual = (actual - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    is_comparable = isinstance(actual, str) or (
        actual is not None and math.isfinite(actual)
    )
    return is_comparable and getattr(operator, COMPARISON_OPERATORS[op])(actual, value)


@pytest.mark.parametrize("tables_fixture", ["medium_dir", "awkward_dir"])
def test_filters_match_python_reference(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    filters = [
        "\n  aNd ".join(f"{field} {op}{value!r}" for field, op, value in case)
        for case in FILTER_CASES
    ]
    actual = (
        search_by_text(load(spark, data_dir, "runs"), filters)
        .select("search_no", "run_id")
        .collect()
    )
    pairs = product(
        enumerate(FILTER_CASES, 1),
        pq.read_table(f"{data_dir}/runs.parquet").to_pylist(),
    )
    expected = [
        (search_no, run["run_id"])
        for (search_no, case), run in pairs
        if all(holds(run, *c) for c in case)
    ]
    assert (
        sorted(actual) == sorted(expected)
        and len({search_no for search_no, _ in expected}) > 8
    )


def test_timestamps_and_ids_compare_as_exact_integers(spark):
    runs = [
        {
            "run_id": 2**62 + n,
            "end_time": (
                None
                if n == 3
                else datetime(1970, 1, 1) + timedelta(microseconds=micros)
            ),
        }
        for n, micros in enumerate((-1, 999, 1000, 0, 1999, 2000))
    ]
    bounds = {
        "attributes.end_time": ("1", "1.5", "-1", "1e30", "-1e30"),
        "attributes.run_id": (str(2**62 + 1), "1e19"),
    }
    cases = [
        (field, op, bound)
        for field in bounds
        for bound in bounds[field]
        for op in COMPARISON_OPERATORS
    ]
    match_flags = array(*(matches(" ".join(case)) for case in cases))
    for run, row in zip(
        runs,
        make_table_df(spark, "runs", runs).select(match_flags).collect(),
        strict=True,
    ):
        assert list(map(bool, row[0])) == [
            holds(run, field, op, Fraction(bound)) for field, op, bound in cases
        ]


def test_parse_filter_preserves_quoted_keys_and_values():
    text = """ tags.`a b`='it''s AND more'and params."x=y">=100 AND metrics.val.loss<'-.5e1' AND tags.größe = '' """
    assert parse_filter(text) == [
        ("tags", "a b", "=", "it's AND more"),
        ("params", "x=y", ">=", "100"),
        ("metrics", "val.loss", "<", "-.5e1"),
        ("tags", "größe", "=", ""),
    ]


@pytest.mark.parametrize(
    "marked",
    [
        *(
            "|r2 > 1",
            "|metric.r2 > 1",
            "metrics.|> 1",
            "metrics.r2 |~ 1",
            "metrics.r2 >|",
        ),
        *(
            "metrics.r2 =|= 1",
            "metrics.r2 > |nan",
            "metrics.r2 > |'high'",
            "tags.a = |'open",
            "tags.a = |b",
        ),
        *(
            "attributes.|statuses = 'x'",
            "metrics.a > 1 |OR metrics.b > 1",
            "metrics.a > 1 AND|",
            "metrics.a > 1.2|.3",
        ),
    ],
)
def test_malformed_filter_reports_error_position(marked):
    with pytest.raises(FilterError, match=f"position {marked.index('|')},"):
        search_by_text(None, [marked.replace("|", "")])


def test_search_pushes_down_status_and_time_filters_and_limits_per_experiment(
    spark, small_dir, awkward_dir
):
    text = "attributes.status = 'FINISHED' AND attributes.start_time > 1747699200000"
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = (
            search_by_text(load(spark, small_dir, "runs"), [text], limit=3)
            ._jdf.queryExecution()
            .toString()
        )
    assert (
        "EqualTo(status,FINISHED)" in plan
        and "GreaterThanOrEqual(start_time,2025-05-20T00:00:00.001)" in plan
    )
    top_df = search_by_text(
        load(spark, awkward_dir, "runs"),
        [""],
        ["main", "main "],
        "rmse",
        ascending=True,
        limit=2,
    )
    assert sorted(top_df.select("run_id", "rank_no").collect()) == [
        (0, 1),
        (5, 2),
        (45, 1),
        (50, 2),
    ]


def test_sweep_counts_match_multiset_difference_and_intersection(spark, medium_dir):
    configs_df = load(spark, medium_dir, "configs")
    a = configs_df.filter("config_id % 3 > 0")
    b = configs_df.filter("config_id % 2 = 0")
    diff_rows = compare_sweeps(a, b).collect()
    a = a.select(canonical_settings())
    b = b.select(canonical_settings())
    for column, expected_df in zip(
        COUNT_COLUMNS, (a.intersectAll(b), a.exceptAll(b), b.exceptAll(a))
    ):
        expected = Counter(tuple(row.settings) for row in expected_df.collect())
        assert (
            Counter({tuple(row.settings): row[column] for row in diff_rows})
            == expected
            != Counter()
        )


def test_compare_sweeps_detects_duplicates_and_extra_null_settings(spark):
    def make_sweep_df(*configs):
        return make_table_df(
            spark,
            "configs",
            [{"config_id": n, **config} for n, config in enumerate(configs)],
        )

    ridge = {"model_cfg": {"name": "ridge", "alpha": None}}
    reordered = {"model_cfg": {"alpha": None, "name": "ridge"}}
    other = {"experiment": "other", "data_cfg": {"name": "ridge"}}
    a = make_sweep_df(ridge, {}, other, other, other | {"training_cfg": {"seed": None}})
    diff_df = compare_sweeps(
        a, make_sweep_df(reordered, {"data_cfg": {}}, other), ["experiment"]
    )
    assert sorted(diff_df.drop("settings").collect()) == [
        *[(0, None, 1, 0, 0, True), (1, None, 1, 0, 0, True)],
        *[(2, "other", 1, 1, 0, False), (4, "other", 0, 1, 0, False)],
    ]
    surplus = (
        surplus_settings(diff_df)
        .select("first_config_id", "setting", "value")
        .collect()
    )
    assert sorted(surplus) == [
        (2, "data.name", "ridge"),
        (4, "data.name", "ridge"),
        (4, "training.seed", None),
    ]
