import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from fitledger.sources import queries, report_files, stored
from fitledger.sources.formats import read_table, write_table
from fitledger.sources.schemas import SCHEMAS, load
from fitledger.sources.stored import GroupedTable, KeyedTable, Table
from tests.support import index_by_key, settings


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stopped"))
            )
        )
    table.append(spark.range(3, 4))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]
    table.replace(table.read().filter("id > 1"))
    assert table.read().count() == 2 and len(table.superseded()) == 2


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in range(4):
        table.upsert(
            spark.range(version, version + 2).withColumn("version", lit(version))
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert table.superseded()


def test_grouped_upsert_fully_replaces_only_matching_groups(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path), ["run"], "id")
    table.upsert(spark.range(6).selectExpr("id % 2 AS run", "id"))
    table.upsert(spark.range(9, 10).selectExpr("id % 2 AS run", "id"))
    assert sorted(table.read().collect()) == [(0, 0), (0, 2), (0, 4), (1, 9)]


def test_all_file_formats_round_trip(spark, awkward_dir, small_dir):
    for data_dir in (awkward_dir, small_dir):
        all_formats_df = queries.read_by_extension(spark, data_dir)
        for file_format in ("csv", "parquet", "json"):
            actual = (
                all_formats_df.filter(col("file_format") == file_format)
                .drop("file_format")
                .toArrow()
            )
            expected = pq.read_table(f"{data_dir}/tracts.parquet")
            assert repr(actual.sort_by("tract_id").to_pylist()) == repr(
                expected.sort_by("tract_id").to_pylist()
            )


def test_parsers_report_rejection_reasons(spark, awkward_dir):
    def count_rejection_reasons(parser):
        return dict(
            parser(load(spark, awkward_dir, "report_files"))
            .rejected.groupBy("reason")
            .count()
            .collect()
        )

    assert count_rejection_reasons(report_files.parse_metrics) == {
        "malformed JSON": 3,
        "no step header": 3,
        "not a step and a number": 4,
    }
    assert count_rejection_reasons(report_files.parse_notifications) == {
        "malformed JSON": 1,
        "unknown notification type": 1,
    }
    assert count_rejection_reasons(report_files.parse_health_checks) == {
        "malformed JSON": 1,
        "no services array": 2,
    }


def test_report_files_are_discovered_in_directory(spark, tmp_path):
    write_text_file(
        tmp_path / "a/results_summary.csv", "run_name,r2_score\nridge,0.5\n"
    )
    write_text_file(tmp_path / "a/metrics.json", json.dumps({"rmse": math.pi}))
    write_text_file(tmp_path / "a/plots/mae.tsv", "step\tmae\n0\t2\n")
    write_text_file(tmp_path / "a/params.json", "{}")
    files_df = report_files.read_report_files(spark, str(tmp_path))
    assert files_df.dtypes == spark.createDataFrame([], SCHEMAS["report_files"]).dtypes
    assert index_by_key(files_df, "kind").keys() == {"results", "metrics", "steps"}
    metrics_df = report_files.parse_metrics(files_df).rows.select(
        "metric", "metric_value"
    )
    assert dict(metrics_df.collect()) == {"rmse": math.pi, "mae": 2}
