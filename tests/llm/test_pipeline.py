import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from fitledger.llm import queries
from fitledger.llm.frames import saved
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def stage_results(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = saved(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.columns == input_columns
        results[name] = docs_df.toPandas()
    return results


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, monkeypatch):
    results = []

    def save_and_capture(df, output_dir):
        saved_df = saved(df, output_dir)
        results.append(saved_df.toPandas().set_index("doc_id"))
        return saved_df

    monkeypatch.setattr(corpus_pipeline, "saved", save_and_capture)
    packed = corpus_pipeline.run(spark, medium_dir).toPandas()
    non_toxic, deduplicated, decontaminated, redacted, _ = results
    toxic = pd.read_parquet(f"{medium_dir}/labels.parquet").set_index("doc_id").toxic
    retention_rates = [
        toxic[toxic == label].index.isin(non_toxic.index).mean() for label in (0, 1)
    ]
    assert retention_rates[0] > 0.97 and retention_rates[1] < 0.25
    assert deduplicated.text.is_unique and non_toxic.text.nunique() - 10 < len(
        deduplicated
    ) < len(non_toxic)
    benchmark_items = pd.read_parquet(
        f"{medium_dir}/benchmark.parquet"
    ).text.str.upper()
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text.upper() for item in benchmark_items)
    )
    assert is_contaminated.any() and set(decontaminated.index) == set(
        deduplicated.index[~is_contaminated]
    )
    is_changed = redacted.text != decontaminated.text[redacted.index]
    assert (
        decontaminated.text.str.contains("@").any()
        and not redacted.text.str.contains(r"\w@\w").any()
    )
    assert is_changed.mean() < 0.15
    assert (redacted.n_chars == redacted.text.str.len()).all() and set(
        packed.doc_id
    ) == set(decontaminated.index)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, rows):
    results = stage_results(spark, documents(spark, rows), small_dir)
    assert len(results["toxicity"]) == len(rows)
    assert (
        len(results["pii"])
        == (results["packing"].start == 0).sum()
        == min(len(rows), 7)
    )


@pytest.mark.parametrize("query", [queries.personal_data, queries.document_shards])
def test_sql_query_plans_contain_no_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas",
        query(spark, small_dir)._jdf.queryExecution().executedPlan().toString(),
    )


def test_shard_manifest_describes_every_document(spark, small_dir):
    texts = (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .set_index("doc_id")
        .text.str.encode("utf-8")
    )
    manifest = (
        queries.document_shards(spark, small_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[texts.index]
    )
    assert list(manifest["size"]) == list(texts.map(len) + 8)
    assert list(manifest.text_crc32) == list(texts.map(zlib.crc32))
    assert set(manifest.grown_shard[manifest.grown_shard != manifest.shard]) == {24}
