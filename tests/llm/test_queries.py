"""Compare the built-in queries with plain Python reference implementations on the generated tables."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from fitledger.llm import queries
from fitledger.llm.frames import SHUFFLE_CLEANUP_KEY
from fitledger.session import run_concurrently

QUERIES = (
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.archived_pages,
    queries.similar_embeddings,
    queries.near_duplicates,
)


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return dict(
        zip(
            QUERIES,
            run_concurrently(
                spark, lambda query: query(spark, small_dir).collect(), QUERIES
            ),
        )
    )


def read_values_by_id(data_dir, table_name, id_col, value_col):
    return dict(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=[id_col, value_col]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def words(small_dir):
    texts = read_values_by_id(small_dir, "documents", "doc_id", "text")
    return {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }


def test_concurrent_queries_leave_session_config_unchanged(spark, results):
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == spark.newSession().conf.get(
        SHUFFLE_CLEANUP_KEY
    )


def test_benchmark_leaks_finds_documents_containing_benchmark_items(results, small_dir):
    def normalize(texts):
        return {
            key: f" {' '.join(re.findall(r'[^\W_]+', (text or '').casefold()))} "
            for key, text in texts.items()
        }

    docs = normalize(read_values_by_id(small_dir, "documents", "doc_id", "text"))
    items = normalize(read_values_by_id(small_dir, "benchmark", "item_id", "text"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert expected and sorted(
        row[:2] for row in results[queries.benchmark_leaks]
    ) == sorted(expected)


def test_language_model_counts_match_training_split(results, words):
    tokens = {doc_id: [*doc_words, "end"] for doc_id, doc_words in words.items()}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    rows = results[queries.language_model_scores]
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        token_counts = np.array([counts[token] for token in tokens[row.doc_id]])
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, total)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 1) / (total + len(counts) + 1)).sum()
        )
        assert -math.inf < row.score < 0


def test_revisit_records_reference_last_page_with_same_payload(results, small_dir):
    payloads = {
        key: (html or "").encode()
        for key, html in read_values_by_id(
            small_dir, "pages", "page_id", "html"
        ).items()
    }
    last_page_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}

    def build_record(page_id, payload):
        type_and_ref = (
            ("response", None)
            if last_page_ids[payload] == page_id
            else ("revisit", last_page_ids[payload])
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    expected = sorted(map(build_record, payloads, payloads.values()))
    assert sorted(row[:5] for row in results[queries.archived_pages]) == expected


def test_nearest_neighbour_recall_is_at_least_90_percent(results, small_dir):
    vectors = read_values_by_id(small_dir, "embeddings", "vec_id", "embedding")
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % 50 == 0
        for _, vec_id in sorted(
            (-unit_vectors[query_id] @ unit_vectors[vec_id], vec_id)
            for vec_id in unit_vectors.keys() - {query_id}
        )[:5]
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in results[queries.similar_embeddings]
    }
    assert len(actual) == len(ground_truth) and len(
        actual.keys() & ground_truth
    ) >= 0.9 * len(ground_truth)
    assert actual == pytest.approx(
        {
            (query_id, vec_id): unit_vectors[query_id] @ unit_vectors[vec_id]
            for query_id, vec_id in actual
        },
        abs=1e-12,
    )


def test_near_duplicates_match_all_pairs_comparison(results, words):
    def compute_simhash(doc_words):
        starts = range(max(len(doc_words) - 2, bool(doc_words)))
        hashes = np.array(
            [
                xxh64_intdigest(b" ".join(doc_words[start : start + 3]), 42)
                for start in starts
            ],
            np.uint64,
        )
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    fingerprints = {
        doc_id: compute_simhash(doc_words) for doc_id, doc_words in words.items()
    }
    neighbours = {
        a: [
            b
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ]
        for a in fingerprints
    }
    cluster_ids, prev_cluster_ids = {doc_id: doc_id for doc_id in fingerprints}, None
    while cluster_ids != prev_cluster_ids:
        cluster_ids, prev_cluster_ids = {
            a: min(cluster_ids[b] for b in neighbours[a]) for a in fingerprints
        }, cluster_ids
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", cluster_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert sorted(map(tuple, results[queries.near_duplicates])) == expected
