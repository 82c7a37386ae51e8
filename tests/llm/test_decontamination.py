import math
import re
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fitledger.llm import decontamination
from fitledger.llm.decontamination import (
    FINGERPRINT_BITS,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from fitledger.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_retains_documents,
    documents,
    collect_sorted,
    generate_text,
)
from tests.support import force_large_data_plans

SHARED_PREFIX = "Which of the following is the größte value here?"
BENCHMARK_ITEMS = [
    (1, generate_text(1, 14)),
    (2, generate_text(2, 60)),
    *((n, f"{SHARED_PREFIX} {generate_text(n, 12)}") for n in (3, 4, 5)),
    (6, "ha " * 20),
    *[
        (1, generate_text(1, 14)),
        (None, generate_text(7, 9)),
        (8, None),
        (9, "too short"),
        (10, generate_text(2, 60)),
    ],
]
LONG_ITEM = generate_text(2, 60).split()
CONTAMINATED = [
    (1, generate_text(1, 14)),
    *(
        (
            n,
            f"{generate_text(n, n)} {generate_text(1, 14).upper().replace(' ', '!!\n')}. {generate_text(n + 50, 9)}",
        )
        for n in range(2, 14)
    ),
    (
        14,
        " ".join([generate_text(70, 33), *LONG_ITEM[:30], "changed", *LONG_ITEM[31:]]),
    ),
    (15, " ".join(LONG_ITEM[:54])),
    *[
        (
            16,
            f"{SHARED_PREFIX.upper()} {generate_text(3, 12)} and then {generate_text(7, 9)}",
        )
    ]
    * 2,
    (None, "ha " * 70),
    (906, generate_text(1, 14)),
]
CLEAN = [
    (30, f"{SHARED_PREFIX} {generate_text(80, 40)}"),
    (31, " ".join([generate_text(81, 50), *LONG_ITEM[:25], generate_text(82, 50)])),
]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower().replace("ß", "ss"))
    hashes = [42] * max(len(words) - 4, 0)
    for offset in range(5):
        hashes = [
            xxh64_intdigest(word.encode(), seed)
            for word, seed in zip(words[offset:], hashes)
        ]
    return tuple(hashes)


def brute_force_matches(rows, rule, items=BENCHMARK_ITEMS):
    """Yield the best match per document and item by comparing the item with every sliding window of its length."""
    distinct_items = {shingles(text) for _, text in items} - {()}
    doc_freq = Counter(shingle for item in distinct_items for shingle in set(item))

    def compute_tf_idf(shingle_hashes):
        idf = {
            shingle: round(
                16 * (math.log((len(distinct_items) + 1) / (doc_freq[shingle] + 1)) + 1)
            )
            for shingle in shingle_hashes
        }
        return {
            shingle: count * idf[shingle]
            for shingle, count in Counter(shingle_hashes).items()
        }

    @cache
    def hash_to_signs(shingle):
        seed = xxh64_intdigest(shingle.to_bytes(8, "little"), 42)
        hashes = [
            xxh64_intdigest(n.to_bytes(4, "little"), seed)
            for n in range(1, rule.fingerprints + 1)
        ]
        return (
            np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        ) * 2.0 - 1

    def compute_simhash(weights):
        return (
            sum(weight * hash_to_signs(shingle) for shingle, weight in weights.items())
            > 0
        )

    for doc_id, text in set(rows):
        for item_id, item_shingles in {
            (item_id, shingles(item_text))
            for item_id, item_text in items
            if shingles(item_text)
        }:
            doc_shingles, item_vector, matches = (
                shingles(text),
                compute_tf_idf(item_shingles),
                [],
            )
            for start in range(
                max(
                    len(doc_shingles) - len(item_shingles) + 1,
                    min(len(doc_shingles), 1),
                )
            ):
                window_vector = compute_tf_idf(
                    doc_shingles[start : start + len(item_shingles)]
                )
                dot_product = sum(
                    weight * item_vector.get(shingle, 0)
                    for shingle, weight in window_vector.items()
                )
                cosine = round(
                    dot_product
                    / math.hypot(*window_vector.values())
                    / math.hypot(*item_vector.values()),
                    9,
                )
                if cosine >= rule.min_similarity:
                    distance = (
                        (compute_simhash(window_vector) != compute_simhash(item_vector))
                        .sum(axis=1)
                        .min()
                    )
                    matches += [(-cosine, start, distance)] * int(
                        distance <= rule.radius
                    )
            for cosine, start, distance in sorted(matches)[:1]:
                yield doc_id, item_id, start, len(item_shingles) + 4, distance, -cosine


@pytest.fixture(scope="module")
def items(spark):
    return create_local_df(
        spark,
        [{"item_id": n, "text": text} for n, text in BENCHMARK_ITEMS],
        "item_id long, text string",
    )


@pytest.mark.parametrize(
    ("rule", "broadcast_bytes"), [(MatchRule(), 2**28), (MatchRule(5, 0.3, 23, 8), 0)]
)
def test_matches_equal_brute_force_with_and_without_broadcasts(
    spark, items, rule, broadcast_bytes
):
    with force_large_data_plans(
        spark, rows_per_task=1000, broadcast_bytes=broadcast_bytes
    ):
        matches = find_contamination(
            documents(spark, CONTAMINATED + CLEAN), items, rule=rule
        ).collect()
    rounded_matches = collect_sorted(
        (*row[:-1], round(row.similarity, 9)) for row in matches
    )
    assert rounded_matches == collect_sorted(
        brute_force_matches(CONTAMINATED + CLEAN, rule)
    )


@pytest.mark.parametrize(("min_similarity", "fewest_words"), [(0.8, 34), (0.6, 19)])
def test_detects_edited_items_that_meet_similarity_threshold(
    spark, min_similarity, fewest_words
):
    # Synthetic data: each document contains a benchmark item with its middle word replaced.
    original_items = [
        (n, generate_text(200 + n, fewest_words + n % 4)) for n in range(30)
    ]
    edited_rows = []
    for n, text in original_items:
        words = text.split()
        words[len(words) // 2] = "changed"
        edited_rows.append(
            (
                n,
                " ".join(
                    [generate_text(300 + n, 3), *words, generate_text(400 + n, 3)]
                ),
            )
        )
    rule = MatchRule(min_similarity=min_similarity)
    cosine_only_matches = collect_sorted(
        brute_force_matches(
            edited_rows, replace(rule, radius=FINGERPRINT_BITS), original_items
        )
    )
    assert len(cosine_only_matches) == len(edited_rows)

    benchmark = documents(spark, original_items).withColumnRenamed("doc_id", "item_id")
    docs = documents(spark, edited_rows + CLEAN)
    matches = find_contamination(docs, benchmark, rule=rule).collect()
    assert (
        collect_sorted((*row[:-1], round(row.similarity, 9)) for row in matches)
        == cosine_only_matches
    )
    assert_retains_documents(drop_contaminated(docs, benchmark, rule=rule), CLEAN)


def test_candidate_count_scales_linearly_with_input_size(spark, monkeypatch):
    counts = []

    def count_and_stop(candidates, *_):
        counts.append(candidates.count())
        raise InterruptedError

    monkeypatch.setattr(decontamination, "_verify", count_and_stop)
    for n_items in (20, 80):
        item_rows = [(n, generate_text(500 + n, 20)) for n in range(n_items)]
        docs = documents(
            spark,
            [
                (n, f"{generate_text(n, 8)} {text} {generate_text(1000 + n, 8)}")
                for n, text in item_rows
            ],
        )
        with pytest.raises(InterruptedError):
            find_contamination(
                docs, documents(spark, item_rows).withColumnRenamed("doc_id", "item_id")
            )
    assert counts[0] >= 20 and 3.5 < counts[1] / counts[0] < 4.5


def test_drops_only_contaminated_rows(spark, items):
    trailing_match_row = (40, f"{generate_text(40, 30_000)} {generate_text(2, 60)}")
    docs = documents(
        spark, [*CONTAMINATED, trailing_match_row, *CLEAN, *EDGE_CASE_ROWS]
    )
    assert_retains_documents(drop_contaminated(docs, items), CLEAN + EDGE_CASE_ROWS)


def test_empty_benchmark_returns_no_matches(spark, items):
    assert find_contamination(documents(spark, CONTAMINATED), items.limit(0)).isEmpty()
