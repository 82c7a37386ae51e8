import re

import numpy as np
import pytest
import xxhash

from fitledger.llm import simhash
from fitledger.llm.components import connected_components
from fitledger.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_retains_documents,
    documents,
    collect_sorted,
    generate_text,
)

BASE_TEXT = generate_text(1, 3000)
ROWS = [
    *((n, generate_text(n + 10, 30)) for n in range(20)),
    *((n, BASE_TEXT) for n in range(20, 60)),
    *((n, f"{BASE_TEXT.upper()} {generate_text(n, n - 55)}") for n in range(60, 100)),
    *EDGE_CASE_ROWS,
]


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def classes(values, radius):
    """Map each value to its connected component, linking all pairs within Hamming distance ``radius``."""
    components = {value: {value} for value in values}
    for left in components:
        for right in components:
            if (
                components[left] is not components[right]
                and ((left ^ right) % 2**64).bit_count() <= radius
            ):
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    return components


def generate_clustered_hashes(n_values, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(-(2**63), 2**63, 6).repeat(n_values // 6)
    for _ in range(5):
        values ^= (rng.random(len(values)) < 0.7).astype(np.int64) << rng.integers(
            0, 64, len(values)
        )
    return np.unique(values)


@pytest.fixture(scope="module")
def expected():
    fingerprints = {text: fingerprint(text) for text in {text for _, text in ROWS}}
    components = classes(fingerprints.values(), 3)

    def get_component_id(text):
        return min(
            (
                n
                for n, other in ROWS
                if n is not None
                and fingerprints[other] in components[fingerprints[text]]
            ),
            default=None,
        )

    return [
        (doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in ROWS
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_comparison_matches_brute_force_within_tiles(radius, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCKS_AT_ONCE", 100)
    values = np.sort(np.tile(generate_clustered_hashes(180, radius), 2))
    tiles = np.arange(len(values)) // 150
    tile_ends = np.searchsorted(tiles, tiles, "right")
    actual = {
        pair
        for left, right in simhash.find_near_pairs(values, tile_ends, radius)
        for pair in zip(left, right)
    }
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    assert (
        actual
        == set(zip(*np.nonzero(np.triu(within_radius & (tiles[:, None] == tiles), 1))))
        != set()
    )


@pytest.mark.parametrize("n_buckets", [1, 1e5, 1e9])
def test_three_bit_flips_leave_at_least_one_bucket_key_unchanged(n_buckets):
    masks = np.array(simhash.key_masks(3, n_buckets))
    flipped = np.bitwise_or.reduce(
        1 << np.random.default_rng(0).integers(0, 64, (3, 5000))
    )
    assert ((flipped[:, None] & masks) == 0).any(axis=1).all()
    assert 2.0 ** int(np.bitwise_count(masks.view(np.uint64)).min()) >= n_buckets


def test_skewed_buckets_preserve_connectivity(spark):
    values = generate_clustered_hashes(600, 7).tolist()
    edges_df = simhash.hamming_links(
        create_local_df(
            spark, [{"fingerprint": v} for v in values], "fingerprint long"
        ),
        3,
        8,
    )
    expected_components = {
        value: min(members)
        for value, members in classes(values, 3).items()
        if len(members) > 1
    }
    assert dict(connected_components(edges_df).collect()) == expected_components


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(40).selectExpr(
        "id * 17 % 41 AS a", "(id + 1) * 17 % 41 AS b"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(41)
    ]


def test_near_duplicate_groups_match_brute_force(spark, expected):
    actual = simhash.near_duplicate_groups(documents(spark, ROWS)).collect()
    assert collect_sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == collect_sorted(expected)
    assert len({row.fingerprint for row in actual if row.component_id == 20}) > 5


def test_deduplication_keeps_one_row_per_group(spark, expected):
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, expected)
        if doc_id == component_id
    }
    assert_retains_documents(
        simhash.drop_near_duplicates(documents(spark, ROWS)), representatives
    )
