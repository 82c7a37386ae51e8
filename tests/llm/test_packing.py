import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitledger.llm import queries
from fitledger.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins_by_dot_product,
    pack_examples,
)
from fitledger.llm.tokenizer import ByteBpe
from fitledger.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_sorted, generate_text

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　'!1é漢😀", "  ", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    reference_tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def sequences(segments):
    by_sequence = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in by_sequence[segment.sequence_id]
        )
        by_sequence[segment.sequence_id].append(segment)
    return by_sequence


def test_token_ids_match_tokenizers_library(vocabulary, ids_of):
    tokenizer = ByteBpe(vocabulary)

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_ids_match(texts):
        assert [
            ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))
        ] == list(map(ids_of, texts))

    assert_ids_match()


def test_dot_product_packing_pairs_complementary_items():
    """Packing by token count alone would place the two items with many loss tokens first, leaving each bin half empty."""
    demands = np.array([(5, 1, 4), (5, 1, 4), (5, 1, 1), (5, 1, 1), (2, 1, 0)]).T
    assert list(pack_bins_by_dot_product(demands, np.array([10, 2, 5]))) == [
        [0, 2],
        [1, 3],
        [4],
    ]


def test_each_bin_selects_item_with_largest_dot_product():
    demands = np.random.default_rng(1).integers(1, [900, 2, 500], (80, 3))
    capacity = np.array([1000, 4, 600])
    unassigned, scale = set(range(80)), demands.mean(axis=0) / capacity**3
    for items in pack_bins_by_dot_product(demands.T, capacity):
        free_capacity = capacity
        for item in items:
            candidates = [
                other for other in unassigned if (demands[other] <= free_capacity).all()
            ]
            assert item == max(
                candidates,
                key=lambda other: sum(demands[other] * free_capacity * scale),
            )
            unassigned, free_capacity = (
                unassigned - {item},
                free_capacity - demands[item],
            )
        assert not any((demands[other] <= free_capacity).all() for other in unassigned)
    assert not unassigned


def test_checksums_match_for_special_tokens_and_long_whitespace_runs(spark, ids_of):
    rows = list(
        enumerate(["a <|endoftext|> b", f"a{' ' * 2_000_000}b c", "\n" * 2_000_000])
    )
    segments_df = queries.pack_documents(documents(spark, rows)).select(
        "doc_id", "start", "doc_tokens", "ids_crc32"
    )
    tokens = [(n, np.array([*ids_of(text), 1], "<u4")) for n, text in rows]
    expected = [
        (n, start, len(ids), zlib.crc32(ids[start:][:2048]))
        for n, ids in tokens
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(segments_df.collect()) == expected and list(tokens[0][1]) == [
        64,
        220,
        50256,
        275,
        1,
    ]


def test_every_token_is_packed_once_with_little_padding(spark, ids_of):
    rows = [*((n, generate_text(n, n * 7 % 900)) for n in range(300)), *EDGE_CASE_ROWS]
    segments = queries.pack_documents(documents(spark, rows)).collect()
    tokens = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    expected = [
        (n, start, len(ids), ids[start : start + 2048])
        for n, ids in tokens
        for start in range(0, len(ids), 2048)
    ]
    assert collect_sorted(
        (row.doc_id, row.start, row.doc_tokens, unpack_token_ids(row.ids))
        for row in segments
    ) == collect_sorted(expected)
    sequence_lengths = [
        sum(segment.length for segment in sequence)
        for sequence in sequences(segments).values()
    ]
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.98 * 2048


def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, vocabulary, ids_of
):
    # Synthetic chat turns.
    rows = [
        {
            "doc_id": n,
            "ask": generate_text(n, n % 45) or None,
            "text": generate_text(-n, n * 3 % 17),
        }
        for n in range(200)
    ]
    examples_df = create_local_df(
        spark, rows, "doc_id long, ask string, text string"
    ).coalesce(1)
    packed_df = pack_examples(
        examples_df,
        ByteBpe(vocabulary),
        7,
        SequenceLimits(64, 3, 24),
        prompt_col="ask",
        pool_size=90,
    )
    segments = sorted(packed_df.collect())
    for row in rows:
        doc_segments = [
            segment for segment in segments if segment.doc_id == row["doc_id"]
        ]
        assert unpack_token_ids(b"".join(segment.ids for segment in doc_segments)) == [
            *ids_of(row["ask"]),
            *ids_of(row["text"]),
            7,
        ]
        assert (
            sum(segment.loss_tokens for segment in doc_segments)
            == len(ids_of(row["text"])) + 1
        )
    by_sequence = sequences(segments)
    for sequence in assemble_sequences(packed_df, 64, pad_id=9).collect():
        ids = unpack_token_ids(
            b"".join(segment.ids for segment in by_sequence.pop(sequence.sequence_id))
        )
        assert unpack_token_ids(sequence.ids) == ids + [9] * (64 - len(ids))
        assert (
            len(sequence.segment_lengths) <= 3
            and sum(sequence.segment_loss_tokens) <= 24
        )
    assert not by_sequence
