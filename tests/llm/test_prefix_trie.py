"""Prefix trie tests. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from fitledger.llm import prefix_trie, queries
from fitledger.llm.prefix_trie import ShardBoundaries, build_trie
from fitledger.llm.queries import trie_report
from fitledger.session import create_local_df
from tests.llm.corpora import collect_sorted, generate_text, with_clashing_columns
from tests.support import force_large_data_plans


def reference_prefix_report(conversations):
    """Build the expected report by enumerating every prefix, given a mapping from ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node, ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        return ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, *stats

    return collect_sorted(build_row(node, ids) for node, ids in ids_by_prefix.items())


def make_turns_df(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    df = create_local_df(
        spark, records, "conv_id long, turn int, role string, text string"
    ).coalesce(2)
    return with_clashing_columns(df).selectExpr(
        "*", "1 AS path", "2 AS depth", "3 AS shard"
    )


def make_conversation_dfs(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_turns_df(spark, rows), make_turns_df(
        spark, [(conv_id, None, None, None) for conv_id in conversations]
    )


@pytest.fixture(scope="module")
def chats():
    """Generate conversations from a few distinct turns so that many share prefixes. A third are identical."""
    rng = random.Random(7)
    turns = [
        ("user", "hi"),
        ("user", "größe 😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    ids = rng.sample(range(-500, 100_000), 600)
    return {
        conv_id: turns[:3] if n % 3 == 0 else rng.choices(turns, k=rng.randrange(7))
        for n, conv_id in enumerate(ids)
    }


@pytest.mark.parametrize(
    "broadcast_bytes", [2**28, 12_000], ids=["whole splitters", "cut splitters"]
)
def test_sharded_trie_matches_reference(spark, chats, monkeypatch, broadcast_bytes):
    boundaries, original_of = [], ShardBoundaries.of
    monkeypatch.setattr(prefix_trie, "SAMPLES_PER_SHARD", 12)
    monkeypatch.setattr(
        ShardBoundaries,
        "of",
        lambda splitters: boundaries.append(original_of(splitters)) or boundaries[-1],
    )
    with force_large_data_plans(spark, 20, broadcast_bytes):
        actual = trie_report(*make_conversation_dfs(spark, chats)).collect()
    assert collect_sorted(actual) == reference_prefix_report(chats)
    path_counts = Counter(path for path, _ in boundaries[0].splitters)
    assert path_counts.total() > 40 and max(path_counts.values()) > 10
    assert sum(map(len, path_counts)) <= broadcast_bytes / 8 and (
        max(map(len, path_counts)) > 80
    ) == (broadcast_bytes == 2**28)


@pytest.mark.parametrize("segment_turns", [1, 3])
def test_segmented_conversations_produce_same_trie(
    spark, chats, monkeypatch, segment_turns
):
    prompt = ("user", "hi")
    response = ("assistant", "größe")
    reordered = {
        -1001: [prompt] * 3 + [response] * 3 + [prompt] * 4,
        -1002: [response] * 3 + [prompt] * 7,
    }
    branching = {
        200_000 + n: [prompt] * (7 * n) + [response] * (n % 4) for n in range(12)
    }
    conversations = (
        chats
        | reordered
        | branching
        | dict.fromkeys(range(300_000, 300_020), [prompt] * 30)
    )
    max_path_lengths = []
    finish_shards = prefix_trie._finish_shards

    def finish_shards_spy(paths_df, boundaries):
        max_path_lengths.append(paths_df.selectExpr("max(length(path))").first()[0])
        return finish_shards(paths_df, boundaries)

    monkeypatch.setattr(prefix_trie, "_finish_shards", finish_shards_spy)
    monkeypatch.setattr(
        queries, "build_trie", partial(build_trie, segment_turns=segment_turns)
    )
    actual = trie_report(*make_conversation_dfs(spark, conversations)).collect()
    assert collect_sorted(actual) == reference_prefix_report(conversations)
    assert (
        max_path_lengths == [(segment_turns + 2) * prefix_trie.STEP_DTYPE.itemsize] * 3
    )


def test_each_conversation_ends_at_node_with_matching_prefix(spark, chats):
    terminal_rows = build_trie(*make_conversation_dfs(spark, chats)).ends.collect()
    node_by_conv_id = {conv_id: row for row in terminal_rows for conv_id in row.ended}
    assert (
        sorted(node_by_conv_id) == sorted(chats)
        and max(len(row.ended) for row in terminal_rows) < len(chats) / 3
    )
    for conv_id, node in node_by_conv_id.items():
        assert chats[node.conv_id][: node.depth] == chats[conv_id]


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        *[
            (1, 5, "user", "b"),
            (1, None, None, None),
            (2, -1, "", ""),
            (2, 0, "user", "b"),
            (2, 0, "user", "b"),
        ],
        *[
            (3, 0, "user", long_text),
            (4, 0, "user", long_text),
            (5, 0, "user", long_text + "!"),
            (None, 0, "user", "lost"),
        ],
        *((6, turn, "user", "again") for turn in range(300)),
    ]
    expected = {
        1: [("", ""), ("user", "b")],
        2: [("", ""), ("user", "b"), ("user", "b")],
        **{
            3: [("user", long_text)],
            4: [("user", long_text)],
            5: [("user", long_text + "!")],
            6: [("user", "again")] * 300,
        },
    }
    assert collect_sorted(
        trie_report(make_turns_df(spark, rows)).collect()
    ) == reference_prefix_report(expected)


def test_turn_order_ties_are_broken_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    nodes_df = build_trie(make_turns_df(spark, rows)).nodes
    assert sorted(nodes_df.select("depth", "n_convs", "n_ends").collect()) == [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 2),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert trie_report(make_turns_df(spark, [])).count() == 0
