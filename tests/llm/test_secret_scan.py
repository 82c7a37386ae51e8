"""Secret scanner tests. All keys, tokens and passwords are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitledger.llm import queries
from fitledger.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_retains_documents,
    documents,
    collect_sorted,
    generate_text,
)

BASE62 = string.ascii_letters + string.digits
FAKE_API_KEY = "q7Zp2Lx9VbN4mK8sT1wR6yHd3FjC5gUa"
EMPTY_ALLOW_LIST = AllowList((), ())


def entropy(text):
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def known_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(text):
    """Return the expected secret spans, recomputing the entropy of every window from scratch."""
    pattern_spans, entropy_spans = known_pattern_spans(text), []
    for char_class in CHARACTER_CLASSES:
        for run in re.finditer(f"[{re.escape(char_class.characters)}]+", text):
            mask = ["."] * len(run[0])
            for offset in range(len(mask) - char_class.window + 1):
                if (
                    entropy(run[0][offset : offset + char_class.window])
                    >= char_class.min_bits - 1e-9
                ):
                    mask[offset : offset + char_class.window] = "#" * char_class.window
            split_mask = re.sub(
                rf"\.{{{char_class.window},}}",
                lambda gap: " " * len(gap[0]),
                "".join(mask),
            )
            segments = (
                segment
                for segment in re.finditer(r"\S+", split_mask)
                if "#" in segment[0]
            )
            entropy_spans += [
                (
                    char_class.kind,
                    run.start() + segment.start(),
                    run.start() + segment.end(),
                )
                for segment in segments
            ]

    def is_covered(index, start, end):
        has_wider_span = any(
            low <= start and end <= high and high - low > end - start
            for _, low, high in pattern_spans + entropy_spans
        )
        return has_wider_span or (start, end) in [
            span[1:] for span in pattern_spans + entropy_spans[:index]
        ]

    uncovered_spans = [
        span
        for index, span in enumerate(entropy_spans)
        if not is_covered(index, *span[1:])
    ]
    return sorted(pattern_spans + uncovered_spans, key=lambda span: span[1])


def scan_spans(texts, scanner=SecretScanner()):
    return [
        [span[:3] for span in spans]
        for spans in scanner.spans(pa.array(texts, pa.string()))
    ]


@pytest.mark.parametrize("window", [2, 20, 255])
def test_sliding_window_entropies_match_reference(window):
    text = "a" * 300 + "".join(random.Random(1).choices(BASE62, k=700)) + "ab" * 200
    starts = np.array([0, 17, 900])
    n_windows = np.array([700, 1, 129])
    expected = [
        entropy(text[start + offset :][:window])
        for start, n in zip(starts, n_windows)
        for offset in range(n)
    ]
    actual = window_entropies(
        np.frombuffer(text.encode(), np.uint8), starts, n_windows, window
    )
    assert actual == pytest.approx(expected, abs=1e-9)


FRAGMENTS = (
    *(
        "token",
        "Pass",
        "word",
        "API_KEY",
        "secret",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
    ),
    *(
        "AKIA",
        "Q7ZP2LX6VBN4MK",
        "c3f09a7e",
        "5b18d264",
        "D41F",
        FAKE_API_KEY,
        FAKE_API_KEY[:11],
        "a" * 23,
        "-",
        ".",
    ),
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join),
        max_size=6,
    )
)
def test_spans_match_brute_force_reference(texts):
    assert scan_spans(texts, SecretScanner(allow_list=EMPTY_ALLOW_LIST)) == [
        brute_force_spans(text or "") for text in texts
    ]


def test_short_assignment_value_is_skipped_and_not_rescanned():
    assert scan_spans(["token=secret: wordwordword", "secret: wordwordword"]) == [
        [],
        [("assign", 0, 20)],
    ]


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", string.ascii_uppercase + "234567", BASE62, BASE62 + "+/"],
)
def test_detects_full_span_of_random_keys_without_keyword(alphabet):
    rng = random.Random(2)
    actual = scan_spans(
        [f"größe {''.join(rng.choices(alphabet, k=32))}." for _ in range(1000)]
    )
    assert sum([span[1:] for span in spans] == [(6, 38)] for spans in actual) >= 985


def test_sliding_window_detects_key_in_low_entropy_text():
    text = "z" * 500 + FAKE_API_KEY + "z" * 500
    ((_, start, end),) = scan_spans([text])[0]
    assert entropy(text) < 1 and 490 < start <= 500 and 532 <= end < 542


def test_allow_list_suppresses_only_entropy_matches():
    false_positives = [
        "AbstractSingletonProxyFactoryBean",
        "src/main/java/org/quick-brown_fox/JumpsOverLazyDogs2",
        string.ascii_letters + string.digits + "x",
        f"sha512-{FAKE_API_KEY}",
        f"data:image/png;base64,{FAKE_API_KEY}",
        f"{FAKE_API_KEY}EXAMPLE",
        "SHA256: 9F86D081884C7D659A2FEAA0C55AD015",
    ]
    assert all(
        scan_spans(false_positives, SecretScanner(allow_list=EMPTY_ALLOW_LIST))
    ) and not any(scan_spans(false_positives))
    scanner = SecretScanner(
        allow_list=AllowList(
            digests=frozenset([hashlib.sha256(FAKE_API_KEY.encode()).hexdigest()])
        )
    )
    texts = [
        FAKE_API_KEY,
        FAKE_API_KEY[::-1],
        f"token={FAKE_API_KEY}",
        "commit 9f86d081884c7d659a2feaa0c55ad015",
    ]
    assert scan_spans(texts, scanner) == [
        [],
        [("random_base64", 0, 32)],
        [("assign", 0, 38)],
        [("hex", 7, 39)],
    ]


def test_scans_and_redacts_edge_case_rows(spark):
    blob = "".join(random.Random(3).choices(BASE62, k=300_000))
    long_text = generate_text(5, 500_000)
    rows = [
        (1, f'😀 token = "{FAKE_API_KEY}" {FAKE_API_KEY}'),
        (2, f"{long_text} {FAKE_API_KEY}"),
        (3, blob),
        (4, "token" + " " * 10**6),
    ]
    expected = [
        (1, [(2, 43), (45, 77)]),
        (2, [(len(long_text) + 1, len(long_text) + 33)]),
        (3, [(0, len(blob))]),
        (4, []),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + rows)
    actual = [
        (row.doc_id, [(span.start, span.end) for span in row.spans])
        for row in find_secrets(docs_df).collect()
    ]
    assert collect_sorted(actual) == collect_sorted(
        expected + [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    redacted = [
        (1, '😀 token = "[SECRET]" [SECRET]'),
        (2, f"{long_text} [SECRET]"),
        (3, "[SECRET]"),
        rows[3],
    ]
    assert_retains_documents(redact_secrets(docs_df), EDGE_CASE_ROWS + redacted)
    assert (
        find_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )


def test_report_matches_reference_on_generated_documents(spark, medium_dir):
    texts = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").text
    report_df = queries.secret_spans(spark, medium_dir)
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("secret_spans(")
        == 1
    )
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = known_pattern_spans(texts[row.doc_id] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(serialized_spans)
