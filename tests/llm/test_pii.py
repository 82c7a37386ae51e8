import hashlib
import random
import re

import numpy as np
import pytest

from fitledger.llm import queries
from fitledger.llm.boosted_trees import BoostedTrees
from fitledger.llm.pii import find_pii, fit_pii_model, redact
from fitledger.llm.pii_examples import generate_annotated_examples
from fitledger.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, assert_retains_documents, documents

# All addresses and numbers in this file are synthetic.
FRAGMENTS = [
    *"@. -+()\n😀éa1",
    "b.c",
    "x@y.z",
    "25",
    "0256",
    "1.2.3.4",
    "+49 30",
    "123456",
    "4111 1111 1111 1111",
]
REDACTION_CASES = {
    "😀 Write to ann.lee@example.org or call +1 (202) 555-0143.": "😀 Write to [EMAIL] or call [PHONE].",
    "10.0.0.1": "[IP]",
    "Reach bob [at] example [dot] com, phone: 202-555-0188!": "Reach [EMAIL], phone: [PHONE]!",
    "4111111111111111 4111111111111112": "[CARD] [CARD]",
    "She was born on 14.03.1985 and has SSN 123-45-6789": "She was born on [BIRTHDATE] and has SSN [SSN]",
    "IBAN DE00 1234 5678 9012 3456 78, from 2001:db8::8a2e": "IBAN [IBAN], from [IP]",
    "4111111111111111@example.org": "[EMAIL]",
}
NON_PII_TEXTS = [
    "Your order 4111111111111112 was updated 2025-03-14 12:30:45.",
    "In 1990-2005 the total 123456789 grew, see version 10.2.4711.300 and ISBN 978-0-306-40615-7.",
    "We look at the dot product.",
]


@pytest.fixture(scope="module")
def model(spark):
    return queries.pii_model(spark)


def strict_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + n % 2), 10))
                for n, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_certain_spans_match_regex_reference(spark, model):
    texts = ["".join(random.Random(n).choices(FRAGMENTS, k=30)) for n in range(1500)]
    rows = sorted(find_pii(documents(spark, enumerate(texts)), model).collect())
    certain_spans = [
        [(span.kind, span.start, span.end) for span in row.spans if span.certain]
        for row in rows
    ]
    assert certain_spans == list(map(strict_spans, texts))
    assert {span[0] for spans in certain_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redacts_pii_and_preserves_similar_non_pii(spark, model):
    stress_cases = {"1" * 200_000: None, "a" * 200_000 + "@": None}
    stress_cases |= {
        "x@y" + ".z" * 50_000: "[EMAIL]",
        "é x@y.z" * 5000: "é [EMAIL]" * 5000,
    }
    cases = REDACTION_CASES | dict.fromkeys(NON_PII_TEXTS) | stress_cases
    expected = [
        (n, redacted or original)
        for n, (original, redacted) in enumerate(cases.items())
    ]
    assert_retains_documents(
        redact(documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]), model),
        expected + EDGE_CASE_ROWS,
    )


def test_model_is_accurate_and_calibrated_on_held_out_examples(spark, model):
    held_out = generate_annotated_examples(spark, 10_000).tail(2000)
    rows = sorted(
        find_pii(
            documents(spark, enumerate(row.text for row in held_out)), model
        ).collect()
    )
    ground_truth = {(n, *span) for n, row in enumerate(held_out) for span in row.spans}
    predicted = {
        (n, span.kind, span.start, span.end): span
        for n, spans in rows
        for span in spans
        if not span.certain
    }
    precision, recall = (
        len(ground_truth & predicted.keys()) / len(spans)
        for spans in (predicted, ground_truth)
    )
    assert min(precision, recall) > 0.96
    assert np.mean([span.probability for span in predicted.values()]) == pytest.approx(
        precision, abs=0.03
    )


def test_untrained_model_redacts_only_certain_spans(spark):
    untrained_model = fit_pii_model(generate_annotated_examples(spark, 0))
    assert_retains_documents(
        redact(documents(spark, [(1, "SSN 123-45-6789 x@y.z")]), untrained_model),
        [(1, "SSN 123-45-6789 [EMAIL]")],
    )


def test_boosted_trees_learn_feature_interaction_and_match_sql_scores(spark):
    x = np.random.default_rng(0).integers(0, 60, (400, 3))
    y = (x[:, 0] > 20) ^ (x[:, 1] > 40)
    trees = BoostedTrees.fit(x[:300], y[:300], np.ones(300), n_trees=10, depth=3)
    trees = trees.calibrated(x[300:], y[300:], np.ones(100))
    features_df = create_local_df(
        spark, [{"x": features} for features in x.tolist()], "x array<int>"
    )
    assert [
        row[0] for row in features_df.selectExpr(trees.sql("x")).collect()
    ] == pytest.approx(trees.probabilities(x))
    assert ((trees.probabilities(x[300:]) > 0.5) == y[300:]).mean() > 0.95


def test_report_counts_lists_and_hashes_spans(spark, model, tmp_path, monkeypatch):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, "", None]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "pii_model", lambda _: model)
    rows = sorted(queries.personal_data(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        spans = strict_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert (rows[2].spans, rows[-1].spans) == ("email:6:32,phone:41:53", "")
