import math
import re

import pyarrow as pa
import pytest

from fitledger.llm import queries
from fitledger.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
)
from fitledger.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_retains_documents,
    documents,
    collect_sorted,
    generate_text,
)


def generate_biased_sentence(n):
    """Generate a synthetic sentence. As in real labelled data, one identity term occurs mostly in toxic examples.

    A few toxic examples contain no insult, which leaves the identity term as their only predictive feature.
    """
    is_toxic = n % 4 == 0
    identity_term = (
        "deaf" if (n % 8 == 0 or n % 101 == 1) else "young" if n % 7 == 1 else "tall"
    )
    return f"{generate_text(n, 20)}. The {identity_term} neighbour is {'a grobnik' + 's' * (n % 3) if is_toxic and n % 40 else 'here'}."


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(800)]
    edge_case_labels = {900: 0, 901: None, None: 1, 904: 0, 905: 0, 4: 0}
    labels += [{"doc_id": n, "toxic": toxic} for n, toxic in edge_case_labels.items()]
    return documents(
        spark,
        [*((n, generate_biased_sentence(n)) for n in range(800)), *EDGE_CASE_ROWS],
    ), create_local_df(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_identity_terms_are_swapped_within_their_groups():
    groups = [("deaf", "blind", "young"), ("man", "woman")]
    assert generate_counterfactuals("A Deaf man's manual.", groups) == [
        "A blind woman's manual.",
        "A young man's manual.",
    ]
    assert generate_counterfactuals("Nobody is named.", groups) == []


def test_counterfactual_penalty_removes_false_positives_on_neutral_mentions(
    labelled, model
):
    texts = pa.array(
        [
            "My deaf friend sings.",
            "My young friend sings.",
            "You deaf GROBNIK!",
            "Such grobnikkery.",
        ]
    )
    unpenalised = fit_toxicity(
        *labelled, TrainingConfig(counterfactual_weight=0)
    ).probabilities(texts)
    penalised = model.probabilities(texts)
    assert list(unpenalised >= 0.3) == [True, False, True, True]
    assert (
        list(penalised >= 0.3) == [False, False, True, True]
        and penalised[0] - penalised[1] < 0.02
    )


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_rows(spark, model):
    docs = documents(
        spark, [(1, f"{generate_text(1, 50_000)} grobnik"), *EDGE_CASE_ROWS]
    )
    assert_retains_documents(drop_toxic(docs, model, 0.3), EDGE_CASE_ROWS)


@pytest.mark.parametrize("kept", ["false", "toxic = 0"])
def test_scores_stay_below_threshold_without_toxic_examples(labelled, kept):
    docs, labels = labelled
    scores = fit_toxicity(docs, labels.where(kept)).probabilities(
        pa.array(["a grobnik", "", None])
    )
    assert 0 < scores.min() == scores.max() < 0.3


def test_training_keeps_distinct_texts_with_shared_footer(spark):
    texts = [
        f"{generate_text(n, 12)} {'grobnik' * (n % 4 == 0)} {generate_text(-1, 300, 10**6)}"
        for n in range(800)
    ]
    labels = spark.range(800).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    scores = fit_toxicity(documents(spark, enumerate(texts)), labels).probabilities(
        pa.array(texts)
    )
    assert list(scores >= 0.3) == [n % 4 == 0 for n in range(800)]


def test_training_respects_max_bytes_and_warns_on_dropped_features(labelled, model):
    with pytest.warns(UserWarning, match="keeps 1 of"):
        capped_model = fit_toxicity(
            *labelled, TrainingConfig(max_bytes=260_000, max_features=1)
        )
    assert len(capped_model.features) == 1 < len(model.features)
    assert len(fit_toxicity(*labelled, TrainingConfig(max_bytes=300)).features) == 0


def test_document_score_is_max_passage_score(spark, model, tmp_path, monkeypatch):
    weights = dict(zip(model.features.to_pylist(), model.weights))

    def compute_reference_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        stems = {
            word: [word, *(f"{word[:n]}*" for n in range(3, min(len(word), 8) + 1))]
            for word in words
        }
        passages = (
            set(words[start : start + 256])
            for start in range(0, max(len(words) - 128, 1), 128)
        )
        max_score = max(
            sum(weights.get(stem, 0) for word in passage for stem in stems[word])
            for passage in passages
        )
        return 1 / (1 + math.exp(-max_score - model.bias))

    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, f"{generate_biased_sentence(n)} {generate_text(n, 40 * n)} GROBNIKS")
            for n in range(12)
        ),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    actual = (
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score", "predicted")
        .collect()
    )
    expected = [
        (
            doc_id,
            compute_reference_score(text),
            int(compute_reference_score(text) >= 0.3),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted(actual) == list(map(pytest.approx, collect_sorted(expected)))


def test_held_out_precision_and_recall_exceed_90_percent(spark, tables):
    data_dir = str(tables / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    pdf = scores_df.join(queries.read(spark, data_dir, "labels"), "doc_id").toPandas()
    assert (
        pdf.toxic[pdf.predicted == 1].mean() > 0.9
        and pdf.predicted[pdf.toxic == 1].mean() > 0.9
    )
