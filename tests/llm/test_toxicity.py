import random

import numpy as np
import pytest

from shelfmark.llm import ordinal, queries, toxicity
from shelfmark.llm.documents import read_table
from tests.llm.support import collect_by_doc_id, make_documents, generate_text
from tests.support import make_df

# Synthetic placeholders for toxic words.
INSULTS = ["grob", "snerk", "vulch"]


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents and labels, where each document's grade is the number of insults it contains."""
    grades = [max(0, doc_id % 6 - 2) for doc_id in range(600)]
    texts = [
        " ".join([generate_text(20, n), *random.Random(n).sample(INSULTS, grade)])
        for n, grade in enumerate(grades)
    ]
    return make_documents(spark, texts), make_df(
        spark, [*enumerate(grades), (None, 3), (0, None)], "doc_id long, level int"
    )


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.4
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    labels = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    fitted = ordinal.fit(
        *np.nonzero(features), labels, lasso=np.full(4, 0.3), ridge=np.full(4, 0.5)
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1) and fitted[1] == pytest.approx(
        thresholds, abs=0.1
    )


def test_severity_matches_grade_regardless_of_text_length(spark, graded):
    model = toxicity.fit_severity(toxicity.labelled_examples(*graded, "level"))
    assert model.grades == [0, 1, 2, 3] and sorted(model.thresholds) == model.thresholds
    texts = [
        None,
        "",
        generate_text(30, -1),
        "GROB!",
        generate_text(100_000, -2) + " snerk, grob",
        "vulch snerk grob",
    ]
    predictions = collect_by_doc_id(
        toxicity.score_toxicity(make_documents(spark, texts), model),
        "grade",
        "toxic",
        "severity",
    )
    assert [row[:2] for row in predictions] == [(0, False)] * 3 + [
        (1, True),
        (2, True),
        (3, True),
    ]
    assert [row[2] for row in predictions] == pytest.approx([0, 0, 0, 1, 2, 3], abs=0.2)


def test_training_sample_is_bounded_and_deterministic(graded):
    docs, labels = graded
    first, second = (
        toxicity.labelled_examples(df, labels, "level", 50)
        for df in (docs, docs.repartition(2))
    )
    assert (
        first.count() == 50
        and first.select("example").exceptAll(second.select("example")).isEmpty()
    )


@pytest.mark.parametrize("kept_labels", ["false", "level = 0"])
def test_predicts_non_toxic_without_positive_training_examples(graded, kept_labels):
    docs, labels = graded
    model = toxicity.fit_from_flags(docs, labels.where(kept_labels), "level")
    assert set(
        collect_by_doc_id(toxicity.score_toxicity(docs, model), "severity", "toxic")
    ) == {(0.0, False)}


def test_held_out_accuracy(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_from_flags(docs, labels.where("doc_id % 4 > 0"))
    holdout_df = docs.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    predictions = collect_by_doc_id(
        toxicity.score_toxicity(holdout_df, model), "toxic", "truth"
    )
    true_pos, false_neg, false_pos = (
        predictions.count(case) for case in ((True, True), (False, True), (True, False))
    )
    assert len(model.thresholds) == 3
    # Recall is limited because toxic words in low-resource languages appear only a few times each in 3,000 examples.
    assert (
        true_pos / (true_pos + false_neg) >= 0.85
        and true_pos / (true_pos + false_pos) >= 0.95
    )
    assert (false_neg + false_pos) / len(predictions) <= 0.02


def test_scores_every_sample_document(spark, sample):
    result = collect_by_doc_id(
        queries.toxicity_grades(spark, sample), "doc_id", "severity"
    )
    assert [doc_id for doc_id, _ in result] == list(range(200)) and all(
        0 <= severity <= 3 for _, severity in result
    )
