"""Tests for the document quality classifier and its additive model."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_rows
from tillbook.llm.additive_model import fit_additive_model
from tillbook.llm.corpus import bounded_sample, read_corpus_table
from tillbook.llm.quality import (
    fit_quality_model,
    drop_low_quality_documents,
    score_quality,
)
from tillbook.llm.queries import document_quality
from tillbook.llm.text_features import FEATURES, text_features

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_corpus):
    labels = read_corpus_table(spark, sample_corpus, "labels")
    rows = document_quality(spark, sample_corpus).join(labels, "doc_id").collect()
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], n_pairs)
        for n_pairs in (0, 1)
    )

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert pairwise.terms[-1].features == (1, 3)
    assert accuracy(baseline) < 0.6 and accuracy(pairwise) > 0.97


def test_text_features_match_expected_values_regardless_of_batch():
    text = "go go go go\nNOW!! 42"
    batch_features = text_features(pa.array(["go go", "", text, "42 go"]))
    assert (
        batch_features[2] == text_features(pa.array([text]))[0]
    ).all() and not batch_features[1].any()
    expected = [np.log(7), 15 / 6, 3 / 15, 2 / 15, 0, 2 / 15, 0, 5 / 6, 1 / 6]
    expected += [3 / 6, 4 / 6, 3 / 6, 1 / 6, np.log(11), 0, 0]
    assert dict(zip(FEATURES, batch_features[2])) == pytest.approx(
        dict(zip(FEATURES, expected))
    )


def test_training_and_scoring_handle_edge_case_documents_and_labels(spark, documents):
    # The spam text is synthetic.
    prose = "A calm sentence, with varied words."
    spam = "BUY!! NOW!! "
    labeled_docs = [(doc_id, spam * 3 if doc_id % 2 else prose) for doc_id in range(40)]
    edge_cases = [(None, prose), (50, spam * 300_000), (51, None), (52, ""), (0, prose)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in labeled_docs] + [
        (None, 1),
        (2, None),
        (4, 7),
        (0, 1),
    ]
    model = fit_quality_model(
        documents(*labeled_docs, *edge_cases),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )

    scores = [
        score
        for (score,) in collect_rows(
            score_quality(documents(*edge_cases), model), "score"
        )
    ]
    assert (
        scores[0] == scores[4] > 0.9 > 0.3 > scores[1]
        and 0 <= scores[2] == scores[3] <= 1
    )
    filtered_df = drop_low_quality_documents(
        documents(*labeled_docs[:2], labeled_docs[0]), model
    )
    assert collect_rows(filtered_df, "doc_id", "Score") == [(0, "extra")] * 2


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(1, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, documents, marks, score):
    model = fit_quality_model(
        documents((1, "some")), spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    assert score_quality(documents(), model).isEmpty()
    assert score_quality(documents((2, "other")), model).first().score == pytest.approx(
        score
    )


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, partitions), "id", 300)
        for partitions in (1, 7)
    )
    assert collect_rows(first_df) == collect_rows(second_df) and first_df.count() == 300
