"""Tests for language identification. Inline test cases use synthetic languages."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, collect_rows
from tillbook.llm.batches import TokenizedBatch
from tillbook.llm.language import fit_language_filters, identify_languages, letter_grams
from tillbook.llm.queries import document_languages


@pytest.fixture(scope="module")
def filters(documents):
    rows = [
        (1, "kala taka", "ka"),
        (2, "Øbø bøø", "ob"),
        (3, "zzz", None),
        (None, None, "ka"),
    ]
    return fit_language_filters(documents(*rows), slots=2**12)


def test_identifies_language_of_held_out_documents(
    spark, sample_corpus, sample_documents
):
    rows = (
        document_languages(spark, sample_corpus)
        .join(sample_documents, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows)


def test_returns_one_prediction_per_edge_case_row(documents, filters):
    mixed_language_text = "kala " * 400_000 + "øbø " * 900_000
    texts = [None, "", " 12 ?! ", "KALA, taka!", "KALA, taka!", mixed_language_text]
    result = identify_languages(
        documents(*[(None, text, "ob") for text in texts]), filters
    )
    assert [lang for (lang,) in collect_rows(result, "lang_pred")] == ["und"] * 3 + [
        "ka",
        "ka",
        "ob",
    ]
    assert [score for (score,) in collect_rows(result, "score")][:5] == [0, 0, 0, 1, 1]


def test_handles_invalid_utf8(documents, filters):
    # Deliberately corrupt the text with 0xFF, which is never valid in UTF-8.
    corrupt_docs = documents((1, "")).withColumn(
        "text", F.lit(b"kala \xff taka").cast("string")
    )
    assert collect_rows(identify_languages(corrupt_docs, filters), "lang_pred") == [
        ("ka",)
    ]


def test_supports_many_languages_and_picks_first_on_ties(documents):
    rows = [
        (doc_id, letter * 4, letter)
        for doc_id, letter in enumerate("abcdefghijklmnopq")
    ]
    docs = documents(*rows, (99, "qqqq", "z"))
    result = identify_languages(docs, fit_language_filters(docs, slots=2**12))
    assert collect_by_key(result, "lang", "lang_pred") == {
        lang: lang for *_, lang in rows
    } | {"z": "q"}


def test_predicts_undetermined_without_training_data(documents):
    filters = fit_language_filters(documents())
    assert identify_languages(documents(), filters).isEmpty()
    result = identify_languages(documents((1, "words")), filters)
    assert collect_rows(result, "lang_pred", "score") == [("und", 0)]


def test_coverage_corrects_for_false_positives_in_saturated_filter(documents):
    rng = np.random.default_rng(0)

    def make_random_text(alphabet: str, n_words: int) -> str:
        return " ".join(
            "".join(word) for word in rng.choice(list(alphabet), (n_words, 6))
        )

    docs = documents(
        (1, make_random_text("abcdefghijklm", 1200), "full"), (2, "nop", "sparse")
    )
    filters = fit_language_filters(docs, slots=2**14)
    _, coverage = filters.coverage(
        TokenizedBatch.of(
            pa.array([make_random_text("".join(map(chr, range(0x4E00, 0x5600))), 500)])
        )
    )
    assert filters.false_positive_rates[0] > 0.5
    assert abs(coverage[0, 0]) < 0.1


def test_ngrams_stop_at_non_letter_boundaries():
    ngrams, word_indices = letter_grams(pa.array(["Ab", "7ab,", "12"]))
    # Expected n-grams: a, b, _a, ab, b_, _ab, ab_ and _ab_
    assert np.bincount(word_indices).tolist() == [8, 8]
    assert set(ngrams[word_indices == 0]) == set(ngrams[word_indices == 1])
