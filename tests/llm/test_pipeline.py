"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.support import collect_by_key, collect_rows
from tillbook.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from tillbook.sources.workspace import stage


def test_each_stage_processes_previous_stage_output(spark, sample_corpus, monkeypatch):
    results = []
    monkeypatch.setattr(
        corpus_pipeline, "stage", lambda df: results.append(stage(df)) or results[-1]
    )
    pieces = corpus_pipeline.run(spark, sample_corpus).collect()
    filtered, line_deduped, doc_deduped = (
        collect_by_key(docs, "doc_id", "text") for docs in results[:3]
    )
    schema = read_corpus_table(spark, sample_corpus, "documents").schema
    assert all(docs.schema == schema for docs in results[:4])

    labels = collect_by_key(
        read_corpus_table(spark, sample_corpus, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in filtered) != quality for doc_id, quality in labels.items()
    ) <= 0.01 * len(labels)
    doc_ids = sorted(filtered)
    expected_texts = brute_force.remove_repeated_runs(
        [filtered[doc_id] for doc_id in doc_ids], 20
    )
    assert line_deduped == {
        doc_id: text for doc_id, text in zip(doc_ids, expected_texts) if text
    }
    assert results[1].filter("n_chars != length(text)").isEmpty()
    assert doc_deduped.items() <= line_deduped.items()

    mixed = collect_rows(results[3], "doc_id", "text")
    assert set(mixed) < doc_deduped.items() and len(set(mixed)) < len(mixed)
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == sorted(
        doc_id for doc_id, _ in mixed
    )
    assert max(brute_force.sequence_lengths(pieces)) <= 2048


EDGE_CASE_ROWS = [
    (None, None),
    (1, ""),
    (None, "No id."),
    *[(2, "Said twice.", "en")] * 2,
]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_and_edge_case_input(
    spark, sample_corpus, documents, name, function, rows
):
    result = function(spark, documents(*rows), sample_corpus)
    assert bool(result.collect()) == bool(rows)
    assert (
        name == corpus_pipeline.STAGES[-1][0]
        or tuple(result.columns) == DOCUMENT_COLUMNS
    )
