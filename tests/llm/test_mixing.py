"""Tests for fitting sampling rates to target weights with soft domain membership."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.support import collect_rows
from tillbook.llm.domains import fit_domain_classifier, with_domain_posteriors
from tillbook.llm.mixing import fit_mixture, repeat_by_copies
from tillbook.llm.queries import mixing_rates

MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"


def test_soft_membership_reaches_targets_with_rates_clipped_at_zero(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.9, 0.3, 0.3], 3000)
    tokens = rng.integers(1, 200, 3000)
    memberships_df = spark.createDataFrame(
        zip(range(3000), tokens.tolist(), posteriors.tolist()), MEMBERSHIPS_SCHEMA
    )
    mixture = fit_mixture(
        memberships_df, "abc", {"a": 1, "b": 2, "c": 1}, total_tokens=100_000
    )

    _, rates, copies = np.array(
        sorted(collect_rows(mixture.rows, "doc_id", "rate", "copies"))
    ).T
    assert rates.min() == 0 and rates.max() <= 4 and mixture.steps > 2
    assert (rates * tokens) @ posteriors == pytest.approx(
        [25_000, 50_000, 25_000], rel=1e-3
    )
    assert (copies * tokens) @ posteriors == pytest.approx(
        [25_000, 50_000, 25_000], rel=0.08
    )
    assert repeat_by_copies(mixture.rows).count() == copies.sum()


def test_rare_domain_reaches_target_when_rate_is_uncapped(spark, caplog):
    memberships_df = spark.createDataFrame(
        [(1, 990, [1.0, 0.0]), (2, 10, [0.0, 1.0])], MEMBERSHIPS_SCHEMA
    )
    mixture = fit_mixture(memberships_df, "ab", {"a": 1, "b": 1})
    assert mixture.expected_tokens == pytest.approx({"a": 500, "b": 500}, rel=1e-3)
    assert not mixture.gaps and "misses its targets" not in caplog.text


def test_query_and_pipeline_stage_upsample_rare_language(spark, documents, tmp_path):
    docs = documents(
        *[(doc_id, "aa " * 100, "a") for doc_id in range(99)], (99, "bb " * 100, "b")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rare_row = mixing_rates(spark, str(tmp_path)).filter("doc_id = 99").first()
    assert rare_row.rate == pytest.approx(100 / (1 + 99**0.5), rel=2e-3)
    mixed_df = corpus_pipeline.mix_domains(spark, docs, str(tmp_path))
    assert mixed_df.filter("lang = 'b'").count() in (9, 10)


def test_reports_target_gaps_for_indistinguishable_domains(spark, caplog):
    memberships_df = spark.createDataFrame([(1, 1000, [0.9, 0.1])], MEMBERSHIPS_SCHEMA)
    mixture = fit_mixture(memberships_df, "ab", {"a": 1, "b": 1})
    assert mixture.gaps == pytest.approx({"a": 400, "b": -400}, rel=1e-3)
    assert "misses its targets" in caplog.text


def test_caps_rate_and_reports_gap_for_unreachable_target(spark):
    memberships_df = spark.createDataFrame(
        [(1, 990, [1.0, 0.0]), (2, 10, [0.0, 1.0])], MEMBERSHIPS_SCHEMA
    )
    mixture = fit_mixture(memberships_df, "ab", {"a": 1, "b": 1}, max_rate=4)
    assert mixture.gaps == pytest.approx({"b": -460})
    assert mixture.target_tokens == {"a": 500, "b": 500}
    assert mixture.expected_tokens == pytest.approx({"a": 500, "b": 40}, rel=1e-3)
    with pytest.raises(ValueError, match="unknown"):
        fit_mixture(memberships_df, "ab", {"z": 1})


def test_default_weight_is_square_root_of_domain_size(spark, sample_corpus):
    rows = mixing_rates(spark, sample_corpus).collect()
    tokens = np.array(
        [[row.n_tokens * p for _, p in sorted(row.posteriors.items())] for row in rows]
    )
    weights = np.sqrt(tokens.sum(axis=0))
    sampled_tokens = np.array([row.rate for row in rows]) @ tokens
    assert sampled_tokens == pytest.approx(
        tokens.sum() * weights / weights.sum(), rel=2e-3
    )


def test_predicts_domains_of_held_out_documents(sample_documents):
    classifier = fit_domain_classifier(
        sample_documents.filter("doc_id < 500"), "lang", 50
    )
    held_out = with_domain_posteriors(
        sample_documents.filter("doc_id >= 500"), classifier
    ).collect()
    assert (
        np.mean(
            [classifier.domains[np.argmax(r.posteriors)] == r.lang for r in held_out]
        )
        > 0.97
    )


def test_assigns_sampling_rates_to_edge_case_rows(documents):
    rows = [(1, "aa " * 300_000, "a"), (None, "bb", "b"), (2, None, "b"), (3, "", None)]
    docs = documents(*rows, rows[1])
    classifier = fit_domain_classifier(docs, "lang")
    mixture = fit_mixture(with_domain_posteriors(docs, classifier), classifier.domains)
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, abs=30)
    rates_df = mixture.rows
    assert sorted(tokens for (tokens,) in collect_rows(rates_df, "n_tokens")) == [
        0,
        0,
        1,
        1,
        300_000,
    ]
    assert rates_df.filter("doc_id = 3").first().posteriors == pytest.approx(
        [0.25, 0.75]
    )
    assert rates_df.filter(F.col("rate") >= 0).count() == 5
    capped_df = fit_mixture(
        with_domain_posteriors(docs, classifier), classifier.domains, max_rate=4
    ).rows
    assert capped_df.filter(F.col("rate").between(0, 4)).count() == 5
    assert repeat_by_copies(rates_df).columns == docs.columns


@pytest.mark.parametrize("rows", [[], [(1, "no domain")]])
def test_samples_each_row_once_without_domains(documents, rows):
    classifier = fit_domain_classifier(documents(*rows), "lang")
    mixture = fit_mixture(
        with_domain_posteriors(documents(*rows), classifier), classifier.domains
    )
    assert collect_rows(mixture.rows, "rate", "copies") == [(1, 1)] * len(rows)
