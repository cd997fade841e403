"""A classifier that estimates a text's probability of belonging to each labelled domain.

It uses naive Bayes over hashed tokens. Tokens are far from independent, which makes standard naive
Bayes overconfident, so log-likelihood ratios are divided by the square root of the token count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tillbook.llm.batches import (
    TokenizedBatch,
    count_features,
    map_texts,
    matrix_to_list_array,
)
from tillbook.llm.corpus import sample_per_class, flatten_struct

_BUCKETS = 2**16
# Interpolation weight for smoothing each domain's token distribution towards the global one.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_priors: np.ndarray
    evidence: np.ndarray  # log-likelihood ratios, indexed by domain and hash bucket

    def predict(self, texts: pa.Array) -> pa.StructArray:
        tokens = TokenizedBatch.of(texts)
        buckets, _ = _word_buckets(tokens.vocabulary)
        counts = tokens.counts()
        logits = np.tile(self.log_priors, (len(texts), 1))
        for domain, log_ratios in enumerate(self.evidence):
            logits[:, domain] += tokens.total(log_ratios[buckets]) / np.sqrt(
                np.maximum(counts, 1)
            )
        weights = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = matrix_to_list_array(weights / weights.sum(axis=1, keepdims=True))
        return pa.StructArray.from_arrays(
            [pa.array(counts), posteriors], ["n_tokens", "posteriors"]
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domain_col: str, docs_per_domain: int = 2_000
) -> DomainClassifier:
    """Fit a classifier on the `text` of about `docs_per_domain` rows per value of `domain_col`.

    Rows with a null domain are ignored. Only counts per domain and hash bucket reach the driver.
    """
    sizes, sample_df = sample_per_class(labelled_df, domain_col, docs_per_domain)
    labels, buckets, feature_counts = map(
        np.asarray, count_features(sample_df, _word_buckets).toArrow().columns
    )
    counts = np.zeros((len(sizes), _BUCKETS))
    counts[labels, buckets] = feature_counts
    domain_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    global_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _BUCKETS)
    log_ratios = np.log((1 - _SMOOTHING) * domain_probs / global_probs + _SMOOTHING)
    return DomainClassifier(
        tuple(sizes), np.log(np.array(list(sizes.values()), float)), log_ratios
    )


def with_domain_posteriors(
    docs_df: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Add the token count `n_tokens` and `posteriors`, ordered as in `classifier.domains`.

    Only `text` is used. For texts with no tokens, the posteriors equal the class priors.
    """
    return flatten_struct(
        docs_df,
        map_texts(classifier.predict, "n_tokens long, posteriors array<double>"),
    )


def _word_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary.cast("binary").to_pylist()), np.uint64
    )
    return hashes % _BUCKETS, np.arange(len(vocabulary))
