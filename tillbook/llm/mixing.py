"""Fit sampling rates that match target domain weights under soft domain assignments.

A document with `n` tokens and posteriors `p`, sampled at rate `r`, contributes an expected
`r n p[d]` tokens to domain `d`. The rates are fitted by projected gradient descent on the squared
error between these totals and the targets. A document's per-token gradient is the dot product of
its posteriors with one short vector, so each step is a single aggregation over the corpus and only
that vector is collected to the driver.

The residuals are preconditioned with the inverse of the domain overlap matrix so that similar
domains don't slow convergence, which takes one or two steps unless rates hit their bounds.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import deterministic_uniform, unique_column_name
from tillbook.sources.workspace import stage

logger = logging.getLogger(__name__)

# Regularization that keeps the updates finite when domains are indistinguishable.
_DAMPING = 1e-3


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the rows with `rate` and `copies`, and the token totals per domain.

    `gaps` holds expected minus target tokens for each domain that misses its target.
    """

    rows: DataFrame
    available_tokens: dict[str, float]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: int
    gaps: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 50,
    seed: int = 0,
) -> Mixture:
    """Fit a nonnegative sampling `rate` for each row of `doc_id`, `n_tokens` and `posteriors`.

    The `total_tokens` budget, which defaults to the corpus size, is allocated in proportion to
    `weights`; unlisted domains get no tokens. By default, each domain is weighted by the square
    root of its size, which upsamples small domains. Rates are uncapped unless `max_rate` is set.

    The fit converges when every total is within `tolerance` (a fraction of the budget) of its
    target. If it stalls or reaches `max_steps` first, e.g. because of `max_rate` or
    indistinguishable domains, the missed targets are logged as a warning and returned in `gaps`.

    `copies` is the rate after unbiased stochastic rounding. Rows with the same id and text use the
    same random value. If the corpus has no tokens, all rates are 1.
    """
    docs = stage(docs)
    overlap = _domain_overlap_matrix(docs, len(domains))
    available = overlap.sum(axis=1)
    shares = (
        np.sqrt(available) if weights is None else _weights_to_array(weights, domains)
    )
    budget = available.sum() if total_tokens is None else total_tokens
    targets = budget * shares / (shares.sum() or 1)
    abs_tol = tolerance * budget

    initial_rate = min(budget / available.sum(), max_rate) if available.any() else 1.0
    preconditioner = np.linalg.pinv(
        overlap + _DAMPING * np.diag(available), hermitian=True
    )
    steps, expected = [], initial_rate * available
    while (
        len(steps) < max_steps and np.abs(targets - expected).max(initial=0) > abs_tol
    ):
        steps.append(preconditioner @ (targets - expected))
        previous = expected
        expected = _expected_tokens(
            docs, _sampling_rate(initial_rate, steps, max_rate), len(domains)
        )
        if np.abs(expected - previous).max() <= abs_tol / 10:
            break

    gaps = {
        d: gap
        for d, gap in zip(domains, (expected - targets).tolist())
        if abs(gap) > abs_tol
    }
    if gaps:
        message = "After %d steps, a mixture of %.0f tokens misses its targets by these tokens: %s"
        logger.warning(message, len(steps), budget, gaps)

    with_rates = docs.withColumn("rate", _sampling_rate(initial_rate, steps, max_rate))
    copies = F.floor(
        F.col("rate")
        + deterministic_uniform(F.lit(seed), "doc_id", "n_tokens", "posteriors")
    )
    totals = (
        dict(zip(domains, tokens.tolist())) for tokens in (available, targets, expected)
    )
    return Mixture(
        with_rates.withColumn("copies", copies.cast("int")), *totals, len(steps), gaps
    )


def repeat_by_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, dropping rows where `copies` is 0 or null."""
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))).drop(
        copy_col
    )


def _weights_to_array(
    weights: Mapping[str, float], domains: Sequence[str]
) -> np.ndarray:
    if unknown := sorted(weights.keys() - set(domains)):
        raise ValueError(f"There are weights for unknown domains: {unknown}")
    if min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError("No weight may be negative, and one must be positive")
    return np.array([weights.get(domain, 0.0) for domain in domains])


def _sampling_rate(
    initial_rate: float, steps: list[np.ndarray], max_rate: float
) -> Column:
    """Compute a row's rate by replaying `steps`, which is cheaper than storing rates per step."""

    def apply_step(rate: Column, step: Column) -> Column:
        deltas = F.zip_with(
            "posteriors", step, lambda posterior, update: posterior * update
        )
        updated_rate = F.aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return F.greatest(F.lit(0.0), F.least(updated_rate, F.lit(float(max_rate))))

    history = F.from_json(
        F.lit(str([step.tolist() for step in steps])), "array<array<double>>"
    )
    return F.aggregate(history, F.lit(float(initial_rate)), apply_step)


def _expected_tokens(docs: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    weighted = docs.select("posteriors", (rate * F.col("n_tokens")).alias("tokens"))
    shares = weighted.select(
        "tokens", F.posexplode("posteriors").alias("domain", "share")
    )
    totals = dict(
        shares.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("share"))).collect()
    )
    return np.array([totals.get(domain) or 0.0 for domain in range(n_domains)])


def _domain_overlap_matrix(docs: DataFrame, n_domains: int) -> np.ndarray:
    """Sum `n_tokens * p[a] * p[b]` per domain pair. Each row sums to its domain's token count."""
    rows = docs.select(
        "n_tokens", "posteriors", F.posexplode("posteriors").alias("a", "in_a")
    )
    cells = rows.select(
        "n_tokens", "a", "in_a", F.posexplode("posteriors").alias("b", "in_b")
    )
    sums = cells.groupBy("a", "b").agg(F.expr("sum(n_tokens * in_a * in_b)"))
    overlap = np.zeros((n_domains, n_domains))
    for a, b, tokens in sums.collect():
        overlap[a, b] = tokens or 0.0
    return overlap
