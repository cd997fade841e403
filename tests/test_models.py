"""Tests for model accuracy on holdout periods and for data leakage from those periods."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    collect_by_key,
    documented_columns,
    with_transaction_ids,
    make_transaction,
    read_rows,
    collect_rows,
    run_sql,
    stored,
)
from tillbook.definitions import sql_definition
from tillbook.functions.dates import month_start
from tillbook.jobs import MODELS
from tillbook.models.anomalies import unusual_behavior_scores
from tillbook.models.forecast import cash_flow_forecast
from tillbook.models.fraud import fraud_score_model
from tillbook.models.inactivity import inactivity_model
from tillbook.models.loan_rates import loan_rate_model
from tillbook.models.segments import customer_behavior_clusters
from tillbook.sources.schemas import TABLES

# Model name -> (prediction column, SQL query for the expected row count).
ESTIMATES = {
    "fraud_score_model": (
        "fraud_score",
        "SELECT count(*) FROM fact_transactions WHERE transaction_date >= '2025-04-01'",
    ),
    "inactivity_model": (
        "idle_probability",
        "SELECT count(DISTINCT customer_id) FROM dim_customers"
        " JOIN dim_accounts USING (customer_id) JOIN fact_transactions USING (account_id)"
        " WHERE transaction_date <= '2026-01-01'",
    ),
    "loan_rate_model": (
        "expected_rate",
        "SELECT count(*) FROM fact_loans WHERE start_date >= '2025-04-01'",
    ),
    "customer_behavior_clusters": ("cluster_id", "SELECT count(*) FROM dim_customers"),
    "cash_flow_forecast": ("forecast_amount", "SELECT 6"),
    "unusual_behavior_scores": (
        "unusual_score",
        "SELECT count(*) FROM fact_transactions",
    ),
}


@pytest.fixture
def newborn_bank(bank_of) -> str:
    """Create a dataset with rows to score but no training history."""
    return bank_of(
        dim_customers=[{"customer_id": 1}],
        dim_accounts=[{"account_id": 1, "customer_id": 1}],
        fact_transactions=with_transaction_ids(make_transaction(1, "2026-01-01")),
        fact_loans=[{"loan_id": 1, "start_date": "2026-01-01"}],
    )


@pytest.fixture
def altered(sample_bank, bank_of):
    """Return a factory that copies the sample dataset, applying per-table row transforms."""

    def apply_transforms(**transforms) -> str:
        tables = {table.name: read_rows(sample_bank, table.name) for table in TABLES}
        for name, transform in transforms.items():
            tables[name] = [row | transform(row) for row in tables[name]]
        return bank_of(**tables)

    return apply_transforms


def override_from_date(cutoff: date, column: str, **overrides):
    return lambda row: overrides if row[column] and row[column] >= cutoff else {}


def collect_as_arrays(df, *columns: str) -> np.ndarray:
    return np.array(
        collect_rows(df.dropna(subset=list(columns)), *columns), dtype=float
    ).T


def roc_area(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    ranks = [np.searchsorted(negatives, positives, side) for side in ("left", "right")]
    return np.mean(ranks) / len(negatives)


@pytest.mark.parametrize("bank", ["awkward_bank", "newborn_bank", "empty_bank"])
@pytest.mark.parametrize("name", MODELS)
def test_every_row_has_finite_prediction(spark, request, name, bank):
    data_dir = request.getfixturevalue(bank)
    column, count_sql = ESTIMATES[name]
    result_df = MODELS[name](spark, data_dir)
    predictions = np.array(collect_rows(result_df, column), dtype=float)
    assert result_df.dtypes == documented_columns()[name]
    assert [(len(predictions),)] == run_sql(data_dir, count_sql)[1]
    assert np.isfinite(predictions).all()


def test_fraud_model_is_accurate_without_leakage(
    spark, sample_bank, altered, output_dir
):
    result_df = fraud_score_model(spark, sample_bank, output_dir)
    labels, scores = collect_as_arrays(result_df, "is_fraud_flag", "fraud_score")
    assert roc_area(labels, scores) >= 0.82
    assert scores.mean() == pytest.approx(labels.mean(), rel=0.2)

    metrics = stored(spark, output_dir, "fraud_scores/quality").first()
    assert metrics.rows_count == len(labels)
    assert metrics.roc_area == pytest.approx(roc_area(labels, scores), abs=1e-3)
    assert PipelineModel.load(metrics.model_path).stages

    flag_holdout = override_from_date(
        date(2025, 4, 1), "transaction_date", is_fraud_flag=True
    )
    rescored_df = fraud_score_model(spark, altered(fact_transactions=flag_holdout))
    baseline = collect_by_key(result_df, "transaction_id", "fraud_score")
    assert collect_by_key(
        rescored_df, "transaction_id", "fraud_score"
    ) == pytest.approx(baseline, abs=1e-6)


def test_inactivity_model_is_accurate_without_leakage(
    spark, sample_bank, altered, output_dir
):
    result_df = inactivity_model(spark, sample_bank, output_dir)
    labels, probabilities = collect_as_arrays(
        result_df, "went_idle", "idle_probability"
    )
    brier_score = np.mean((probabilities - labels) ** 2)
    assert roc_area(labels, probabilities) >= 0.87
    assert brier_score <= 0.15
    metrics = stored(spark, output_dir, "inactivity/quality").first()
    assert metrics.brier_score == pytest.approx(brier_score, abs=1e-4)

    modified_dir = altered(
        fact_transactions=override_from_date(
            date(2026, 1, 2), "transaction_date", account_id=None
        ),
        dim_customers=lambda _: {"status": "Inactive"},
        dim_accounts=lambda _: {
            "account_status": "Closed",
            "close_date": date(2026, 1, 2),
        },
    )
    rescored_df = inactivity_model(spark, modified_dir)
    baseline = collect_by_key(result_df, "customer_id", "idle_probability")
    assert rescored_df.filter("NOT went_idle").isEmpty()
    assert collect_by_key(
        rescored_df, "customer_id", "idle_probability"
    ) == pytest.approx(baseline, abs=1e-6)


def test_loan_rate_model_is_accurate_without_leakage(
    spark, large_bank, sample_bank, altered, output_dir
):
    (residuals,) = collect_as_arrays(
        loan_rate_model(spark, large_bank, output_dir), "rate_gap"
    )
    metrics = stored(spark, output_dir, "loan_rates/quality").first()
    assert metrics.mean_absolute_gap == pytest.approx(np.abs(residuals).mean())
    assert metrics.mean_absolute_gap <= 0.8

    reprice = override_from_date(
        date(2025, 4, 1), "start_date", interest_rate="99", monthly_installment="1"
    )
    rescored = collect_by_key(
        loan_rate_model(spark, altered(fact_loans=reprice)), "loan_id", "expected_rate"
    )
    baseline = collect_by_key(
        loan_rate_model(spark, sample_bank), "loan_id", "expected_rate"
    )
    assert rescored == pytest.approx(baseline, abs=1e-4)


def test_clustering_converges_with_low_inertia(spark, sample_bank, output_dir):
    result_df = customer_behavior_clusters(spark, sample_bank, output_dir)
    *raw_features, cluster_ids = collect_as_arrays(result_df, *result_df.columns[1:])
    log_features = np.log1p(np.maximum(raw_features, 0)).T
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert ((features - centroids[cluster_ids.astype(int)]) ** 2).sum() <= 0.22 * (
        features**2
    ).sum()
    summary_df = stored(spark, output_dir, "behavior_clusters/summary")
    expected = dict(enumerate(np.bincount(cluster_ids.astype(int))))
    assert collect_by_key(summary_df, "cluster_id", "customers_count") == expected


def test_forecast_has_low_mape_on_realistic_data(spark, large_bank):
    forecast_df = cash_flow_forecast(spark, large_bank)
    actual, predicted = collect_as_arrays(
        forecast_df, "actual_amount", "forecast_amount"
    )
    assert np.mean(np.abs(predicted - actual) / actual) <= 0.05


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark, bank_of):
    def get_month(offset: int) -> date:
        return month_start(date(2026, 1, 1), offset)

    def compute_amount(offset: int) -> int:
        return round(
            100_000 * 1.01**offset * (2 if get_month(offset).month == 2 else 1)
        )

    history = [
        make_transaction(1, get_month(n), Decimal(compute_amount(n)), "In")
        for n in range(-30, 0)
    ] * 5
    outlier = make_transaction(1, get_month(-47), "1", "In")
    holdout = make_transaction(1, get_month(0), "7", "In")
    data_dir = bank_of(
        fact_transactions=with_transaction_ids(*history, outlier, holdout)
    )
    inflows_df = cash_flow_forecast(spark, data_dir).filter("direction = 'in'")
    assert collect_by_key(
        inflows_df, "transaction_month", "actual_amount", "forecast_amount"
    ) == {
        get_month(n): (0 if n else 7, pytest.approx(5 * compute_amount(n), rel=1e-4))
        for n in range(3)
    }


def inflow_forecasts(spark, bank_of, counts_by_month: dict[int, int]) -> list[float]:
    """Forecast inflows from counts of 1,000-unit transactions by month offset from January 2026."""
    history = [
        make_transaction(1, month_start(date(2026, 1, 1), offset), "1000", "In")
        for offset, count in counts_by_month.items()
        for _ in range(count)
    ]
    forecast_df = cash_flow_forecast(
        spark, bank_of(fact_transactions=with_transaction_ids(*history))
    )
    return [
        amount
        for (amount,) in collect_rows(
            forecast_df.filter("direction = 'in'"), "forecast_amount"
        )
    ]


def test_forecast_has_no_lookback_limit(spark, bank_of):
    forecasts = inflow_forecasts(spark, bank_of, dict.fromkeys(range(-82, -50), 3))
    assert forecasts == pytest.approx([3000] * 3)


@pytest.mark.parametrize("real_months", [6, 14])
def test_forecast_is_robust_when_most_months_are_sparse(spark, bank_of, real_months):
    counts = dict.fromkeys(range(-30, 0), 1) | dict.fromkeys(
        range(-real_months, 0), 200
    )
    assert inflow_forecasts(spark, bank_of, counts) == pytest.approx(
        [200_000] * 3, rel=0.1
    )


@pytest.mark.parametrize("size", [5_000, 40_000])
def test_amount_outlier_scores_high_in_rare_or_new_category(spark, bank_of, size):
    def make_purchase(amount: str, category: str) -> dict:
        return make_transaction(1, None, amount) | {"merchant_category": category}

    outliers = [make_purchase("9000000", "Rare"), make_purchase("9000000", "New")]
    inliers = [make_purchase("10", "Rare")] * 2 + [make_purchase("10", "Common")] * size
    scores_df = unusual_behavior_scores(
        spark, bank_of(fact_transactions=with_transaction_ids(*outliers, *inliers))
    )
    amount_scores = collect_by_key(scores_df, "transaction_id", "amount_score")
    assert (
        min(amount_scores.pop(1), amount_scores.pop(2))
        > 15
        > 1.5 * max(amount_scores.values())
    )


def test_unsupervised_anomaly_scores_predict_fraud(spark, sample_bank):
    transactions_df = spark.read.parquet(f"{sample_bank}/fact_transactions.parquet")
    scored_df = unusual_behavior_scores(spark, sample_bank).join(
        transactions_df, "transaction_id"
    )
    assert (
        roc_area(*collect_as_arrays(scored_df, "is_fraud_flag", "unusual_score"))
        >= 0.65
    )


def test_anomaly_scores_are_relative_to_customer_history(spark, bank_of):
    low_spend = {
        "amount": "10",
        "channel": "App",
        "merchant_category": "Cafes",
        "city": "Here",
    }
    high_spend = {
        "amount": "900",
        "channel": "Phone",
        "merchant_category": "Gaming",
        "city": "There",
    }
    anomalies = [
        {"account_id": 1} | low_spend | {column: high_spend[column]}
        for column in low_spend
    ]
    history = [{"account_id": 1} | low_spend, {"account_id": 2} | high_spend] * 50
    data_dir = bank_of(
        dim_accounts=[{"account_id": key, "customer_id": key} for key in (1, 2)],
        fact_transactions=with_transaction_ids(*anomalies, *history),
    )
    scores = np.array(sorted(collect_rows(unusual_behavior_scores(spark, data_dir))))
    feature_scores = scores[:, 2:6]
    total_scores = scores[:, 6]
    assert (np.diag(feature_scores) > feature_scores[4:].max(axis=0) + 2).all()
    assert total_scores[:4].min() > total_scores[4:].max()


@pytest.mark.usefixtures("as_if_large")
def test_channel_scores_match_reference_surprisal(spark, awkward_bank):
    flows_sql = sql_definition("transaction_flows")
    _, rows = run_sql(
        awkward_bank,
        f"SELECT transaction_id, customer_id, nullif(lower(channel), '') FROM ({flows_sql})",
    )
    channel_counts = Counter(channel for *_, channel in rows)
    customer_counts = Counter(customer for _, customer, _ in rows)
    pair_counts = Counter(row[1:] for row in rows)

    def compute_surprisal(customer, channel) -> float:
        smoothed_count = (
            pair_counts[customer, channel] - 1 + 5 * channel_counts[channel] / len(rows)
        )
        return (
            -math.log(smoothed_count / (customer_counts[customer] - 1 + 5))
            if channel
            else 0
        )

    scores = collect_by_key(
        unusual_behavior_scores(spark, awkward_bank), "transaction_id", "channel_score"
    )
    assert scores == pytest.approx(
        {key: compute_surprisal(*pair) for key, *pair in rows}
    )
