"""Tests that compare reports on one small bank dataset with hand-calculated results.

customer  status    transactions  idle days   in   out  churn risk
1         Active    3             12          100  30   Low
2         Active    4             100         0    70   Medium
3         Inactive  1             365         0    0    High
4         Active    0             -           0    0    Low
5         Inactive  0             -           0    0    High
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    collect_rows,
    write_bank_dataset,
)
from tillbook.jobs import JOBS


def customer(
    customer_id: int, status: str, city: str, segment: str, join_date: str | None = None
) -> dict:
    return dict(
        customer_id=customer_id,
        status=status,
        city=city,
        customer_segment=segment,
        join_date=join_date,
    )


def loan(
    loan_id: int, customer_id: int, loan_type: str, amount: str, rate: str, status: str
) -> dict:
    terms = dict(loan_amount=amount, interest_rate=rate, monthly_installment="5")
    return dict(
        loan_id=loan_id,
        customer_id=customer_id,
        loan_type=loan_type,
        loan_status=status,
        **terms
    )


def make_outflow(amount: str, category: str) -> dict:
    return make_transaction(2, "2025-12-22", amount, "Out") | {
        "merchant_category": category
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    timestamps = dict.fromkeys(["posted_at", "received_at"], "2026-04-02T09:00")
    data_dir = write_bank_dataset(
        tmp_path_factory.mktemp("worked"),
        dim_customers=[
            customer(1, "Active", "ayr", "Private", "2026-02-10"),
            customer(2, "Active", " AYR", "private "),
            customer(3, " INACTIVE", "Ely", "Student"),
            customer(4, "Active", "Rye", "Student", "2026-02-28"),
            customer(5, "Inactive", "Rye", "Everyday"),
        ],
        dim_accounts=[
            {"account_id": key, "customer_id": key % 10} for key in (1, 11, 2, 3)
        ],
        fact_transactions=with_transaction_ids(
            make_transaction(1, "2025-12-01", "100", "In") | {"channel": "Counter"},
            make_transaction(1, "2026-03-05", "10", "Out")
            | {"channel": "App", "is_fraud_flag": True},
            make_transaction(11, "2026-03-20", "-20", "out") | {"channel": " APP"},
            make_outflow("30", "Rent"),
            make_outflow("15", "Fuel"),
            make_outflow("15", "Books"),
            make_outflow("10", "Toys"),
            make_transaction(3, "2025-04-01", "50", "Hold"),
        ),
        fact_loans=[
            loan(1, 1, "Housing", "100", "12", "Active"),
            loan(2, 1, " housing", "200", "9", "Closed"),
            loan(3, 2, "Vehicle", "200", "7", "Overdue"),
            loan(4, 3, "Vehicle", "400", "3", "CLOSED "),
            loan(5, 99, "Vehicle", "100", "3", "Closed"),
        ],
        transaction_feed=[
            {
                "event_id": 1,
                "transaction_id": 1,
                **timestamps,
                **make_transaction(1, "2026-03-01", "90", "In"),
            }
        ],
    )
    return lambda name: JOBS[name](spark, data_dir)


def test_watchlist_sorts_by_risk_then_idle_days_with_nulls_last(run):
    columns = (
        "list_position",
        "customer_id",
        "churn_risk",
        "days_since_last_transaction",
    )
    assert collect_rows(run("churn_watchlist"), *columns) == [
        (1, 3, "High", 365),
        (2, 5, "High", None),
        (3, 2, "Medium", 100),
        (4, 1, "Low", 12),
        (5, 4, "Low", None),
    ]


def test_churn_breakdown_includes_city_subtotals_and_grand_total(run):
    totals_df = run("churn_risk_breakdown").filter("rolled_up >= 6")
    counts = collect_by_key(
        totals_df, "city_clean", "rolled_up", "high_count", "medium_count", "low_count"
    )
    assert counts == {
        "Ayr": (6, 0, 1, 1),
        "Ely": (6, 1, 0, 0),
        "Rye": (6, 1, 0, 1),
        None: (7, 2, 1, 2),
    }


def test_december_outflows_cause_the_only_risk_transition(run):
    transitions_df = run("churn_risk_transitions").filter(
        "churn_risk != previous_churn_risk"
    )
    assert collect_rows(transitions_df) == [
        (date(2025, 12, 31), "Low", "Medium", 1, 1.0)
    ]


def test_cohort_retention_counts_multi_account_customer_once(run):
    february = date(2026, 2, 1)
    cohorts = sorted(collect_rows(run("cohort_retention")))
    assert cohorts == [(february, 0, 2, 0, 0), (february, 1, 2, 1, 50)]


def test_inactivity_is_grouped_by_prior_activity_level(run):
    assert sorted(collect_rows(run("inactivity_by_activity_level"))) == [
        (1, 2, 1, 50),
        (4, 1, 1, 100),
    ]


def test_volume_concentration_accumulates_in_descending_order(run):
    assert collect_rows(run("volume_concentration")) == [
        (1, 130, 1, 130, 0.52),
        (2, 70, 2, 200, 0.8),
        (3, 50, 3, 250, 1.0),
        (4, 0, 4, 250, 1.0),
        (5, 0, 5, 250, 1.0),
    ]


def test_channel_share_is_relative_to_monthly_total(run):
    assert sorted(
        collect_rows(run("channel_performance").dropna(subset="channel"))
    ) == [
        (date(2025, 12, 1), "counter", 1, 1, 100, 100 / 170, 0, 0),
        (date(2026, 3, 1), "app", 2, 1, 30, 1.0, 1, 10),
    ]


def test_top_categories_break_ties_by_name_and_shares_use_total_spend(run):
    assert sorted(collect_rows(run("top_spending_categories"))) == [
        (1, 1, None, 30, 1.0),
        (2, 1, "rent", 30, 30 / 70),
        (2, 2, "books", 15, 15 / 70),
        (2, 3, "fuel", 15, 15 / 70),
    ]


def test_city_totals_count_distinct_customers_and_sum_all_loans(run):
    assert collect_rows(run("city_loan_totals")) == [
        ("Ayr", 2, 500),
        ("Ely", 1, 400),
        ("Rye", 2, 0),
    ]


def test_segment_average_is_per_loan_and_truncated(run):
    averages = collect_rows(run("avg_loan_by_segment"))
    assert averages == [("Student", 400), ("Private", Decimal("166.666666"))]


def test_loan_type_share_is_relative_to_total_portfolio(run):
    assert sorted(collect_rows(run("loan_distribution_by_type"))) == [
        ("housing", 2, 1, 300, 0.3, 9, 12, Decimal("10.5")),
        ("vehicle", 3, 3, 700, 0.7, 3, 7, Decimal("4.333333")),
    ]


def test_loan_exposure_excludes_only_unknown_borrowers(run):
    assert sorted(collect_rows(run("loan_exposure_by_risk"))) == [
        ("High", "Low", 1, 2, 300),
        ("Low", "High", 1, 1, 400),
        ("Medium", "Medium", 1, 1, 200),
    ]


def test_installment_burden_excludes_closed_loans(run):
    burdens = sorted(collect_rows(run("installment_burden")))
    assert burdens == [(1, 1, 5, 100, 30, 0.6), (2, 1, 5, 0, 70, None)]


def test_streaming_churn_labels_match_batch_labels(run):
    labels = collect_by_key(
        run("stream_churn_risk"), "customer_id", "total_outflows", "churn_risk"
    )
    assert labels == {
        1: (30, "Low"),
        2: (70, "Medium"),
        3: (0, "High"),
        4: (0, "Low"),
        5: (0, "High"),
    }


def test_streamed_correction_moves_flow_to_corrected_month(run):
    assert sorted(collect_rows(run("stream_monthly_net_flow"))) == [
        (date(2025, 4, 1), 1, 0, 0, 0),
        (date(2025, 12, 1), 4, 0, 70, -70),
        (date(2026, 3, 1), 3, 90, 30, 60),
    ]
