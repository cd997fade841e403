"""Edge case tests for the reports, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    collect_rows,
)
from tillbook.reports import churn, queries
from tillbook.views.bank import Bank


@pytest.fixture
def bank_with(bank_of):
    """Return a dataset factory in which customers 1 to 3 each own the account with the same ID."""
    return lambda *transactions, **overrides: bank_of(
        **{
            "dim_customers": [{"customer_id": key} for key in (1, 2, 3)],
            "dim_accounts": [
                {"account_id": key, "customer_id": key} for key in (1, 2, 3)
            ],
            "fact_transactions": with_transaction_ids(*transactions),
            **overrides,
        }
    )


def test_negative_outgoing_amount_counts_as_outflow_but_increases_balance(
    spark, bank_with
):
    data_dir = bank_with(make_transaction(1, "2026-01-05", "-10", "Out"))
    assert collect_rows(
        queries.monthly_net_flow(spark, data_dir), "outflows", "net_flow"
    ) == [(10, -10)]
    assert collect_rows(
        queries.running_balance(spark, data_dir), "running_balance_change"
    ) == [(10,)]
    assert collect_rows(queries.reconcile_flows_by_currency(spark, data_dir))[0][
        2:
    ] == (-10, 10, 0, 20)


def test_mom_change_skips_missing_months_and_peak_tie_picks_earlier_month(
    spark, bank_with
):
    data_dir = bank_with(
        make_transaction(1, "2026-01-05", "5", "In"),
        make_transaction(1, "2026-03-05", "2", "In"),
        make_transaction(1, "2026-03-06", "3", "Out"),
    )
    assert collect_rows(queries.mom_inflow_change(spark, data_dir), "mom_change") == [
        (None,),
        (-3,),
    ]
    assert collect_rows(queries.peak_volume_month(spark, data_dir)) == [
        (date(2026, 1, 1), 1, 5)
    ]


def test_ties_leave_gaps_in_ranks_but_not_in_dense_ranks(spark, bank_with):
    totals = {1: "9", 2: "9", 3: "5"}
    data_dir = bank_with(
        *[
            make_transaction(key, None, total, direction)
            for key, total in totals.items()
            for direction in ("In", "Out")
        ]
    )
    ranks_df = queries.rank_customers_by_inflows(spark, data_dir)
    dense_ranks_df = queries.dense_rank_customers_by_outflows(spark, data_dir)
    assert collect_rows(ranks_df, "inflow_rank") == [(1,), (1,), (3,)]
    assert collect_rows(dense_ranks_df, "dense_outflow_rank") == [(1,), (1,), (2,)]


def test_averages_include_idle_customers_but_exclude_unused_accounts(spark, bank_with):
    data_dir = bank_with(
        *[make_transaction(key, None, "1", "Out") for key in (2, 2, 3, 3, 3)]
    )
    spenders = collect_rows(
        queries.above_avg_outflow_customers(spark, data_dir), "customer_id"
    )
    assert sorted(spenders) == [(2,), (3,)]
    assert collect_rows(queries.above_avg_activity_accounts(spark, data_dir)) == [
        (3, 3)
    ]


def test_null_transaction_date_sorts_first_and_is_not_latest(spark, bank_with):
    data_dir = bank_with(
        make_transaction(1, "2026-01-05"),
        make_transaction(1, "2026-01-05"),
        make_transaction(1, None),
    )
    day = date(2026, 1, 5)
    next_df = queries.next_transaction_date(spark, data_dir)
    first_df = queries.first_transaction_date(spark, data_dir)
    latest_df = queries.latest_transaction_per_account(spark, data_dir)
    assert collect_rows(next_df) == [
        (1, 3, None, day),
        (1, 1, day, day),
        (1, 2, day, None),
    ]
    assert collect_rows(first_df, "first_transaction_date") == [(None,)] * 3
    assert collect_rows(latest_df, "transaction_id") == [(2,)]


def test_loan_lead_requires_five_transactions_and_no_loan_history(spark, bank_with):
    data_dir = bank_with(
        *[make_transaction(key) for key in [1] * 4 + [2] * 5 + [3] * 5],
        fact_loans=[{"loan_id": 1, "customer_id": 3, "loan_status": "Closed"}],
    )
    assert collect_rows(
        queries.active_customers_without_loans(spark, data_dir), "customer_id"
    ) == [(2,)]


def test_month_end_balances_carry_forward_through_inactive_months(spark, bank_with):
    data_dir = bank_with(
        make_transaction(1, "2024-01-31", "10", "In"),
        make_transaction(1, "2024-03-01", "4", "Out"),
        make_transaction(1, "2024-04-01", "99", "In"),
    )
    assert sorted(
        collect_rows(queries.month_end_balances(spark, data_dir, date(2024, 4, 20)))
    ) == [
        (1, date(2024, 1, 31), 1, 10, 10),
        (1, date(2024, 2, 29), 0, 0, 10),
        (1, date(2024, 3, 31), 1, -4, 6),
    ]


def test_account_is_dormant_after_a_full_year_or_if_never_used(spark, bank_with):
    data_dir = bank_with(
        make_transaction(1, "2025-04-01"),
        make_transaction(2, "2025-03-31", "7", "In"),
        dim_accounts=[
            {"account_id": key, "open_date": "2025-01-01"} for key in (1, 2, 3)
        ],
    )
    dormant_df = queries.dormant_accounts(spark, data_dir)
    dormant_by_account = collect_by_key(
        dormant_df, "account_id", "days_idle", "balance_change"
    )
    assert dormant_by_account == {2: (366, 7), 3: (455, 0)}


def test_churn_history_starts_at_join_date_and_has_no_lookahead(spark, bank_with):
    data_dir = bank_with(
        make_transaction(1, "2020-01-01", "1", "In"),
        make_transaction(1, "2026-03-01", "1", "In"),
        make_transaction(1, "2026-04-01", "9", "Out"),
        dim_customers=[{"customer_id": 1, "join_date": "2026-02-28"}],
    )
    assert sorted(collect_rows(queries.churn_risk_history(spark, data_dir))) == [
        (1, date(2026, 2, 28), 1, 2250, "Medium", None),
        (1, date(2026, 3, 31), 2, 30, "Low", "Medium"),
    ]


def test_inactive_month_breaks_overspending_streak(spark, bank_with):
    months = ["2025-08", "2025-09", "2025-11", "2025-12", "2026-01"]
    data_dir = bank_with(
        *[make_transaction(1, f"{month}-15", "2", "Out") for month in months]
    )
    streaks = collect_rows(queries.overspending_streaks(spark, data_dir))
    assert streaks == [(1, date(2025, 11, 1), date(2026, 1, 1), 3, 6)]


def test_loan_amortization_rounds_interest_monthly(spark, bank_of):
    cases = {
        ("1000", "12", "100", "2026-02-28"): (
            2,
            2,
            Decimal("19.10"),
            Decimal("819.10"),
        ),
        ("150.50", "12", "100", "2025-04-01"): (12, 2, Decimal("2.03"), 0),
        ("100", "0", "0", "2026-01-01"): (3, 3, 0, 100),
        ("100", "5", "10", "2026-09-01"): (0, 0, 0, 100),
        ("100", "-1", "10", "2026-01-01"): (None,) * 4,
        ("100", "5", "10", None): (None,) * 4,
        ("999999999999.99", "999.99", "0", "0001-01-01"): (None,) * 4,
    }
    columns = ("loan_amount", "interest_rate", "monthly_installment", "start_date")
    loans = [dict(zip(columns, case), loan_id=key) for key, case in enumerate(cases)]
    balances_df = queries.loan_outstanding_balances(spark, bank_of(fact_loans=loans))
    assert collect_by_key(balances_df, *balances_df.columns) == dict(
        enumerate(cases.values())
    )


def test_rejects_unknown_churn_level(spark, empty_bank):
    with pytest.raises(ValueError, match="High, Medium, Low"):
        churn.high_churn_customers(Bank(spark, empty_bank).profile, "high")
