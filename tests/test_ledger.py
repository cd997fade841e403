"""Tests that reports return the same ordered rows from a shared ledger as from transactions."""

import pytest

from tests.support import (
    assert_matches_definition,
    with_transaction_ids,
    make_transaction,
    collect_rows,
)
from tillbook.reports import accounts
from tillbook.views.bank import Bank

REPORTS = [
    accounts.first_transaction_date,
    accounts.next_transaction_date,
    accounts.running_balance,
]

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("bank", ["awkward_bank", "empty_bank"])
def test_ledger_reports_match_sql_definitions(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    ledger = accounts.Ledger(Bank(spark, data_dir).transactions)
    for report in REPORTS:
        assert_matches_definition(report(ledger), report.__name__, data_dir)


def test_ledger_preserves_duplicates_nulls_and_negative_amounts(spark, bank_of):
    rows = with_transaction_ids(
        make_transaction(1, "2026-01-05", "-9999999999.99", "Out"),
        make_transaction(1, "2026-01-04", "-2.50", "In"),
        make_transaction(1, None, None, "Out"),
        make_transaction(None, "2026-01-06", "3.00", " out"),
        make_transaction(None, "2026-01-06", "-4.00"),
    )
    transactions = Bank(spark, bank_of(fact_transactions=rows * 2)).transactions
    ledger = accounts.Ledger(transactions)
    for report in REPORTS:
        actual_df = report(ledger)
        expected_df = report(transactions)
        assert actual_df.dtypes == expected_df.dtypes and collect_rows(
            actual_df
        ) == collect_rows(expected_df)
