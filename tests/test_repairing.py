"""Tests for delivery reconciliation and duplicate consolidation."""

from tests.support import (
    assert_same_rows,
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    collect_rows,
    stored,
)
from tillbook.plans.repairing import consolidate_duplicates, reconcile_delivery
from tillbook.sources.schemas import TABLES
from tillbook.sources.tables import read_table


def test_reconciliation_classifies_differences_and_ignores_rounding(spark, bank_of):
    existing = {
        "amount": "1.50",
        "channel": "App",
        "city": "Ayr",
        "is_fraud_flag": True,
    }
    # The invalid date is synthetic test data.
    incoming = {
        "amount": "1.499",
        "channel": " APP",
        "direction": "In",
        "transaction_date": "soon",
    }
    data_dir = bank_of(
        fact_transactions=with_transaction_ids(existing),
        raw_transactions=with_transaction_ids(
            incoming | {"line_no": 1, "is_fraud_flag": "0"}, incoming | {"line_no": 2}
        ),
    )
    differences_df = reconcile_delivery(spark, data_dir)
    assert collect_by_key(
        differences_df, "column_name", "difference", "delivered_value", "stored_value"
    ) == {
        "transaction_date": ("bad_value", "soon", None),
        "direction": ("filled", "In", None),
        "city": ("cleared", None, "Ayr"),
        "channel": ("spelling", " APP", "App"),
        "is_fraud_flag": ("changed", "0", "1"),
    }


def test_consolidation_merges_into_master_record_and_is_idempotent(
    spark, bank_of, tmp_path
):
    base_customer = {"first_name": "Made", "birth_date": "1990-01-01"}
    data_dir = bank_of(
        dim_customers=[
            base_customer | {"customer_id": 1, "last_name": "Upname"},
            base_customer | {"customer_id": 2, "last_name": "Upnane"},
        ],
        dim_accounts=[
            {"account_id": 7, "customer_id": 2},
            {"account_id": 8, "customer_id": 99},
        ],
        fact_transactions=with_transaction_ids(
            *[make_transaction(7, "2026-03-30", "5", "Out")] * 2
        ),
        fact_loans=[{"loan_id": 1, "customer_id": 2, "loan_amount": "100"}],
    )
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    result_df = consolidate_duplicates(spark, data_dir, first_run_dir).drop(
        "last_transaction_date"
    )
    assert collect_rows(result_df) == [(1, 2, 1, 1, 0, 5, 1, 100, "Medium", "Low")]
    merged_df = stored(spark, first_run_dir, "merged_customers")
    assert collect_rows(merged_df, "customer_id", "master_customer_id") == [(2, 1)]
    removed_df = stored(spark, first_run_dir, "removed_transactions")
    assert collect_rows(removed_df, "transaction_id", "original_id") == [(2, 1)]

    consolidate_duplicates(spark, first_run_dir, second_run_dir)
    for table in TABLES:
        assert_same_rows(
            *(
                collect_rows(read_table(spark, path, table))
                for path in (first_run_dir, second_run_dir)
            )
        )
