"""Tests for the views, using datasets small enough to verify by hand. All customers are fictional."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.support import (
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    collect_rows,
    write_rows,
)
from tillbook.reports.queries import high_value_customers
from tillbook.views import queries
from tillbook.views.catalog import VIEWS, drop_views


def test_multiple_accounts_and_loans_do_not_cause_join_fanout(spark, bank_of):
    data_dir = bank_of(
        dim_customers=[
            {"customer_id": 1, "birth_date": "2001-12-31", "join_date": "2026-03-31"},
            {"customer_id": 2, "status": " inactive "},
        ],
        dim_accounts=[
            {"account_id": 1, "customer_id": 1, "currency": "VLT"},
            {
                "account_id": 2,
                "customer_id": 1,
                "currency": "ORX",
                "account_status": "Closed",
            },
        ],
        fact_transactions=with_transaction_ids(
            make_transaction(1, "2026-01-05", "10", "in "),
            make_transaction(2, "2026-04-02", "-3", "OUT"),
            make_transaction(2, None, "7", "Hold"),
            make_transaction(2, "2026-01-05", None, "In"),
            make_transaction(3, "2026-01-05", "1000", "In"),
        ),
        fact_loans=[
            {
                "loan_id": 1,
                "customer_id": 1,
                "loan_amount": "100",
                "interest_rate": "5",
            },
            {
                "loan_id": 2,
                "customer_id": 1,
                "loan_amount": "900",
                "interest_rate": "10",
            },
        ],
    )
    profiles = {
        row.customer_id: row for row in queries.customer_360(spark, data_dir).collect()
    }
    active, inactive = profiles[1], profiles[2]

    assert (active.age, active.age_group, active.tenure_months) == (25, "25-34", 1)
    assert (active.transactions_count, active.total_inflows, active.total_outflows) == (
        4,
        10,
        3,
    )
    assert active.avg_transaction_amount == Decimal("6.666666")
    assert (active.loans_count, active.total_loan_amount, active.avg_interest_rate) == (
        2,
        1000,
        7.5,
    )
    assert (active.days_since_last_transaction, active.churn_risk) == (-1, "Low")
    assert inactive[10:] == (0, 0, 0, 0, None, None, 0, 0, 0, "High")


def test_aggregate_column_types_are_independent_of_data_size(spark, empty_bank):
    types = dict(queries.customer_360(spark, empty_bank).dtypes)
    assert {types[name] for name in types if name.startswith("total_")} == {
        "decimal(38,2)"
    }
    assert {types[name] for name in types if name.startswith("avg_")} == {
        "decimal(38,6)"
    }
    assert {types[name] for name in types if name.endswith("_count")} == {"bigint"}


def test_monthly_sum_is_null_only_when_all_amounts_are_null(spark, bank_of):
    data_dir = bank_of(
        dim_accounts=[{"account_id": 1}],
        fact_transactions=with_transaction_ids(
            make_transaction(1, None, None, "In"),
            make_transaction(1, "2026-01-05", None, "In"),
            make_transaction(1, "2026-01-06", "2", "Out"),
        ),
    )
    assert set(
        collect_rows(queries.monthly_customer_transactions(spark, data_dir))
    ) == {
        (None, None, 1, None, 0),
        (None, date(2026, 1, 1), 2, 0, 2),
    }


def test_loan_types_are_grouped_case_insensitively_and_labeled_by_min_value(
    spark, bank_of
):
    loan_types = ["housing", " Housing", "HOUSING ", "", None]
    loans = [
        {"loan_id": key, "loan_type": loan_type}
        for key, loan_type in enumerate(loan_types)
    ]
    summary_df = queries.loan_risk_summary(spark, bank_of(fact_loans=loans))
    assert collect_by_key(summary_df, "loan_type", "loans_count") == {
        "HOUSING": 3,
        "": 1,
        None: 1,
    }


def test_published_views_can_be_queried_replaced_and_dropped(spark, bank_of):
    data_dir = bank_of(dim_customers=[{"customer_id": 1, "birth_date": "2000-06-01"}])
    for year in (2026, 2030):
        queries.publish_view_layer(spark, data_dir, date(year, 1, 1))
        assert collect_rows(spark.sql("SELECT Age FROM vw_customer_360")) == [
            (year - 2000,)
        ]

    drop_views(spark)
    assert not any(map(spark.catalog.tableExists, VIEWS))
    assert queries.clean_customers(spark, data_dir).count() == 1


def test_snapshot_ignores_source_changes_until_refreshed(spark, bank_of):
    data_dir = bank_of(
        dim_customers=[{"customer_id": key} for key in (1, 2)],
        dim_accounts=[{"account_id": key, "customer_id": key} for key in (1, 2)],
        fact_transactions=with_transaction_ids(
            make_transaction(1, None, "5000", "In"),
            make_transaction(2, None, "5000.01", "In"),
        ),
    )
    high_value_customers(spark, data_dir)
    updated_rows = with_transaction_ids(make_transaction(1, None, "9000", "In"))
    write_rows(
        Path(data_dir, "fact_transactions.parquet"), "fact_transactions", updated_rows
    )
    assert collect_rows(spark.table("high_value_customers"), "customer_id") == [(2,)]

    high_value_customers(spark, data_dir)
    assert collect_rows(spark.table("high_value_customers"), "customer_id") == [(1,)]
