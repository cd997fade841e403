"""Tests that data quality checks flag only the injected defects. All names are fictional."""

from datetime import date

from tests.support import (
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    collect_rows,
)
from tillbook.quality import queries


def make_customers(*records: tuple) -> list[dict]:
    columns = ("first_name", "last_name", "birth_date")
    return [
        dict(zip(columns, record), customer_id=key)
        for key, record in enumerate(records, 1)
    ]


def test_future_transactions_exclude_reporting_date(spark, bank_of):
    days = ["2026-04-01", "2026-04-02", None]
    data_dir = bank_of(
        fact_transactions=with_transaction_ids(
            *[make_transaction(1, day) for day in days]
        )
    )
    assert collect_rows(
        queries.dq_future_transactions(spark, data_dir), "transaction_id"
    ) == [(2,)]


def test_finds_customers_without_accounts_despite_null_foreign_key(spark, bank_of):
    data_dir = bank_of(
        dim_customers=[{"customer_id": 1}], dim_accounts=[{"account_id": 1}]
    )
    assert collect_rows(
        queries.dq_customers_without_accounts(spark, data_dir), "customer_id"
    ) == [(1,)]


def test_duplicate_check_ignores_case_and_padding_but_not_accents(spark, bank_of):
    dob = "1990-01-01"
    records = make_customers(
        (" Éva", "rux", dob), ("éva", "RUX ", dob), ("Eva", "Rux", dob)
    )
    duplicates_df = queries.dq_duplicate_customers(
        spark, bank_of(dim_customers=records)
    )
    assert collect_rows(duplicates_df) == [("Éva", "RUX", date(1990, 1, 1), 2)]


def test_duplicate_clusters_include_transitive_fuzzy_matches(spark, bank_of):
    dob = "1900-01-01"
    records = make_customers(
        ("Mira", "Tolvex", dob),
        ("Mya", "Tolve", dob),
        ("MIRA ", "Tolve", dob),
        ("Mia", "Tolve", dob),
        ("mira", "tolvex", dob),
        ("Mira", "Tolvex", "1900-01-02"),
        ("Mira", "Tlovex", dob),
        ("Mira", " ", dob),
        ("Mira", " ", dob),
        ("Mira", "Tolvex", None),
    )
    clusters_df = queries.duplicate_customer_clusters(
        spark, bank_of(dim_customers=records)
    )
    expected = {key: (1, 5) if key <= 5 else (key, 1) for key in range(1, 11)}
    assert collect_by_key(clusters_df, *clusters_df.columns) == expected


def test_duplicate_transaction_check_distinguishes_null_from_empty_city(spark, bank_of):
    row = make_transaction(1, "2026-01-05", "5", "Out")
    rows = with_transaction_ids(
        row, row | {"direction": " OUT", "is_fraud_flag": True}, row | {"city": ""}
    )
    duplicates_df = queries.dq_repeated_transactions(
        spark, bank_of(fact_transactions=rows)
    )
    assert collect_rows(
        duplicates_df, "transaction_id", "original_id", "group_size"
    ) == [(2, 1, 2)]


def test_outliers_exceed_ten_times_lower_median_in_groups_of_five_or_more(
    spark, bank_of
):
    amounts = {1: ["1", "1", "2", "3", "20", "-20.01"], 2: ["1", "1", "1", "500"]}
    rows = with_transaction_ids(
        *[
            make_transaction(key, None, amount)
            for key in amounts
            for amount in amounts[key]
        ]
    )
    outliers_df = queries.dq_amount_outliers(spark, bank_of(fact_transactions=rows))
    assert collect_rows(outliers_df, "transaction_id", "median_amount") == [(6, 2)]


def test_transaction_check_returns_one_row_per_defect(spark, bank_of):
    data_dir = bank_of(
        dim_accounts=[
            {"account_id": 1, "open_date": "2026-01-01", "close_date": "2026-01-31"}
        ],
        fact_transactions=with_transaction_ids(
            make_transaction(1, "2026-01-01", "0", "in"),
            make_transaction(1, "2026-01-31", None, "Out"),
            make_transaction(1, "2026-02-01", "-1", None),
            make_transaction(None, "2020-01-01", "1", "In"),
        ),
    )
    assert sorted(collect_rows(queries.dq_transaction_defects(spark, data_dir))) == [
        (3, "after_closing", 1),
        (3, "negative_amount", 1),
        (3, "unknown_direction", 1),
        (4, "no_account", None),
    ]


def test_customer_account_and_loan_checks_flag_only_values_past_thresholds(
    spark, bank_of
):
    customer_key = {"customer_id": 1}
    base_loan = customer_key | {
        "loan_amount": "1200",
        "interest_rate": "10",
        "loan_status": "Active",
    }
    data_dir = bank_of(
        dim_customers=make_customers(
            ("A", "B", "2008-04-01"), ("A", " ", "2008-04-02")
        ),
        dim_accounts=[
            customer_key
            | {"account_id": 1, "account_status": "Open", "close_date": "2026-04-01"},
            customer_key
            | {"account_id": 2, "account_status": " OPEN", "close_date": "2026-03-31"},
        ],
        fact_loans=[
            base_loan
            | {"loan_id": 1, "monthly_installment": "10", "end_date": "2026-04-01"},
            base_loan | {"loan_id": 2, "monthly_installment": "9.99"},
        ],
    )
    customer_defects = collect_rows(queries.dq_customer_defects(spark, data_dir))
    loan_defects = collect_rows(queries.dq_loan_defects(spark, data_dir))
    assert sorted(customer_defects) == [(2, "minor"), (2, "missing_name")]
    assert collect_rows(queries.dq_account_defects(spark, data_dir)) == [
        (2, "open_after_closing", 1)
    ]
    assert loan_defects == [(2, "installment_below_interest", 1)]


def test_detects_primary_key_foreign_key_and_length_violations(spark, bank_of):
    data_dir = bank_of(
        raw_customers=[
            {"line_no": 1, "customer_id": 1, "first_name": "😀" * 50},
            {"line_no": 2, "customer_id": 1, "last_name": "x" * 50 + " "},
            {"line_no": 3},
        ],
        raw_accounts=[
            {"line_no": 1, "account_id": 1, "customer_id": 9},
            {"line_no": 2, "account_id": 2},
        ],
    )
    key_violations = collect_rows(queries.primary_key_violations(spark, data_dir))
    length_violations = collect_rows(
        queries.length_violations(spark, data_dir).filter("rows_count > 0")
    )
    assert set(key_violations) == {("raw_customers", 1, 2), ("raw_customers", None, 1)}
    assert collect_rows(queries.foreign_key_violations(spark, data_dir)) == [
        ("raw_accounts", 1, 1, 9)
    ]
    assert length_violations == [("raw_customers", "last_name", 50, 1)]
