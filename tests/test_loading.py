"""Tests for delivery loading: table output, quarantined records and crash recovery."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.stops import run_with_crashes
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    stored,
)
from tests.work_done import measured
from tillbook.plans import file_loading, loading
from tillbook.sources.files import write_files
from tillbook.sources.schemas import CUSTOMERS, TABLES, TRANSACTIONS
from tillbook.sources.tables import read_table


def with_line_numbers(*rows: dict) -> list[dict]:
    return [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]


def test_load_reports_first_defect_and_cascades_rejections(spark, bank_of, output_dir):
    # The invalid values are synthetic test data.
    data_dir = bank_of(
        raw_customers=with_line_numbers(
            {"birth_date": "soon"},
            {"customer_id": 1, "birth_date": "soon", "gender": "too wide"},
            {"customer_id": 2, "gender": "too wide"},
            {"customer_id": 1},
            {"customer_id": 1},
        ),
        raw_accounts=with_line_numbers(
            {"account_id": 1, "customer_id": 2}, {"account_id": 2}
        ),
        raw_transactions=with_line_numbers(
            {"transaction_id": 1, "account_id": 2},
            {"transaction_id": 1, "account_id": 1},
        ),
    )
    outcomes = sorted(
        collect_rows(loading.load_bank_tables(spark, data_dir, output_dir))
    )
    assert [outcome for *_, outcome in outcomes] == [
        *["missing_parent", "loaded"],
        *["null_key", "bad_value", "too_long", "loaded", "duplicate_key"],
        *["loaded", "missing_parent"],
    ]
    quarantine_df = stored(spark, output_dir, "quarantine/dim_customers")
    assert collect_by_key(quarantine_df, "line_no", "birth_date") == {
        1: "soon",
        2: "soon",
        3: None,
        5: None,
    }


def test_append_is_idempotent_after_crash(spark, awkward_bank, output_dir):
    def append():
        return loading.append_delivery(spark, awkward_bank, output_dir)

    run_with_crashes(append, versions={2})
    outcomes_df = append()
    assert_matches_definition(outcomes_df, "append_delivery", awkward_bank)

    loaded_keys = collect_rows(
        outcomes_df.filter("outcome = 'loaded'"), "table_name", "key_value"
    )
    for table in TABLES:
        before = collect_rows(read_table(spark, awkward_bank, table))
        after = collect_rows(read_table(spark, output_dir, table))
        added_keys = [key for name, key in loaded_keys if name == table.name]
        assert set(before) <= set(after)
        assert sorted(row[0] for row in after) == sorted(
            [row[0] for row in before] + added_keys
        )


def test_append_validates_keys_against_earlier_deliveries(spark, bank_of, output_dir):
    customers = with_line_numbers({"customer_id": 1})
    loading.append_delivery(spark, bank_of(raw_customers=customers), output_dir)
    second_dir = bank_of(
        raw_customers=customers,
        raw_loans=with_line_numbers({"loan_id": 1, "customer_id": 1}),
    )
    outcomes = collect_by_key(
        loading.append_delivery(spark, second_dir, output_dir), "table_name", "outcome"
    )
    assert outcomes == {"dim_customers": "duplicate_key", "fact_loans": "loaded"}


def test_upsert_retry_after_crash_reports_original_changes(
    spark, awkward_bank, output_dir
):
    def upsert():
        return loading.upsert_customers(spark, awkward_bank, output_dir, "monday")

    run_with_crashes(upsert, versions={1})
    result_df = upsert()
    assert_matches_definition(result_df, "upsert_customers", awkward_bank)
    customers_df = read_table(spark, output_dir, CUSTOMERS)
    assert_same_rows(
        collect_rows(customers_df), collect_rows(result_df.drop("change_kind"))
    )
    quarantine_df = stored(spark, output_dir, "quarantine/upsert/monday/dim_customers")
    assert set(collect_rows(quarantine_df, "outcome")) == {
        ("null_key",),
        ("bad_value",),
        ("too_long",),
    }


def test_upsert_after_append_updates_existing_customers(spark, bank_of, output_dir):
    data_dir = bank_of(
        dim_customers=[{"customer_id": 1, "city": "Old"}],
        raw_customers=with_line_numbers(
            {"customer_id": 1, "city": "New"}, {"customer_id": 2}
        ),
    )
    loading.append_delivery(spark, data_dir, output_dir)
    result_df = loading.upsert_customers(spark, data_dir, output_dir)
    assert collect_by_key(result_df, "customer_id", "change_kind") == {
        1: "updated",
        2: "unchanged",
    }


def test_file_load_preserves_values_and_partitions_by_month(
    spark, awkward_bank, tmp_path, output_dir
):
    transactions_df = read_table(spark, awkward_bank, TRANSACTIONS)
    write_files(
        transactions_df.filter("transaction_id < 7000"), f"{tmp_path}/csv", "csv"
    )
    write_files(
        transactions_df.filter("transaction_id >= 7000"), f"{tmp_path}/json", "json"
    )

    file_loading.load_transaction_files(spark, str(tmp_path), output_dir)
    loaded_df = file_loading.load_transaction_files(spark, str(tmp_path), output_dir)
    expected_df = transactions_df.selectExpr(
        "*",
        "if(transaction_id < 7000, 'csv', 'json')",
        "trunc(transaction_date, 'month')",
    )
    assert_same_rows(collect_rows(loaded_df), collect_rows(expected_df))
    assert all("/transaction_month=" in path for path in loaded_df.inputFiles())


def write_lines(path: Path, *records: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(records) + "\n")


def test_malformed_records_and_nonstandard_values_are_quarantined(
    spark, tmp_path, output_dir
):
    # The malformed records are synthetic test data.
    invalid_records = {
        "csv": [
            "2,1,yesterday,,1,,,,,",
            "3,1",
            '6,,,,"1,5",,,,,',
            "7,,,,1e3,,,,,",
            "8,,2025-07,,,,,,,",
            "9,,2025-03-09 junk,,,,,,,",
        ],
        "json": ['{"transaction_id": 5, "amount": "many"}', "{oops", '{"amount": 1e3}'],
    }
    valid_csv = ["1,1,2026-01-05,,1.50,,,,,true", "10,,,,,,,,,0", "11,,,,,,,,,1"]
    valid_json = json.dumps(dict.fromkeys(TRANSACTIONS.columns) | {"transaction_id": 4})
    write_lines(
        tmp_path / "csv" / "a.csv",
        ",".join(TRANSACTIONS.columns),
        *valid_csv,
        *invalid_records["csv"],
    )
    write_lines(tmp_path / "json" / "a.json", *invalid_records["json"], valid_json)

    loaded_df = file_loading.load_transaction_files(spark, str(tmp_path), output_dir)
    assert collect_by_key(
        loaded_df, "transaction_id", "transaction_month", "is_fraud_flag"
    ) == {
        1: (date(2026, 1, 1), True),
        4: (None, None),
        10: (None, False),
        11: (None, True),
    }
    quarantine_df = stored(spark, output_dir, "quarantine/transaction_files")
    assert sorted(
        (fmt, record.strip()) for fmt, record, _ in collect_rows(quarantine_df)
    ) == sorted(
        (fmt, record) for fmt, records in invalid_records.items() for record in records
    )


def test_quarantine_does_not_rescan_valid_files(spark, tmp_path, output_dir):
    # Synthetic test data: duplicate records, empty records and one with an invalid date.
    header = ",".join(TRANSACTIONS.columns)
    invalid_record = "2,1,yesterday,,1,,,,,"
    valid_records = ["1,1,2026-01-05,,1.50,,,,,true", ",,,,,,,,,"] * 500
    write_lines(tmp_path / "csv" / "a.csv", header, *valid_records)
    write_lines(tmp_path / "csv" / "b.csv", header, invalid_record)

    with measured(spark) as metrics:
        loaded_df = file_loading.load_transaction_files(
            spark, str(tmp_path), output_dir
        )
    assert metrics.rows_read < 2.1 * len(valid_records)
    counts_df = loaded_df.groupBy("transaction_id", "amount").count()
    assert_same_rows(
        collect_rows(counts_df), [(1, Decimal("1.50"), 500), (None, None, 500)]
    )
    quarantine_df = stored(spark, output_dir, "quarantine/transaction_files")
    assert collect_rows(quarantine_df) == [("csv", invalid_record, "bad_value")]


def test_delivery_is_validated_across_files(spark, tmp_path, output_dir):
    # The invalid records are synthetic test data.
    records = {
        "raw_customers": [
            "2,1,,,,,,,,",
            "3,x,,,,,,,,",
            "4,2,,,,,,,,",
            "4,2,,,,,,,,",
            "5,3",
        ],
        "raw_accounts": ["1,1,1,,,,,", "2,2,2,,,,,"],
        "raw_transactions": ["1,1,1,,,1.005,,,,,true", "2,2,1,,,1e3,,,,,true"],
        "raw_loans": [],
    }
    for table in TABLES:
        header = ",".join(["line_no", *table.columns])
        write_lines(
            tmp_path / f"{table.delivery_name}.csv",
            header,
            *records[table.delivery_name],
        )
    first_customer = dict.fromkeys(CUSTOMERS.columns) | {"line_no": 1, "customer_id": 1}
    write_lines(tmp_path / "raw_customers.json", json.dumps(first_customer))

    file_loading.load_delivery_files(spark, str(tmp_path), output_dir)
    result_df = file_loading.load_delivery_files(spark, str(tmp_path), output_dir)
    assert [
        row[-1]
        for row in sorted(collect_rows(result_df, "table_name", "line_no", "outcome"))
    ] == [
        *["loaded", "missing_parent"],
        *[
            "loaded",
            "duplicate_key",
            "bad_value",
            "unnumbered",
            "unnumbered",
            "unreadable",
        ],
        *["loaded", "bad_value"],
    ]
    transactions_df = spark.read.parquet(f"{output_dir}/fact_transactions")
    assert collect_rows(transactions_df, "amount", "is_fraud_flag") == [
        (Decimal("1.01"), True)
    ]
    quarantine_df = stored(spark, output_dir, "quarantine/fact_transactions")
    assert collect_rows(quarantine_df, "record") == [(records["raw_transactions"][1],)]


def test_loads_csv_with_bom_and_crlf(spark, tmp_path):
    Path(tmp_path, "csv").mkdir()
    text = ",".join(TRANSACTIONS.columns) + "\r\n1,,,,,,,,,true\r\n"
    Path(tmp_path, "csv", "sheet.csv").write_bytes(text.encode("utf-8-sig"))
    loaded_df = file_loading.load_transaction_files(spark, str(tmp_path))
    assert collect_by_key(loaded_df, "transaction_id", "is_fraud_flag") == {1: True}


def test_empty_input_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        file_loading.load_transaction_files(spark, str(tmp_path))
