"""Tests that jobs avoid unnecessary scans and shuffles of the transactions table."""

import pytest

from tests.stops import Stopped, inject_crash
from tests.support import assert_matches_definition, make_transaction, read_rows, stored
from tests.work_done import measured
from tillbook.jobs import JOBS
from tillbook.plans.changes import ChangeLog
from tillbook.plans.publishing import run_all_reports
from tillbook.plans.recent_days import RecentDays
from tillbook.sources.schemas import TABLES, TRANSACTIONS
from tillbook.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def tables(sample_bank) -> dict[str, list[dict]]:
    return {table.name: read_rows(sample_bank, table.name) for table in TABLES}


@pytest.fixture(scope="module")
def size(tables) -> int:
    return len(tables["fact_transactions"])


@pytest.mark.parametrize(
    "name, passes",
    [
        ("running_balance", 2),
        ("next_transaction_date", 2),
        ("first_transaction_date", 2),
        ("dq_amount_outliers", 3),
        ("approx_amount_quantiles", 1),
        ("approx_column_profile", 1),
        ("overspending_streaks", 1),
        ("top_spending_categories", 1),
        ("churn_risk_history", 1),
        ("cohort_retention", 1),
        ("approx_active_customers", 1),
    ],
)
def test_transaction_scans_stay_within_limit(spark, sample_bank, size, name, passes):
    with measured(spark) as metrics:
        JOBS[name](spark, sample_bank).write.format("noop").mode("append").save()
    assert size <= metrics.rows_read_from("fact_transactions") <= passes * size


def test_run_all_reports_shares_transaction_scans(spark, sample_bank, size):
    with measured(spark) as metrics:
        run_all_reports(spark, sample_bank)
    assert size <= metrics.rows_read_from("fact_transactions") <= 6 * size


def test_run_all_reports_scans_large_table_at_most_five_times_and_never_reads_outputs(
    spark, sample_bank, output_dir, size, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.spreading._FILE_BYTES_PER_TASK", 2**17)
    with measured(spark) as metrics:
        summary_df = run_all_reports(spark, sample_bank, output_dir)
    assert metrics.rows_read_from("fact_transactions") <= 5 * size
    assert not metrics.rows_read_from(f"{output_dir}/reports")
    assert_matches_definition(summary_df, "run_all_reports", sample_bank)


def test_restart_with_missing_customer_report_does_not_scan_transactions(
    spark, awkward_bank, output_dir, monkeypatch
):
    monkeypatch.setattr("tillbook.plans.parallel._JOBS_AT_ONCE", 28)
    with inject_crash(lambda path: "/customers_by_city/" in path), pytest.raises(
        Stopped
    ):
        run_all_reports(spark, awkward_bank, output_dir)
    with measured(spark) as metrics:
        assert run_all_reports(spark, awkward_bank, output_dir).count() == 28
    assert metrics.rows_read_from("dim_customers") and not metrics.rows_read_from(
        "fact_transactions"
    )


@pytest.mark.parametrize(
    "name", ["refresh_customer_360", "refresh_monthly_customer_transactions"]
)
def test_incremental_refresh_scans_existing_rows_once_without_shuffling_them(
    spark, bank_of, output_dir, tables, size, name
):
    dated_rows = [row for row in tables["fact_transactions"] if row["transaction_date"]]
    latest_row = max(dated_rows, key=lambda row: row["transaction_date"])
    timestamps = dict.fromkeys(["posted_at", "received_at"], "2026-04-10T12:00")
    correction = {
        "event_id": 1,
        **timestamps,
        **latest_row,
        "transaction_date": "2025-01-01",
    }
    JOBS[name](spark, bank_of(**tables), output_dir)
    updated_data_dir = bank_of(**tables, transaction_feed=[correction])

    with measured(spark) as metrics:
        JOBS[name](spark, updated_data_dir, output_dir)
    assert (
        metrics.rows_read_from("fact_transactions") + metrics.rows_read_from("_index")
        == size
    )
    assert metrics.largest_shuffle < size / 4


def test_refresh_scans_daily_aggregates_at_most_twice_and_shuffles_them_once(
    spark, sample_bank, output_dir
):
    with measured(spark) as metrics:
        JOBS["refresh_customer_360"](spark, sample_bank, output_dir)
    account_day_count = stored(spark, output_dir, "account_days").count()
    assert metrics.rows_read_from("account_days") <= 2 * account_day_count

    transactions_df = read_table(spark, sample_bank, TRANSACTIONS)
    change_log = ChangeLog(transactions_df, f"{output_dir}/transaction_changes")
    with measured(spark) as metrics:
        RecentDays(change_log, f"{output_dir}/account_days").catch_up()
    assert metrics.rows_shuffled == account_day_count


def test_new_transactions_are_merged_without_shuffling_existing_rows(
    spark, bank_of, output_dir, tables
):
    def merge_event(event_id: int, **inputs) -> None:
        timestamps = dict.fromkeys(["posted_at", "received_at"], "2026-04-10T12:00")
        event = {
            "event_id": event_id,
            "transaction_id": -event_id,
            **timestamps,
            **make_transaction(1, "2026-01-05"),
        }
        data_dir = bank_of(**inputs, transaction_feed=[event])
        JOBS["merge_transaction_feed"](spark, data_dir, output_dir)

    merge_event(1, **tables)
    merge_event(2)
    with measured(spark) as metrics:
        merge_event(3)
    assert metrics.largest_shuffle < 10
