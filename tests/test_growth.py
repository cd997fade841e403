"""Scalability tests that bound task sizes, shuffle volume and bytes written."""

import random
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_matches_definition,
    with_transaction_ids,
    make_transaction,
    write_bank_dataset,
)
from tests.work_done import measured
from tillbook.jobs import JOBS
from tillbook.sources.files import write_files

ROWS, ACCOUNTS = 20_000, 1_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    """Generate skewed data: account 0 has a third of the transactions; some accounts lack a customer."""
    rng = random.Random(0)

    def generate_transaction() -> dict:
        account_id = rng.choices([0, None, rng.randrange(ACCOUNTS + 10)], [33, 1, 66])[
            0
        ]
        day = (
            date(2024, 1, 1) + timedelta(rng.randrange(730))
            if rng.random() > 0.01
            else None
        )
        amount = f"{rng.randrange(500)}.25" if rng.random() > 0.05 else None
        return {
            **make_transaction(
                account_id, day, amount, rng.choice(["In", "Out", " out", None])
            ),
            "transaction_type": rng.choice(["Card Purchase", "Direct Debit", "", None]),
            "merchant_category": rng.choice(
                ["Groceries and drink", "Travel", "", None]
            ),
            "channel": rng.choice(["Terminal", "terminal ", None]),
            "city": rng.choice(["Northam", "Southam", None]),
            "is_fraud_flag": rng.random() < 0.1,
        }

    timestamps = dict.fromkeys(["posted_at", "received_at"], "2026-04-10T12:00")
    return write_bank_dataset(
        tmp_path_factory.mktemp("growth"),
        dim_customers=[
            {"customer_id": key, "city": "Northam"} for key in range(ACCOUNTS)
        ],
        dim_accounts=[
            {"account_id": key, "customer_id": (key + 1) % 900 or None}
            for key in range(ACCOUNTS)
        ],
        fact_transactions=with_transaction_ids(
            *[generate_transaction() for _ in range(ROWS)]
        ),
        transaction_feed=[
            {
                "event_id": key,
                "transaction_id": key * 50,
                **timestamps,
                **generate_transaction(),
            }
            for key in range(500)
        ],
    )


@pytest.fixture
def assert_small_tasks(spark, bank, monkeypatch):
    """Assert that a job's result is correct and every task receives under 10% of the rows."""
    monkeypatch.setattr("tillbook.operators.spreading._FILE_BYTES_PER_TASK", 2**13)

    def check_job(name: str) -> None:
        with measured(spark) as metrics:
            assert_matches_definition(JOBS[name](spark, bank), name, bank)
        assert 0 < metrics.most_rows_sent_to_a_task < ROWS / 10

    return check_job


@pytest.mark.parametrize(
    "name", ["monthly_customer_transactions", "month_end_balances"]
)
def test_monthly_aggregation_uses_small_tasks(assert_small_tasks, name):
    assert_small_tasks(name)


@pytest.mark.parametrize("compressed", [False, True])
def test_load_does_not_write_raw_text_of_valid_records(
    spark, bank, tmp_path, compressed
):
    source_df = spark.read.parquet(f"{bank}/fact_transactions.parquet")
    write_files(source_df, f"{tmp_path}/json", "json", compressed)
    with measured(spark) as metrics:
        loaded_df = JOBS["load_transaction_files"](
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert (
        loaded_df.count() == ROWS
        and source_df.exceptAll(loaded_df.select(*source_df.columns)).isEmpty()
    )
    table_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("output/**/*.parquet")
    )
    assert metrics.bytes_written < 2 * table_bytes


def test_customer_join_does_not_shuffle_category_strings(spark, bank):
    with measured(spark) as metrics:
        scores = JOBS["fraud_score_model"](spark, bank)
    source_df = spark.read.parquet(f"{bank}/fact_transactions.parquet")
    assert (
        scores.count() == source_df.filter("transaction_date >= '2025-04-01'").count()
    )
    history_count = source_df.filter("transaction_date < '2025-04-01'").count()
    assert metrics.most_bytes_shuffled_by_a_task < 24 * history_count


def test_overspending_streaks_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("overspending_streaks")


def test_large_feed_merge_shuffles_unchanged_transactions_only_once(spark, bank):
    with measured(spark) as metrics:
        merged_df = JOBS["merge_transaction_feed"](spark, bank)
    assert_matches_definition(merged_df, "merge_transaction_feed", bank)
    assert metrics.rows_shuffled < 1.25 * ROWS


def test_monthly_refresh_uses_small_tasks(spark, assert_small_tasks):
    # AQE sizes the tasks for month-partitioned writes, so scale down its partition sizes too.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 2**13)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 2**10)
    try:
        assert_small_tasks("refresh_monthly_customer_transactions")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


def test_channel_performance_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("channel_performance")


def test_latest_transaction_per_account_sorts_in_small_tasks(
    spark, bank, assert_small_tasks, capsys
):
    assert_small_tasks("latest_transaction_per_account")
    JOBS["latest_transaction_per_account"](spark, bank).explain()
    assert "Sort " not in capsys.readouterr().out.rpartition("Exchange")[2]
