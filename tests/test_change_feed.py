"""Tests that merge and refresh results are unaffected by feed batching, replays and crashes."""

from datetime import date

import pytest

from tests.stops import run_with_crashes
from tests.support import (
    assert_matches_definition,
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    read_rows,
    collect_rows,
    stored,
)
from tillbook.plans.loading import append_delivery, load_bank_tables
from tillbook.plans.merging import merge_transaction_feed
from tillbook.plans.refreshing import (
    refresh_customer_360,
    refresh_monthly_customer_transactions,
)
from tillbook.reports.queries import monthly_flows
from tillbook.sources.schemas import TABLES

FEED_JOBS = [
    merge_transaction_feed,
    refresh_monthly_customer_transactions,
    refresh_customer_360,
]


def make_event(event_id: int, transaction_id: int | None, transaction: dict) -> dict:
    timestamps = dict.fromkeys(["posted_at", "received_at"], "2026-04-10T12:00")
    return {
        "event_id": event_id,
        "transaction_id": transaction_id,
        **timestamps,
        **transaction,
    }


@pytest.mark.parametrize("job", FEED_JOBS)
def test_overlapping_batches_match_full_feed(
    spark, awkward_bank, bank_of, output_dir, job
):
    tables = {table.name: read_rows(awkward_bank, table.name) for table in TABLES}
    events = read_rows(awkward_bank, "transaction_feed")
    first_batch_dir = bank_of(**tables, transaction_feed=events[:4000])
    second_batch_dir = bank_of(**tables, transaction_feed=events[3000:])

    run_with_crashes(lambda: job(spark, first_batch_dir, output_dir), versions={1, 2})
    job(spark, second_batch_dir, output_dir)
    assert_matches_definition(
        job(spark, first_batch_dir, output_dir), job.__name__, awkward_bank
    )


@pytest.mark.parametrize(
    "job", [merge_transaction_feed, refresh_monthly_customer_transactions]
)
def test_correction_rewrites_only_affected_month_partitions(
    spark, bank_of, output_dir, job
):
    tables = {
        "dim_accounts": [{"account_id": 1, "customer_id": 1}],
        "fact_transactions": with_transaction_ids(
            make_transaction(1, "2026-01-05"), make_transaction(1, "2026-02-05")
        ),
    }
    old_files = set(job(spark, bank_of(**tables), output_dir).inputFiles())
    correction_dir = bank_of(
        **tables, transaction_feed=[make_event(1, 2, make_transaction(1, "2026-03-05"))]
    )
    result = job(spark, correction_dir, output_dir)

    (reused_file,), (new_file,) = (
        old_files & set(result.inputFiles()),
        set(result.inputFiles()) - old_files,
    )
    assert "=2026-01-01/" in reused_file and "=2026-03-01/" in new_file
    assert result.count() == 2


def test_events_with_null_transaction_id_are_quarantined_once(
    spark, bank_of, output_dir
):
    data_dir = bank_of(transaction_feed=[make_event(1, None, make_transaction(1))] * 2)
    assert merge_transaction_feed(spark, data_dir, output_dir, "april").isEmpty()
    quarantined_df = stored(
        spark, output_dir, "quarantine/merge/april/transaction_feed"
    )
    assert collect_rows(quarantined_df, "event_id") == [(1,)]


def test_customer_360_rolls_forward_each_month(spark, bank_of, output_dir):
    data_dir = bank_of(
        dim_customers=[{"customer_id": key} for key in (1, 2)],
        dim_accounts=[{"account_id": key, "customer_id": key} for key in (1, 2)],
        fact_transactions=with_transaction_ids(
            make_transaction(1, "2025-06-01"), make_transaction(1, "2026-02-15")
        ),
        transaction_feed=[make_event(1, 2, make_transaction(2, "2026-02-15"))],
    )
    may_df = refresh_customer_360(spark, data_dir, output_dir)
    last_dates = collect_by_key(may_df, "customer_id", "last_transaction_date")
    assert last_dates == {1: date(2025, 6, 1), 2: date(2026, 2, 15)}

    refresh_customer_360(spark, data_dir, output_dir, as_of=date(2026, 5, 1))
    for customer_id, snapshot_date in [(1, "2026-05-01"), (2, "2026-06-01")]:
        changes_df = stored(spark, output_dir, f"churn_risk_changes/{snapshot_date}")
        labels = collect_by_key(
            changes_df, "customer_id", "previous_churn_risk", "churn_risk"
        )
        assert labels == {customer_id: ("Low", "Medium")}


def test_load_merge_and_append_share_the_same_tables(spark, bank_of, output_dir):
    def write_delivery(transaction_id: int, amount: str) -> str:
        record = {"line_no": 1, "transaction_id": transaction_id}
        return bank_of(
            raw_transactions=[
                record | make_transaction(None, "2026-01-05", amount, "In")
            ]
        )

    def write_correction(transaction_id: int, amount: str) -> str:
        corrected = make_transaction(None, "2026-02-05", amount, "In")
        return bank_of(
            transaction_feed=[make_event(transaction_id, transaction_id, corrected)]
        )

    load_bank_tables(spark, write_delivery(1, "1"), output_dir)
    append_delivery(spark, write_delivery(2, "2"), output_dir)
    merge_transaction_feed(spark, write_correction(2, "20"), output_dir)
    append_delivery(spark, write_delivery(3, "3"), output_dir)
    merge_transaction_feed(spark, write_correction(3, "300"), output_dir)
    assert collect_rows(monthly_flows(spark, output_dir), "total_inflows") == [
        (1,),
        (320,),
    ]


def test_delivery_replayed_after_merges_returns_original_outcomes(
    spark, bank_of, output_dir
):
    data_dir = bank_of(raw_transactions=[{"line_no": 1, "transaction_id": 1}])
    append_delivery(spark, data_dir, output_dir)
    for event_id in (1, 2):
        feed_dir = bank_of(
            transaction_feed=[make_event(event_id, 1, make_transaction(event_id))]
        )
        merge_transaction_feed(spark, feed_dir, output_dir)
        assert collect_rows(
            append_delivery(spark, data_dir, output_dir), "outcome"
        ) == [("loaded",)]


@pytest.mark.parametrize("moved", [7, 8, 10])
def test_last_transaction_date_falls_back_to_latest_remaining_date(
    spark, bank_of, moved
):
    days = [date(2026, 3, 20 - offset) for offset in range(10)]
    data_dir = bank_of(
        dim_customers=[{"customer_id": 1}],
        dim_accounts=[{"account_id": 1, "customer_id": 1}],
        fact_transactions=with_transaction_ids(
            *[make_transaction(1, day) for day in days]
        ),
        transaction_feed=[
            make_event(key, key, make_transaction(2)) for key in range(1, moved + 1)
        ],
    )
    profile = refresh_customer_360(spark, data_dir)
    assert collect_rows(profile, "last_transaction_date") == [([*days, None][moved],)]


def test_last_transaction_date_handles_null_keys_and_duplicates(
    spark, bank_of, output_dir
):
    duplicate_row, *unique_rows = with_transaction_ids(
        make_transaction(1, "2026-03-20"),
        make_transaction(1, "2025-01-01"),
        make_transaction(2, "2026-03-10"),
        make_transaction(2),
        make_transaction(3),
        make_transaction(None, "2026-03-25"),
    )
    changes = [
        make_event(1, 1, make_transaction(None)),
        make_event(2, 3, make_transaction(3, "2026-03-10")),
    ]
    data_dir = bank_of(
        dim_customers=[{"customer_id": key} for key in (1, 2, 3)],
        dim_accounts=[{"account_id": key, "customer_id": key} for key in (1, 2, 3)],
        fact_transactions=[duplicate_row, duplicate_row, *unique_rows],
        transaction_feed=[
            *changes,
            *changes,
            make_event(3, None, make_transaction(2, "2026-04-09")),
        ],
    )
    columns = ("customer_id", "transactions_count", "last_transaction_date")
    refreshed = collect_by_key(
        refresh_customer_360(spark, data_dir, output_dir), *columns
    )
    initial = collect_by_key(
        stored(spark, output_dir, "customer_360/2026-04-01"), *columns
    )
    assert initial == {
        1: (3, date(2026, 3, 20)),
        2: (2, date(2026, 3, 10)),
        3: (1, None),
    }
    assert refreshed == {
        1: (2, date(2026, 3, 20)),
        2: (1, None),
        3: (2, date(2026, 3, 10)),
    }
