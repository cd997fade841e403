"""Tests that streaming results don't depend on arrival order, batch boundaries or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.stops import run_with_crashes
from tests.support import (
    SCHEMAS,
    assert_matches_definition,
    with_transaction_ids,
    make_transaction,
    read_rows,
    collect_rows,
    stored,
    write_rows,
)
from tillbook.jobs import STREAMING_JOBS
from tillbook.plans.merging import merge_transaction_feed
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.running import TriggerConfig
from tillbook.streaming.sinks import KeyedTable

STREAMED_INPUT = {
    "stream_load_transactions": "raw_transactions",
    "stream_account_balances": "fact_transactions",
    "stream_activity_spells": "fact_transactions",
    "stream_churn_risk": "fact_transactions",
    "stream_monthly_net_flow": "transaction_feed",
    "stream_fraud_rate": "transaction_feed",
    "stream_repeated_payment_alerts": "transaction_feed",
}


class StreamHarness:
    """Feeds a streaming job one file at a time, with static inputs linked from a bank dataset."""

    def __init__(self, spark, name: str, data_dir: str, work_dir: Path):
        self.output_dir = str(work_dir / "output")
        self.run = partial(
            STREAMING_JOBS[name],
            spark,
            str(work_dir),
            self.output_dir,
            pace=TriggerConfig(files_per_batch=1),
        )
        self._input = STREAMED_INPUT[name]
        self._inbox = work_dir / f"{self._input}.parquet"
        self._inbox.mkdir()
        for static_table in SCHEMAS.keys() - {self._input}:
            (work_dir / f"{static_table}.parquet").symlink_to(
                f"{data_dir}/{static_table}.parquet"
            )

    def deliver(self, *batches: list[dict], written_on_day: int = 1) -> None:
        for rows in batches:
            file_index = len(list(self._inbox.iterdir()))
            temp_file = self._inbox.with_name("draft.parquet")
            write_rows(temp_file, self._input, rows)
            os.utime(temp_file, (0, written_on_day * 86_400 + file_index))
            temp_file.rename(self._inbox / f"{file_index}.parquet")


@pytest.fixture
def stream_of(spark, tmp_path, monkeypatch):
    """Return a harness factory, lowering the compaction threshold so a few batches reach it."""
    monkeypatch.setattr("tillbook.sources.versioned._MERGE_EVERY", 2)
    return lambda name, data_dir: StreamHarness(spark, name, data_dir, tmp_path)


def make_posted_event(
    event_id: int, transaction_id: int, posted_at: str, received_at: str | None = None
) -> dict:
    ids = {"event_id": event_id, "transaction_id": transaction_id}
    timestamps = {"posted_at": posted_at, "received_at": received_at or posted_at}
    return ids | timestamps | make_transaction(1, None, "5", "Out")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_results_are_unaffected_by_batching_crashes_and_late_data(
    stream_of, awkward_bank, name
):
    rows = read_rows(awkward_bank, STREAMED_INPUT[name])
    random.Random(0).shuffle(rows)
    rows.sort(key=lambda row: row.get("line_no", 0))
    stream = stream_of(name, awkward_bank)
    stream.run()

    stream.deliver(rows[:2000], rows[2000:4000])
    run_with_crashes(stream.run, versions={3, 4}, after_commit=True)
    stream.deliver([], rows[4000:])
    result_df = run_with_crashes(stream.run, versions=set(range(9)), after_commit=False)
    assert_matches_definition(result_df, name, awkward_bank)


def test_each_record_is_appended_or_quarantined_exactly_once(spark, stream_of, bank_of):
    stream = stream_of(
        "stream_load_transactions",
        bank_of(fact_transactions=with_transaction_ids(make_transaction(1))),
    )
    keys = [1, 2, 2, None, 3]
    rows = [
        {"line_no": line_no, "transaction_id": key} for line_no, key in enumerate(keys)
    ]
    stream.deliver(rows[:2], rows[2:])
    appended_df = run_with_crashes(stream.run, versions={2})

    assert sorted(collect_rows(appended_df, "line_no", "transaction_id")) == [
        (1, 2),
        (4, 3),
    ]
    quarantined_df = stored(
        spark, stream.output_dir, "quarantine/stream/fact_transactions"
    )
    assert sorted(collect_rows(quarantined_df, "line_no", "outcome")) == [
        (0, "duplicate_key"),
        (2, "duplicate_key"),
        (3, "null_key"),
    ]
    assert stored(spark, stream.output_dir, "fact_transactions").count() == 3


def test_late_transaction_merges_two_activity_sessions(spark, stream_of, bank_of):
    data_dir = bank_of(dim_accounts=[{"account_id": 1, "customer_id": 1}])
    stream = stream_of("stream_activity_spells", data_dir)
    first = date(2025, 7, 5)
    middle = date(2025, 10, 3)
    last = date(2026, 1, 1)
    rows = with_transaction_ids(
        *[make_transaction(1, day) for day in (first, last, middle)]
    )

    stream.deliver(rows[:2])
    assert sorted(collect_rows(stream.run())) == [
        (1, first, first, 1, True),
        (1, last, last, 1, False),
    ]
    stream.deliver(rows[2:])
    assert collect_rows(stream.run()) == [(1, first, last, 3, False)]
    stream.run(as_of=date(2026, 4, 2))
    sessions_table = KeyedTable(
        spark, f"{stream.output_dir}/activity_spells", ["customer_id"]
    )
    assert collect_rows(sessions_table.read(), "lapsed") == [(True,)]


def test_late_event_triggers_alert_for_previously_processed_event(
    stream_of, empty_bank
):
    stream = stream_of("stream_repeated_payment_alerts", empty_bank)
    stream.deliver(
        [
            make_posted_event(1, 1, "2026-04-02T00:05"),
            make_posted_event(2, 1, "2026-04-02T00:05:00.000001"),
        ]
    )
    assert stream.run().isEmpty()
    stream.deliver(
        [make_posted_event(3, 2, "2026-04-01T23:55")],
        [make_posted_event(1, 1, "2026-04-02T00:05")],
    )
    assert collect_rows(stream.run(), "event_id") == [(1,)]


def test_event_is_late_only_after_24_hours(stream_of, empty_bank):
    on_time = make_posted_event(1, 1, "2026-04-01T10:59", "2026-04-02T10:59") | {
        "is_fraud_flag": True
    }
    late = make_posted_event(2, 2, "2026-04-01T10:00", "2026-04-02T10:00:00.000001")
    stream = stream_of("stream_fraud_rate", empty_bank)
    stream.deliver([on_time, late], [on_time])
    assert [row[2:] for row in collect_rows(stream.run())] == [(1, 1, 100, 1)]


def test_out_of_order_event_is_counted_exactly_once(stream_of, empty_bank):
    old = make_posted_event(1, 1, "2020-01-01T10:00")
    new = make_posted_event(2, 2, "2026-04-01T10:00")
    stream = stream_of("stream_fraud_rate", empty_bank)
    stream.deliver([new], [old, new], [old])
    assert collect_rows(stream.run(), "events_count") == [(1,), (1,)]


def test_stream_resumes_after_merges_into_target_table(
    spark, stream_of, empty_bank, bank_of
):
    stream = stream_of("stream_load_transactions", empty_bank)
    for key in (1, 2):
        stream.deliver([{"line_no": key, "transaction_id": key}])
        stream.run()
        correction_dir = bank_of(
            transaction_feed=[make_posted_event(key, key, "2026-04-01T10:00")]
        )
        merge_transaction_feed(spark, correction_dir, stream.output_dir)
    stream.deliver([{"line_no": 3, "transaction_id": 2}])
    assert sorted(collect_rows(stream.run(), "line_no", "amount")) == [(1, 5), (2, 5)]


@pytest.mark.parametrize("sound_files", [0, 1])
def test_rejects_streamed_file_with_missing_column(
    stream_of, empty_bank, tmp_path, sound_files
):
    stream = stream_of("stream_load_transactions", empty_bank)
    stream.deliver(*[[{"line_no": line_no}] for line_no in range(sound_files + 1)])
    last_file = tmp_path / "raw_transactions.parquet" / f"{sound_files}.parquet"
    pq.write_table(
        pq.read_table(last_file).rename_columns({"amount": "sum"}), last_file
    )
    with pytest.raises(Exception, match="lacks the declared columns: amount"):
        stream.run()


def test_file_with_old_modification_time_is_not_skipped(stream_of, empty_bank):
    stream = stream_of("stream_account_balances", empty_bank)
    for row, day in zip(
        with_transaction_ids(make_transaction(1), make_transaction(1)), (400, 1)
    ):
        stream.deliver([row], written_on_day=day)
        balances_df = stream.run()
    assert collect_rows(balances_df, "transactions_count") == [(2,)]


def test_job_with_trigger_interval_processes_files_until_stopped(
    spark, stream_of, empty_bank
):
    stream = stream_of("stream_account_balances", empty_bank)
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream.run, pace=TriggerConfig(interval="1 second"))
        try:
            for version, row in enumerate(
                with_transaction_ids(make_transaction(1), make_transaction(1)), start=1
            ):
                stream.deliver([row])
                path = f"{stream.output_dir}/account_balances"
                while VersionedTable(spark, path).version < version:
                    assert future.running() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result(), "transactions_count") == [(2,)]


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, output_dir):
    table = KeyedTable(spark, output_dir, ["key"], compact_every=2)
    for values in [
        "(1, 'a'), (1, 'b'), (2, 'c')",
        "(NULL, 'd')",
        "(1, 'e')",
        "(NULL, 'f')",
    ]:
        df = spark.sql(
            f"SELECT int(key) AS key, value FROM VALUES {values} AS t(key, value)"
        )
        table.upsert(df, {"batch": len(values)})
    assert set(collect_rows(table.read())) == {(1, "e"), (2, "c"), (None, "f")}
    assert len(VersionedTable(spark, output_dir).paths) == 2
