"""Tests for report publishing, exports and the CLI."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.stops import Stopped, inject_crash
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_by_key,
    with_transaction_ids,
    make_transaction,
    collect_rows,
    stored,
)
from tillbook import cli
from tillbook.plans import publishing
from tillbook.reports import queries
from tillbook.sources.published import PublishedTable


@pytest.fixture
def run_command(spark, monkeypatch, capsys):
    """Return a function that runs the CLI in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out.strip()

    return run


def test_restart_skips_published_reports_and_completes_the_rest(
    spark, awkward_bank, output_dir
):
    with inject_crash(lambda path: "/running_balance/" in path), pytest.raises(Stopped):
        publishing.run_all_reports(spark, awkward_bank, output_dir)
    assert not PublishedTable(spark, f"{output_dir}/reports/running_balance").exists
    assert not PublishedTable(spark, f"{output_dir}/reports/summary").exists

    summary_df = publishing.run_all_reports(spark, awkward_bank, output_dir)
    assert_matches_definition(summary_df, "run_all_reports", awkward_bank)
    for (name,) in collect_rows(summary_df, "report_name"):
        report = PublishedTable(spark, f"{output_dir}/reports/{name}")
        assert report.version == 1
        assert_matches_definition(report.read(), name, awkward_bank, check_order=False)


def test_rerun_overwrites_all_reports(spark, bank_of, output_dir):
    data_dir = bank_of(dim_customers=[{"customer_id": 1, "join_date": "2026-05-01"}])
    for as_of, future_count in [(date(2026, 4, 1), 1), (date(2026, 6, 1), 0)]:
        summary_df = publishing.run_all_reports(spark, data_dir, output_dir, as_of)
        counts = collect_by_key(summary_df, "report_name", "rows_count")
        assert (counts["dq_future_join_dates"], counts["customer_export"]) == (
            future_count,
            1,
        )
    for name, count in counts.items():
        assert spark.read.parquet(f"{output_dir}/reports/{name}").count() == count


def test_shared_scans_preserve_null_keys_and_duplicate_rows(
    spark, bank_of, output_dir, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.spreading._FILE_BYTES_PER_TASK", 2**10)
    rows = with_transaction_ids(
        make_transaction(1, "2026-01-05", "1.00", "In") | {"channel": "Branch"},
        make_transaction(1, "2026-01-05", "2.00", "Out"),
        make_transaction(1, None, "3.00", "In"),
        make_transaction(2),
        make_transaction(2, None, "4.00"),
        make_transaction(None, "2026-02-06", "5.00", "Out") | {"channel": ""},
        make_transaction(None),
    )
    data_dir = bank_of(
        dim_accounts=[{"account_id": key} for key in (1, 2, 3)],
        fact_transactions=[*rows, *rows, make_transaction(3, "2026-03-07")],
    )
    summary_df = publishing.run_all_reports(spark, data_dir, output_dir)
    counts = collect_by_key(summary_df, "report_name", "rows_count")
    for query in (
        queries.latest_transaction_per_account,
        queries.above_avg_activity_accounts,
        queries.fraud_rate_by_channel,
        queries.monthly_flows,
    ):
        standalone_rows = collect_rows(query(spark, data_dir))
        assert_same_rows(
            collect_rows(stored(spark, output_dir, f"reports/{query.__name__}")),
            standalone_rows,
        )
        assert counts[query.__name__] == len(standalone_rows)


def test_quality_report_writes_findings_for_each_check(spark, awkward_bank, output_dir):
    summary_df = publishing.data_quality_report(spark, awkward_bank, output_dir)
    for (name,) in collect_rows(summary_df, "check_name"):
        findings_df = stored(spark, output_dir, f"data_quality/{name}")
        assert_matches_definition(findings_df, name, awkward_bank)


def test_export_overwrites_parquet_and_csv(
    spark, sample_bank, awkward_bank, output_dir
):
    publishing.customer_export(spark, sample_bank, output_dir)
    publishing.customer_export(spark, awkward_bank, output_dir)
    for fmt in ("parquet", "csv"):
        export_df = stored(spark, output_dir, f"customer_export/{fmt}")
        assert_matches_definition(
            export_df, "customer_export", awkward_bank, check_order=False
        )


@pytest.mark.parametrize(
    "job", [publishing.customer_export, publishing.raw_to_customer_export]
)
def test_repeated_export_has_no_duplicates_when_read_directly(
    spark, bank_of, output_dir, job
):
    customer = {"customer_id": 7}
    data_dir = bank_of(
        dim_customers=[customer], raw_customers=[customer | {"line_no": 1}]
    )
    for _ in range(2):
        columns = job(spark, data_dir, output_dir).columns
    for fmt in ("parquet", "csv"):
        export_df = spark.read.load(
            f"{output_dir}/customer_export/{fmt}", fmt, header=True
        )
        assert (export_df.columns, export_df.count()) == (columns, 1)


def test_cli_exports_delivery_as_standard_csv(bank_of, output_dir, run_command):
    name = 'Made "up",\r\nnamé\\'
    raw_customer = {
        "line_no": 1,
        "customer_id": 7,
        "last_name": name,
        "join_date": "2029-12-31",
    }
    path_args = f"--input {bank_of(raw_customers=[raw_customer])} --output {output_dir}"
    run_command(f"raw_to_customer_export {path_args} --as-of 2030-02-01")

    (part_path,) = Path(output_dir, "customer_export", "csv").glob("*.csv")
    with part_path.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["customer_id"], row["last_name"], row["tenure_months"]) == (
        "7",
        name,
        "2",
    )
    assert list(
        Path(run_command(f"locate {output_dir}/dim_customers")).glob("*.parquet")
    )


def test_cli_accepts_as_of_today_and_threshold_overrides(
    spark, bank_of, output_dir, run_command
):
    data_dir = bank_of(
        dim_customers=[{"customer_id": 1}],
        dim_accounts=[{"account_id": 1, "customer_id": 1}],
        fact_transactions=with_transaction_ids(
            make_transaction(1, date.today() - timedelta(10), "7.51", "In")
        ),
    )
    options = "--as-of today --idle-days 9 --high-value-inflows 7.5"
    run_command(
        f"high_value_customers --input {data_dir} --output {output_dir} {options}"
    )
    assert collect_rows(
        stored(spark, output_dir, "high_value_customers"), "churn_risk"
    ) == [("Medium",)]

    scenario_args = (
        "--scenario now,as_of=today --scenario strict,as_of=today,idle_days=9"
    )
    run_command(
        f"rule_scenarios --input {data_dir} --output {output_dir} {scenario_args}"
    )
    outcomes_df = stored(spark, output_dir, "rule_scenarios")
    assert collect_by_key(
        outcomes_df, "scenario", "idle_days", "churn_risk", "changed"
    ) == {
        "now": (90, "Low", False),
        "strict": (9, "Medium", True),
    }


def test_cli_writes_query_output(spark, sample_bank, output_dir, run_command):
    path_args = f"--input {sample_bank} --output {output_dir}"
    assert "customers_count" in run_command(
        f"customers_by_city {path_args} --format json"
    )
    cities_df = stored(spark, output_dir, "customers_by_city")
    assert_matches_definition(
        cities_df, "customers_by_city", sample_bank, check_order=False
    )


@pytest.mark.parametrize(
    "command",
    [
        "load_bank_tables --input x",
        "customer_360 --input x",
        "customer_360 --input x --as-of soon",
        "customer_360 --input x --as-of today --idle-days many",
        "rule_scenarios --input x --output y --scenario undated,idle_days=3",
        "no_such_job --input x",
    ],
)
def test_cli_rejects_missing_or_invalid_arguments(run_command, command):
    with pytest.raises(SystemExit):
        run_command(command)
