"""Storing reports and extracts for the people and tools that read them."""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.operators.relational import union_all
from tillbook.plans.loading import load_bank_tables
from tillbook.plans.parallel import map_concurrently
from tillbook.quality import checks, duplicates
from tillbook.reports import (
    accounts,
    cash_flow,
    channels,
    churn,
    customers,
    loans,
    rankings,
)
from tillbook.settings import REPORTING_DATE
from tillbook.sources.published import PublishedTable
from tillbook.sources.schemas import TABLES, TRANSACTIONS
from tillbook.sources.tables import fingerprint, store
from tillbook.sources.workspace import materialize, output_folder, stage
from tillbook.views.activity import roll_up_activity, roll_up_to_customers
from tillbook.views.bank import Bank
from tillbook.views.catalog import register_views
from tillbook.views.profiles import activity_profile, with_loans

# A report's function, which also gives it its name, and what prepares its arguments.
Reports = dict[Callable[..., DataFrame], Callable[[], tuple]]


def customer_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the flat customer extract as Parquet and as CSV, and read the CSV back."""
    return _export_profile(
        Bank(spark, data_dir, as_of, rules).profile, output_folder(spark, output_dir)
    )


def raw_to_customer_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load an unchecked delivery, publish the views over it and write the customer extract."""
    output_dir = output_folder(spark, output_dir)
    load_bank_tables(spark, data_dir, output_dir)
    register_views(Bank(spark, output_dir, as_of, rules))
    return _export_profile(spark.table("vw_customer_360"), output_dir)


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Store the findings of the five standing checks, and a summary with one row per check."""
    folder = f"{output_folder(spark, output_dir)}/data_quality"
    standing = _standard_checks(Bank(spark, data_dir, as_of))

    def run(check: Callable[..., DataFrame]) -> DataFrame:
        examined, *others = standing[check]()
        findings = store(check(examined, *others), f"{folder}/{check.__name__}")
        return findings.agg(F.count("*").alias("findings_count")).select(
            F.lit(check.__name__).alias("check_name"),
            examined.select(F.count("*")).scalar().alias("checked_count"),
            "findings_count",
            (F.col("findings_count") == 0).alias("passed"),
        )

    return store(
        union_all(map_concurrently(spark, run, standing).values()), f"{folder}/summary"
    )


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the views, store the 28 standing reports and list how many rows each one holds.

    The run is complete once its summary is stored. Until then, a restart with the same tables,
    date and rules keeps the reports that are finished and computes only what the others need.
    """
    folder = f"{output_folder(spark, output_dir)}/reports"
    bank = Bank(spark, data_dir, as_of, rules)
    register_views(bank)
    reports = _standard_reports(bank)

    summary = PublishedTable(spark, f"{folder}/summary")
    inputs = fingerprint(spark, data_dir, [table.name for table in TABLES])
    this_run = {f"{inputs} as of {as_of} under {rules}": summary.version + 1}

    tables = {
        report: PublishedTable(spark, f"{folder}/{report.__name__}")
        for report in reports
    }
    pending = {
        report: reports[report]()
        for report in reports
        if tables[report].marks != this_run
    }

    def publish(report: Callable[..., DataFrame]) -> int:
        """How many rows a report holds. Only one that an earlier attempt stored is read back."""
        if report not in pending:
            return tables[report].read().count()
        written = Observation()
        rows = report(*pending[report]).observe(written, F.count("*").alias("rows"))
        tables[report].replace(rows, this_run)
        return written.get["rows"]

    sizes = map_concurrently(spark, publish, reports)
    counts = union_all(
        spark.range(1, numPartitions=1).select(
            F.lit(number).alias("report_no"),
            F.lit(report.__name__).alias("report_name"),
            F.lit(size).cast("long").alias("rows_count"),
        )
        for number, (report, size) in enumerate(sizes.items(), start=1)
    )
    summary.replace(counts.coalesce(1))
    return summary.read().orderBy("report_no")


def _export_profile(profile: DataFrame, output_dir: str) -> DataFrame:
    folder = f"{output_dir}/customer_export"
    extract = store(customers.customer_export(profile), f"{folder}/parquet")
    return store(extract, f"{folder}/csv", "csv").orderBy("customer_id")


def _standard_checks(bank: Bank) -> Reports:
    """Each check takes the table that it examines first."""
    return {
        checks.dq_future_join_dates: lambda: (bank.customers, bank.as_of),
        checks.dq_future_transactions: lambda: (bank.transactions, bank.as_of),
        checks.dq_customers_without_accounts: lambda: (bank.customers, bank.accounts),
        checks.dq_accounts_without_transactions: lambda: (
            bank.accounts,
            bank.transactions,
        ),
        duplicates.dq_duplicate_customers: lambda: (bank.customers,),
    }


def _standard_reports(bank: Bank) -> Reports:
    """The checks and reports in their order.

    They share all that takes a pass over transactions, which is made when the first of them asks.
    """
    channel_month = ("channel", "transaction_month")
    activity = cache(
        lambda: materialize(bank.activity("account_id", or_by=channel_month))
    )
    by_account = cache(lambda: activity().filter("is_first"))
    by_channel = cache(
        lambda: materialize(activity().filter("NOT is_first").coalesce(1))
    )
    by_month = cache(lambda: roll_up_activity(by_channel(), "transaction_month"))
    ledger = cache(lambda: accounts.Ledger(bank.transactions))

    @cache
    def profile() -> DataFrame:
        by_customer = roll_up_to_customers(by_account(), bank.accounts)
        labelled = activity_profile(bank.customers, by_customer, bank.as_of, bank.rules)
        return stage(with_loans(labelled, bank.loans))

    return {
        **_standard_checks(bank),
        checks.dq_accounts_without_transactions: lambda: (bank.accounts, by_account()),
        customers.customers_by_segment: lambda: (bank.customers,),
        customers.customers_by_city: lambda: (bank.customers,),
        channels.avg_amount_by_channel: lambda: (by_channel(),),
        cash_flow.monthly_flows: lambda: (by_month(),),
        channels.fraud_rate_by_channel: lambda: (by_channel(),),
        customers.above_avg_outflow_customers: lambda: (profile(),),
        accounts.above_avg_activity_accounts: lambda: (bank.accounts, by_account()),
        loans.city_loan_totals: lambda: (bank.customers, bank.loans),
        cash_flow.monthly_net_flow: lambda: (by_month(),),
        customers.high_value_customers: lambda: (
            profile(),
            bank.rules.high_value_inflows,
        ),
        accounts.latest_transaction_per_account: lambda: (
            bank.stored(TRANSACTIONS),
            by_account(),
        ),
        rankings.rank_customers_by_inflows: lambda: (profile(),),
        cash_flow.mom_inflow_change: lambda: (by_month(),),
        accounts.next_transaction_date: lambda: (ledger(),),
        accounts.running_balance: lambda: (ledger(),),
        rankings.dense_rank_customers_by_outflows: lambda: (profile(),),
        accounts.first_transaction_date: lambda: (ledger(),),
        churn.churn_watchlist: lambda: (profile(),),
        customers.outflows_by_city: lambda: (profile(),),
        loans.avg_loan_by_segment: lambda: (bank.customers, bank.loans),
        cash_flow.peak_volume_month: lambda: (by_month(),),
        customers.active_customers_without_loans: lambda: (
            profile(),
            bank.rules.lead_transactions,
        ),
        customers.customer_export: lambda: (profile(),),
    }
