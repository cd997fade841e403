"""Incrementally refresh stored aggregates from the change feed.

The feed is first recorded in a change log on top of the transactions in `data_dir`. Each table then
applies its pending changes and commits its log offset together with the data, so no event is
applied twice.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.rules import DEFAULT_RULES, Rules
from tillbook.operators.spreading import ShuffleParallelism
from tillbook.plans.changes import ChangeLog
from tillbook.plans.recent_days import RecentDays
from tillbook.plans.tallies import merge_aggregates, sum_or_null, aggregate_changes
from tillbook.plans.working_copy import MONTH
from tillbook.settings import REPORTING_DATE
from tillbook.sources.published import PublishedTable
from tillbook.sources.schemas import TRANSACTIONS
from tillbook.sources.tables import read_feed, store
from tillbook.sources.versioned import VersionedTable, partition_values
from tillbook.sources.workspace import output_folder, stage
from tillbook.views.activity import account_owners, with_customer
from tillbook.views.bank import Bank
from tillbook.views.profiles import activity_profile, with_loans

_ACCOUNT_KEYS = ("account_id",)
_CUSTOMER_MONTH_KEYS = ("customer_id", MONTH)
_LAST_DATE = "last_transaction_date"


def refresh_monthly_customer_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the monthly customer totals, rewriting only the affected partitions.

    The first run writes the initial totals. Account ownership must not change between runs.
    """
    output_dir = output_folder(spark, output_dir)
    bank = Bank(spark, data_dir)
    change_log = _open_change_log(bank, output_dir)
    path = f"{output_dir}/monthly_customer_transactions"
    totals = VersionedTable(spark, path, partition_by=MONTH)

    def aggregate_by_customer_month(changes_df: DataFrame) -> DataFrame:
        enriched_df = with_customer(changes_df, bank.accounts)
        return aggregate_changes(
            ShuffleParallelism.of(changes_df).by(enriched_df, *_CUSTOMER_MONTH_KEYS),
            _CUSTOMER_MONTH_KEYS,
        )

    if not totals.exists:
        totals.replace(aggregate_by_customer_month(change_log.opening()))

    change_log.record(read_feed(spark, data_dir))
    deltas_df = stage(aggregate_by_customer_month(change_log.since(totals)))
    months = partition_values(deltas_df, MONTH)
    updated_df = merge_aggregates(
        totals.read_partitions(months), deltas_df, _CUSTOMER_MONTH_KEYS
    )
    totals.replace_partitions(months, updated_df, change_log.position)
    return totals.read().select(
        *_CUSTOMER_MONTH_KEYS,
        "transactions_count",
        sum_or_null("inflows").alias("monthly_inflows"),
        sum_or_null("outflows").alias("monthly_outflows"),
    )


def refresh_customer_360(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll the profile snapshot for `as_of` forward to the start of the next month.

    Returns the new profile with each customer's `previous_churn_risk`. Customers whose risk
    changed are also written to a separate table. The first run writes the baseline snapshot, and
    each run's output becomes the baseline for the following month.
    """
    output_dir = output_folder(spark, output_dir)
    before, after = (
        Bank(spark, data_dir, day, rules) for day in (as_of, month_start(as_of, 1))
    )
    change_log = _open_change_log(before, output_dir)
    totals = VersionedTable(spark, f"{output_dir}/account_totals")
    if not totals.exists:
        totals.replace(
            aggregate_changes(
                change_log.opening(),
                _ACCOUNT_KEYS,
                F.max("transaction_date").alias(_LAST_DATE),
            )
        )
    recent_days = RecentDays(change_log, f"{output_dir}/account_days")
    baseline = PublishedTable(spark, f"{output_dir}/customer_360/{before.as_of}")
    if not baseline.exists:
        baseline.replace(_build_profile(before, totals.read(), recent_days))

    change_log.record(read_feed(spark, data_dir))
    deltas_df = aggregate_changes(change_log.since(totals), _ACCOUNT_KEYS)
    totals.replace(
        merge_aggregates(totals.read(), deltas_df, _ACCOUNT_KEYS), change_log.position
    )
    recent_days.catch_up()

    previous_risk_df = baseline.read().select(
        "customer_id", F.col("churn_risk").alias("previous_churn_risk")
    )
    profile_df = _build_profile(after, totals.read(), recent_days).join(
        previous_risk_df, "customer_id", "left"
    )
    refreshed_df = store(profile_df, f"{output_dir}/customer_360/{after.as_of}")
    risk_changes_df = refreshed_df.filter(
        F.col("churn_risk") != F.col("previous_churn_risk")
    )
    store(risk_changes_df, f"{output_dir}/churn_risk_changes/{after.as_of}")
    return refreshed_df


def _open_change_log(bank: Bank, output_dir: str) -> ChangeLog:
    return ChangeLog(bank.stored(TRANSACTIONS), f"{output_dir}/transaction_changes")


def _build_profile(
    bank: Bank, account_totals_df: DataFrame, days: RecentDays
) -> DataFrame:
    """Build the customer profile from account totals.

    Only the initial totals include the last transaction date. Once changes have been merged, it
    is read from `days` instead.
    """
    if _LAST_DATE not in account_totals_df.columns:
        account_totals_df = account_totals_df.join(
            days.last_dates(), "account_id", "left"
        )
    sum_cols = ["transactions_count", "inflows", "outflows", "volume"]
    activity_df = (
        account_totals_df.join(account_owners(bank.accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.sum("volume_terms").alias("amounts_count"),
            F.max(_LAST_DATE).alias(_LAST_DATE),
        )
    )
    return with_loans(
        activity_profile(bank.customers, activity_df, bank.as_of, bank.rules),
        bank.loans,
    )
