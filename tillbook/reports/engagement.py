"""Customer engagement reports: retention, inactivity and active customer counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month, month_start, months_crossed
from tillbook.functions.money import coalesce_zero, percent
from tillbook.functions.rules import INACTIVITY_DAYS
from tillbook.functions.sketches import distinct_sketch
from tillbook.views.activity import account_owners

_ACTIVE_WINDOW_MONTHS = (1, 3, 12)
_OBSERVATION_DAYS = 365


def cohort_retention(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return the share of each monthly cohort that transacted in each complete month since joining."""
    cutoff = F.lit(month_start(as_of))
    cohort_members = customers.filter(F.col("join_date") < cutoff).select(
        "customer_id", truncate_to_month("join_date").alias("cohort_month")
    )
    month_offsets = F.sequence(F.lit(0), months_crossed("cohort_month", cutoff) - 1)
    cohorts = (
        cohort_members.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("tenure_months", F.explode(month_offsets))
    )
    active_counts = (
        _active_months(
            transactions.filter(F.col("transaction_date") < cutoff), accounts
        )
        .select("customer_id", "transaction_month")
        .distinct()
        .join(cohort_members, "customer_id")
        .withColumn(
            "tenure_months", months_crossed("cohort_month", "transaction_month")
        )
        .groupBy("cohort_month", "tenure_months")
        .count()
    )
    return cohorts.join(
        active_counts, ["cohort_month", "tenure_months"], "left"
    ).select(
        "cohort_month",
        "tenure_months",
        "cohort_size",
        coalesce_zero("count").alias("active_count"),
        percent(coalesce_zero("count"), "cohort_size").alias("retention_pct"),
    )


def inactivity_by_activity_level(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return the 90-day customer inactivity rate by transaction count in the preceding year."""
    cutoff = as_of - timedelta(days=INACTIVITY_DAYS)
    txn_date = F.col("transaction_date")
    customer_txn_counts = (
        transactions.filter(
            (txn_date > cutoff - timedelta(days=_OBSERVATION_DAYS))
            & (txn_date <= as_of)
        )
        .groupBy("account_id")
        .agg(
            F.count_if(txn_date <= cutoff).alias("before"),
            F.count_if(txn_date > cutoff).alias("after"),
        )
        .join(account_owners(accounts), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("before").alias("transactions_count"), F.sum("after").alias("after"))
    )
    return (
        customer_txn_counts.filter(F.col("transactions_count") > 0)
        .join(customers.select("customer_id"), "customer_id")
        .groupBy("transactions_count")
        .agg(
            F.count("*").alias("customers_count"),
            F.count_if(F.col("after") == 0).alias("idle_count"),
        )
        .withColumn("idle_rate_pct", percent("idle_count", "customers_count"))
    )


def approx_active_customers(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers over the trailing 1, 3 and 12 months for each active month.

    Builds one HyperLogLog sketch per month and unions the sketches for the longer windows.
    """
    dated_transactions = transactions.filter(F.col("transaction_date").isNotNull())
    sketches = (
        _active_months(dated_transactions, accounts)
        .groupBy("transaction_month")
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < months, F.col("sketch")))
        ).alias(f"active_{months}m")
        for months in _ACTIVE_WINDOW_MONTHS
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(_ACTIVE_WINDOW_MONTHS)))))
        )
        .groupBy(F.add_months("transaction_month", "age").alias("transaction_month"))
        .agg(*estimates, F.bool_or(F.col("age") == 0).alias("is_active"))
        .filter("is_active")
        .drop("is_active")
    )


def _active_months(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return distinct (account, transaction month) pairs joined to the account owner."""
    account_months = transactions.select("account_id", "transaction_month").distinct()
    return account_months.join(account_owners(accounts), "account_id")
