"""Transaction usage, amount and fraud metrics by channel. Null and empty channels are also groups.

`activity` is `activity_by(transactions, "channel")` or any finer grouping, so several reports can
share one scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    coalesce_zero,
    percent,
    fast_total,
    safe_divide,
    truncated_mean,
)
from tillbook.operators.medians import percentiles_by_counting
from tillbook.operators.relational import aggregate_ignoring_case
from tillbook.operators.spreading import ShuffleParallelism
from tillbook.views.activity import combined_measures, with_customer


def avg_amount_by_channel(activity: DataFrame) -> DataFrame:
    """Return the average absolute amount per channel, in descending order."""
    avg_amount = truncated_mean("volume", "amounts_count").alias(
        "avg_transaction_amount"
    )
    return (
        aggregate_ignoring_case(activity, ["channel"], combined_measures())
        .select("channel", avg_amount)
        .orderBy(F.desc("avg_transaction_amount"), "channel")
    )


def fraud_rate_by_channel(activity: DataFrame) -> DataFrame:
    """Return the percentage of transactions flagged as fraud per channel, in descending order."""
    fraud_rate = percent("fraud_count", "transactions_count").alias("fraud_rate_pct")
    return (
        aggregate_ignoring_case(activity, ["channel"], combined_measures())
        .select("channel", "transactions_count", "fraud_count", fraud_rate)
        .orderBy(F.desc("fraud_rate_pct"), "channel")
    )


def channel_performance(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate transactions, distinct customers, volume and fraud by month and lowercased channel."""
    fraud_amount = F.when(F.col("is_fraud_flag"), F.col("amount_abs"))
    enriched = with_customer(transactions, accounts, "left").withColumn(
        "channel", F.lower("channel")
    )
    # The distinct customer count creates one group per month, channel and customer.
    repartitioned = ShuffleParallelism.of(transactions).by(
        enriched, "transaction_month", "channel", "customer_id"
    )
    channel_metrics = repartitioned.groupBy("transaction_month", "channel").agg(
        F.count("*").alias("transactions_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        coalesce_zero(fast_total("amount_abs")).alias("volume"),
        F.count_if("is_fraud_flag").alias("fraud_count"),
        coalesce_zero(fast_total(fraud_amount)).alias("fraud_volume"),
    )
    monthly_volume = F.sum("volume").over(Window.partitionBy("transaction_month"))
    return channel_metrics.select(
        "transaction_month",
        "channel",
        "transactions_count",
        "customers_count",
        "volume",
        safe_divide("volume", monthly_volume).alias("volume_share"),
        "fraud_count",
        "fraud_volume",
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the p50, p90 and p99 of absolute amounts per lowercased channel.

    Amounts are whole cents and repeat often, so frequency counts give exact results without a sketch.
    """
    amounts = transactions.dropna(subset="amount").withColumn(
        "channel", F.lower("channel")
    )
    percentiles = percentiles_by_counting(
        amounts, ["channel"], "amount_abs", p50=50, p90=90, p99=99
    )
    return percentiles.withColumnRenamed("group_size", "amounts_count")
