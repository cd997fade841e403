"""Monthly cash flow reports. Undated transactions are grouped in a null month, which sorts first.

`monthly_activity` is `activity_by(transactions, "transaction_month")`, so several reports can share
one scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, fast_total
from tillbook.functions.rules import is_incoming, is_outgoing
from tillbook.operators.hot_keys import lookup_join
from tillbook.views.activity import inflow, outflow


def monthly_cash_flow_trend(monthly_activity: DataFrame) -> DataFrame:
    """Return inflows and outflows for each month with transactions, in no particular order."""
    return monthly_activity.select("transaction_month", "inflows", "outflows")


def monthly_flows(monthly_activity: DataFrame) -> DataFrame:
    """Return total inflows and outflows, ordered by month."""
    return (
        monthly_cash_flow_trend(monthly_activity)
        .withColumnsRenamed({"inflows": "total_inflows", "outflows": "total_outflows"})
        .orderBy("transaction_month")
    )


def monthly_net_flow(monthly_activity: DataFrame) -> DataFrame:
    """Return inflows, outflows and net flow, ordered by month."""
    return (
        monthly_cash_flow_trend(monthly_activity)
        .withColumn("net_flow", F.col("inflows") - F.col("outflows"))
        .orderBy("transaction_month")
    )


def mom_inflow_change(monthly_activity: DataFrame) -> DataFrame:
    """Return the month-over-month change in inflows, skipping months with no transactions."""
    # The window needs no partitioning: its input has one row per month.
    previous_inflows = F.lag("total_inflows").over(Window.orderBy("transaction_month"))
    return (
        monthly_cash_flow_trend(monthly_activity)
        .select("transaction_month", F.col("inflows").alias("total_inflows"))
        .withColumn("prev_month_inflows", previous_inflows)
        .withColumn("mom_change", F.col("total_inflows") - F.col("prev_month_inflows"))
        .orderBy("transaction_month")
    )


def peak_volume_month(monthly_activity: DataFrame, months: int = 1) -> DataFrame:
    """Return the top months by total transaction amount, breaking ties by earliest month."""
    return (
        monthly_activity.withColumnRenamed("volume", "total_transaction_volume")
        .select("transaction_month", "transactions_count", "total_transaction_volume")
        .orderBy(F.desc("total_transaction_volume"), "transaction_month")
        .limit(months)
    )


def reconcile_flows_by_currency(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reconcile net flow with the balance change for each month and currency.

    Net flow uses absolute amounts and only the in and out directions, while balances use signed
    amounts in every direction. The two gap columns report the resulting differences.
    """
    currencies = accounts.select("account_id", "currency_code")
    other_direction = F.when(is_incoming() | is_outgoing(), 0).otherwise(
        F.col("amount")
    )
    residual = F.col("signed_total") - F.col("net_flow") - F.col("other_direction_gap")
    return (
        lookup_join(transactions, currencies, ["account_id"], "transaction_id", "left")
        .groupBy("transaction_month", "currency_code")
        .agg(
            coalesce_zero(fast_total(inflow() - outflow())).alias("net_flow"),
            coalesce_zero(fast_total("signed_amount")).alias("signed_total"),
            coalesce_zero(fast_total(other_direction)).alias("other_direction_gap"),
        )
        .withColumn("negative_amount_gap", residual)
    )
