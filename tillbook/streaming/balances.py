"""Streaming account balances backed by Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.reports.accounts import BOOKING_ORDER
from tillbook.sources.schemas import TRANSACTIONS
from tillbook.sources.workspace import output_folder
from tillbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)
from tillbook.streaming.sinks import KeyedTable
from tillbook.views.cleaning import clean_transactions


def stream_account_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each account's balance change and latest transaction.

    The state holds one row per account. Each batch upserts the new totals of the affected
    accounts, so replaying a batch is idempotent.
    """
    output_dir = output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{output_dir}/account_balances", ["account_id"])
    transactions_df = read_stream(
        spark, data_dir, TRANSACTIONS.name, TRANSACTIONS.schema, pace
    )
    run_stream(
        account_balances(clean_transactions(transactions_df)),
        lambda updates_df, _: table.upsert(updates_df),
        f"{output_dir}/checkpoints/account_balances",
        pace,
        output_mode="update",
    )
    return table.read()


def account_balances(transactions_df: DataFrame) -> DataFrame:
    """Compute the count, signed total and latest transaction per account (batch or streaming)."""
    latest = F.max(F.struct(*BOOKING_ORDER))
    return transactions_df.groupBy("account_id").agg(
        F.count("*").alias("transactions_count"),
        total("signed_amount").alias("balance_change"),
        latest["transaction_id"].alias("latest_transaction_id"),
        latest["transaction_date"].alias("latest_transaction_date"),
    )
