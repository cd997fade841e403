"""Streaming customer churn labels and activity spells (sessions).

These jobs use the output table as their state. Each batch is aggregated by customer, merged with
those customers' existing rows and upserted together with its batch id.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.rules import INACTIVITY_DAYS, DEFAULT_RULES, Rules
from tillbook.operators.relational import filter_by_ids
from tillbook.settings import REPORTING_DATE
from tillbook.sources.schemas import TRANSACTIONS
from tillbook.sources.workspace import materialize, output_folder
from tillbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    empty_batch,
    read_stream,
    run_stream,
)
from tillbook.streaming.sinks import KeyedTable, batch_marker, is_batch_committed
from tillbook.views.activity import customer_activity, account_owners, with_customer
from tillbook.views.bank import Bank
from tillbook.views.cleaning import clean_transactions
from tillbook.views.profiles import with_churn_risk

_MEASURES = ("transactions_count", "inflows", "outflows", "last_transaction_date")


def stream_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update each customer's activity totals and churn label.

    On startup, all customers are relabelled as of `as_of`, because days of inactivity increase and
    new customers appear even when no transactions arrive.
    """
    output_dir = output_folder(spark, output_dir)
    bank = Bank(spark, data_dir, as_of, rules)
    table = KeyedTable(spark, f"{output_dir}/churn_risk", ["customer_id"])
    transactions_df = read_stream(
        spark, data_dir, TRANSACTIONS.name, TRANSACTIONS.schema, pace
    )

    def compute_measures(batch_df: DataFrame) -> DataFrame:
        activity_df = customer_activity(clean_transactions(batch_df), bank.accounts)
        return activity_df.select("customer_id", *_MEASURES)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        deltas_df = materialize(compute_measures(batch_df))
        merged_df = _merge_measures(
            _stored_measures(table.read_ids_of(deltas_df)), deltas_df
        )
        updates_df = filter_by_ids(bank.customers, deltas_df, "customer_id").join(
            merged_df, "customer_id"
        )
        table.upsert(_label_churn_risk(updates_df, bank), batch_marker(batch_id))

    existing_df = (
        _stored_measures(table.read())
        if table.exists
        else compute_measures(empty_batch(transactions_df))
    )
    table.replace(
        _label_churn_risk(bank.customers.join(existing_df, "customer_id", "left"), bank)
    )
    run_stream(
        transactions_df, handle_batch, f"{output_dir}/checkpoints/churn_risk", pace
    )
    return table.read()


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally sessionize customer activity into spells separated by gaps of over 90 days.

    A late transaction can merge two spells, so all spells of an affected customer are rewritten.
    A spell is marked `lapsed` if it ended more than 90 days before `as_of`.
    """
    output_dir = output_folder(spark, output_dir)
    accounts_df = account_owners(Bank(spark, data_dir).accounts)
    table = KeyedTable(spark, f"{output_dir}/activity_spells", ["customer_id"])
    is_lapsed = F.datediff(F.lit(as_of), "last_date") > INACTIVITY_DAYS
    if table.exists and not table.read().filter(F.col("lapsed") != is_lapsed).isEmpty():
        table.replace(table.read().withColumn("lapsed", is_lapsed))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        periods_df = _active_periods(clean_transactions(batch_df), accounts_df)
        if table.exists:
            periods_df = materialize(periods_df)
            periods_df = periods_df.unionByName(
                table.read_ids_of(periods_df).drop("lapsed")
            )
        table.upsert(
            _merge_periods(periods_df).withColumn("lapsed", is_lapsed),
            batch_marker(batch_id),
        )

    transactions_df = read_stream(
        spark, data_dir, TRANSACTIONS.name, TRANSACTIONS.schema, pace
    )
    run_stream(
        transactions_df, handle_batch, f"{output_dir}/checkpoints/activity_spells", pace
    )
    return table.read()


def _label_churn_risk(customer_measures_df: DataFrame, bank: Bank) -> DataFrame:
    return with_churn_risk(customer_measures_df, F.lit(bank.as_of), bank.rules).select(
        "customer_id",
        "transactions_count",
        "total_inflows",
        "total_outflows",
        "last_transaction_date",
        "days_since_last_transaction",
        "churn_risk",
    )


def _stored_measures(churn_risk_df: DataFrame) -> DataFrame:
    column_mapping = {"total_inflows": "inflows", "total_outflows": "outflows"}
    return churn_risk_df.withColumnsRenamed(column_mapping).select(
        "customer_id", *_MEASURES
    )


def _merge_measures(stored: DataFrame, deltas_df: DataFrame) -> DataFrame:
    return (
        stored.unionByName(deltas_df)
        .groupBy("customer_id")
        .agg(
            F.sum("transactions_count").alias("transactions_count"),
            total("inflows").alias("inflows"),
            total("outflows").alias("outflows"),
            F.max("last_transaction_date").alias("last_transaction_date"),
        )
    )


def _active_periods(transactions_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Pre-aggregate activity by customer and 90-day bucket, which is too short to span two spells."""
    transaction_date = F.col("transaction_date")
    return (
        with_customer(transactions_df.filter(transaction_date.isNotNull()), accounts_df)
        .groupBy(
            "customer_id",
            F.floor(F.unix_date(transaction_date) / INACTIVITY_DAYS).alias("block"),
        )
        .agg(
            F.min(transaction_date).alias("first_date"),
            F.max(transaction_date).alias("last_date"),
            F.count("*").alias("transactions_count"),
        )
        .drop("block")
    )


def _merge_periods(periods_df: DataFrame) -> DataFrame:
    """Merge each customer's periods that overlap or are at most 90 days apart."""
    window = Window.partitionBy("customer_id").orderBy("first_date")
    max_prior_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.withColumn(
            "after_lapse", F.datediff("first_date", max_prior_end) > INACTIVITY_DAYS
        )
        .withColumn("spell", F.count_if("after_lapse").over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("transactions_count").alias("transactions_count"),
        )
        .drop("spell")
    )
