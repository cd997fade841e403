"""Account-level transaction history reports.

Transactions are ordered within each account by date (nulls first), then by id. Transactions with a
null account id are treated as one account unless a report states otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_range, month_start
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero, integer_divide
from tillbook.operators.hot_keys import latest_in_history
from tillbook.operators.relational import estimated_bytes, null_safe_join
from tillbook.operators.sequences import (
    SequenceFunction,
    first_value,
    next_value,
    over_sequence,
    running_sum,
)
from tillbook.operators.spreading import ShuffleParallelism
from tillbook.sources.workspace import materialize, stage
from tillbook.views.activity import account_months
from tillbook.views.cleaning import clean_transactions

BOOKING_ORDER = ("transaction_date", "transaction_id")
DORMANT_DAYS = 365

_TRANSACTION_DATE_COLUMNS = ("account_id", "transaction_id", "transaction_date")
# Approximate bytes per cleaned transaction in Spark's size estimate for a Parquet table.
_BYTES_PER_TRANSACTION = 16


class Ledger:
    """Cleaned transactions, sorted once in booking order and reused across reports.

    The rows are materialized because reading back a staged table would not preserve their order.
    """

    def __init__(self, transactions: DataFrame):
        sorted_df = _sort_by_booking_order(
            transactions, "signed_amount", *_history_functions()
        )
        # Derive the absolute amount from the signed one to keep it out of the shuffle and sort.
        self.rows = materialize(sorted_df).withColumn(
            "amount_abs", F.abs("signed_amount")
        )


def latest_transaction_per_account(
    stored_transactions: DataFrame, account_activity: DataFrame | None = None
) -> DataFrame:
    """Return each account's latest transaction, ordered by account. Row number `rn` is always 1.

    Takes the stored table so that only the selected rows need cleaning. If `account_activity` is
    provided, a large table is scanned once and only each account's last day is sorted.
    """
    if account_activity is not None and ShuffleParallelism.of(stored_transactions):
        stored_transactions = stage(
            _filter_to_last_day(stored_transactions, account_activity)
        )
    latest_df = latest_in_history(
        stored_transactions, "account_id", BOOKING_ORDER, "transaction_id"
    )
    return (
        clean_transactions(latest_df).withColumn("rn", F.lit(1)).orderBy("account_id")
    )


def next_transaction_date(transactions: DataFrame | Ledger) -> DataFrame:
    """Return each transaction with its account's next transaction date, or null for the last."""
    return _sort_by_booking_order(transactions, "next_transaction_date")


def first_transaction_date(transactions: DataFrame | Ledger) -> DataFrame:
    """Return each transaction with its account's first transaction date; null if any is undated."""
    return _sort_by_booking_order(transactions, "amount_abs", "first_transaction_date")


def running_balance(transactions: DataFrame | Ledger) -> DataFrame:
    """Return each transaction with its account's running total, excluding any opening balance."""
    columns = ("account_id", *BOOKING_ORDER, "signed_amount")
    totals = _sort_by_booking_order(transactions, "signed_amount", "so_far")
    return totals.select(
        *columns, F.col("so_far").cast(TOTAL_TYPE).alias("running_balance_change")
    )


def month_end_balances(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each account's cumulative balance change at the end of every completed month.

    Starts from the account's first transaction. Rows with a null account id or date are excluded.
    """
    cutoff = F.lit(month_start(as_of))
    filtered_df = transactions.filter(
        F.col("account_id").isNotNull() & (F.col("transaction_date") < cutoff)
    )
    window = Window.partitionBy("account_id").orderBy("transaction_month")
    monthly_df = ShuffleParallelism.of(filtered_df).by(
        account_months(filtered_df), "account_id"
    )
    active_months = monthly_df.withColumns(
        {
            "so_far": F.sum(coalesce_zero("balance_change")).over(window),
            "next_used_month": F.coalesce(
                F.lead("transaction_month").over(window), cutoff
            ),
        }
    )

    # Forward-fill each active month's balance into the inactive months that follow it.
    fill_months = month_range("transaction_month", F.add_months("next_used_month", -1))
    is_active = F.col("month") == F.col("transaction_month")
    return active_months.withColumn("month", F.explode(fill_months)).select(
        "account_id",
        F.last_day("month").alias("month_end"),
        coalesce_zero(F.when(is_active, F.col("transactions_count"))).alias(
            "transactions_count"
        ),
        coalesce_zero(F.when(is_active, F.col("balance_change"))).alias("month_change"),
        F.col("so_far").alias("balance_change"),
    )


def above_avg_activity_accounts(
    accounts: DataFrame, account_activity: DataFrame
) -> DataFrame:
    """Return accounts with a transaction count above the mean for account ids with transactions."""
    txn_count = F.col("transactions_count").alias("txn_count")
    counts = materialize(account_activity.select("account_id", txn_count))
    # An integer count exceeds the mean if and only if it exceeds the floor of the mean.
    mean_floor = counts.select(
        integer_divide(F.sum("txn_count"), F.count("*"))
    ).scalar()
    return counts.filter(F.col("txn_count") > mean_floor).join(
        accounts, "account_id", "left_semi"
    )


def dormant_accounts(
    accounts: DataFrame,
    account_activity: DataFrame,
    as_of: date,
    idle_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Return accounts that aren't closed but have been inactive for more than `idle_days`.

    For accounts with no dated transactions, inactivity is measured from the open date.
    """
    is_closed = F.col("close_date").isNotNull() | F.lower("account_status").eqNullSafe(
        "closed"
    )
    days_idle = F.datediff(
        F.lit(as_of), F.coalesce("last_transaction_date", "open_date")
    )
    return (
        accounts.filter(~is_closed)
        .join(account_activity, "account_id", "left")
        .filter(days_idle > idle_days)
        .select(
            "account_id",
            "customer_id",
            "currency_code",
            "last_transaction_date",
            days_idle.alias("days_idle"),
            coalesce_zero("balance_change").alias("balance_change"),
        )
    )


def _filter_to_last_day(
    transactions: DataFrame, account_activity: DataFrame
) -> DataFrame:
    """Keep the transactions on each account's latest date, or all of them if none is dated.

    A hash join holds one narrow row per account, whereas a sort-merge join would sort the full
    transaction rows. A hot account's dates go to different tasks, and Spark splits any that are
    too large for one task.
    """
    last_date = F.col("last_transaction_date").alias("transaction_date")
    last_days = account_activity.select("account_id", last_date).hint("shuffle_hash")
    return null_safe_join(transactions, last_days, last_days.columns, "left_semi")


def _history_functions() -> dict[str, SequenceFunction]:
    return {
        "so_far": running_sum("signed_amount"),
        "next_transaction_date": next_value("transaction_date"),
        "first_transaction_date": first_value("transaction_date"),
    }


def _sort_by_booking_order(transactions: DataFrame | Ledger, *names: str) -> DataFrame:
    """Return sorted transactions with the named columns and per-account window function results."""
    if isinstance(transactions, Ledger):
        return transactions.rows.select(*_TRANSACTION_DATE_COLUMNS, *names)
    functions = {
        name: function
        for name, function in _history_functions().items()
        if name in names
    }
    columns = [
        *_TRANSACTION_DATE_COLUMNS,
        *[name for name in names if name not in functions],
    ]
    estimated_rows = estimated_bytes(transactions) // _BYTES_PER_TRANSACTION
    return over_sequence(
        transactions.select(*columns),
        ["account_id"],
        BOOKING_ORDER,
        estimated_rows,
        **functions
    )
