"""Standard aggregate metrics over cleaned transactions.

Every aggregation includes all metrics; Spark prunes those that a query doesn't select, along with
their input columns. Amounts are summed without currency conversion. Fraud-flagged, duplicate,
undated and future-dated transactions are all included.

    transactions_count     number of rows
    amounts_count          number of rows with a non-null amount
    fraud_count            number of rows flagged as fraud
    inflows, outflows      sum of absolute amounts in that direction; other rows contribute 0, so
                           the sum is null only if all rows have that direction and a null amount
    volume                 sum of absolute amounts in any direction; null if all amounts are null
    balance_change         sum of signed amounts; null if all amounts are null
    last_transaction_date  latest transaction date
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName
from tillbook.functions.money import fast_total, total
from tillbook.functions.rules import is_incoming, is_outgoing
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.spreading import ShuffleParallelism

COUNT_COLUMNS = ("transactions_count", "amounts_count", "fraud_count")
TOTAL_COLUMNS = ("inflows", "outflows", "volume", "balance_change")


def inflow() -> Column:
    """Return a cleaned transaction's absolute amount if it is incoming, otherwise 0."""
    return F.when(is_incoming(), F.col("amount_abs")).otherwise(0)


def outflow() -> Column:
    """Return a cleaned transaction's absolute amount if it is outgoing, otherwise 0."""
    return F.when(is_outgoing(), F.col("amount_abs")).otherwise(0)


def activity_by(transactions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate transaction metrics by `keys`."""
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("transactions_count"),
        F.count("amount_abs").alias("amounts_count"),
        F.count_if("is_fraud_flag").alias("fraud_count"),
        fast_total(inflow()).alias("inflows"),
        fast_total(outflow()).alias("outflows"),
        fast_total("amount_abs").alias("volume"),
        fast_total("signed_amount").alias("balance_change"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def activity_by_grouping_sets(
    transactions: DataFrame, first_keys: Sequence[str], second_keys: Sequence[str]
) -> DataFrame:
    """Aggregate transaction metrics for two grouping sets in a single pass.

    `is_first` identifies each row's grouping set; the other set's key columns are null.
    """
    is_first = F.col("is_first")
    return activity_by(
        transactions.withColumn("is_first", F.explode(F.lit([True, False]))),
        is_first,
        *[F.when(is_first, F.col(key)).alias(key) for key in first_keys],
        *[F.when(~is_first, F.col(key)).alias(key) for key in second_keys],
    )


def account_months(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction metrics by account and month.

    There are nearly as many groups as transactions, so rows are repartitioned before aggregation.
    A high-volume account's months are distributed across tasks.
    """
    keys = ("account_id", "transaction_month")
    return activity_by(
        ShuffleParallelism.of(transactions).by(transactions, *keys), *keys
    )


def combined_measures() -> list[Column]:
    """Return the aggregate expressions for rolling up pre-aggregated metrics."""
    return [
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        *[total(name).alias(name) for name in TOTAL_COLUMNS],
        F.max("last_transaction_date").alias("last_transaction_date"),
    ]


def roll_up_activity(activity: DataFrame, *keys: str) -> DataFrame:
    """Roll up pre-aggregated metrics to the coarser grain defined by `keys`."""
    return activity.groupBy(*keys).agg(*combined_measures())


def account_owners(accounts: DataFrame) -> DataFrame:
    """Return the account-to-customer mapping, excluding accounts with a null `customer_id`."""
    return accounts.select("account_id", "customer_id").filter(
        F.col("customer_id").isNotNull()
    )


def with_customer(
    transactions: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join transactions to accounts to add `customer_id`."""
    customer_ids = accounts.select("account_id", "customer_id")
    parallelism = ShuffleParallelism.of(transactions)
    return lookup_join(
        transactions, customer_ids, ["account_id"], "transaction_id", how, parallelism
    )


def roll_up_to_customers(
    account_activity: DataFrame, accounts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Roll up account-level metrics by customer and `extra_keys`."""
    return roll_up_activity(
        account_activity.join(account_owners(accounts), "account_id"),
        "customer_id",
        *extra_keys,
    )


def customer_activity(
    transactions: DataFrame, accounts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate metrics by customer and `extra_keys`, omitting customers with no transactions.

    Transactions are pre-aggregated by account so that high-volume accounts don't skew the join.
    """
    activity = activity_by(transactions, "account_id", *extra_keys)
    if not extra_keys:
        return roll_up_to_customers(activity, accounts)
    return _roll_up_subgroups(activity, account_owners(accounts), *extra_keys)


def customer_months(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate transaction metrics by customer and month.

    Accounts without an owner are grouped under a null `customer_id`.
    """
    customer_ids = accounts.select("account_id", "customer_id")
    return _roll_up_subgroups(
        account_months(transactions), customer_ids, "transaction_month"
    )


def _roll_up_subgroups(
    activity: DataFrame, customer_ids: DataFrame, *extra_keys: str
) -> DataFrame:
    """Roll up account-level metrics by customer and `extra_keys`.

    With many rows per account, both the join and the aggregation need explicit parallelism.
    """
    parallelism = ShuffleParallelism.of(activity)
    keys = ("customer_id", *extra_keys)
    joined_df = parallelism.join(activity, customer_ids, ["account_id"])
    return roll_up_activity(parallelism.by(joined_df, *keys), *keys)
