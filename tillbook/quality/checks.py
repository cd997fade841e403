"""Validity and referential integrity checks on the cleaned tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import is_incoming, is_outgoing
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.medians import with_lower_median

ADULT_AGE = 18
MAX_AGE = 120
OUTLIER_FACTOR = 10
MIN_OUTLIER_GROUP_SIZE = 5


def dq_future_join_dates(customers: DataFrame, as_of: date) -> DataFrame:
    """Return customers who joined after `as_of`."""
    return customers.filter(F.col("join_date") > as_of)


def dq_future_transactions(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return transactions dated after `as_of`."""
    return transactions.filter(F.col("transaction_date") > as_of)


def dq_customers_without_accounts(
    customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return customers with no account, open or closed."""
    return _find_parents_without_children(customers, accounts, "customer_id")


def dq_accounts_without_transactions(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return accounts with no transactions."""
    return _find_parents_without_children(accounts, transactions, "account_id")


def dq_customer_defects(customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per customer and defect. Flags minors, as age groups don't identify them."""
    birth_date = F.col("birth_date")
    as_of_date = F.lit(as_of)
    has_name = (F.col("first_name") != "") & (F.col("last_name") != "")
    defects = {
        "missing_name": ~has_name.eqNullSafe(True),
        "implausible_birth_date": ~birth_date.between(
            F.add_months(as_of_date, -12 * MAX_AGE), as_of_date
        ),
        "joined_before_birth": F.col("join_date") < birth_date,
        "minor": (birth_date > F.add_months(as_of_date, -12 * ADULT_AGE))
        & (birth_date <= as_of_date),
    }
    return customers.select("customer_id", _explode_defects(defects))


def dq_account_defects(
    accounts: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per account and defect."""
    customer_lookup = customers.select(
        "customer_id", "join_date", F.lit(True).alias("is_known")
    )
    open_date = F.col("open_date")
    close_date = F.col("close_date")
    status = F.lower("account_status")
    defects = {
        "no_owner": F.col("is_known").isNull(),
        "opened_before_joining": open_date < F.col("join_date"),
        "closed_before_opening": close_date < open_date,
        "closed_without_date": (status == "closed") & close_date.isNull(),
        "open_after_closing": (status == "open") & (close_date < as_of),
    }
    joined_df = lookup_join(
        accounts, customer_lookup, ["customer_id"], "account_id", "left"
    )
    return joined_df.select("account_id", _explode_defects(defects), "customer_id")


def dq_loan_defects(loans: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan and defect."""
    customer_lookup = customers.select("customer_id", F.lit(True).alias("is_known"))
    yearly_interest = F.col("loan_amount") * F.col("interest_rate") / 100
    defects = {
        "no_borrower": F.col("is_known").isNull(),
        "negative_terms": F.least("loan_amount", "interest_rate", "monthly_installment")
        < 0,
        "ends_before_start": F.col("end_date") < F.col("start_date"),
        "installment_below_interest": 12 * F.col("monthly_installment")
        < yearly_interest,
        "active_after_end": (F.lower("loan_status") == "active")
        & (F.col("end_date") < as_of),
    }
    joined_df = lookup_join(loans, customer_lookup, ["customer_id"], "loan_id", "left")
    return joined_df.select("loan_id", _explode_defects(defects), "customer_id")


def dq_transaction_defects(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per transaction and defect."""
    account_lookup = accounts.select(
        "account_id", "open_date", "close_date", F.lit(True).alias("is_known")
    )
    transaction_date = F.col("transaction_date")
    defects = {
        "negative_amount": F.col("amount") < 0,
        "unknown_direction": ~(is_incoming() | is_outgoing()).eqNullSafe(True),
        "no_account": F.col("is_known").isNull(),
        "before_opening": transaction_date < F.col("open_date"),
        "after_closing": transaction_date > F.col("close_date"),
    }
    joined_df = lookup_join(
        transactions, account_lookup, ["account_id"], "transaction_id", "left"
    )
    return joined_df.select("transaction_id", _explode_defects(defects), "account_id")


def dq_amount_outliers(
    transactions: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_group_size: int = MIN_OUTLIER_GROUP_SIZE,
) -> DataFrame:
    """Return amounts above `factor` times the exact lower median per account and lowercased type.

    Groups with fewer than `min_group_size` amounts are skipped because their median is unreliable.
    """
    amounts = transactions.dropna(subset=["account_id", "amount"]).select(
        "transaction_id",
        "account_id",
        F.lower("transaction_type").alias("transaction_type"),
        "amount_abs",
        "is_fraud_flag",
    )
    return (
        with_lower_median(amounts, ["account_id", "transaction_type"], "amount_abs")
        .filter(F.col("group_size") >= min_group_size)
        .filter(F.col("amount_abs") > factor * F.col("median"))
        .select(
            "transaction_id",
            "account_id",
            "transaction_type",
            "amount_abs",
            F.col("median").alias("median_amount"),
            "is_fraud_flag",
        )
    )


def _find_parents_without_children(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Anti-join parents to children, deduplicating the child keys first to avoid join skew."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def _explode_defects(defects: Mapping[str, Column]) -> Column:
    """Return a `defect` column that explodes to one row per true condition."""
    labels = [F.when(condition, name) for name, condition in defects.items()]
    return F.explode(F.array_compact(F.array(*labels))).alias("defect")
