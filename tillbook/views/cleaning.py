"""Row-level standardization of the four source tables. No rows are filtered or deduplicated."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month, months_crossed, years_crossed
from tillbook.functions.rules import age_group, signed_amount
from tillbook.functions.text import clean_city, trimmed


def clean_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Normalize customer string columns and add age, tenure and age group.

    Age is the difference in calendar years, regardless of whether the birthday has passed.
    """
    age = years_crossed("birth_date", F.lit(as_of))
    return customers.select(
        "customer_id",
        trimmed("first_name"),
        trimmed("last_name"),
        F.upper("gender").alias("gender"),
        "birth_date",
        clean_city("city").alias("city_clean"),
        trimmed("customer_segment"),
        "join_date",
        F.trim("status").alias("customer_status"),
        age.alias("age"),
        months_crossed("join_date", F.lit(as_of)).alias("tenure_months"),
        age_group(age).alias("age_group"),
    )


def clean_accounts(accounts: DataFrame, as_of: date) -> DataFrame:
    """Normalize account string columns and add the account age in months.

    Age runs from `open_date` to `close_date`, or to `as_of` if the account is still open.
    """
    effective_end_date = F.coalesce("close_date", F.lit(as_of))
    return accounts.select(
        "account_id",
        "customer_id",
        trimmed("account_type"),
        "open_date",
        "close_date",
        F.upper("currency").alias("currency_code"),
        trimmed("account_status"),
        months_crossed("open_date", effective_end_date).alias("account_age_months"),
    )


def clean_transactions(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Normalize transaction string columns and add month keys and absolute and signed amounts.

    Additional columns listed in `passthrough_cols` are included unchanged.
    """
    return transactions.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        truncate_to_month("transaction_date").alias("transaction_month"),
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month_number"),
        *map(
            trimmed, ["transaction_type", "direction", "merchant_category", "channel"]
        ),
        clean_city("city").alias("city_clean"),
        "is_fraud_flag",
        "amount",
        F.abs("amount").alias("amount_abs"),
        signed_amount(F.col("direction"), F.col("amount")).alias("signed_amount"),
        *passthrough_cols,
    )


def clean_loans(loans: DataFrame, as_of: date) -> DataFrame:
    """Normalize loan string columns and add the loan duration in months.

    Duration runs from `start_date` to the contractual `end_date`, or to `as_of` if open-ended.
    """
    effective_end_date = F.coalesce("end_date", F.lit(as_of))
    return loans.select(
        "loan_id",
        "customer_id",
        trimmed("loan_type"),
        "loan_amount",
        "interest_rate",
        "start_date",
        "end_date",
        trimmed("loan_status"),
        "monthly_installment",
        months_crossed("start_date", effective_end_date).alias("loan_age_months"),
    )
