"""Analytical views built from the cleaned tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import mean, coalesce_zero, total, truncated_mean
from tillbook.functions.rules import DEFAULT_RULES, Rules, churn_risk, loan_risk_band
from tillbook.operators.relational import aggregate_ignoring_case
from tillbook.views.activity import customer_activity, customer_months


def customer_360(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per customer with transaction totals, loan totals and churn risk."""
    activity = customer_activity(transactions, accounts)
    return with_loans(activity_profile(customers, activity, as_of, rules), loans)


def activity_profile(
    customers: DataFrame, activity: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the non-loan part of `customer_360` from customer-level transaction metrics."""
    return with_churn_risk(
        customers.join(activity, "customer_id", "left"), F.lit(as_of), rules
    )


def with_loans(profile: DataFrame, loans: DataFrame) -> DataFrame:
    """Join loan metrics to an activity profile and select the `customer_360` columns."""
    loan_metrics = loans.groupBy("customer_id").agg(*_loan_measures())
    return profile.join(loan_metrics, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "gender",
        "city_clean",
        "customer_segment",
        "customer_status",
        "age",
        "age_group",
        "tenure_months",
        "transactions_count",
        "total_inflows",
        "total_outflows",
        coalesce_zero(truncated_mean("volume", "amounts_count")).alias(
            "avg_transaction_amount"
        ),
        "last_transaction_date",
        "days_since_last_transaction",
        coalesce_zero("loans_count").alias("loans_count"),
        coalesce_zero("total_loan_amount").alias("total_loan_amount"),
        coalesce_zero("avg_interest_rate").alias("avg_interest_rate"),
        "churn_risk",
    )


def with_churn_risk(
    customers_with_activity: DataFrame, as_of: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add total inflows and outflows, days since the last transaction and the churn risk label.

    The input must contain `customer_status` and the transaction metrics. Null counts and totals
    default to 0. `days_since_last_transaction` stays null without a dated transaction, so
    customers who never transacted aren't treated as idle.
    """
    metrics = {
        "transactions_count": coalesce_zero("transactions_count"),
        "days_since_last_transaction": F.datediff(as_of, "last_transaction_date"),
        "total_inflows": coalesce_zero("inflows"),
        "total_outflows": coalesce_zero("outflows"),
    }
    risk_label = churn_risk(
        status=F.col("customer_status"),
        transactions_count=F.col("transactions_count"),
        days_idle=F.col("days_since_last_transaction"),
        inflows=F.col("total_inflows"),
        outflows=F.col("total_outflows"),
        few_transactions=rules.few_transactions,
        idle_days=rules.idle_days,
    )
    return customers_with_activity.withColumns(metrics).withColumn(
        "churn_risk", risk_label
    )


def monthly_customer_transactions(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the transaction count, inflows and outflows per customer and month.

    Accounts without an owner are grouped under a null `customer_id`.
    """
    return customer_months(transactions, accounts).select(
        "customer_id",
        "transaction_month",
        "transactions_count",
        F.col("inflows").alias("monthly_inflows"),
        F.col("outflows").alias("monthly_outflows"),
    )


def loan_risk_summary(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate loans by customer and type, and assign a risk band by average interest rate."""
    summary = aggregate_ignoring_case(
        loans, ["loan_type"], _loan_measures(), keys=["customer_id"]
    )
    avg_rate = F.col("avg_interest_rate")
    risk_band = loan_risk_band(
        avg_rate, high=rules.high_risk_rate, medium=rules.medium_risk_rate
    )
    return summary.withColumn("loan_risk_band", risk_band)


def _loan_measures() -> list[Column]:
    return [
        F.count("*").alias("loans_count"),
        total("loan_amount").alias("total_loan_amount"),
        mean("interest_rate").alias("avg_interest_rate"),
    ]
